"""Make this package importable in the executors' Python workers, regardless of where the driver imported it from."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from partpulse.sinks.scratch import resolve_output_folder

_PACKAGE = Path(__file__).parent
_ARCHIVE = "partpulse-modules.zip"


def distribute_package(spark: SparkSession) -> None:
    """Zip the package's modules and ship them to the executors, once per application.

    This is a no-op if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    target = resolve_output_folder(spark) / _ARCHIVE
    target.write_bytes(buffer.getvalue())
    sc.addPyFile(target.path)
