"""Folder access on any Hadoop-compatible file system, and JSON metadata files for tracking job progress."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path accessed with the session's Hadoop configuration. It does not have to exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        fs, path = self._resolve()
        return fs.isFile(path)

    def file_size(self) -> int:
        """Return the size in bytes of the file at this path."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).getLen()

    def total_size(self) -> int:
        """Return the total size in bytes of all files under this path, or 0 if it does not exist."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def names(self, pattern: str = "*") -> Iterator[str]:
        """Return the sorted names of direct children matching a Hadoop glob pattern. Each name is fetched lazily."""
        fs, glob_path = (self / pattern)._resolve()
        return (status.getPath().getName() for status in fs.globStatus(glob_path) or ())

    @contextmanager
    def temporary_subfolder(self) -> Iterator[Folder]:
        """Create a uniquely named subfolder and delete it recursively when the ``with`` block exits."""
        subfolder = self / f"temporary-{uuid.uuid4().hex}"
        fs, path = subfolder._resolve()
        fs.mkdirs(path)
        try:
            yield subfolder
        finally:
            fs.delete(path, True)

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to this path, overwriting any existing file."""
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_note(self, name: str, content: Any) -> None:
        """Write ``content`` to a JSON metadata file, prefixed with an underscore so Spark readers ignore it."""
        self._note(name).write_bytes(json.dumps(content).encode())

    def read_note(self, name: str) -> Any:
        """Read a JSON metadata file. Return ``None`` if it is missing or an interrupted write left it empty."""
        fs, path = self._note(name)._resolve()
        if not fs.exists(path) or fs.getFileStatus(path).getLen() == 0:
            return None
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _note(self, name: str) -> Folder:
        return self / f"_{name}.json"

    def _resolve(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects, for which PySpark has no wrapper."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
