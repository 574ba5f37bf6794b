from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from partpulse.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the medium-sized sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write edge-case tables whose values fit the published report columns."""
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(largest=500)
    )


@pytest.fixture(scope="session")
def awkward_and_large(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write edge-case tables with counts whose squares overflow 64-bit integers."""
    return write_warehouse(
        tmp_path_factory.mktemp("large"), **generate_edge_case_tables(largest=10**11)
    )


@pytest.fixture
def output(tmp_path: Path) -> str:
    """Return the path to an output directory that does not exist yet."""
    return str(tmp_path / "output")
