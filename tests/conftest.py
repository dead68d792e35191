from __future__ import annotations

import os
from pathlib import Path

import pytest

from aquifold.session import build_session
from tests.builders import build_arrow_table
from tests.roughen import write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        # The test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(temp_dir / "shared"))
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from a schema and rows."""
    return lambda schema, rows: spark.createDataFrame(build_arrow_table(schema, rows))


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny() -> str:
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def rough(small, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("rough")
    write_dirty_tables(Path(small), folder)
    return str(folder)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
