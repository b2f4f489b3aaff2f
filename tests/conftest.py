"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from airtally.session import build_session
from airtally.sources.store import Store
from airtally.sources.table import Table
from tests.awkward import generate_edge_case_tables
from tests.support import write_landed


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with a half-hour UTC offset and DST to catch time zone dependence."""
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        # The inputs are tiny, so the C2 JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory that contains the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write input tables with boundary values and edge-case rows, and return their directory."""
    return write_landed(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """Return an empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def written(monkeypatch: pytest.MonkeyPatch) -> dict[str, DataFrame]:
    """Capture the last DataFrame passed to Spark's writer, keyed by table path."""
    dfs_by_path, original_writer = {}, Table._writer

    def spy_writer(table, *args):
        writer = original_writer(table, *args)
        dfs_by_path[table.path] = writer._df
        return writer

    monkeypatch.setattr(Table, "_writer", spy_writer)
    return dfs_by_path
