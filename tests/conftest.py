"""Shared fixtures for Spark sessions and input table directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.odd_tables import make_edge_case_tables
from tests.rows import write_tables
from worthline.jobs import JOBS
from worthline.session import build_session
from worthline.sources.scratch import Scratch, scratch_cleanup


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session(settings)
    session.sparkContext.setLogLevel("ERROR")
    with scratch_cleanup():
        yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark) -> SparkSession:
    """Return a session that mimics cluster-scale plans, with kilobyte AQE thresholds and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new directory. Omitted tables are empty."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("inputs"), **rows)


@pytest.fixture
def job(spark, tables) -> Callable[..., DataFrame]:
    """Return a function that runs the named job on input rows keyed by table name."""
    return lambda name, **rows: JOBS[name](spark, tables(**rows))


@pytest.fixture
def scratch(spark) -> Iterator[Scratch]:
    with Scratch(spark, "test") as scratch_dir:
        yield scratch_dir


@pytest.fixture
def written_frames(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written as Parquet during the test."""
    captured_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        captured_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return captured_dfs
