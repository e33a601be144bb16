"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from farehouse.session import SETTINGS
from farehouse.sources.namespace import Namespace
from tests.made_up import make_staged_row, make_typed_row, write_snapshot

pytest.register_assert_rewrite("tests.compare")

# Each example is a Spark job over a whole list of values, so a few examples cover many cases.
settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")

# Reduce compilation and bookkeeping overhead across thousands of tiny jobs. These do not affect query plans.
TEST_SPARK_SETTINGS = {
    **SETTINGS,
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config(map=TEST_SPARK_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # As on a cluster, Python workers cannot import the package from the working directory.
        .config("spark.executorEnv.PYTHONSAFEPATH", "1")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the time zone, so use one with a half-hour offset and daylight saving time.
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def spread_spark(spark) -> SparkSession:
    """Return a session with auto broadcast joins and partition coalescing disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the snapshots sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def namespace(spark, tmp_path) -> Namespace:
    return Namespace(spark, str(tmp_path / "name space"))


@pytest.fixture
def run_on(spark, tmp_path_factory):
    """Run a query on a snapshot of the given tables. Staged and stored rides are overrides of the default row."""

    def run_query(query, staged=(), stored=(), **tables):
        tables["ride_staging"] = [make_staged_row(**overrides) for overrides in staged]
        tables["stored_rides"] = [
            make_typed_row(**{"booking_id": f"B{n}", **overrides})
            for n, overrides in enumerate(stored, 1)
        ]
        return query(
            spark, write_snapshot(tmp_path_factory.mktemp("snapshot"), **tables)
        )

    return run_query
