"""Shared Spark session and snapshot fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_rows
from tests.compare import check_query
from tests.rows import write_snapshot
from timbreline.session import GROUP_ROWS_SETTING, start_session
from timbreline.sources.snapshot import Snapshot
from timbreline.sources.store import Store

# The tests run thousands of tiny jobs on local files, so startup cost matters more than throughput.
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    " -XX:+IgnoreUnrecognizedVMOptions"
)
_TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    path_conf = {
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} {_FAST_JVM_OPTIONS}",
    }
    session = start_session("local[*]", {**_TEST_SPARK_CONF, **path_conf})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Return a session with a low hot-key threshold, auto-broadcast joins disabled, and a time zone with DST."""
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "70")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def data(spark: SparkSession) -> Snapshot:
    return Snapshot(spark, str(Path(os.environ["TEST_DATA_DIR"], "sf0.01")))


@pytest.fixture(scope="session")
def odd_data(
    strained_spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Snapshot:
    return Snapshot(
        strained_spark,
        write_snapshot(tmp_path_factory.mktemp("odd"), odd_rows.generate_tables()),
    )


@pytest.fixture(scope="session")
def empty_data(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Snapshot:
    """Return a snapshot with the catalog and configuration tables but no recordings, requests or facts."""
    return Snapshot(
        spark,
        write_snapshot(tmp_path_factory.mktemp("empty"), odd_rows.make_fixed_tables()),
    )


@pytest.fixture(scope="session", autouse=True)
def query_checks(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected ``test_query`` cases concurrently with other tests, since one small job underutilizes Spark."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query"
    ]
    snapshots = {
        case["snapshot"]: request.getfixturevalue(case["snapshot"]) for case in cases
    }
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["snapshot"]): pool.submit(
            check_query, case["name"], snapshots[case["snapshot"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    empty_store = Store(spark, str(tmp_path / "store"))
    empty_store.create_tables()
    return empty_store
