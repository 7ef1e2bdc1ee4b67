"""Read incoming files as a stream and apply each micro-batch to stored tables exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timbreline import schemas
from timbreline.session import configured
from timbreline.sources import files
from timbreline.sources.parquet import STRICT_READ_OPTIONS
from timbreline.sources.snapshot import Snapshot
from timbreline.sources.store import Store

# Takes a micro-batch and the label that makes its writes idempotent; see ``StoredTable``.
BatchHandler = Callable[[DataFrame, str], None]

# Runs a job over a snapshot table. Takes the same arguments as ``backfill``.
Feed = Callable[..., None]

DEFAULT_BATCH_BYTES = 8 << 30

_BATCH_PROPERTY = "timbreline.batch"

# Late data is always accepted, so per-request and per-recording state is never evicted and must stay off-heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Jobs may be started from multiple threads and must not pick up each other's config overrides.
_QUERY_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession,
    table: schemas.Table,
    folder: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders in size-limited micro-batches."""
    options = {
        "recursiveFileLookup": "true",
        "maxBytesPerTrigger": str(batch_bytes),
        "maxFileAge": "36500d",
    }
    return (
        spark.readStream.schema(table.schema)
        .options(**options, **STRICT_READ_OPTIONS)
        .parquet(folder)
    )


def batch_number() -> Column:
    """Return each row's micro-batch ID, which is stable across replays. Only valid in a ``StreamJob`` stream."""

    @F.arrow_udf("bigint")
    def get_batch_id(rows: pa.Array) -> pa.Array:
        return pa.repeat(
            int(TaskContext.get().getLocalProperty(_BATCH_PROPERTY)), len(rows)
        )

    return get_batch_id.asNondeterministic()(F.lit(True))


@dataclass(frozen=True)
class StreamJob:
    """A streaming job whose handler writes each micro-batch to a store.

    A batch replayed after a failure keeps its original label. ``growing_state`` enables the RocksDB
    state store, unless the session already configures a provider. The number of ``state_partitions``
    is fixed on the first run and defaults to the session's shuffle partition count.
    """

    name: str
    stream: DataFrame
    store: Store
    handler: BatchHandler
    mode: str = "append"
    growing_state: bool = False
    state_partitions: int | None = None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query or resume it from its checkpoint, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.stream.writeStream.outputMode(self.mode)
            .foreachBatch(self._apply)
            .trigger(**trigger)
        )
        spark = self.stream.sparkSession
        default_settings = _ROCKSDB_STATE_STORE_CONF if self.growing_state else {}
        settings = {
            name: spark.conf.get(name, value)
            for name, value in default_settings.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session's settings when it starts.
        with _QUERY_START_LOCK, configured(spark, settings):
            return writer.start(
                checkpointLocation=f"{self.store.root}/_streams/{self.name}"
            )

    def catch_up(self) -> None:
        """Process all currently available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self.stream.sparkSession.sparkContext.setLocalProperty(
            _BATCH_PROPERTY, str(batch_id)
        )
        # count() fully evaluates the batch, which Spark needs to commit its state even if every write is skipped.
        try:
            if batch.persist().count():
                self.handler(batch, f"{self.name}:{batch_id}")
        finally:
            batch.unpersist()


def backfill(
    snapshot: Snapshot,
    table: schemas.Table,
    job_for: Callable[..., StreamJob],
    *arguments: object,
) -> None:
    """Stream a snapshot table through ``job_for(stream, *arguments)``. The job must not have run before.

    Files are read in place and never split across batches. Each batch is limited to half of the table's
    size, unless a single file is larger.
    """
    spark = snapshot.spark
    snapshot.check(table)
    batch_bytes = min(
        DEFAULT_BATCH_BYTES, 1 + files.size(spark, snapshot.path(table)) // 2
    )
    # A file stream source only accepts a single file if its path is a glob pattern.
    pattern = f"{snapshot.folder}/{{{table.name}}}.parquet"
    job_for(
        read_parquet_stream(spark, table, pattern, batch_bytes), *arguments
    ).catch_up()
