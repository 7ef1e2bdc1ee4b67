"""Read and write sorted, sharded datasets in custom file formats on the executors.

Records are range-partitioned by sort key, and each partition is written by one task as one or more
files. A file is renamed to its final name only when complete, and the dataset is committed only once
its manifest, a Parquet table listing the files, exists. Output is deterministic, so a retried task
overwrites its files with identical ones.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from timbreline import schemas
from timbreline.llm.batches import iter_records
from timbreline.operators.numbering import MAX_RANGE_LIMIT, RangePartitioner
from timbreline.session import task_count
from timbreline.sources import files
from timbreline.sources.parquet import read_parquet

MANIFEST_SCHEMA = schemas.columns(
    shard=schemas.BIGINT,
    part=schemas.BIGINT,
    name=schemas.TEXT,
    n_bytes=schemas.BIGINT,
    n_items=schemas.BIGINT,
)

# Writes records until the file is full and returns the item count. Must write every record it consumes.
RecordWriter = Callable[[pa.NativeFile, Iterator[dict[str, Any]]], int]

_SAMPLES_PER_SHARD = 32


def compute_sort_ranges(
    df: DataFrame, sort_cols: Sequence[str], row_size: Column, shard_size: int
) -> RangePartitioner:
    """Compute sort key ranges of about ``shard_size`` each, or larger if there would be over 20,000.

    Rows are sampled by a hash of their sort key, weighted by size, so the boundaries depend only on the
    data and not on its partitioning or the cluster.
    """
    keys = df.select(*sort_cols)
    total_size = df.agg(F.sum(row_size)).first()[0] or 0
    num_shards = min(math.ceil(total_size / shard_size), MAX_RANGE_LIMIT)
    if num_shards <= 1:
        return RangePartitioner(keys.schema, [])
    target_samples = num_shards * _SAMPLES_PER_SHARD
    sampled = (
        df.filter(
            F.pmod(
                F.xxhash64(*sort_cols), F.lit(math.ceil(total_size / target_samples))
            )
            < row_size
        )
        .select(*sort_cols)
        .distinct()
    )
    samples = sorted(
        sampled.orderBy(F.hash(*sort_cols), *sort_cols).take(2 * target_samples)
    )
    boundaries = {
        samples[len(samples) * shard // num_shards]
        for shard in range(1, num_shards)
        if samples
    }
    return RangePartitioner(keys.schema, sorted(boundaries))


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + path.lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


@contextmanager
def _atomic_write(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file unique to this attempt, and rename it to ``name`` if the block succeeds."""
    file_system, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_{name}.{uuid.uuid4().hex}.open"
    file_system.create_dir(path)
    sink = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with sink:
            yield sink
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, f"{path}/{name}")


def write_files(
    sorted_df: DataFrame, folder: str, suffix: str, write_records: RecordWriter
) -> DataFrame:
    """Write rows that are partitioned and sorted by ``shard``, and return the manifest.

    Raises ``FileExistsError`` if the folder already has a manifest. Files left by an incomplete write are harmless.
    """
    spark = sorted_df.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a finished set of files")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(iter_records(batches), itemgetter("shard")):
            for part, first_row in enumerate(rows):
                name = f"{shard:05d}-{part:05d}{suffix}"
                with _atomic_write(folder, name) as sink:
                    num_items, num_bytes = (
                        write_records(sink, chain([first_row], rows)),
                        sink.tell(),
                    )
                yield pa.record_batch(
                    [[shard], [part], [name], [num_bytes], [num_items]],
                    names=MANIFEST_SCHEMA.names,
                )

    temp_path = f"{folder}/_manifest.{uuid.uuid4().hex}.open"
    sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA).hint(
        "rebalance"
    ).write.parquet(temp_path)
    files.rename(spark, temp_path, f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file of a committed dataset. Sorting by (shard, part) puts the files in record order."""
    return read_parquet(spark, MANIFEST_SCHEMA, f"{folder}/manifest")


def read_files(
    manifest: DataFrame,
    folder: str,
    parse_file: Callable[[pa.NativeFile, dict[str, Any]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``parse_file`` to each file and its manifest entry. Fails on a missing file or a size mismatch."""
    spark = manifest.sparkSession
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(folder)
        for entry in iter_records(batches):
            with file_system.open_input_file(f"{path}/{entry['name']}") as source:
                if source.size() != entry["n_bytes"]:
                    raise ValueError(
                        f"{entry['name']} has {source.size()} bytes instead of {entry['n_bytes']}"
                    )
                yield from parse_file(source, entry)

    return manifest.repartition(task_count(spark)).mapInArrow(read_partition, schema)
