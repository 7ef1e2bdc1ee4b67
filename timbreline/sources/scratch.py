"""Intermediate results, persisted to the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from timbreline.sources import files
from timbreline.sources.parquet import write_parquet

CHECKPOINT_FOLDER_SETTING = "spark.checkpoint.dir"

MAX_BROADCAST_ROWS = 250_000


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If it is unset, only local sessions fall back to a temp folder."""
    context = spark.sparkContext
    folder = (
        spark.conf.get(CHECKPOINT_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="timbreline-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty, application-scoped folder under the checkpoint folder."""
    return files.make_temporary_folder(
        spark, get_checkpoint_folder(spark), f"timbreline-{purpose}"
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    This gives Spark accurate size statistics, so a join broadcasts it only if it is small enough.
    """
    return write_parquet(
        rows, f"{make_scratch_folder(rows.sparkSession, purpose)}/rows"
    ).rows


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage, preserving partitioning and ordering."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame, collecting its row count (as ``rows``) and any ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [
        value.alias(name) for name, value in {"rows": F.count("*"), **metrics}.items()
    ]
    return checkpoint(rows.observe(observation, *metric_columns)), observation.get


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if ``row_count`` is small enough, otherwise a sort-merge join. Assumes narrow rows."""
    return F.broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows.hint("merge")


def materialize_for_join(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if its row count is small enough."""
    result = write_parquet(
        rows, f"{make_scratch_folder(rows.sparkSession, purpose)}/rows"
    )
    return broadcast_if_small(result.rows, result.count)
