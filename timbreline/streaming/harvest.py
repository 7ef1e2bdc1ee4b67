"""Streaming jobs that stage recordings and track harvest progress from incoming search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbreline import schemas
from timbreline.functions.arrays import length
from timbreline.operators.answers import stageable_hits
from timbreline.operators.recordings import filter_unstaged
from timbreline.settings import YearRange
from timbreline.sources.lists import collect_list_entries
from timbreline.sources.scratch import broadcast_if_small
from timbreline.sources.search_log import HIT_ORDER, each_request_once, usable_pages
from timbreline.sources.store import Store
from timbreline.streaming.runner import StreamJob, batch_number


def _instrument_pages(log: DataFrame) -> DataFrame:
    return usable_pages(log.filter(F.col("instrument_name") != ""))


def stage_arriving_hits(log: DataFrame, store: Store, years: YearRange) -> StreamJob:
    """Stage the earliest-fetched hit for each key that is not already in staging.

    The state holds the earliest hit per key, and each row is partitioned by the batch in which its key first
    appeared. A late-arriving hit with an earlier fetch time rewrites only that partition. Rows written or
    rewritten by other jobs are therefore never modified, and only their keys are read.
    """
    key_columns = list(schemas.STAGING.key)
    value_columns = [
        name for name in schemas.STAGING.schema.names if name not in key_columns
    ]
    earliest_hits = (
        stageable_hits(_instrument_pages(log), years)
        # Key the state by generation so that truncating or overwriting staging invalidates it.
        .withColumns(
            {
                "generation": F.lit(store.staging.generation()).cast("bigint"),
                "batch": batch_number(),
            }
        )
        .groupBy(F.struct("generation", *key_columns).alias("key"))
        .agg(
            F.min(
                F.struct(*HIT_ORDER, "batch", F.struct(*value_columns).alias("values"))
            ).alias("winner"),
            F.concat(F.lit("batch-"), F.min("batch")).alias("home"),
            F.max("batch").alias("batch"),
        )
        .filter(F.col("winner.batch") == F.col("batch"))
        .select(
            "key.*",
            "winner.values",
            "home",
            (F.col("home") == F.concat(F.lit("batch-"), "batch")).alias("is_new"),
        )
    )

    def merge_into_staging(batch: DataFrame, label: str) -> None:
        partition_counts = collect_list_entries(batch.groupBy("home", "is_new").count())
        updates_per_partition = {
            partition: count
            for partition, is_new, count in partition_counts
            if not is_new
        }
        new_key_count = sum(count for _, is_new, count in partition_counts if is_new)
        inserts = filter_unstaged(
            batch.filter("is_new"), store.staging.read(partitions=[None]), new_key_count
        )
        updates = broadcast_if_small(
            batch.filter("NOT is_new").select(*key_columns, "values"),
            sum(updates_per_partition.values()),
        )
        joined = store.staging.read(updates_per_partition, partition_as="home").join(
            updates, key_columns, "left"
        )
        updated_rows = joined.select(
            *key_columns, F.coalesce("values", F.struct(*value_columns)), "home"
        )
        rows = inserts.select(*key_columns, "values", "home").union(updated_rows)
        store.staging.swap(
            updates_per_partition, rows.select("*", "values.*"), F.col("home"), label
        )

    return StreamJob(
        "first_hits",
        earliest_hits,
        store,
        merge_into_staging,
        mode="update",
        growing_state=True,
    )


def track_harvest_progress(log: DataFrame, store: Store) -> StreamJob:
    """Upsert each instrument's progress with its cumulative hit count and most recently fetched page."""
    latest_pages = store.table(schemas.LATEST_PAGES)
    latest_pages.create()
    pages = _instrument_pages(log).select(
        "request_id",
        "instrument_name",
        length("hits").alias("hits"),
        F.struct("fetched_at", "request_id", "page_offset").alias("latest"),
    )

    def upsert_progress(batch: DataFrame, label: str) -> None:
        combined_pages = latest_pages.read().union(
            batch.select("instrument_name", "latest")
        )
        latest_pages.replace(
            combined_pages.groupBy("instrument_name").agg(
                F.max("latest").alias("latest")
            ),
            label,
        )
        progress = (
            batch.groupBy("instrument_name")
            .agg(F.sum("hits").alias("hits"))
            .join(latest_pages.read(), "instrument_name")
            .join(
                store.progress.read().withColumn("is_stored", F.lit(True)),
                "instrument_name",
                "left",
            )
            .select(
                "instrument_name",
                (F.coalesce("recordings_fetched", F.lit(0)) + F.col("hits")).alias(
                    "recordings_fetched"
                ),
                F.col("latest.page_offset").alias("last_offset"),
                F.when(F.col("is_stored"), F.col("completed"))
                .otherwise(False)
                .alias("completed"),
                F.col("latest.fetched_at").alias("last_updated"),
            )
        )
        store.progress.upsert(progress, label)

    return StreamJob(
        "page_tallies",
        each_request_once(pages),
        store,
        upsert_progress,
        growing_state=True,
    )
