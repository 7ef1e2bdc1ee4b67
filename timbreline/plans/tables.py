"""Maintenance jobs for the stored tables."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbreline import schemas
from timbreline.operators.groups import first_per_key
from timbreline.sources.lists import collect_list_entries, create_small_dataframe
from timbreline.sources.parquet import write_parquet
from timbreline.sources.snapshot import Snapshot
from timbreline.sources.store import Store, StoredTable

log = logging.getLogger(__name__)


def save_instruments(store: Store, instruments: DataFrame) -> int:
    """Overwrite the saved instruments and return the number written. Empty input is a no-op."""
    rows = collect_list_entries(
        first_per_key(instruments, ["instrument_name"], ["instrument_order"])
    )
    if not rows:
        log.warning("the discovery is empty; keeping the saved instruments")
        return 0
    saved_count = store.instruments.replace(
        create_small_dataframe(store.spark, rows, instruments.schema)
    ).count
    log.info("saved %d instruments", saved_count)
    return saved_count


def reset_tables(store: Store) -> None:
    """Truncate the staging, progress, latest pages and trend tables, keeping the instruments."""
    for table in (
        store.staging,
        store.progress,
        store.table(schemas.LATEST_PAGES),
        store.trends,
    ):
        table.clear()
    log.info("emptied staging, progress and trends")


def init_progress(store: Store) -> int:
    """Insert a default progress row for each saved instrument without one, and return the number inserted."""
    names = store.instruments.read().select("instrument_name")
    return store.progress.insert(
        names.join(store.progress.read(), "instrument_name", "left_anti")
    ).count


def row_counts(store: Store) -> DataFrame:
    """Return the current (table_name, row_count) for each of the four core tables."""
    counts = [
        table.read().agg(
            F.lit(table.table.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in store.core_tables
    ]
    return reduce(DataFrame.union, counts)


def _data_file_stats(table: StoredTable) -> DataFrame:
    """Return unaggregated counts of the table's live rows and the rows and bytes of all Parquet files in its folder."""
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}
    stored_rows = table.spark.read.load(
        table.folder, "parquet", table.table.schema, **options
    )
    data_files = table.spark.read.load(table.folder, "binaryFile", **options)
    name_literal = f"'{table.table.name}'"
    row_stats = (
        table.read()
        .selectExpr(name_literal, "1", "0", "0")
        .union(stored_rows.selectExpr(name_literal, "0", "1", "0"))
    )
    zero_row = table.spark.range(1, numPartitions=1).selectExpr(
        name_literal, "0", "0", "0"
    )
    return row_stats.union(
        data_files.selectExpr(name_literal, "0", "0", "length")
    ).union(zero_row)


def measure_storage_usage(store: Store) -> DataFrame:
    """Eagerly compute (table_name, live_rows, stored_rows, stored_bytes) from the core tables' current files."""
    column_names = "table_name", "live_rows", "stored_rows", "stored_bytes"
    stats = reduce(DataFrame.union, map(_data_file_stats, store.core_tables)).toDF(
        *column_names
    )
    usage = stats.groupBy("table_name").sum().toDF(*column_names)
    return create_small_dataframe(
        store.spark, collect_list_entries(usage), usage.schema
    )


def _profile_table(table: StoredTable) -> DataFrame:
    df = table.read()
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_pos"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
        )
        for position, name in enumerate(df.columns, 1)
    ]
    profile = df.agg(F.array(*column_stats).alias("columns"))
    return profile.select(
        F.lit(table.table.name).alias("table_name"), F.inline("columns")
    )


def profile_columns(store: Store) -> DataFrame:
    """Return the row count and null count for every column of the four core tables."""
    return reduce(DataFrame.union, map(_profile_table, store.core_tables))


def export_tables(store: Store, snapshot: Snapshot) -> dict[str, int]:
    """Export the four core tables as plain Parquet to a snapshot that lacks them, and return their row counts."""
    return {
        stored_table.table.name: write_parquet(
            stored_table.read(), snapshot.path(stored_table.table)
        ).count
        for stored_table in store.core_tables
    }
