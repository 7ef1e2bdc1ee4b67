"""Queries that run the build and the table maintenance jobs."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timbreline.operators import catalog
from timbreline.operators.changes import country_batch
from timbreline.plans import build, corpus, harvest, publish, tables
from timbreline.queries import sampling
from timbreline.queries.defaults import SETTINGS, YEARS
from timbreline.schemas import INSTRUMENTS, PROGRESS, STAGING, TRENDS
from timbreline.settings import Settings
from timbreline.sources.scratch import materialize, make_scratch_folder
from timbreline.sources.snapshot import Snapshot
from timbreline.sources.store import Store

SMALL_OFFICIAL_BUILD = {
    "INSTRUMENT_COUNT": "12",
    "COUNTRY_SAMPLE_RATIO": "0.29",
    "MAX_SAMPLE_PER_COUNTRY": "500",
    "OFFICIAL_ONLY": "Yes",
}

RUN_TIME = datetime(2026, 4, 1)


def build_trends(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Run a full build and return the trend table."""
    snapshot = Snapshot(spark, data_dir)
    inputs = build.BuildInputs.from_snapshot(snapshot)
    store = Store.working_copy(snapshot, INSTRUMENTS, STAGING, PROGRESS, TRENDS)
    build.build_trends(store, inputs, settings)
    return store.trends.read()


def build_trends_with_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trend table with settings parsed from strings: twelve instruments, official recordings only."""
    return build_trends(spark, data_dir, SETTINGS.with_text(SMALL_OFFICIAL_BUILD))


def build_trends_unsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trend table for all catalog instruments and candidate countries, without sampling."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.working_copy(snapshot)
    build.build_unsampled_trends(
        store, snapshot.catalog, snapshot.corpus, snapshot.candidates, SETTINGS
    )
    return store.trends.read()


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the tables, rerun table creation, and return row and null counts per column."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.working_copy(snapshot)
    store.create_tables()
    for stored_table in store.core_tables:
        stored_table.insert(snapshot.read(stored_table.table))
    tables.init_progress(store)
    store.create_tables()
    return tables.profile_columns(store)


def scout_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instruments that a build would select."""
    snapshot = Snapshot(spark, data_dir)
    return catalog.select_instruments(
        snapshot.catalog, snapshot.terms, SETTINGS.instrument_count
    )


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored table's row count before and after a reset."""
    store = Store.working_copy(
        Snapshot(spark, data_dir), INSTRUMENTS, STAGING, PROGRESS, TRENDS
    )
    counts_before = tables.row_counts(store).withColumnRenamed(
        "row_count", "rows_before"
    )
    tables.reset_tables(store)
    return counts_before.join(
        tables.row_counts(store).withColumnRenamed("row_count", "rows_after"),
        "table_name",
    )


def harvest_country(
    spark: SparkSession, data_dir: str, country: str = "GB"
) -> DataFrame:
    """Sample one country into an already populated staging table and return the inserted rows."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.working_copy(snapshot, INSTRUMENTS, STAGING)
    return harvest.harvest_country(store, snapshot.corpus, country, SETTINGS).added_rows


def harvest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest all candidate countries into an empty staging table and return its contents."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.working_copy(snapshot, INSTRUMENTS)
    store.staging.create()
    harvest.harvest_countries(store, snapshot.corpus, snapshot.candidates, SETTINGS)
    return store.staging.read()


def append_new_recordings(
    spark: SparkSession, data_dir: str, country: str = "US"
) -> DataFrame:
    """Run the idempotent append twice for one country's recordings and return staging with new rows flagged."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.working_copy(snapshot, STAGING)
    result = store.staging.read().withColumn("is_new", F.lit(False))
    batch = materialize(
        country_batch(snapshot.corpus, snapshot.instruments, country, YEARS), "batch"
    )
    for _ in range(2):
        inserted = harvest.append_new_recordings(store, batch).inserted_rows
        result = result.union(inserted.withColumn("is_new", F.lit(True)))
    return result


def resume_harvest(
    spark: SparkSession, data_dir: str, country: str = "US"
) -> DataFrame:
    """Resume an interrupted, unsampled harvest and report the additions per saved instrument."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.working_copy(
        snapshot, INSTRUMENTS, STAGING, PROGRESS, wide_counters=True
    )
    return harvest.resume_harvest(store, snapshot.corpus, country, SETTINGS)


def _record_sample_progress(store: Store, data_dir: str) -> DataFrame:
    sample = sampling.stratified_sample(store.spark, data_dir)
    harvest.record_sample_progress(store, sample, SETTINGS.page_size, RUN_TIME)
    return store.progress.read()


def harvest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a new progress table populated from the stratified sample."""
    return _record_sample_progress(
        Store.working_copy(Snapshot(spark, data_dir), INSTRUMENTS), data_dir
    )


def update_harvest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stratified sample's progress into the existing progress table and return the result."""
    return _record_sample_progress(
        Store.working_copy(Snapshot(spark, data_dir), INSTRUMENTS, PROGRESS), data_dir
    )


def merge_corpus_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newer corpus into staging and return every staged row with its merge action."""
    snapshot = Snapshot(spark, data_dir)
    return corpus.merge_corpus_changes(
        Store.working_copy(snapshot, STAGING), snapshot.corpus, YEARS
    )


def load_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load from staging and return the trend table."""
    store = Store.working_copy(Snapshot(spark, data_dir), STAGING, TRENDS)
    publish.load_trends(store)
    return store.trends.read()


def reload_changed_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load of the trend table and return the outcome per instrument."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.working_copy(snapshot, STAGING)
    publish.add_by_instrument(store, snapshot.trends)
    return publish.reload_changed_instruments(store)


def reclaim_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's storage usage after it is populated (step 1), after three loads (2) and after a reset (3)."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.working_copy(snapshot)
    for stored_table in store.core_tables:
        stored_table.replace(snapshot.read(stored_table.table))
    initial_usage = tables.measure_storage_usage(store)
    for _ in range(3):
        publish.load_trends(store)
    usage_after_loads = tables.measure_storage_usage(store)
    tables.reset_tables(store)
    steps = enumerate(
        (initial_usage, usage_after_loads, tables.measure_storage_usage(store)), 1
    )
    return reduce(
        DataFrame.union,
        [usage.select(F.lit(step).alias("step"), "*") for step, usage in steps],
    )


def trend_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key range of each 1,000-row staging batch, in publishing order."""
    return publish.write_load_batches(
        Snapshot(spark, data_dir).staging,
        f"{make_scratch_folder(spark, 'batches')}/rows",
    )
