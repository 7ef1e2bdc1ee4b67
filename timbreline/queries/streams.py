"""Queries that replay a snapshot through a streaming job and return its final output table.

``feed`` controls how rows are delivered. By default, the snapshot files are streamed in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timbreline.queries.defaults import SETTINGS, YEARS
from timbreline.schemas import CORPUS, PROGRESS, SEARCH_LOG, STAGING
from timbreline.sources.snapshot import Snapshot
from timbreline.sources.store import Store
from timbreline.streaming import harvest, listings, monitoring
from timbreline.streaming.runner import Feed, backfill


def stream_country_census(
    spark: SparkSession, data_dir: str, feed: Feed = backfill
) -> DataFrame:
    """Return the country ranking, updated incrementally as listings arrive."""
    data = Snapshot(spark, data_dir)
    store = Store.working_copy(data)
    feed(
        data,
        CORPUS,
        listings.track_country_ranking,
        store,
        data.candidates,
        SETTINGS.country_count,
    )
    return store.table(listings.COUNTRY_RANKING).read()


def stream_trend_counts(
    spark: SparkSession, data_dir: str, feed: Feed = backfill
) -> DataFrame:
    """Return yearly counts per saved instrument, corrected when a later listing has an earlier release year."""
    data = Snapshot(spark, data_dir)
    store = Store.working_copy(data)
    feed(data, CORPUS, listings.track_yearly_counts, store, data.instruments, YEARS)
    return store.table(listings.YEARLY_COUNTS).read()


def stream_stratum_sample(
    spark: SparkSession, data_dir: str, feed: Feed = backfill
) -> DataFrame:
    """Sample each stratum up to the per-instrument quota of a country that reaches its cap."""
    data = Snapshot(spark, data_dir)
    store = Store.working_copy(data)
    sample_size = SETTINGS.largest_quota
    feed(
        data,
        CORPUS,
        listings.track_stratum_sample,
        store,
        data.candidates,
        data.instruments,
        YEARS,
        sample_size,
    )
    return store.table(listings.STRATUM_SAMPLE).read()


def stream_stage_recordings(
    spark: SparkSession, data_dir: str, feed: Feed = backfill
) -> DataFrame:
    """Return the rows added to staging from incoming search responses."""
    data = Snapshot(spark, data_dir)
    store = Store.working_copy(data, STAGING)
    feed(data, SEARCH_LOG, harvest.stage_arriving_hits, store, YEARS)
    return store.staging.read(
        partitions={part.partition for part in store.staging.parts()} - {None}
    )


def stream_harvest_progress(
    spark: SparkSession, data_dir: str, feed: Feed = backfill
) -> DataFrame:
    """Return the progress table, updated from the stream of fetched pages."""
    data = Snapshot(spark, data_dir)
    store = Store.working_copy(data, PROGRESS, wide_counters=True)
    feed(data, SEARCH_LOG, harvest.track_harvest_progress, store)
    return store.progress.read().withColumn(
        "last_offset", F.col("last_offset").cast("int")
    )


def stream_request_health(
    spark: SparkSession, data_dir: str, feed: Feed = backfill
) -> DataFrame:
    """Count requests, failures, malformed responses, hits and late-arriving log rows per hour."""
    data = Snapshot(spark, data_dir)
    store = Store.working_copy(data)
    feed(data, SEARCH_LOG, monitoring.track_request_health, store)
    return store.table(monitoring.REQUEST_HEALTH).read()


def stream_harvest_sessions(
    spark: SparkSession, data_dir: str, feed: Feed = backfill
) -> DataFrame:
    """Sessionize the search log by harvest task."""
    data = Snapshot(spark, data_dir)
    store = Store.working_copy(data)
    feed(data, SEARCH_LOG, monitoring.track_sessions, store)
    return monitoring.read_sessions(store)


def stream_failed_page_retries(
    spark: SparkSession, data_dir: str, feed: Feed = backfill
) -> DataFrame:
    """Return each failed request with its successful retry, if one occurred within the retry window."""
    data = Snapshot(spark, data_dir)
    store = Store.working_copy(data)
    feed(data, SEARCH_LOG, monitoring.track_retries, store)
    return store.table(monitoring.FAILED_REQUESTS).read()
