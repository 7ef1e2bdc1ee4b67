"""Queries that read, search and clean corpus listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timbreline.analytics.quality import flatten_releases
from timbreline.functions import releases
from timbreline.functions.arrays import length
from timbreline.operators import recordings, search
from timbreline.operators.search import Search
from timbreline.plans import corpus
from timbreline.queries.defaults import YEARS
from timbreline.sources.json_lines import read_corpus_json, write_corpus_json
from timbreline.sources.scratch import make_scratch_folder
from timbreline.sources.snapshot import Snapshot
from timbreline.sources.store import Store

SEARCHES = (
    Search("US", "piano"),
    Search("GB", '14" frame drum', official_only=True),
    Search("JP", None, official_only=True),
    Search("BR", ""),
)


def _select_listing_columns(rows: DataFrame, *extra_cols: str) -> DataFrame:
    return rows.select(
        "source_rank", F.col("id").alias("recording_id"), "title", *extra_cols
    )


def scan_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listings with their instrument and release counts."""
    sizes = {
        "instrument_count": length("instruments"),
        "release_count": length("releases"),
    }
    return _select_listing_columns(
        Snapshot(spark, data_dir).corpus.withColumns(sizes), "artist_id", *sizes
    )


def corpus_json_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through JSON Lines and return its flattened releases."""
    path = f"{make_scratch_folder(spark, 'json')}/lines"
    write_corpus_json(Snapshot(spark, data_dir).corpus, path)
    return flatten_releases(read_corpus_json(spark, path))


def qualified_recordings(
    spark: SparkSession, data_dir: str, country: str = "US"
) -> DataFrame:
    """Return the listings that credit an instrument and have a release in ``country``."""
    return _select_listing_columns(
        Snapshot(spark, data_dir).corpus.filter(Search(country).matches())
    )


def official_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that are searchable in an ``official_only`` build."""
    return _select_listing_columns(
        search.filter_searchable(Snapshot(spark, data_dir).corpus, official_only=True)
    )


def recordings_by_instrument(
    spark: SparkSession, data_dir: str, country: str = "US", name: str = "piano"
) -> DataFrame:
    """Return the listings that match the given country and instrument name."""
    return _select_listing_columns(
        Snapshot(spark, data_dir).corpus.filter(Search(country, name).matches())
    )


def search_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits and match counts for four representative searches."""
    return search.search_recordings(Snapshot(spark, data_dir).corpus, SEARCHES)


def count_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for four representative searches in a single scan."""
    return search.count_recordings(Snapshot(spark, data_dir).corpus, SEARCHES)


def release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's valid year and its 1-based position within the listing."""
    years_df = Snapshot(spark, data_dir).corpus.select(
        "source_rank", F.inline(releases.release_timeline(YEARS))
    )
    return years_df.select(
        "source_rank",
        F.col("position").alias("release_pos"),
        F.col("year").alias("release_year"),
    )


def earliest_release(
    spark: SparkSession, data_dir: str, country: str = "US"
) -> DataFrame:
    """Resolve each listing to the release year and country that a search for ``country`` would assign."""
    return recordings.earliest_release(Snapshot(spark, data_dir).corpus, country, YEARS)


def valid_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that have an ID and a year, with the name and year derived as for staging."""
    valid_df = recordings.with_staging_columns(
        Snapshot(spark, data_dir).corpus, YEARS
    ).filter(recordings.is_valid())
    return valid_df.select(
        "source_rank", "recording_id", "recording_name", "release_year"
    )


def validate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the corpus into accepted and rejected rows and return each listing's validation result."""
    data = Snapshot(spark, data_dir)
    return corpus.validate_recordings(
        Store.working_copy(data), data.corpus, data.candidates, YEARS
    )
