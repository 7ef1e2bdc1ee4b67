"""Analytics queries over the full corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timbreline.analytics import geography, lineups, near_titles, popularity, quality
from timbreline.queries.defaults import SETTINGS, YEARS
from timbreline.sources.snapshot import Snapshot


def instrument_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's share of recordings per year."""
    return popularity.instrument_shares(Snapshot(spark, data_dir).corpus, YEARS)


def rising_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each instrument's share of recordings."""
    return popularity.rising_instruments(Snapshot(spark, data_dir).corpus, YEARS)


def instrument_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each instrument's catalog rank with its actual usage."""
    data = Snapshot(spark, data_dir)
    return popularity.instrument_popularity(data.catalog, data.corpus, data.instruments)


def artist_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated recordings are among artists, per instrument and decade."""
    return popularity.artist_concentration(Snapshot(spark, data_dir).corpus, YEARS)


def reissue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how soon recordings are reissued."""
    data = Snapshot(spark, data_dir)
    return popularity.reissue_gaps(data.corpus, data.instruments, YEARS)


def top_instruments_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recorded instruments per candidate country and decade."""
    data = Snapshot(spark, data_dir)
    return geography.top_instruments_by_decade(data.corpus, data.candidates, YEARS)


def country_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the instruments that are over- or underrepresented in each country relative to the others."""
    data = Snapshot(spark, data_dir)
    return geography.country_specialties(data.corpus, data.candidates)


def country_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in recordings between candidate countries."""
    data = Snapshot(spark, data_dir)
    return geography.country_overlap(data.corpus, data.candidates)


def adoption_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved instrument's adoption lag per country, relative to global adoption."""
    data = Snapshot(spark, data_dir)
    return geography.adoption_lags(
        data.corpus, data.candidates, data.instruments, YEARS
    )


def release_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how recordings spread from their first release country to other countries."""
    return geography.release_flows(Snapshot(spark, data_dir).corpus, YEARS)


def local_year_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from the published year to the first release in each country."""
    data = Snapshot(spark, data_dir)
    return geography.local_year_shift(data.corpus, data.candidates, YEARS)


def instrument_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring instrument pairs with their lift."""
    return lineups.instrument_pairs(Snapshot(spark, data_dir).corpus)


def frequent_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of instruments."""
    return lineups.frequent_lineups(Snapshot(spark, data_dir).corpus)


def instrument_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's PageRank in the co-occurrence graph."""
    return lineups.instrument_centrality(Snapshot(spark, data_dir).corpus)


def cover_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select thirty instruments by greedy maximum coverage of recordings."""
    data = Snapshot(spark, data_dir)
    return lineups.cover_instruments(
        data.corpus, data.catalog, SETTINGS.instrument_count
    )


def release_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize release dates by country and date class to show where years are unusable."""
    return quality.release_date_audit(Snapshot(spark, data_dir).corpus, YEARS)


def match_credit_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match credited names that exact searches miss to the most likely catalog instrument."""
    data = Snapshot(spark, data_dir)
    return quality.match_credit_names(data.corpus, data.catalog)


def duplicate_recording_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing to a duplicate group that represents a single recording."""
    return quality.duplicate_recording_groups(Snapshot(spark, data_dir).corpus)


def cleaned_trend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly counts before and after correcting misspelled credits and deduplicating listings."""
    data = Snapshot(spark, data_dir)
    return quality.cleaned_trend_counts(
        data.corpus, data.catalog, YEARS, quality.find_placeholder_artists(data.corpus)
    )


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate titles for each artist."""
    return near_titles.similar_titles(Snapshot(spark, data_dir).corpus)
