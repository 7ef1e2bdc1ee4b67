"""Queries that analyze the published trend table and reconcile it with staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timbreline.analytics import eras, geography, trends
from timbreline.operators import publishing
from timbreline.queries.defaults import YEARS
from timbreline.sources.snapshot import Snapshot


def trend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert staged rows to fact rows for the trend table."""
    return publishing.trend_rows(Snapshot(spark, data_dir).staging)


def sort_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's position in the publishing order, with its sort key."""
    ranked_df = publishing.with_load_position(
        Snapshot(spark, data_dir).staging.drop("recording_name", "country_code")
    )
    return ranked_df.select("load_pos", "instrument_name", "release_year")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staged and published row counts, per instrument and overall."""
    data = Snapshot(spark, data_dir)
    return publishing.load_audit(data.staging, data.trends)


def reconcile_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and extra rows in the trend table relative to staging."""
    data = Snapshot(spark, data_dir)
    return publishing.reconcile_trends(data.staging, data.trends)


def instrument_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published recordings per instrument and year."""
    return trends.instrument_year_counts(Snapshot(spark, data_dir).trends)


def trend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recordings and titles by instrument, decade and country, with all subtotals."""
    return trends.trend_cube(Snapshot(spark, data_dir).trends)


def trend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled yearly series with growth, a moving average and a running total."""
    return trends.trend_growth(Snapshot(spark, data_dir).trends, YEARS)


def instrument_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's first, peak and last recorded years."""
    return trends.instrument_lifecycles(Snapshot(spark, data_dir).trends, YEARS)


def trend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect years in which an instrument's recording count spiked above its recent baseline."""
    return trends.trend_spikes(Snapshot(spark, data_dir).trends, YEARS)


def instrument_revivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instruments that reappear in a country after ten or more years without recordings."""
    return trends.instrument_revivals(Snapshot(spark, data_dir).trends, YEARS)


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recorded titles for each instrument."""
    return trends.top_titles(Snapshot(spark, data_dir).trends)


def trend_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each (instrument, country) time series into three eras of stable activity."""
    return eras.trend_eras(Snapshot(spark, data_dir).trends, YEARS)


def country_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity between countries from their instrument and decade profiles."""
    return geography.country_similarity(Snapshot(spark, data_dir).trends, YEARS)
