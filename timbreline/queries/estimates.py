"""Estimation queries based on the weighted sample, sketches and trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timbreline.analytics import sketches, weighting
from timbreline.functions.credits import credited_names
from timbreline.models import embeddings, forecast, imputation, suggestions
from timbreline.models.ensembles import EnsembleTypes
from timbreline.operators import bloom
from timbreline.queries.defaults import SETTINGS, YEARS
from timbreline.schemas import STAGING
from timbreline.sources.scratch import materialize, make_scratch_folder
from timbreline.sources.snapshot import Snapshot

FORECAST_YEARS = 5


def sample_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the staged sample's release year bias relative to the corpus, per instrument."""
    data = Snapshot(spark, data_dir)
    return weighting.sample_bias(data.staging, data.corpus, YEARS)


def weighted_trend_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly counts by applying stratum weights to the staged sample."""
    data = Snapshot(spark, data_dir)
    return weighting.weighted_trend_estimates(data.staging, data.corpus, YEARS)


def rake_staging_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights that match staging to the corpus marginals for instrument, country and decade."""
    data = Snapshot(spark, data_dir)
    return weighting.rake_staging_weights(data.staging, data.corpus, YEARS)


def page_design_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the design effect of cluster sampling by page on each stratum's mean year."""
    data = Snapshot(spark, data_dir)
    return weighting.page_design_effect(
        data.corpus, data.candidates, data.instruments, SETTINGS
    )


def approx_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct recording counts per stratum, with subtotals, from stored sketches."""
    data = Snapshot(spark, data_dir)
    path = f"{make_scratch_folder(spark, 'sketches')}/rows"
    stored_sketches = sketches.write_stratum_sketches(
        data.corpus, data.candidates, data.instruments, path
    )
    return sketches.census_estimates(stored_sketches)


def approx_release_date_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate release date quantiles for each instrument."""
    return sketches.release_date_quantiles(Snapshot(spark, data_dir).corpus, YEARS)


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the titles estimated to appear in at least 0.1% of listings."""
    return sketches.frequent_titles(Snapshot(spark, data_dir).corpus)


def approx_staged_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each (recording, instrument) key in the corpus against a stored Bloom filter of staged keys."""
    data = Snapshot(spark, data_dir)
    bloom_filter = materialize(bloom.build_filter(data.staging, STAGING.key), "filter")
    keys_df = (
        data.corpus.filter(F.col("id") != "")
        .select("id", F.explode(credited_names()))
        .toDF(*STAGING.key)
    )
    return bloom.screen_distinct(
        keys_df, data.corpus.count(), bloom_filter, "maybe_staged"
    )


def predict_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the release year for undated and held-out listings."""
    return imputation.predict_release_year(Snapshot(spark, data_dir).corpus, YEARS)


def predict_release_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the release country for listings that lack one and for held-out listings."""
    data = Snapshot(spark, data_dir)
    return imputation.predict_release_country(data.corpus, data.candidates, YEARS)


def suggest_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five suggested credits for each held-out listing, along with the masked ground-truth credit."""
    return suggestions.suggest_instruments(Snapshot(spark, data_dir).corpus)


def cluster_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings with a saved instrument into ensemble types and write the cluster profiles."""
    data = Snapshot(spark, data_dir)
    model = EnsembleTypes.fit(data.corpus, data.instruments)
    materialize(model.profiles(), "ensemble-types")
    return model.assign(data.corpus)


def forecast_instrument_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest share forecasts for the saved instruments against actuals for the last five years."""
    data = Snapshot(spark, data_dir)
    last_known_year = YEARS.last - FORECAST_YEARS
    return forecast.forecast_instrument_shares(
        data.corpus, data.instruments, YEARS, last_known_year, FORECAST_YEARS
    )


def instrument_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an embedding, family, substitute and reliability measure for each credited catalog instrument."""
    data = Snapshot(spark, data_dir)
    return embeddings.instrument_embeddings(data.corpus, data.catalog, YEARS)
