"""Queries for the country census, stratification and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timbreline.operators import allocation, census, recordings, sampling, strata
from timbreline.queries.defaults import SETTINGS, YEARS
from timbreline.sources.parquet import write_parquet
from timbreline.sources.scratch import make_scratch_folder
from timbreline.sources.snapshot import Snapshot

SWEEP_RATIOS = (0.01, 0.1, 0.5)
SWEEP_CAPS = (100, 5000, 1_000_000)


def candidate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each listing with every candidate country for which it qualifies."""
    data = Snapshot(spark, data_dir)
    return census.candidate_recordings(data.corpus, data.candidates).select(
        "country_code", "source_rank"
    )


def country_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count qualifying, official and stageable recordings per candidate country."""
    data = Snapshot(spark, data_dir)
    return census.country_census(data.corpus, data.candidates, YEARS)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten candidate countries with the most recordings that credit an instrument."""
    data = Snapshot(spark, data_dir)
    return census.top_countries(data.corpus, data.candidates, SETTINGS.country_count)


def country_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target sample size for each candidate country."""
    data = Snapshot(spark, data_dir)
    totals_df = census.country_totals(data.corpus, data.candidates).drop(
        "candidate_pos"
    )
    return allocation.with_target(
        totals_df, SETTINGS.sample_ratio, SETTINGS.country_cap
    )


def stratum_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all search hits for each (candidate country, saved instrument) stratum."""
    data = Snapshot(spark, data_dir)
    return strata.stratum_hits(data.corpus, data.candidates, data.instruments).select(
        *strata.STRATUM, "source_rank"
    )


def stratum_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits and pages in each stratum."""
    return strata.stratum_counts(stratum_hits(spark, data_dir), SETTINGS.page_size)


def paginate_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit with its position, its page and that page's rank in the fetch order."""
    data = Snapshot(spark, data_dir)
    return strata.paginate_hits(
        data.corpus, data.candidates, data.instruments, SETTINGS.page_size
    )


def shuffle_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic pseudorandom fetch order of each stratum's pages."""
    data = Snapshot(spark, data_dir)
    return strata.shuffle_pages(
        data.corpus, data.candidates, data.instruments, SETTINGS.page_size
    )


def sample_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's target and quota, and the row count actually allocated to each instrument."""
    data = Snapshot(spark, data_dir)
    return allocation.sample_allocation(
        data.corpus, data.candidates, data.instruments, SETTINGS
    )


def redistribute_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count each instrument would be allocated if unused quota were redistributed."""
    data = Snapshot(spark, data_dir)
    return allocation.redistribute_quotas(
        data.corpus, data.candidates, data.instruments, SETTINGS
    )


def sample_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the harvest size for 18 combinations of sample ratio, country cap and release status."""
    data = Snapshot(spark, data_dir)
    return allocation.sample_size_sweep(
        data.corpus,
        data.candidates,
        data.instruments,
        SETTINGS,
        SWEEP_RATIOS,
        SWEEP_CAPS,
    )


def instrument_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top countries' first valid hits, up to each stratum's quota, before applying the country cap."""
    data = Snapshot(spark, data_dir)
    return sampling.quota_sample(
        data.corpus, top_countries(spark, data_dir), data.instruments, SETTINGS
    )


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a page-based stratified sample for the top countries, with equal quotas and a per-country cap."""
    data = Snapshot(spark, data_dir)
    return sampling.stratified_sample(
        data.corpus, top_countries(spark, data_dir), data.instruments, SETTINGS
    )


def dedup_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sample to one staging row per recording and instrument."""
    return recordings.dedup_recordings(
        stratified_sample(spark, data_dir), sampling.SAMPLE_ORDER
    )


def harvest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sampled, staged and dropped rows per stratum, per country and overall."""
    return sampling.harvest_totals(stratified_sample(spark, data_dir))


def staging_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key conflicts by dropped and retained country, since staging keeps only one country per key."""
    return sampling.key_conflicts(stratified_sample(spark, data_dir))


def sample_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page requests that a harvester would need to refetch the sample."""
    return sampling.pages_to_fetch(
        stratified_sample(spark, data_dir), SETTINGS.page_size
    )


def proportional_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 10% random sample of recordings and write it to Parquet with its nested arrays."""
    sample_df = sampling.proportional_sample(
        Snapshot(spark, data_dir).corpus, SETTINGS.sample_ratio
    )
    write_result = write_parquet(
        sample_df, f"{make_scratch_folder(spark, 'sample')}/rows"
    )
    return write_result.rows.select("source_rank", "id", "title").withColumnRenamed(
        "id", "recording_id"
    )
