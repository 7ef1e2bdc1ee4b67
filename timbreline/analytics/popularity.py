"""Instrument popularity metrics, computed on the full corpus rather than an equal-quota sample."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timbreline.functions.arrays import length, prepend_null_for_total
from timbreline.functions.credits import credited_names, listed_names
from timbreline.functions.releases import decade_of, earliest_year, release_years
from timbreline.operators.catalog import known_instruments
from timbreline.operators.groups import quantile, with_cumulative_weight
from timbreline.settings import YearRange
from timbreline.sources.scratch import checkpoint_with_metrics

# Slopes smaller than this in magnitude are floating-point noise and are treated as zero.
_SLOPE_TOLERANCE = 1e-15


def explode_dated_instruments(
    corpus: DataFrame, years: YearRange, names: Column
) -> DataFrame:
    """Explode ``names`` into an ``instrument`` column for each listing that has a ``release_year``."""
    dated_df = corpus.withColumn("release_year", earliest_year(years))
    # Guard the explode instead of filtering first so that the year is computed only once per listing.
    return dated_df.withColumn(
        "instrument", F.explode(F.when(F.col("release_year").isNotNull(), names))
    )


def yearly_credits(corpus: DataFrame, years: YearRange) -> DataFrame:
    """Count ``recordings`` per year and credited instrument, with the year's credited listings as ``year_total``.

    Each year also has one row with a null instrument, which holds that total.
    """
    credits_df = corpus.withColumn("credits", credited_names())
    year_total = F.max("recordings").over(Window.partitionBy("release_year"))
    return (
        explode_dated_instruments(
            credits_df,
            years,
            F.when(length("credits") > 0, prepend_null_for_total("credits")),
        )
        .groupBy("instrument", "release_year")
        .agg(F.count("*").alias("recordings"))
        .withColumn("year_total", year_total)
        .withColumn("share", F.col("recordings") / F.col("year_total"))
    )


def instrument_shares(corpus: DataFrame, years: YearRange) -> DataFrame:
    """Return each instrument's share of recordings and its rank for each year."""
    rank = F.rank().over(
        Window.partitionBy("release_year").orderBy(F.desc("recordings"))
    )
    return (
        yearly_credits(corpus, years)
        .dropna(subset="instrument")
        .withColumn("year_rank", rank)
    )


def rising_instruments(corpus: DataFrame, years: YearRange) -> DataFrame:
    """Compute the mean and least-squares slope of each instrument's yearly share.

    Both are weighted sums of the shares, with weights that depend only on the set of years. Years
    in which an instrument is absent contribute nothing, so they do not need to be zero-filled.
    """
    year = F.col("release_year")
    shares, metrics = checkpoint_with_metrics(
        yearly_credits(corpus, years), years=F.collect_set(year)
    )
    n, sum_x, sum_xx = (sum(x**power for x in metrics["years"]) for power in (0, 1, 2))
    slope = F.try_divide(
        F.sum(F.col("share") * (n * year - sum_x)), F.lit(n * sum_xx - sum_x * sum_x)
    )
    return (
        shares.dropna(subset="instrument")
        .groupBy("instrument")
        .agg(
            F.sum("recordings").alias("recordings"),
            F.try_divide(F.sum("share"), F.lit(n)).alias("mean_share"),
            F.when(F.abs(slope) < _SLOPE_TOLERANCE, 0.0)
            .otherwise(slope)
            .alias("slope"),
        )
    )


def instrument_popularity(
    catalog: DataFrame, corpus: DataFrame, saved_instruments: DataFrame
) -> DataFrame:
    """Return each instrument's position in the service's catalog and its rank by distinct recording count."""
    catalog_instruments = known_instruments(catalog)
    recording_counts = (
        corpus.filter(F.col("id") != "")
        .select("id", F.explode(listed_names()).alias("instrument_name"))
        .join(catalog_instruments, "instrument_name", "left_semi")
        .groupBy("instrument_name")
        .agg(F.count_distinct("id").alias("recordings"))
    )
    return (
        catalog_instruments.join(recording_counts, "instrument_name", "left")
        .fillna(0, ["recordings"])
        .join(
            saved_instruments.select("instrument_name", "instrument_order"),
            "instrument_name",
            "left",
        )
        .select(
            "instrument_name",
            F.row_number().over(Window.orderBy("catalog_rank")).alias("catalog_pos"),
            "recordings",
            F.row_number()
            .over(Window.orderBy(F.desc("recordings"), "catalog_rank"))
            .alias("usage_rank"),
            F.col("instrument_order").isNotNull().alias("is_saved"),
        )
    )


def artist_concentration(corpus: DataFrame, years: YearRange) -> DataFrame:
    """Compute the artist count, top artist's share and Herfindahl index per instrument and decade."""
    count = F.col("count")
    total_recordings = F.sum(count)
    return (
        explode_dated_instruments(
            corpus.dropna(subset="artist_id"), years, credited_names()
        )
        .groupBy("instrument", decade_of("release_year").alias("decade"), "artist_id")
        .count()
        .groupBy("instrument", "decade")
        .agg(
            total_recordings.alias("recordings"),
            F.count("*").alias("artists"),
            F.min_by("artist_id", F.struct(-count, "artist_id")).alias("top_artist_id"),
            (F.max(count) / total_recordings).alias("top_share"),
            (F.sum(F.pow(count, 2)) / F.pow(total_recordings, 2)).alias(
                "concentration"
            ),
        )
    )


def reissue_gaps(
    corpus: DataFrame, instruments: DataFrame, years: YearRange
) -> DataFrame:
    """Compute reissue counts and quantiles of years to first reissue, per instrument and decade of first release."""
    group_keys = ["instrument_name", "decade"]
    reissued_count = F.when(F.col("gap").isNotNull(), F.col("count")).otherwise(0)
    gap_counts = (
        corpus.withColumn("years", F.sort_array(F.array_distinct(release_years(years))))
        .withColumn(
            "instrument_name", F.explode(F.when(length("years") > 0, listed_names()))
        )
        .join(instruments, "instrument_name", "left_semi")
        .withColumn("first_year", F.get("years", 0))
        .groupBy(
            "instrument_name",
            decade_of("first_year").alias("decade"),
            (F.get("years", 1) - F.col("first_year")).alias("gap"),
        )
        .count()
    )
    return (
        with_cumulative_weight(gap_counts, group_keys, "gap", reissued_count)
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("recordings"),
            F.sum(reissued_count).alias("reissued"),
            quantile("gap", Fraction(1, 2)).alias("median_gap"),
            quantile("gap", Fraction(9, 10)).alias("p90_gap"),
        )
    )
