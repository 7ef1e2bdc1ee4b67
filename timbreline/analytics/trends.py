"""Time series and summaries of the published trend table. Duplicate rows are counted separately."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timbreline.functions.releases import decade_of, in_year_range
from timbreline.functions.text import UNKNOWN_TITLE, clean_title
from timbreline.operators.groups import quantile, with_cumulative_weight
from timbreline.settings import YearRange

SERIES_KEYS = ("instrument", "country_code")

_CUBE_DIMENSIONS = ("instrument", "decade", "country_code")


def _country_count() -> Column:
    return F.count_distinct(F.nullif("country_code", F.lit(""))).alias("countries")


def yearly_counts(trends: DataFrame, years: YearRange, *group_keys: str) -> DataFrame:
    """Count ``recordings`` per group and release year within the year range."""
    in_range = trends.filter(in_year_range("release_year", years))
    return in_range.groupBy(*group_keys, "release_year").agg(
        F.count("*").alias("recordings")
    )


def instrument_year_counts(trends: DataFrame) -> DataFrame:
    """Count recordings and distinct countries per instrument and release year, without filtering by year."""
    return trends.groupBy("instrument", "release_year").agg(
        F.count("*").alias("recordings"), _country_count()
    )


def trend_cube(trends: DataFrame) -> DataFrame:
    """Count recordings and exact distinct titles for all eight grouping sets of instrument, decade and country.

    ``level`` is a bitmask of the rolled-up dimensions. A plain cube would shuffle eight copies of
    every title, so rows are repartitioned by title before being expanded into grouping sets.
    """
    level = F.col("level")
    bitmasks = dict(zip(_CUBE_DIMENSIONS, (4, 2, 1), strict=True))
    group_keys = [
        F.when(level.bitwiseAND(bit) == 0, F.col(name)).alias(name)
        for name, bit in bitmasks.items()
    ]
    return (
        trends.groupBy(
            "instrument",
            decade_of("release_year").alias("decade"),
            "country_code",
            "recording_name",
        )
        .count()
        .repartition("recording_name")
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .groupBy("level", *group_keys, "recording_name")
        .agg(F.sum("count").alias("count"))
        .groupBy("level", *_CUBE_DIMENSIONS)
        .agg(F.sum("count").alias("recordings"), F.count("*").alias("titles"))
    )


def trend_growth(
    trends: DataFrame, years: YearRange, moving_avg_years: int = 5
) -> DataFrame:
    """Return a zero-filled series per instrument and country, with growth, a moving average and a running total."""
    year = F.col("release_year")
    count = F.col("recordings")
    window = Window.partitionBy(*SERIES_KEYS).orderBy("release_year")
    previous_count = F.lag(count).over(window)
    zero_filled = (
        yearly_counts(trends, years, *SERIES_KEYS)
        .withColumn("next_year", F.lead(year, 1, years.last + 1).over(window))
        .select(
            *SERIES_KEYS,
            count,
            F.posexplode(F.sequence(year, F.col("next_year") - 1)).alias(
                "gap", "release_year"
            ),
        )
        .select(
            *SERIES_KEYS,
            year,
            F.when(F.col("gap") == 0, count).otherwise(0).alias("recordings"),
        )
    )
    return zero_filled.withColumns(
        {
            "growth": F.try_divide(count - previous_count, previous_count),
            "moving_avg": F.avg(count).over(
                window.rowsBetween(1 - moving_avg_years, 0)
            ),
            "running_total": F.sum(count).over(window),
        }
    )


def instrument_lifecycles(trends: DataFrame, years: YearRange) -> DataFrame:
    """Return each instrument's first, median, peak and last release year, with recording and active-year counts."""
    counts = with_cumulative_weight(
        yearly_counts(trends, years, "instrument"),
        ["instrument"],
        "release_year",
        "recordings",
    )
    return counts.groupBy("instrument").agg(
        F.sum("recordings").alias("recordings"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
        F.count("*").cast("int").alias("active_years"),
        quantile("release_year", Fraction(1, 2)).alias("median_year"),
        F.min_by("release_year", F.struct(-F.col("recordings"), "release_year")).alias(
            "peak_year"
        ),
        F.max("recordings").alias("peak_recordings"),
    )


def trend_spikes(
    trends: DataFrame, years: YearRange, baseline_years: int = 5, min_score: float = 3.0
) -> DataFrame:
    """Find years when an instrument's count exceeds its trailing mean by a Poisson z-score of ``min_score`` or more."""
    trailing_window = (
        Window.partitionBy("instrument")
        .orderBy("release_year")
        .rangeBetween(-baseline_years, -1)
    )
    baseline = F.col("baseline")
    return (
        yearly_counts(trends, years, "instrument")
        .withColumn(
            "baseline",
            F.coalesce(F.sum("recordings").over(trailing_window), F.lit(0))
            / baseline_years,
        )
        .withColumn(
            "score",
            (F.col("recordings") - baseline) / F.sqrt(F.greatest(baseline, F.lit(1.0))),
        )
        .filter(
            (F.col("release_year") >= years.first + baseline_years)
            & (F.col("score") >= min_score)
        )
    )


def instrument_revivals(
    trends: DataFrame, years: YearRange, min_gap_years: int = 10
) -> DataFrame:
    """Find active periods per instrument and country that follow at least ``min_gap_years`` without recordings."""
    window = Window.partitionBy(*SERIES_KEYS).orderBy("release_year")
    return (
        yearly_counts(trends.filter(F.col("country_code") != ""), years, *SERIES_KEYS)
        .withColumn(
            "silence", F.col("release_year") - F.lag("release_year").over(window) - 1
        )
        .withColumn("spell", F.count_if(F.col("silence") >= min_gap_years).over(window))
        .filter(F.col("spell") > 0)
        .groupBy(*SERIES_KEYS, "spell")
        .agg(
            F.min("release_year").alias("revived_year"),
            F.max("release_year").alias("last_year"),
            F.max("silence").alias("silent_years"),
            F.sum("recordings").alias("recordings"),
        )
        .drop("spell")
    )


def top_titles(trends: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each instrument's ``top_n`` most recorded titles, ignoring case and extra spaces."""
    rank = F.row_number().over(
        Window.partitionBy("instrument").orderBy(F.desc("recordings"), "title")
    )
    return (
        trends.withColumn("title", clean_title("recording_name"))
        .filter(~F.col("title").isin("", UNKNOWN_TITLE.lower()))
        .groupBy("instrument", "title")
        .agg(F.count("*").alias("recordings"), _country_count())
        .select(
            "instrument", rank.alias("title_rank"), "title", "recordings", "countries"
        )
        .filter(F.col("title_rank") <= top_n)
    )
