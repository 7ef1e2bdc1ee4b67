"""Measures of how representative the staged sample is of the corpus, and weights that reduce its bias."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timbreline.analytics.popularity import explode_dated_instruments
from timbreline.functions.credits import listed_names
from timbreline.functions.releases import decade_of, named_countries, in_year_range
from timbreline.operators.recordings import with_staging_columns, is_valid
from timbreline.operators.strata import STRATUM, RangedHits, page_of
from timbreline.settings import Settings, YearRange
from timbreline.sources.scratch import checkpoint

# The margins that raking fits, in adjustment order.
_MARGIN_COLUMNS = ("instrument_name", "country_code", "decade")

_SWEEPS_PER_CHECKPOINT = 3

# Design effects below this are floating-point error and are reported as zero.
_DESIGN_EFFECT_TOLERANCE = 1e-12


def _population(corpus: DataFrame, years: YearRange) -> DataFrame:
    return explode_dated_instruments(corpus, years, listed_names()).withColumnRenamed(
        "instrument", "instrument_name"
    )


def sample_bias(staging: DataFrame, corpus: DataFrame, years: YearRange) -> DataFrame:
    """Compare sample and corpus release years per instrument by their means and Kolmogorov-Smirnov distance."""
    group_keys = ["instrument_name", "release_year"]
    sampled = staging.filter(in_year_range("release_year", years)).select(
        *group_keys, F.lit(True).alias("sampled")
    )
    histogram = (
        sampled.union(_population(corpus, years).select(*group_keys, F.lit(False)))
        .groupBy(*group_keys)
        .agg(
            F.count_if("sampled").alias("sample"),
            F.count_if(~F.col("sampled")).alias("population"),
        )
    )
    instrument_window = Window.partitionBy("instrument_name")
    sides = ("sample", "population")
    cumulative_window = instrument_window.orderBy("release_year")
    cdfs = [
        F.try_divide(
            F.sum(side).over(cumulative_window), F.sum(side).over(instrument_window)
        )
        for side in sides
    ]
    return (
        histogram.withColumn("gap", F.abs(cdfs[0] - cdfs[1]))
        .dropna(subset="gap")
        .groupBy("instrument_name")
        .agg(
            *[F.sum(side).alias(f"{side}_rows") for side in sides],
            *[
                (F.sum(F.col(side) * F.col("release_year")) / F.sum(side)).alias(
                    f"{side}_mean"
                )
                for side in sides
            ],
            F.max("gap").alias("max_gap"),
        )
    )


def weighted_trend_estimates(
    staging: DataFrame, corpus: DataFrame, years: YearRange
) -> DataFrame:
    """Estimate yearly hits per instrument by weighting each staged row by its stratum's inverse sampling fraction."""
    stratum_sizes = (
        corpus.withColumn("country_code", F.explode(named_countries()))
        .withColumn("instrument_name", F.explode(listed_names()))
        .groupBy(*STRATUM)
        .agg(F.count("*").alias("hits"))
    )
    row_count = F.col("count")
    return (
        staging.filter(
            in_year_range("release_year", years) & (F.col("country_code") != "")
        )
        .groupBy(*STRATUM, "release_year")
        .count()
        .withColumn("stratum_rows", F.sum(row_count).over(Window.partitionBy(*STRATUM)))
        .join(stratum_sizes, list(STRATUM), "left")
        .groupBy("instrument_name", "release_year")
        .agg(
            F.sum(row_count).alias("sample_rows"),
            F.sum(
                row_count * (F.coalesce("hits", F.lit(0)) / F.col("stratum_rows"))
            ).alias("estimated_hits"),
        )
    )


def rake_staging_weights(
    staging: DataFrame, corpus: DataFrame, years: YearRange, iterations: int = 10
) -> DataFrame:
    """Compute the weight of a staged row in each cell by iterative proportional fitting to the corpus's margins."""
    cell_keys = [
        "instrument_name",
        "country_code",
        decade_of("release_year").alias("decade"),
    ]
    hits = _population(corpus, years).withColumn(
        "country_code", F.explode(named_countries())
    )
    cells = (
        staging.filter(in_year_range("release_year", years))
        .select(*cell_keys, F.lit(True).alias("staged"))
        .union(hits.select(*cell_keys, F.lit(False)))
        .groupBy(*_MARGIN_COLUMNS)
        .agg(
            F.count_if("staged").alias("staged_rows"),
            F.count_if(~F.col("staged")).alias("hits"),
        )
        .filter("staged_rows > 0 AND hits > 0")
        .withColumn("weight", F.lit(1.0))
    )
    weighted_rows = F.sum(F.col("weight") * F.col("staged_rows"))
    corrections = [
        F.sum("hits").over(margin) / weighted_rows.over(margin)
        for margin in map(Window.partitionBy, _MARGIN_COLUMNS)
    ]
    for iteration in range(iterations):
        if iteration % _SWEEPS_PER_CHECKPOINT == 0:
            cells = checkpoint(cells)
        for correction in corrections:
            cells = cells.withColumn("weight", F.col("weight") * correction)
    return cells


def page_design_effect(
    corpus: DataFrame, countries: DataFrame, instruments: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the design effect of cluster sampling by page for each stratum (Kish, 1965).

    This is the variance of the mean year when sampling pages, divided by the variance when sampling
    the same number of individual hits. Pages are aggregated to integer sums, from which the squared
    deviations are derived without a second pass.
    """
    dated = with_staging_columns(corpus, settings.years).withColumn(
        "year", F.when(is_valid(), F.col("release_year"))
    )
    ranged_hits = RangedHits(dated, countries, instruments)
    year = F.col("year") - settings.years.first
    size, year_sum = F.col("size"), F.col("years")
    stratum_sums = (
        ranged_hits.positioned(ranged_hits.cells())
        .filter(year.isNotNull())
        .groupBy(*STRATUM, page_of(F.col("hit_pos"), settings.page_size))
        .agg(
            F.count("*").alias("size"),
            F.sum(year).alias("years"),
            F.sum(year * year).alias("squares"),
        )
        .groupBy(*STRATUM)
        .agg(
            F.count("*").alias("pages"),
            F.array(F.sum("squares"), F.sum(year_sum), F.sum(size)).alias("of_hits"),
            F.array(
                F.sum(year_sum * year_sum), F.sum(year_sum * size), F.sum(size * size)
            ).alias("of_pages"),
        )
    )
    hits, pages = F.col("of_hits")[2], F.col("pages")
    rounded_mean = F.round(F.col("of_hits")[1] / hits).cast("bigint")
    remainder = (F.col("of_hits")[1] - rounded_mean * hits) / hits

    def sum_sq_dev(sums_col: str) -> Column:
        # Centring on the rounded mean is exact in integer arithmetic and limits floating-point cancellation.
        squares, products, weights = (F.col(sums_col)[index] for index in range(3))
        centred = products - rounded_mean * weights
        return (
            squares
            - rounded_mean * (products + centred)
            - remainder * (2 * centred - remainder * weights)
        )

    effect = F.try_divide(
        pages * ((hits - 1) / hits) * sum_sq_dev("of_pages"),
        (pages - 1) * sum_sq_dev("of_hits"),
    )
    return stratum_sums.select(
        *STRATUM,
        hits.alias("valid_hits"),
        pages,
        (settings.years.first + rounded_mean + remainder).alias("mean_year"),
        F.when(effect < _DESIGN_EFFECT_TOLERANCE, 0.0)
        .otherwise(effect)
        .alias("design_effect"),
    )
