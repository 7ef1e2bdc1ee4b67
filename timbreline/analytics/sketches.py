"""Estimates from small, mergeable sketches, for queries whose exact result would require shuffling the corpus."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbreline.functions.credits import credited_names
from timbreline.functions.releases import parse_full_date, in_year_range
from timbreline.functions.text import clean_title
from timbreline.operators.groups import quantile, with_cumulative_weight
from timbreline.operators.strata import STRATUM, stratum_hits
from timbreline.session import configured, task_count
from timbreline.settings import YearRange
from timbreline.sources.parquet import write_parquet

# 2**12 HyperLogLog registers: about 4 kB per stratum and a standard error of 1.6%.
_HLL_LOG_REGISTERS = 12

# By default a task falls back to sort-based aggregation after 128 sketches. 10,000 sketches take about 40 MB.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "10000"
}

_CENSUS_LEVELS = ["stratum", "country", "instrument", "all"]

_DECILES = {"p10": Fraction(1, 10), "p50": Fraction(1, 2), "p90": Fraction(9, 10)}


def write_stratum_sketches(
    corpus: DataFrame, candidates: DataFrame, instruments: DataFrame, folder: str
) -> DataFrame:
    """Write one HyperLogLog ``sketch`` of recording ids per stratum to a new folder, and return the sketches."""
    hits = stratum_hits(
        corpus.filter(F.col("id") != "").withColumn("id", F.xxhash64("id")),
        candidates,
        instruments,
    )
    sketches = hits.groupBy(*STRATUM).agg(
        F.hll_sketch_agg("id", _HLL_LOG_REGISTERS).alias("sketch")
    )
    with configured(corpus.sparkSession, _SKETCH_AGGREGATION_CONF):
        return write_parquet(sketches, folder).rows


def census_estimates(sketches: DataFrame) -> DataFrame:
    """Merge any number of sketches to estimate distinct recordings per stratum, country, instrument and overall."""
    return (
        sketches.cube(*STRATUM)
        .agg(
            F.get(F.lit(_CENSUS_LEVELS), F.grouping_id().cast("int")).alias("level"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("recordings"),
        )
        .select("level", *STRATUM, "recordings")
    )


def release_date_quantiles(corpus: DataFrame, years: YearRange) -> DataFrame:
    """Return the 10th, 50th and 90th percentile release dates per instrument, using full dates only.

    Releases are pre-aggregated into daily counts. Their size is bounded by the date range, and the
    quantiles stay exact.
    """
    daily_counts = (
        corpus.select(
            credited_names().alias("credits"), F.explode("releases.date").alias("date")
        )
        .withColumn("day", parse_full_date(F.col("date")))
        .select(
            "day",
            F.explode(
                F.when(in_year_range(F.year("day"), years), F.col("credits"))
            ).alias("instrument"),
        )
        .groupBy("instrument", "day")
        .count()
    )
    deciles = [
        quantile("day", probability).alias(name)
        for name, probability in _DECILES.items()
    ]
    cumulative_counts = with_cumulative_weight(
        daily_counts, ["instrument"], "day", "count"
    )
    return cumulative_counts.groupBy("instrument").agg(
        F.sum("count").alias("release_count"), *deciles
    )


def frequent_titles(corpus: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find cleaned titles that make up at least ``min_share`` of titled listings, using frequent-items sketches.

    The count error is less than a quarter of that share, so a threshold of ``0.75 * min_share``
    returns every title that reaches the share and none below half of it.
    """
    # A sketch that tracks m items has an error of at most 3.5 / m of the total count.
    capacity = math.ceil(3.5 * 4 / min_share)
    title = F.nullif(clean_title("title"), F.lit(""))
    # Merge sketches in two stages so that no task has to merge one from every input split. The final stage
    # groups by a constant because a global aggregation fails on tasks that receive no sketch.
    merge_group = F.spark_partition_id() % task_count(corpus.sparkSession)
    return (
        corpus.select(title.alias("title"), merge_group.alias("merge_group"))
        .dropna()
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(title, {capacity})").alias("sketch"),
            F.count("*").alias("titled"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
            F.sum("titled").alias("titled"),
        )
        .select(
            "titled",
            F.inline(
                F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
            ),
        )
        .filter(F.col("count") >= 0.75 * min_share * F.col("titled"))
        .select(F.col("item").alias("title"), F.col("count").alias("recordings"))
    )
