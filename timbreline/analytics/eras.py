"""Change point detection: optimal piecewise-constant segmentation of each yearly series into three eras."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timbreline.analytics.trends import SERIES_KEYS, yearly_counts
from timbreline.settings import YearRange


def _optimal_breakpoints(counts: Column, num_years: int, min_years: int) -> Column:
    """Return the start offsets of the second and third eras for a series of (offset, recordings) structs."""

    @F.arrow_udf("array<int>")
    def find_breakpoints(series: pa.Array) -> pa.Array:
        points = series.flatten()
        series_indices = np.repeat(
            np.arange(len(series)), series.value_lengths().to_numpy()
        )
        prefix_sums = np.zeros((len(series), num_years + 1))
        prefix_sums[series_indices, points.field("offset").to_numpy() + 1] = (
            points.field("recordings").to_numpy()
        )
        prefix_sums = prefix_sums.cumsum(axis=1)
        best_score = np.full(len(series), -1.0)
        breakpoints = np.zeros((len(series), 2), dtype=np.int32)
        # Minimizing squared error is equivalent to maximizing the sum over eras of (era total)^2 / (era length).
        for second_start in range(min_years, num_years - 2 * min_years + 1):
            third_starts = np.arange(
                second_start + min_years, num_years - min_years + 1
            )
            scores = (
                prefix_sums[:, [second_start]] ** 2 / second_start
                + (prefix_sums[:, third_starts] - prefix_sums[:, [second_start]]) ** 2
                / (third_starts - second_start)
                + (prefix_sums[:, [num_years]] - prefix_sums[:, third_starts]) ** 2
                / (num_years - third_starts)
            )
            score = scores.max(axis=1)
            improved = score > best_score
            best_score[improved] = score[improved]
            breakpoints[improved, 0] = second_start
            breakpoints[improved, 1] = third_starts[scores.argmax(axis=1)][improved]
        return pa.ListArray.from_arrays(
            np.arange(0, breakpoints.size + 1, 2, dtype=np.int32), breakpoints.ravel()
        )

    return find_breakpoints(counts)


def trend_eras(trends: DataFrame, years: YearRange, min_years: int = 5) -> DataFrame:
    """Return the three eras per instrument and country that minimize squared error around the era means."""
    num_years = len(years)
    if not 1 <= min_years <= num_years // 3:
        raise ValueError(
            f"three eras of {min_years} years do not fit {num_years} years"
        )
    point = F.struct(
        (F.col("release_year") - years.first).alias("offset"), "recordings"
    )
    start = F.element_at("bounds", F.col("era_no"))
    end = F.element_at("bounds", F.col("era_no") + 1)
    era_points = F.filter(
        "counts", lambda x: (x["offset"] >= start) & (x["offset"] < end)
    )
    era_total = F.aggregate(
        era_points["recordings"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return (
        yearly_counts(trends.filter(F.col("country_code") != ""), years, *SERIES_KEYS)
        .groupBy(*SERIES_KEYS)
        .agg(F.collect_list(point).alias("counts"))
        .withColumn(
            "bounds",
            F.concat(
                F.lit([0]),
                _optimal_breakpoints(F.col("counts"), num_years, min_years),
                F.lit([num_years]),
            ),
        )
        .withColumn("era_no", F.explode(F.lit([1, 2, 3])))
        .select(
            *SERIES_KEYS,
            "era_no",
            (start + years.first).alias("first_year"),
            (end + years.first - 1).alias("last_year"),
            (era_total / (end - start)).alias("mean_recordings"),
        )
    )
