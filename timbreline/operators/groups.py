"""Per-group operations that stay parallel under heavy key skew."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timbreline.session import get_group_row_limit

# Maximum number of hot groups. Any group beyond this limit holds under 1/20,000 of the rows.
MAX_HOT_GROUPS = 20_000

# Expected number of rows in the hot key detection sample for a group at the group row limit.
_HOT_KEY_SAMPLE_ROWS = 50

AggregateSpec = tuple[Callable[[Column], Column], Column]


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, in ascending order of ``order_cols``.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    return df.withColumn("_turn", row_number).filter("_turn = 1").drop("_turn")


def _detect_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Detect hot keys from a small sample. The keys found affect performance, never results."""
    sample = (
        df.select(*key_cols)
        .sample(
            min(1.0, _HOT_KEY_SAMPLE_ROWS / get_group_row_limit(df.sparkSession)),
            seed=0,
        )
        .dropna()
    )
    hot_keys = (
        sample.groupBy(*key_cols).count().filter(F.col("count") >= _HOT_KEY_SAMPLE_ROWS)
    )
    return hot_keys.orderBy(F.desc("count")).limit(MAX_HOT_GROUPS).select(*key_cols)


def has_null(cols: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(operator.or_, map(F.isnull, cols))


def with_group_aggregates(
    df: DataFrame,
    key_cols: Sequence[str],
    row_id: Column,
    aggs: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Add group aggregates to every row, as a skew-safe alternative to a window over ``key_cols``.

    ``aggs`` maps new column names to an aggregate function and its input. A row with a null in its
    key forms its own group; ``row_id`` must uniquely identify rows.

    Hot groups are aggregated and broadcast back so their rows stay distributed, and only the other
    groups rely on the window. This scans ``df`` three times, so it should be cheap to read.
    """
    hot_aggs = (
        df.join(
            F.broadcast(_detect_hot_keys(df, key_cols)), list(key_cols), "left_semi"
        )
        .groupBy(*key_cols)
        .agg(
            F.struct(
                *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()]
            ).alias("hot")
        )
    )
    window = Window.partitionBy(*key_cols, "apart")
    is_hot = F.col("hot").isNotNull()
    agg_cols = {
        name: F.when(is_hot, F.col("hot")[name]).otherwise(agg_fn(value).over(window))
        for name, (agg_fn, value) in aggs.items()
    }
    return (
        df.join(F.broadcast(hot_aggs), list(key_cols), "left")
        .withColumn("apart", F.when(has_null(key_cols) | is_hot, row_id))
        .withColumns(agg_cols)
        .select(*df.columns, *agg_cols)
    )


def skew_safe_lookup(
    df: DataFrame, lookup: DataFrame, key_cols: Sequence[str], row_id: Column
) -> DataFrame:
    """Left-join ``df`` to a lookup table of any size with one row per key, avoiding skew on hot keys.

    Lookup entries for hot keys are broadcast. Rows with those keys are salted by ``row_id``, so they
    spread across partitions and match nothing in the shuffle join.
    """
    value_cols = [name for name in lookup.columns if name not in key_cols]
    entries = lookup.select(*key_cols, F.struct(*value_cols).alias("entry"))
    hot_entries = (
        _detect_hot_keys(df, key_cols)
        .join(entries, list(key_cols), "left")
        .select(*key_cols, F.struct("entry").alias("hot"))
    )
    salt = F.when(has_null(key_cols) | F.col("hot").isNotNull(), F.hash(row_id)).alias(
        "salt"
    )
    unsalted = entries.select(
        F.struct(*key_cols, F.lit(None).cast("int").alias("salt")).alias("salted_key"),
        "entry",
    )
    return (
        df.join(F.broadcast(hot_entries), list(key_cols), "left")
        .withColumn("salted_key", F.struct(*key_cols, salt))
        .join(unsalted, "salted_key", "left")
        .withColumn("entry", F.coalesce("hot.entry", "entry"))
        .select(*df.columns, "entry.*")
    )


def subtotals(
    df: DataFrame, key_cols: Sequence[str], levels: Sequence[str]
) -> DataFrame:
    """Roll up by ``key_cols``, which must be non-null, summing all other columns.

    ``levels`` names the rollup levels from the full key to the grand total. The grand total is
    returned even for empty input.
    """
    measures = [name for name in df.columns if name not in key_cols]
    zero_row = df.sparkSession.range(1, numPartitions=1).select(
        *[F.lit(0).alias(name) for name in measures]
    )
    level_index = F.bit_count(F.grouping_id())
    return (
        df.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*key_cols)
        .agg(
            F.get(F.lit(list(levels)), level_index).alias("level"),
            *[F.sum(name).alias(name) for name in measures],
        )
        .filter(F.col(key_cols[0]).isNotNull() | (F.col("level") == levels[-1]))
        .select("level", *key_cols, *measures)
    )


def with_cumulative_weight(
    histogram: DataFrame, key_cols: Sequence[str], value_col: str, weight: Column | str
) -> DataFrame:
    """Add the cumulative weight by ascending value (``so_far``) and the total weight (``in_all``) per key."""
    window = Window.partitionBy(*key_cols).orderBy(value_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "so_far": F.sum(weight).over(window),
            "in_all": F.sum(weight).over(full_window),
        }
    )


def quantile(value_col: str, fraction: Fraction) -> Column:
    """Aggregate ``with_cumulative_weight`` output to the smallest value whose cumulative share reaches ``fraction``."""
    reaches_quantile = (
        F.col("so_far") * fraction.denominator >= F.col("in_all") * fraction.numerator
    )
    return F.min(F.when(reaches_quantile, F.col(value_col)))
