"""Aggregations over items that co-occur in a row, such as a recording's instruments or countries.

Pairs are generated within each row's array, without a self-join, and are partially aggregated
before the shuffle. The cost is linear in the number of rows and, like the output size, quadratic
only in the length of a single array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _combinations(df: DataFrame, items: Column) -> DataFrame:
    """Explode each array into (first, second) pairs with first <= second, without building a quadratic-size array."""
    return (
        df.select(F.sort_array(items).alias("items"))
        .select("items", F.posexplode_outer("items").alias("place", "first"))
        .select(
            "first",
            F.explode(F.slice("items", F.col("place") + 1, F.size("items"))).alias(
                "second"
            ),
        )
    )


def _with_diagonal(pair_totals: DataFrame) -> DataFrame:
    diagonal = F.max(F.when(F.col("item_a") == F.col("item_b"), F.col("together")))
    return (
        pair_totals.withColumn("own_a", diagonal.over(Window.partitionBy("item_a")))
        .withColumn("own_b", diagonal.over(Window.partitionBy("item_b")))
        .filter(F.col("item_a") != F.col("item_b"))
    )


def cooccurrence_counts(df: DataFrame, items: Column) -> DataFrame:
    """Count the rows containing both items of a pair (``together``) and each item (``own_a``, ``own_b``).

    ``items`` must hold distinct, non-null values. Returns one row per co-occurring pair with ``item_a`` < ``item_b``.
    """
    pairs = _combinations(df, items).toDF("item_a", "item_b")
    return _with_diagonal(
        pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("together"))
    )


def dot_products(df: DataFrame, entries: Column) -> DataFrame:
    """Like ``cooccurrence_counts``, but sum products of sparse (item, value) entries. ``rows`` counts shared rows."""
    product = F.col("first.value").cast("double") * F.col("second.value")
    pair_cols = F.col("first.item").alias("item_a"), F.col("second.item").alias(
        "item_b"
    )
    pairs = _combinations(df, entries).groupBy(*pair_cols)
    return _with_diagonal(
        pairs.agg(F.sum(product).alias("together"), F.count("*").alias("rows"))
    )
