"""Test that skew-safe operators match plain windows and joins while spreading hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.rows import to_multiset
from timbreline.operators import groups, numbering
from timbreline.session import GROUP_ROWS_SETTING

ROW_COUNT = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and a quarter have a null key."""
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "100")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(ROW_COUNT, numPartitions=4).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 501 END AS key",
        "xxhash64(id) AS value",
    )


def _max_partition_size(df):
    return max(
        df.rdd.mapPartitions(lambda partition: [sum(1 for _ in partition)]).collect()
    )


def test_group_aggregates_match_window_aggregates(skewed):
    value = F.col("value")
    aggregated_df = groups.with_group_aggregates(
        skewed,
        ["key"],
        F.col("id"),
        {"least": (F.min, value), "size": (F.count, value)},
    )
    window = Window.partitionBy(F.coalesce("key", -F.col("id")))
    assert to_multiset(aggregated_df) == to_multiset(
        skewed.select("*", F.min(value).over(window), F.count(value).over(window))
    )
    assert _max_partition_size(aggregated_df) < ROW_COUNT / 5


def test_skew_safe_lookup_matches_left_join(skewed):
    full_lookup_df = skewed.sparkSession.range(0, 400, 2).selectExpr(
        "id AS key", "id + 7 AS entry"
    )
    for lookup_df in (full_lookup_df, full_lookup_df.filter("key > 0")):
        joined_df = groups.skew_safe_lookup(skewed, lookup_df, ["key"], F.col("id"))
        assert to_multiset(joined_df) == to_multiset(
            skewed.join(lookup_df, "key", "left").select(*joined_df.columns)
        )
        assert _max_partition_size(joined_df) < ROW_COUNT / 5


@pytest.mark.parametrize("order", [["value"], ["parity", "value"]])
def test_with_position_matches_zero_based_row_number(skewed, order):
    df = skewed.fillna(-1).withColumn("parity", F.pmod("value", F.lit(2)))
    ranged_df = numbering.build_range_partitioner(df, order).assign(df, "range")
    offsets = numbering.range_offsets(ranged_df, ["key"], "range")
    numbered_df = numbering.with_position(
        ranged_df, offsets, ["key"], "range", order, "at"
    )
    expected_df = df.select(
        "id", F.row_number().over(Window.partitionBy("key").orderBy(*order)) - 1
    )
    assert to_multiset(numbered_df.select("id", "at")) == to_multiset(expected_df)
    assert _max_partition_size(numbered_df) < ROW_COUNT / 4


def test_number_sorted_rows_preserves_order_and_stays_distributed(skewed):
    numbered_df = numbering.number_sorted_rows(skewed.orderBy("value"), "at")
    rows = numbered_df.collect()
    assert [row.at for row in rows] == list(range(ROW_COUNT))
    assert [row.value for row in rows] == sorted(row.value for row in rows)
    assert _max_partition_size(numbered_df) < ROW_COUNT / 4


def test_first_per_key_keeps_entire_row_including_nulls(spark):
    df = spark.sql("VALUES (1, 2, 'late'), (1, 1, NULL), (2, 5, 'only')").toDF(
        "key", "turn", "text"
    )
    assert to_multiset(groups.first_per_key(df, ["key"], ["turn"])) == to_multiset(
        [(1, 1, None), (2, 5, "only")]
    )


def test_first_per_key_applies_partial_limit_before_shuffle(skewed, capsys):
    groups.first_per_key(skewed, ["key"], ["value"]).explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")
