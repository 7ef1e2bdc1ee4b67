"""Exact row numbers for groups of any size.

A window sorts each group in a single task. These functions instead range-partition by the sort key,
number each range independently, and offset it by the row count of the preceding ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from timbreline.functions.arrays import literal_struct_array
from timbreline.session import get_group_row_limit, task_count
from timbreline.sources.scratch import checkpoint

MIN_RANGES = 8

# The maximum number of ranges is the session's task count, clamped to these bounds.
MIN_RANGE_LIMIT = 512
MAX_RANGE_LIMIT = 20_000

_SAMPLES_PER_RANGE = 20


@dataclass(frozen=True)
class RangePartitioner:
    """Partitions rows into contiguous ascending ranges of non-null sort columns.

    The boundaries are literals in the query plan, so a retried task assigns every row to the same
    range. The choice of boundaries affects only load balancing.
    """

    order: StructType
    cuts: list[Row]

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def number(self) -> Column:
        """Return an expression that finds a row's range index by binary search."""
        if not self.cuts:
            return F.lit(0)
        boundaries = literal_struct_array(self.cuts, self.order)
        sort_key = F.struct(*self.order.names)
        return F.aggregate(
            F.lit([1 << bit for bit in reversed(range(len(self.cuts).bit_length()))]),
            F.lit(0),
            lambda index, step: F.when(
                F.get(boundaries, index + step - 1) <= sort_key, index + step
            ).otherwise(index),
        )

    def assign(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's range index as ``output_col``, using the faster MLlib Bucketizer for a single integer column."""
        if (
            self.cuts
            and len(self.order) == 1
            and isinstance(self.order[0].dataType, IntegralType)
        ):
            splits = sorted(
                {-math.inf, math.inf, *(float(boundary) for (boundary,) in self.cuts)}
            )
            bucketed = Bucketizer(
                splits=splits, inputCol=self.order[0].name, outputCol=output_col
            ).transform(df)
        else:
            bucketed = df.withColumn(output_col, self.number())
        # Make the index non-nullable, or a join on it would push the search down into the scan's filter.
        return bucketed.withColumn(
            output_col, F.zeroifnull(F.col(output_col).cast("int"))
        )


def build_range_partitioner(
    df: DataFrame,
    order_cols: Sequence[str],
    fan_out: int = 1,
    min_ranges: int = MIN_RANGES,
) -> RangePartitioner:
    """Build a partitioner with roughly equal-sized ranges from a bounded sample.

    ``fan_out`` is the number of rows that one input row can later contribute to a single group.
    Targets at least ``min_ranges`` ranges, provided there are enough rows.
    """
    spark = df.sparkSession
    keys = df.select(*order_cols)
    num_rows = keys.count()
    max_ranges = min(max(task_count(spark), MIN_RANGE_LIMIT), MAX_RANGE_LIMIT)
    num_ranges = max(
        min(math.ceil(num_rows * fan_out / get_group_row_limit(spark)), max_ranges),
        min_ranges,
    )
    sampled_keys = sorted(
        keys.sample(
            min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(num_rows, 1)), seed=0
        ).collect()
    )
    stride = max(1, math.ceil(len(sampled_keys) / num_ranges))
    return RangePartitioner(keys.schema, sampled_keys[stride::stride])


def exclusive_running_sum(
    value: Column | str, group_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    """Return the sum of ``value`` over the group's preceding rows, or 0 for the first row."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def range_offsets(
    df: DataFrame, group_cols: Sequence[str], range_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the size (``range_rows``), 0-based offset (``range_start``) and extra aggregates per group and range."""
    sizes = df.groupBy(*group_cols, range_col).agg(
        F.count("*").alias("range_rows"), *extra_aggs
    )
    return sizes.withColumn(
        "range_start", exclusive_running_sum("range_rows", group_cols, [range_col])
    )


def with_position(
    df: DataFrame,
    offsets: DataFrame,
    group_cols: Sequence[str],
    range_col: str,
    order_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Join rows to their ``range_offsets`` and add their 0-based position within the group as ``output_col``.

    The join and the window share one shuffle. Rows whose range is missing from ``offsets`` are dropped.
    """
    partition_cols = [*group_cols, range_col]
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_cols)
    )
    numbered = df.join(offsets, partition_cols).withColumn(
        output_col, F.col("range_start") + row_number - 1
    )
    return numbered.drop(range_col, "range_rows", "range_start")


def number_sorted_rows(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add 0-based row numbers to a sorted DataFrame without shuffling it again."""
    row_index_bits = 33
    indexed = checkpoint(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("partition", F.shiftright(output_col, row_index_bits))
    # Small enough to broadcast: one row per sorted partition.
    offsets = F.broadcast(range_offsets(indexed, [], "partition"))
    position = F.col("range_start") + F.col(output_col).bitwiseAND(
        (1 << row_index_bits) - 1
    )
    return indexed.join(offsets, "partition").select(
        *sorted_df.columns, position.alias(output_col)
    )
