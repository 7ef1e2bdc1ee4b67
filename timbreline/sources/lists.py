"""Small lookup tables, such as instruments and countries, as DataFrames and literal columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from timbreline import schemas
from timbreline.functions.arrays import literal_struct_array
from timbreline.settings import CANDIDATE_COUNTRIES, PRIORITY_TERMS

MAX_LIST_ENTRIES = 50_000


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Build a DataFrame from literals, so the optimizer knows it is small and no Python worker is needed."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_struct_array(rows, schema))
    )


def term_list(spark: SparkSession, terms: Sequence[str] = PRIORITY_TERMS) -> DataFrame:
    """Return the priority terms as a (term_pos, term) DataFrame."""
    return create_small_dataframe(spark, enumerate(terms, 1), schemas.TERMS.schema)


def country_list(
    spark: SparkSession, codes: Sequence[str] = CANDIDATE_COUNTRIES
) -> DataFrame:
    """Return the candidate countries as a (candidate_pos, country_code) DataFrame."""
    return create_small_dataframe(spark, enumerate(codes, 1), schemas.CANDIDATES.schema)


def collect_list_entries(lookup_df: DataFrame) -> list[Row]:
    """Collect a lookup table to the driver, raising ``ValueError`` if it exceeds ``MAX_LIST_ENTRIES`` rows."""
    entries = lookup_df.take(MAX_LIST_ENTRIES + 1)
    if len(entries) > MAX_LIST_ENTRIES:
        raise ValueError(
            f"a list of {lookup_df.columns} may have at most {MAX_LIST_ENTRIES} entries"
        )
    return entries


def list_to_literal(lookup_df: DataFrame) -> Column:
    """Convert a lookup table to a literal array of structs."""
    return literal_struct_array(collect_list_entries(lookup_df), lookup_df.schema)


def broadcast_list(lookup_df: DataFrame, size: str | None = None) -> DataFrame:
    """Evaluate a lookup table once, enforce the row limit and mark it for broadcast.

    If ``size`` is given, add a column of that name containing the row count.
    """
    entries = collect_list_entries(lookup_df)
    broadcast_df = F.broadcast(
        create_small_dataframe(lookup_df.sparkSession, entries, lookup_df.schema)
    )
    return broadcast_df.withColumn(size, F.lit(len(entries))) if size else broadcast_df
