"""Helpers for keying, packing and ordering rows that may have duplicate ids and arbitrary column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType, StructField

from timbreline.operators.groups import first_per_key
from timbreline.operators.numbering import exclusive_running_sum
from timbreline.schemas import BIGINT, TEXT, columns
from timbreline.session import task_count
from timbreline.sources.scratch import materialize_for_join

MAX_ID = (1 << 63) - 1


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def nulls_last(id_column: Column | str) -> Column:
    """Return a sort key that orders null ids last."""
    return F.coalesce(id_column, F.lit(MAX_ID))


def document_key(*extra_columns: str, content: str = "text") -> Column:
    """Build a compact join key from the id, content hash and short string columns. It is never null, even if the id is."""
    # Match the type of a key read back from a table, so joins need no cast and therefore no second shuffle.
    key_schema = columns(
        doc_id=BIGINT, text_hash=BIGINT, **dict.fromkeys(extra_columns, TEXT)
    )
    return F.struct("doc_id", F.xxhash64(content), *extra_columns).cast(key_schema)


def row_hash(df: DataFrame) -> Column:
    """Hash all columns for use as a deterministic tie-breaker."""

    def to_hashable(field: StructField) -> Column:
        value = F.col("`" + field.name.replace("`", "``") + "`")
        is_simple_type = isinstance(
            field.dataType, StringType | BinaryType | NumericType
        )
        return value if is_simple_type else F.to_json(F.array(value))

    return F.xxhash64(*[F.xxhash64(to_hashable(field)) for field in df.schema])


def pack_rows(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct to avoid column name collisions, and add the given columns."""
    return df.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in columns.items()],
    )


def unpack_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, which replace fields of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in field_names], *extra_columns
    )


def deduplicate_by_key(df: DataFrame, key: Column) -> DataFrame:
    """Return one (row, key) per key, chosen deterministically."""
    return first_per_key(
        pack_rows(df, key=key, tie=row_hash(df)), ["key"], ["tie"]
    ).drop("tie")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose ``document_key`` matches a ``key`` in ``excluded``. Text is shuffled only if there are many keys."""
    keys = materialize_for_join(excluded.select("key").distinct(), "unwanted-documents")
    return unpack_rows(
        pack_rows(docs, key=document_key()).join(keys, "key", "left_anti")
    )


def hash_range(spark: SparkSession, hash_column: Column | str) -> Column:
    """Bucket a 64-bit hash by its leading bits, giving a few equal-width, order-preserving ranges per task."""
    return F.shiftright(hash_column, 64 - (2 * task_count(spark)).bit_length())


def with_offset(
    df: DataFrame,
    group_by: Sequence[str],
    range_column: str,
    order_by: Sequence[Column | str],
    size: Column,
    output_column: str,
) -> DataFrame:
    """Add the exclusive running sum of ``size`` within each group, ordered by range and then by ``order_by``.

    Each window partition holds just one range of one group. Null is a valid group or range value.
    """
    bucketed = df.withColumn("cell", F.struct(*group_by, range_column))
    bucket_sizes = bucketed.groupBy("cell").agg(F.sum(size).alias("cell_size"))
    bucket_offset = exclusive_running_sum(
        "cell_size", [f"cell.{column}" for column in group_by], [f"cell.{range_column}"]
    )
    joined = bucketed.join(
        bucket_sizes.select("cell", bucket_offset.alias("cell_start")), "cell"
    )
    return joined.withColumn(
        output_column,
        F.col("cell_start") + exclusive_running_sum(size, ["cell"], order_by),
    ).drop("cell", "cell_start")
