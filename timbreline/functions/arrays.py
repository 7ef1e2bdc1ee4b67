"""Shared array expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def length(array: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(array), F.lit(0))


def distinct_non_empty(array: Column | str) -> Column:
    """Return the distinct elements other than null and '', in order of first appearance."""
    return F.array_except(array, F.array(F.lit(""), F.lit(None)))


def prepend_null_for_total(array: Column | str) -> Column:
    """Prepend a null sentinel to the array, which must not already contain nulls.

    Exploding and grouping the result counts each element and, in the null group, the input rows,
    so a share and its denominator are computed in one scan.
    """
    return F.concat(F.array(F.lit(None)), F.coalesce(array, F.array()))


def tagged_hashes(**arrays_by_tag: Column) -> Column:
    """Hash each array's non-null values together with its tag, and concatenate the results."""

    def hash_with_tag(tag: str, values: Column) -> Column:
        non_null_values = F.coalesce(F.array_compact(values), F.array())
        return F.transform(non_null_values, lambda value: F.xxhash64(F.lit(tag), value))

    return F.concat(
        *[hash_with_tag(tag, values) for tag, values in arrays_by_tag.items()]
    )


def pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression so that downstream filters reuse its value instead of recomputing it.

    Predicate pushdown inlines a plain expression into every filter that references it. Spark does not
    push these filters through a generator, so an expensive expression is wrapped in a single-row explode.
    """
    return F.explode(F.array(expr))


def literal_struct_array(rows: Iterable[Sequence], schema: StructType) -> Column:
    """Convert a short list of rows to an array of structs, using one literal regardless of the number of values."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return F.from_json(
        F.lit(json.dumps(records, default=str)), ArrayType(schema), {"mode": "FAILFAST"}
    )
