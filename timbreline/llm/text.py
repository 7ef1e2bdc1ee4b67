"""Column expressions for splitting text into words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def utf8_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def words(text: Column | str) -> Column:
    """Split the text on ASCII whitespace, without normalizing it."""
    return F.regexp_extract_all(
        null_to_empty(text), F.lit(f"[^{WHITESPACE_CHARS}]+"), 0
    )


def extract_words(text: Column | str) -> Column:
    """Extract lowercased sequences of letters and digits."""
    return F.regexp_extract_all(
        F.lower(null_to_empty(text)), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers. Returns null if any element is null."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)
