"""Expressions over the ``instruments`` array of a recording."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from timbreline.functions.arrays import distinct_non_empty, length


def has_instrument() -> Column:
    """Check whether the array is non-empty, matching the service's search filter."""
    return length("instruments") > 0


def lists_instrument(name: Column | str) -> Column:
    """Check whether the array contains an exact match for ``name``. Never returns null."""
    return F.coalesce(F.array_contains("instruments", name), F.lit(False))


def listed_names() -> Column:
    """Return all distinct elements, for matching against a list of instruments."""
    return F.array_distinct("instruments")


def credited_names() -> Column:
    """Return the distinct instrument names credited on the recording, excluding null and ''."""
    return distinct_non_empty("instruments")
