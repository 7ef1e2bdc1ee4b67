"""Expressions for ids, names and titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder used when staging and publishing a recording without a title.
UNKNOWN_TITLE = "Unknown"


def is_non_empty(text: Column | str) -> Column:
    """Check whether the text is neither null nor ''. Never returns null."""
    return F.coalesce(text, F.lit("")) != ""


def title_or_unknown(title: Column | str) -> Column:
    """Replace a null title with ``UNKNOWN_TITLE``. An empty title stays empty."""
    return F.coalesce(title, F.lit(UNKNOWN_TITLE))


def lower_trim(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return F.trim(F.lower(text))


def clean_title(title: Column | str) -> Column:
    """Lowercase and trim the title, and collapse repeated spaces. Accents, tabs and line breaks are preserved."""
    return F.regexp_replace(lower_trim(title), "  +", " ")


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of a string of at least three characters."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))
