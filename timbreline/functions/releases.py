"""Expressions over the ``releases`` array of a recording, and over individual release dates.

They reference ``releases.date``, ``releases.country`` and ``releases.status`` rather than whole
structs, so that nested schema pruning reads only the Parquet fields that a query uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from timbreline.functions.arrays import distinct_non_empty
from timbreline.functions.text import is_non_empty
from timbreline.settings import YearRange

_YEAR_PATTERN = r"^[0-9]{4}"
_MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
_DAY_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])-[0-3][0-9]\z"


def in_year_range(year: Column | str, years: YearRange) -> Column:
    """Check whether a numeric year is within the inclusive range."""
    return (F.col(year) if isinstance(year, str) else year).between(
        years.first, years.last
    )


def decade_of(year: str) -> Column:
    """Round the year down to the start of its decade."""
    return (F.col(year) - F.pmod(year, F.lit(10))).cast("int")


def _starts_with_year(years: YearRange) -> str:
    """Build a SQL predicate for a valid year prefix in ``date``. One set lookup checks both digits and range."""
    year_literals = ", ".join(
        f"'{year:04d}'" for year in range(years.first, years.last + 1)
    )
    return f"substring(date, 1, 4) IN ({year_literals})"


def _parse_year_prefix(date: Column) -> Column:
    return F.substring(date, 1, 4).try_cast("int")


def parse_full_date(date: Column) -> Column:
    """Parse a strict yyyy-MM-dd date. Return null for other formats and invalid dates."""
    return F.when(date.rlike(_DAY_PATTERN), date.try_cast("date"))


def classify_date(date: Column, years: YearRange) -> Column:
    """Classify a date by its precision, or by the reason it has no valid year."""
    return (
        F.when(~is_non_empty(date), "missing")
        .when(F.length(date) < 4, "short")
        .when(~date.rlike(_YEAR_PATTERN), "not_numeric")
        .when(_parse_year_prefix(date) < years.first, "too_early")
        .when(_parse_year_prefix(date) > years.last, "too_late")
        .when(F.length(date) == 4, "year")
        .when(date.rlike(_MONTH_PATTERN), "month")
        .when(parse_full_date(date).isNotNull(), "day")
        .otherwise("odd_tail")
    )


def _dates_with_valid_year(years: YearRange) -> Column:
    return F.expr(f"filter(releases.date, date -> {_starts_with_year(years)})")


def release_years(years: YearRange) -> Column:
    """Return the year of every release whose date starts with four ASCII digits within the range."""
    return F.transform(_dates_with_valid_year(years), _parse_year_prefix)


def earliest_year(years: YearRange) -> Column:
    """Return the recording's earliest valid release year in any country, or null if there is none."""
    return _parse_year_prefix(F.array_min(_dates_with_valid_year(years)))


def release_timeline(years: YearRange) -> Column:
    """Return releases with a valid year as (year, position, country) structs, sorted by year and then position."""
    year_sql = f"if({_starts_with_year(years)}, int(substring(date, 1, 4)), NULL)"
    releases = F.arrays_zip(
        F.expr(f"transform(releases.date, date -> {year_sql})").alias("year"),
        F.sequence(F.lit(1), F.size("releases.date")).alias("position"),
        F.col("releases.country").alias("country"),
    )
    return F.sort_array(F.filter(releases, lambda release: release["year"].isNotNull()))


def listed_countries() -> Column:
    """Return all distinct country values, for matching against a list of countries."""
    return F.array_distinct("releases.country")


def named_countries() -> Column:
    """Return the distinct non-empty countries, in order of first appearance."""
    return distinct_non_empty("releases.country")


def released_in(country: Column | str) -> Column:
    """Check whether any release's country exactly matches ``country``. Never returns null."""
    return F.coalesce(F.array_contains("releases.country", country), F.lit(False))


def is_official() -> Column:
    """Check whether a release in any country has the status 'official' (case-insensitive). Never returns null."""
    return F.coalesce(
        F.exists("releases.status", lambda status: F.lower(status) == "official"),
        F.lit(False),
    )


def resolved_country(search_country: Column) -> Column:
    """Return the country to assign to a recording found by a search for ``search_country``.

    If the releases list only other countries, use the first of those. Otherwise use ``search_country``.
    """
    return F.coalesce(
        F.when(~released_in(search_country), F.get(named_countries(), 0)),
        search_country,
    )
