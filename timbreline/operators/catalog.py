"""Select the instruments to study from the service's catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timbreline.operators.groups import first_per_key
from timbreline.sources.lists import list_to_literal

# Priority matches (tier 0) come before the rest of the catalogue (tier 1).
_DISCOVERY_ORDER = ("tier", "position")


def valid_instruments(catalog: DataFrame) -> DataFrame:
    """Return the catalogue rows that have both a name and an id."""
    return catalog.filter((F.col("name") != "") & (F.col("id") != ""))


def known_instruments(catalog: DataFrame) -> DataFrame:
    """Return (instrument_name, catalog_rank) for the first occurrence of each valid name."""
    by_name = valid_instruments(catalog).groupBy(F.col("name").alias("instrument_name"))
    return by_name.agg(F.min("source_rank").alias("catalog_rank"))


def match_priority_terms(catalog: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the best catalogue match for each term, as (term_pos, name, id).

    Terms match names as case-insensitive substrings. Full-name matches rank first, with ties broken
    by service order. A term is dropped if its best match has no id.
    """
    name = F.lower("name")
    search_terms = list_to_literal(
        terms.select("term_pos", F.lower("term").alias("term"))
    )
    matches = catalog.select(
        "*",
        F.inline(F.filter(search_terms, lambda entry: name.contains(entry["term"]))),
    )
    best = first_per_key(
        matches.withColumn("partial", name != F.col("term")),
        ["term_pos"],
        ["partial", "source_rank"],
    )
    return best.filter(F.col("id") != "").select("term_pos", "name", "id")


def priority_union(priority_matches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Union the priority matches (tier 0) with the valid catalogue (tier 1), as (tier, position, name, id)."""
    top_tier = priority_matches.select(
        F.lit(0).alias("tier"), F.col("term_pos").alias("position"), "name", "id"
    )
    return top_tier.union(
        valid_instruments(catalog).select(F.lit(1), "source_rank", "name", "id")
    )


def dedup_instruments(instruments: DataFrame) -> DataFrame:
    """Deduplicate by exact name, keeping the first row in discovery order so priority matches take precedence."""
    return first_per_key(instruments, ["name"], _DISCOVERY_ORDER)


def limit_instruments(instruments: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` instruments in discovery order, with the schema of the instruments table."""
    row_number = F.row_number().over(Window.orderBy(*_DISCOVERY_ORDER)).cast("bigint")
    return (
        instruments.orderBy(*_DISCOVERY_ORDER)
        .limit(count)
        .select(
            F.col("name").alias("instrument_name"),
            F.col("id").alias("instrument_uuid"),
            row_number.alias("instrument_order"),
        )
    )


def select_instruments(catalog: DataFrame, terms: DataFrame, count: int) -> DataFrame:
    """Select ``count`` instruments: priority term matches first, then the catalogue in service order."""
    return limit_instruments(
        dedup_instruments(
            priority_union(match_priority_terms(catalog, terms), catalog)
        ),
        count,
    )
