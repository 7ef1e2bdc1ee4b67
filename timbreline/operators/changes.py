"""Build unsampled staging batches from the corpus and detect changes against stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbreline import schemas
from timbreline.functions.credits import listed_names
from timbreline.functions.releases import listed_countries, released_in
from timbreline.operators.groups import first_per_key
from timbreline.operators.recordings import (
    dedup_recordings,
    with_staging_columns,
    is_valid,
)
from timbreline.settings import YearRange
from timbreline.sources.lists import list_to_literal

UNCHANGED = "unchanged"
UPDATED = "updated"
DELETED = "deleted"


def explode_valid_credits(
    corpus: DataFrame, years: YearRange, instruments: DataFrame | None = None
) -> DataFrame:
    """Add staging columns and explode each listing with an id and a year into one row per ``instrument_name``."""
    credits = with_staging_columns(corpus, years).withColumn(
        "instrument_name", F.explode(F.when(is_valid(), listed_names()))
    )
    return (
        credits
        if instruments is None
        else credits.join(instruments, "instrument_name", "left_semi")
    )


def country_batch(
    corpus: DataFrame, instruments: DataFrame, country: str, years: YearRange
) -> DataFrame:
    """Build staging rows for all of a country's recordings of the instruments, keeping the first listing per key."""
    listings = corpus.filter(released_in(country)).withColumn(
        "country_code", F.lit(country)
    )
    return dedup_recordings(
        explode_valid_credits(listings, years, instruments), ["source_rank"]
    )


def unsampled_batch(
    corpus: DataFrame, instruments: DataFrame, countries: DataFrame, years: YearRange
) -> DataFrame:
    """Like ``country_batch``, but for several countries. Each listing is assigned to its highest-ranked country."""
    ranks = F.map_from_entries(
        list_to_literal(countries.select("country_code", "country_rank"))
    )
    ranked_countries = F.transform(
        listed_countries(),
        lambda code: F.struct(
            F.try_element_at(ranks, code).alias("rank"), code.alias("code")
        ),
    )
    top_country = F.array_min(
        F.filter(ranked_countries, lambda country: country["rank"].isNotNull())
    )["code"]
    credits = explode_valid_credits(
        corpus.withColumn("country_code", top_country), years, instruments
    )
    return dedup_recordings(
        credits.filter(F.col("country_code").isNotNull()), ["source_rank"]
    )


def detect_corpus_changes(
    staging: DataFrame, corpus: DataFrame, years: YearRange
) -> DataFrame:
    """Return each staged row with its current corpus values and its change type in ``action``.

    A row whose recording no longer lists its instrument or has no valid year is marked deleted and
    keeps its stored values. The country is assigned by the harvest and is never updated.
    """
    key_cols = list(schemas.STAGING.key)
    listings = explode_valid_credits(corpus, years).select(
        *key_cols,
        "source_rank",
        F.col("recording_name").alias("new_name"),
        F.col("release_year").alias("new_year"),
    )
    is_unchanged = F.equal_null("recording_name", "new_name") & F.equal_null(
        "release_year", "new_year"
    )
    action = (
        F.when(F.col("source_rank").isNull(), DELETED)
        .when(is_unchanged, UNCHANGED)
        .otherwise(UPDATED)
    )
    return staging.join(
        first_per_key(listings, key_cols, ["source_rank"]), key_cols, "left"
    ).select(
        *key_cols,
        F.coalesce("new_name", "recording_name").alias("recording_name"),
        F.coalesce("new_year", "release_year").alias("release_year"),
        "country_code",
        action.alias("action"),
    )
