"""Transform raw recording listings from the service into staging rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timbreline import schemas
from timbreline.functions import releases
from timbreline.functions.arrays import length
from timbreline.functions.credits import has_instrument
from timbreline.functions.text import is_non_empty, title_or_unknown
from timbreline.operators.groups import first_per_key, with_group_aggregates
from timbreline.settings import YearRange
from timbreline.sources.lists import collect_list_entries
from timbreline.sources.scratch import MAX_BROADCAST_ROWS

ACCEPTED = "ok"


def drop_release_status(listings: DataFrame) -> DataFrame:
    """Prune the ``releases`` struct to its ``date`` and ``country`` fields.

    Spark prunes nested fields only when they are selected directly above the scan. Call this first
    in queries that access them later in the plan, or the scan will read the entire struct.
    """
    fields = [F.col(f"releases.{name}").alias(name) for name in ("date", "country")]
    return listings.withColumn("releases", F.struct(*fields))


def with_staging_columns(listings: DataFrame, years: YearRange) -> DataFrame:
    """Add the staging columns ``recording_id``, ``recording_name`` and ``release_year``."""
    return listings.withColumns(
        {
            "recording_id": F.col("id"),
            "recording_name": title_or_unknown("title"),
            "release_year": releases.earliest_year(years),
        }
    )


def is_valid() -> Column:
    """Return whether a row from ``with_staging_columns`` has the id and year required for staging."""
    return is_non_empty("recording_id") & F.col("release_year").isNotNull()


def select_staging_columns(hits: DataFrame) -> DataFrame:
    """Select the columns in the staging schema."""
    return hits.select(*schemas.STAGING.schema.names)


def dedup_recordings(hits: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate hits into one staging row per recording and instrument, keeping the first by ``order_by``."""
    return select_staging_columns(
        first_per_key(
            hits.select(*schemas.STAGING.schema.names, *order_by),
            schemas.STAGING.key,
            order_by,
        )
    )


def filter_unstaged(
    df: DataFrame, staging: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Return the rows whose (recording, instrument) key is not yet in staging.

    If ``max_rows`` is within the broadcast limit, broadcast the incoming keys to avoid shuffling staging.
    """
    join_keys = list(schemas.STAGING.key)
    if max_rows is not None and max_rows <= MAX_BROADCAST_ROWS:
        staging = F.broadcast(
            staging.select(*join_keys).join(
                F.broadcast(df.select(*join_keys)), join_keys, "left_semi"
            )
        )
    return df.join(staging, join_keys, "left_anti")


def earliest_release(
    corpus: DataFrame, target_country: str, years: YearRange
) -> DataFrame:
    """Return each listing's earliest release year and, if it has one, its resolved country."""
    earliest_year = F.array_min("years")
    with_years = drop_release_status(corpus).withColumn(
        "years", releases.release_years(years)
    )
    return with_years.select(
        "source_rank",
        F.col("id").alias("recording_id"),
        title_or_unknown("title").alias("recording_name"),
        length("years").alias("dated_releases"),
        earliest_year.alias("release_year"),
        F.when(
            earliest_year.isNotNull(), releases.resolved_country(F.lit(target_country))
        ).alias("country_code"),
    )


def with_verdict(
    corpus: DataFrame, candidates: DataFrame, years: YearRange
) -> DataFrame:
    """Add ``verdict``: the first staging validation rule that the listing fails, or 'ok'."""
    country_codes = [
        row.country_code
        for row in collect_list_entries(candidates.select("country_code"))
    ]
    has_candidate_country = F.coalesce(
        F.exists("releases.country", lambda country: country.isin(country_codes)),
        F.lit(False),
    )
    return corpus.withColumn(
        "verdict",
        F.when(~has_instrument(), "no_instrument")
        .when(~has_candidate_country, "no_country")
        .when(~is_non_empty("id"), "no_id")
        .when(releases.earliest_year(years).isNull(), "no_year")
        .otherwise(ACCEPTED),
    )


def flag_duplicate_ids(listings: DataFrame) -> DataFrame:
    """Add ``repeated_id``: whether a listing with a lower source rank has the same non-empty id."""
    rank = F.col("source_rank")
    keyed = listings.withColumn("real_id", F.nullif("id", F.lit("")))
    ranked = with_group_aggregates(
        keyed, ["real_id"], rank, {"first_rank": (F.min, rank)}
    )
    return ranked.select(
        *listings.columns, (rank > F.col("first_rank")).alias("repeated_id")
    )
