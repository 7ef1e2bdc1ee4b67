"""Search index history derived from logged responses: country rankings over time and retired recording IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timbreline.functions.credits import credited_names
from timbreline.functions.text import clean_title, is_non_empty
from timbreline.operators.census import dedup_countries
from timbreline.sources.lists import list_to_literal
from timbreline.sources.scratch import materialize
from timbreline.sources.search_log import page_hits, parse_answers, usable_pages

_MATCH_KEYS = ["title", "instrument_name", "date", "country"]


def _rank_by(count: Column) -> Column:
    rank_window = Window.partitionBy("census_date").orderBy(
        count.desc_nulls_last(), "candidate_pos"
    )
    return F.when(count > 0, F.row_number().over(rank_window))


def census_history(search_log: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate country's total and rank as of the end of each day with country count requests.

    ``country_rank`` uses the latest successful count. ``harvester_rank`` uses the latest request and
    treats a failure as zero, matching a harvester that skips errors.
    """
    countries = dedup_countries(candidates)
    count_requests = search_log.filter(
        (F.col("page_limit") == 1) & F.col("instrument_name").isNull()
    )
    request = F.struct(
        "fetched_at", "request_id", F.zeroifnull("recording_count").alias("total")
    )
    daily_counts = materialize(
        parse_answers(count_requests.join(countries, "country_code", "left_semi"))
        .groupBy(F.col("fetched_at").cast("date").alias("census_date"), "country_code")
        .agg(
            F.max(request).alias("latest"),
            F.max(F.when(F.col("fault").isNull(), request)).alias("answered"),
        ),
        "daily-counts",
    )
    cumulative_window = Window.partitionBy("country_code").orderBy("census_date")
    return (
        countries.select(
            "*",
            F.inline(list_to_literal(daily_counts.select("census_date").distinct())),
        )
        .join(daily_counts, ["census_date", "country_code"], "left")
        .withColumns(
            {
                name: F.max(name).over(cumulative_window)
                for name in ("latest", "answered")
            }
        )
        .select(
            "census_date",
            "country_code",
            "answered.total",
            F.col("answered.fetched_at").alias("counted_at"),
            _rank_by(F.col("answered.total")).alias("country_rank"),
            _rank_by(F.col("latest.total")).alias("harvester_rank"),
        )
    )


def _explode_releases(df: DataFrame) -> DataFrame:
    """Explode releases into one row per distinct ``date`` and ``country``, dropping those missing either."""
    return df.select("*", F.inline(F.array_distinct("releases"))).filter(
        is_non_empty("date") & is_non_empty("country")
    )


def relink_retired_ids(search_log: DataFrame, corpus: DataFrame) -> DataFrame:
    """Match each harvested ID missing from the corpus to the current ID that shares the most releases with it.

    A candidate must have the same cleaned title, list the searched instrument, and share a release.
    These form the composite key of a single equi-join, so a common title alone produces no pairs.
    """
    releases = F.arrays_zip(
        F.col("releases.date").alias("date"), F.col("releases.country").alias("country")
    )
    recording_cols = (
        "id",
        F.nullif(clean_title("title"), F.lit("")).alias("title"),
        releases.alias("releases"),
    )
    hits = page_hits(usable_pages(search_log)).filter(is_non_empty("id"))
    retired_hits = hits.select(
        *recording_cols, "instrument_name", "request_id", "list_pos"
    ).join(corpus, "id", "left_anti")
    retired_hits = retired_hits.dropDuplicates(
        ["request_id", "list_pos"]
    ).withColumnRenamed("id", "retired_id")
    retired_hits = materialize(retired_hits, "retired-hits")
    retired_keys = materialize(
        _explode_releases(retired_hits).select("retired_id", *_MATCH_KEYS).distinct(),
        "clues",
    )

    listings = corpus.filter(is_non_empty("id")).select(
        *recording_cols, "source_rank", credited_names().alias("lineup")
    )
    title_matches = listings.join(retired_keys, "title", "left_semi").withColumn(
        "instrument_name", F.explode("lineup")
    )
    shared_releases = F.col("shared_releases")
    best_matches = (
        _explode_releases(title_matches)
        .join(retired_keys, _MATCH_KEYS)
        .groupBy("retired_id", "id")
        .agg(
            F.count_distinct("date", "country").alias("shared_releases"),
            F.min("source_rank").alias("source_rank"),
        )
        .groupBy("retired_id")
        .agg(
            F.count("*").alias("candidates"),
            F.min_by("id", F.struct(-shared_releases, "source_rank")).alias(
                "current_id"
            ),
            F.max(shared_releases).alias("shared_releases"),
        )
    )
    hit_counts = retired_hits.groupBy("retired_id").agg(F.count("*").alias("sightings"))
    return hit_counts.join(best_matches, "retired_id", "left").fillna(
        0, ["candidates", "shared_releases"]
    )
