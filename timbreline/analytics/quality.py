"""Data quality checks for the corpus: invalid dates, misspelt credits and duplicate listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timbreline import schemas
from timbreline.functions.arrays import literal_struct_array, length
from timbreline.functions.credits import credited_names
from timbreline.functions.releases import classify_date, earliest_year
from timbreline.functions.text import clean_title, lower_trim
from timbreline.operators.catalog import known_instruments
from timbreline.operators.graphs import connected_components
from timbreline.operators.groups import skew_safe_lookup, with_group_aggregates
from timbreline.settings import YearRange
from timbreline.sources.scratch import checkpoint, materialize

# Spelling correction allows at most one edit per this many characters of a credit.
_LETTERS_PER_EDIT = 5

# An artist id that reaches both this share of the corpus and this listing count is treated as a placeholder.
_PLACEHOLDER_SHARE = 0.05
_PLACEHOLDER_LISTINGS = 20


def flatten_releases(corpus: DataFrame) -> DataFrame:
    """Return one row per release, numbered from 1. A listing without releases appears once, with position 0."""
    return corpus.select(
        "*", F.posexplode_outer("releases").alias("place", "release")
    ).select(
        "source_rank",
        F.coalesce(F.col("place") + 1, F.lit(0)).alias("release_pos"),
        F.col("id").alias("recording_id"),
        "title",
        length("instruments").alias("instrument_count"),
        F.col("release.date").alias("release_date"),
        "release.country",
        "release.status",
    )


def release_date_audit(corpus: DataFrame, years: YearRange) -> DataFrame:
    """Return the count and share of each country's releases by date class."""
    releases = F.arrays_zip(
        F.col("releases.date").alias("date"), F.col("releases.country").alias("country")
    )
    return (
        corpus.select(F.inline(releases))
        .fillna("", ["country"])
        .groupBy("country", classify_date(F.col("date"), years).alias("date_class"))
        .agg(F.count("*").alias("release_count"))
        .withColumn(
            "share",
            F.col("release_count")
            / F.sum("release_count").over(Window.partitionBy("country")),
        )
    )


def _segment(
    text: Column, name_length: Column, num_segments: int, shift: Column
) -> Column:
    """Extract segment number ``piece`` from ``text``, using the boundaries for ``name_length`` offset by ``shift``."""
    start, end = (
        F.floor(name_length * (F.col("piece") + step) / num_segments).cast("int")
        for step in (0, 1)
    )
    return F.substring(text, F.greatest(start + shift, F.lit(0)) + 1, end - start)


def match_credit_names(
    corpus: DataFrame, catalog: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match credits missing from the catalogue to the closest catalogue name within ``max_distance`` edits.

    Catalogue names are split into ``max_distance + 1`` segments, so any match contains one segment
    unchanged and near its original position (Li et al., "Pass-Join", 2011). An equi-join on the segments
    therefore finds every match without a cross join. Unmatched credits get a null ``matched_name``.
    """
    num_segments = max_distance + 1
    offsets = range(-max_distance, max_distance + 1)
    probes = literal_struct_array(
        [
            (length_diff, segment_number, shift)
            for length_diff in offsets
            for segment_number in range(num_segments)
            for shift in offsets
            if abs(shift) + abs(length_diff - shift) <= max_distance
        ],
        schemas.columns(growth=schemas.INT, piece=schemas.INT, shift=schemas.INT),
    )
    instruments = known_instruments(catalog)
    name_length = F.col("name_length")
    segment_index = (
        instruments.withColumn("name", lower_trim("instrument_name"))
        .withColumns(
            {
                "name_length": F.length("name"),
                "piece": F.explode(F.lit(list(range(num_segments)))),
            }
        )
        .withColumn(
            "segment", _segment(F.col("name"), name_length, num_segments, F.lit(0))
        )
    )
    distance = F.levenshtein("credit", "name")
    match = F.when(
        distance <= max_distance,
        F.struct(distance.alias("distance"), "catalog_rank", "instrument_name"),
    )
    return (
        corpus.select(F.explode(credited_names()).alias("credit_name"))
        .groupBy("credit_name")
        .agg(F.count("*").alias("recordings"))
        .join(
            instruments.withColumnRenamed("instrument_name", "credit_name"),
            "credit_name",
            "left_anti",
        )
        .withColumn("credit", lower_trim("credit_name"))
        .select("*", F.inline(probes))
        .withColumn("name_length", F.length("credit") - F.col("growth"))
        .withColumn(
            "segment",
            _segment(F.col("credit"), name_length, num_segments, F.col("shift")),
        )
        .join(segment_index, ["name_length", "piece", "segment"], "left")
        .groupBy("credit_name", "recordings")
        .agg(F.min(match).alias("match"))
        .select(
            "credit_name",
            "recordings",
            F.col("match.instrument_name").alias("matched_name"),
            "match.distance",
        )
    )


def _with_group_min_rank(
    listings: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Add each group's minimum source rank, or null for single-row groups, and drop the key columns."""
    rank = F.col("source_rank")
    with_bounds = with_group_aggregates(
        listings, keys, rank, {"lowest": (F.min, rank), "highest": (F.max, rank)}
    )
    min_rank = F.when(F.col("lowest") < F.col("highest"), F.col("lowest"))
    return materialize(
        with_bounds.withColumn(output_col, min_rank).drop(*keys, "lowest", "highest"),
        output_col,
    )


def duplicate_recording_groups(corpus: DataFrame) -> DataFrame:
    """Group duplicate listings that are transitively linked by id, or by artist and cleaned title.

    Each listing links to the minimum rank of its id group and of its title group, avoiding pairwise edges.
    Only listings with duplicates on both keys can merge two groups, so only they supply edges for
    connected components.
    """
    rank = F.col("source_rank")
    keys = corpus.select(
        rank,
        F.nullif("id", F.lit("")).alias("id"),
        "artist_id",
        clean_title("title").alias("title"),
    )
    listings = _with_group_min_rank(keys, ["id"], "id_leader").replace(
        "", None, "title"
    )
    listings = _with_group_min_rank(listings, ["artist_id", "title"], "title_leader")
    components = connected_components(
        listings.select("id_leader", "title_leader").dropna()
    )
    node = F.coalesce("id_leader", "title_leader")
    linked = skew_safe_lookup(
        listings.select(rank, node.alias("node")).dropna(), components, ["node"], rank
    )
    linked = checkpoint(
        linked.select(rank, F.coalesce("component", "node").alias("group_rank"))
    )
    grouped = with_group_aggregates(
        linked, ["group_rank"], rank, {"group_size": (F.count, rank)}
    )
    return grouped.union(listings.filter(node.isNull()).select(rank, rank, F.lit(1)))


def find_placeholder_artists(corpus: DataFrame) -> list[int]:
    """Return the artist ids (at most 20) frequent enough to be placeholders for unknown or various artists."""
    min_listings = max(_PLACEHOLDER_SHARE * corpus.count(), _PLACEHOLDER_LISTINGS)
    frequent_artists = (
        corpus.groupBy("artist_id").count().filter(F.col("count") >= min_listings)
    )
    return [row.artist_id for row in frequent_artists.dropna().collect()]


def cleaned_trend_counts(
    corpus: DataFrame,
    catalog: DataFrame,
    years: YearRange,
    placeholder_ids: Sequence[int] = (),
) -> DataFrame:
    """Return yearly counts per catalogue instrument, before and after spelling correction and deduplication.

    ``listings`` counts the listings that match the name exactly. ``recordings`` also accepts misspelt
    credits, and counts each group of duplicate listings once, in the earliest year that credits it.
    Each catalogue name is treated as a separate instrument, even without an id. Listings whose artist
    is in ``placeholder_ids`` are not deduplicated by title.
    """
    names = catalog.withColumn("id", F.col("name"))
    exact = known_instruments(names).select(
        F.col("instrument_name").alias("credit_name"), "instrument_name"
    )
    is_close = F.col("distance") * _LETTERS_PER_EDIT <= F.length(
        lower_trim("credit_name")
    )
    spellings = exact.union(
        match_credit_names(corpus, names)
        .filter(is_close)
        .select("credit_name", "matched_name")
    )
    artist = F.col("artist_id")
    masked = corpus.withColumn(
        "artist_id", F.when(~artist.isin(list(placeholder_ids)), artist)
    )
    dated = corpus.select(
        "source_rank",
        earliest_year(years).alias("release_year"),
        credited_names().alias("credits"),
    )
    credits = materialize(
        dated.join(
            duplicate_recording_groups(masked).filter(F.col("group_size") > 1),
            "source_rank",
            "left",
        )
        .withColumn(
            "credit_name",
            F.explode(F.when(F.col("release_year").isNotNull(), F.col("credits"))),
        )
        .join(materialize(spellings, "spellings"), "credit_name")
        .select(
            "instrument_name",
            "release_year",
            F.coalesce("group_rank", "source_rank").alias("recording"),
            (F.col("credit_name") == F.col("instrument_name")).alias("exact"),
        ),
        "credits",
    )
    group_keys = ["instrument_name", "release_year"]
    deduplicated = credits.groupBy("instrument_name", "recording").agg(
        F.min("release_year").alias("release_year")
    )
    return (
        deduplicated.select(*group_keys, F.lit(True).alias("cleaned"))
        .union(credits.filter("exact").select(*group_keys, F.lit(False)))
        .groupBy(*group_keys)
        .agg(
            F.count_if(~F.col("cleaned")).alias("listings"),
            F.count_if("cleaned").alias("recordings"),
        )
    )
