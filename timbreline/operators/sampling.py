"""Deterministic sampling of the corpus.

The stratified sample reads each stratum's result pages in hash order and takes valid hits until it
reaches the sample size from ``allocation``. This needs only a few pages regardless of stratum size,
so two scans replace a full sort. The first counts hits per cell to locate the cells that contain
the pages with the lowest hashes. The second keeps only the hits in those cells.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timbreline import schemas
from timbreline.functions.text import is_non_empty
from timbreline.operators.allocation import with_allocation, with_quota, with_target
from timbreline.operators.groups import first_per_key, subtotals, with_group_aggregates
from timbreline.operators.numbering import range_offsets, with_position
from timbreline.operators.recordings import with_staging_columns, is_valid
from timbreline.operators.strata import (
    STRATUM,
    RangedHits,
    page_key,
    page_of,
    pages_of_cell,
    page_starts_in_cell,
)
from timbreline.session import get_group_row_limit
from timbreline.settings import Settings
from timbreline.sources.lists import broadcast_list
from timbreline.sources.scratch import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
)

# Insertion order for sampled rows, which determines the row that staging keeps for a duplicate key.
SAMPLE_ORDER = ("country_rank", "country_seq")

# Extra pages of valid hits to read on top of twice the allocation. With this buffer, a stratum is
# underfilled less than once in 10,000 times even in the worst layout; sampling then reads more pages.
SPARE_PAGES = 16

# With many more ranges than pages to read, the second scan filters out most hits of a large stratum.
_MIN_RANGES = 128

# Hash range bounds for successive attempts, as multiples of the first range. The last attempt reads all remaining pages.
_MARGINS = (0.0, 1.0, 8.0, math.inf)

_ALLOCATION_COLUMNS = (*STRATUM, "country_rank", "kept", "kept_before")
_SAMPLE_COLUMNS = ("source_rank", "recording_id", "recording_name", "release_year")
_HASH_DIGITS = 12


def _page_key_fraction(key: Column) -> Column:
    """Map a page key to its relative position in the hash space, in [0, 1)."""
    return F.conv(F.substring(key, 1, _HASH_DIGITS), 16, 10).cast("double") / float(
        16**_HASH_DIGITS
    )


def _quota_strata(
    corpus: DataFrame, countries: DataFrame, instruments: DataFrame, settings: Settings
) -> tuple[RangedHits, DataFrame]:
    """Return the hits and one row per stratum with its quota, valid hit count and cells (at most one per range)."""
    targets = broadcast_list(
        with_target(countries, settings.sample_ratio, settings.country_cap)
    )
    instrument_lookup = broadcast_list(
        instruments.select("instrument_name", "instrument_order"),
        size="instrument_count",
    )
    ranged_hits = RangedHits(
        with_staging_columns(corpus, settings.years),
        targets,
        instrument_lookup,
        settings.official_only,
        _MIN_RANGES,
    )
    strata = (
        ranged_hits.cells(F.count_if(is_valid()).alias("valid_hits"))
        .groupBy(*STRATUM)
        .agg(
            F.sum("valid_hits").alias("valid_hits"),
            F.collect_list(F.struct("rank_range", "range_start", "range_rows")).alias(
                "cells"
            ),
        )
        .join(targets, "country_code")
        .join(instrument_lookup, "instrument_name")
    )
    return ranged_hits, with_quota(strata, F.col("instrument_count"))


def _pages_between_margins(
    ranged_hits: RangedHits,
    strata: DataFrame,
    page_size: int,
    lower: float,
    upper: float,
) -> DataFrame:
    """Return each stratum's pages in the hash range between two margins, with one row per overlapping cell."""
    base_fraction = (2 * F.col("kept") + SPARE_PAGES * page_size) / F.col("valid_hits")
    cells = strata.select(
        *_ALLOCATION_COLUMNS, "total", "valid_hits", F.inline("cells")
    )

    def is_in_hash_range(page_index: Column) -> Column:
        key_fraction = _page_key_fraction(page_key(page_index))
        return (key_fraction < upper * base_fraction) & (
            key_fraction >= lower * base_fraction
        )

    # Bucket pages into contiguous hash ranges, each with about as many valid hits as one task should sort.
    sort_bucket = F.floor(
        _page_key_fraction(F.col("page_key"))
        * F.col("valid_hits")
        / get_group_row_limit(strata.sparkSession)
    )
    return (
        ranged_hits.spread(cells)
        .select(
            "*",
            F.posexplode(F.filter(pages_of_cell(page_size), is_in_hash_range)).alias(
                "place", "page_index"
            ),
        )
        .withColumn("page_key", page_key(F.col("page_index")))
        .withColumn("stretch", sort_bucket)
    )


def _valid_hits_on_pages(
    ranged_hits: RangedHits, pages: DataFrame, page_size: int
) -> DataFrame:
    pages, page_metrics = checkpoint_with_metrics(pages)
    cells = pages.filter(F.col("place") == 0).select(
        *STRATUM, "rank_range", "range_start"
    )
    pages = pages.filter(page_starts_in_cell(page_size)).select(
        *_ALLOCATION_COLUMNS, "page_index", "page_key", "stretch"
    )
    return (
        ranged_hits.positioned(broadcast_if_small(cells, page_metrics["rows"]))
        .filter(is_valid())
        .withColumn("page_index", page_of(F.col("hit_pos"), page_size))
        .join(broadcast_if_small(pages, page_metrics["rows"]), [*STRATUM, "page_index"])
        .select(*pages.columns, "hit_pos", *_SAMPLE_COLUMNS)
    )


def _number_and_limit_hits(hits: DataFrame) -> DataFrame:
    """Number hits in page hash order, sorting each bucket separately, and return the first ``kept`` per stratum."""
    position_columns = (
        "country_code",
        "country_seq",
        "country_rank",
        "instrument_name",
        "stratum_seq",
        "page_index",
    )
    return (
        with_position(
            hits,
            range_offsets(hits, STRATUM, "stretch"),
            STRATUM,
            "stretch",
            ["page_key", "hit_pos"],
            "at",
        )
        .filter(F.col("at") < F.col("kept"))
        .withColumns(
            {
                "stratum_seq": F.col("at") + 1,
                "country_seq": F.col("kept_before") + F.col("at") + 1,
            }
        )
        .select(*position_columns, *_SAMPLE_COLUMNS)
    )


def _first_valid_hits(
    ranged_hits: RangedHits, strata: DataFrame, page_size: int
) -> DataFrame:
    """Return exactly the first ``kept`` valid hits per stratum in page hash order, retrying only underfilled strata."""
    pending_strata, strata_metrics = checkpoint_with_metrics(
        strata.filter(F.col("kept") > 0), owed=F.sum("kept")
    )
    hit_batches = []
    for lower, upper in pairwise(_MARGINS):
        hit_batches.append(
            checkpoint(
                _valid_hits_on_pages(
                    ranged_hits,
                    _pages_between_margins(
                        ranged_hits, pending_strata, page_size, lower, upper
                    ),
                    page_size,
                )
            )
        )
        sample, sample_metrics = checkpoint_with_metrics(
            _number_and_limit_hits(reduce(DataFrame.union, hit_batches))
        )
        if sample_metrics["rows"] == (strata_metrics["owed"] or 0):
            return sample
        filled_positions = sample.select(*STRATUM, F.col("stratum_seq").alias("kept"))
        pending_strata = pending_strata.join(
            filled_positions, filled_positions.columns, "left_anti"
        )
    raise RuntimeError("the corpus changed while it was being sampled")


def stratified_sample(
    corpus: DataFrame, countries: DataFrame, instruments: DataFrame, settings: Settings
) -> DataFrame:
    """Sample hits by page for ranked countries (country_code, total, country_rank), using equal quotas.

    Hits without an id or a year count toward pagination but not the quota. Duplicate ids are kept.
    ``country_seq`` is the 1-based row number within a country, in harvest order.
    """
    ranged_hits, strata = _quota_strata(corpus, countries, instruments, settings)
    return _first_valid_hits(
        ranged_hits, with_allocation(strata), settings.page_size
    ).drop("stratum_seq")


def quota_sample(
    corpus: DataFrame, countries: DataFrame, instruments: DataFrame, settings: Settings
) -> DataFrame:
    """Sample each stratum up to its quota in page hash order, with no per-country cap, numbered by ``stratum_seq``."""
    ranged_hits, strata = _quota_strata(corpus, countries, instruments, settings)
    allocated_strata = strata.withColumns(
        {"kept": F.least("quota", "valid_hits"), "kept_before": F.lit(0)}
    )
    return _first_valid_hits(ranged_hits, allocated_strata, settings.page_size).drop(
        "country_seq"
    )


def harvest_totals(sample: DataFrame) -> DataFrame:
    """Count the rows sampled, staged and dropped as duplicates, per stratum, per country and overall."""
    sample_keys = sample.select("recording_id", *STRATUM, *SAMPLE_ORDER)
    deduplicated = first_per_key(sample_keys, schemas.STAGING.key, SAMPLE_ORDER)
    indicators = sample.select(
        *STRATUM, F.lit(1).alias("kept"), F.lit(0).alias("staged")
    ).union(deduplicated.select(*STRATUM, F.lit(0), F.lit(1)))
    totals = subtotals(indicators, STRATUM, ("stratum", "country", "all"))
    return totals.withColumn("lost", F.col("kept") - F.col("staged"))


def key_conflicts(sample: DataFrame) -> DataFrame:
    """Count each country's sampled rows dropped as duplicates in staging, by the country of the retained row."""
    priority = F.struct(*SAMPLE_ORDER, "country_code")
    with_owner = with_group_aggregates(
        sample, schemas.STAGING.key, priority, {"owner": (F.min, priority)}
    )
    return (
        with_owner.groupBy(
            "country_code", F.col("owner.country_code").alias("owner_country")
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(priority != F.col("owner")).alias("lost"),
        )
        .withColumn(
            "lost_share",
            F.col("lost") / F.sum("rows").over(Window.partitionBy("country_code")),
        )
        .filter(F.col("lost") > 0)
        .drop("rows")
    )


def pages_to_fetch(sample: DataFrame, page_size: int) -> DataFrame:
    """Return the page requests for a sample, in harvest order per country, with the row count to take from each."""
    request_number = F.row_number().over(
        Window.partitionBy("country_code").orderBy("first_seq")
    )
    return (
        sample.groupBy(*STRATUM, (F.col("page_index") * page_size).alias("page_offset"))
        .agg(F.count("*").alias("rows_taken"), F.min("country_seq").alias("first_seq"))
        .select(
            "country_code",
            request_number.alias("request_no"),
            "instrument_name",
            "page_offset",
            "rows_taken",
        )
    )


def proportional_sample(corpus: DataFrame, ratio: float, seed: int = 0) -> DataFrame:
    """Return all listings for a hash-sampled ``ratio`` of ids. Selection is deterministic for an id and seed."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) / float(
        2**53
    )
    return corpus.filter(is_non_empty("id") & (hash_fraction < ratio))
