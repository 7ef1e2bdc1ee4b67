"""Group search hits into strata by country and instrument, and paginate each stratum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timbreline.functions.credits import listed_names
from timbreline.operators.census import candidate_recordings, country_totals
from timbreline.operators.numbering import (
    MIN_RANGES,
    range_offsets,
    build_range_partitioner,
    with_position,
)
from timbreline.operators.search import filter_searchable
from timbreline.session import task_count
from timbreline.sources.scratch import materialize

STRATUM = ("country_code", "instrument_name")
CELL_KEY = (*STRATUM, "rank_range")

# Length of the page key's hex prefix, used to partition a stratum's pages across tasks.
_KEY_RANGE_DIGITS = 3


def stratum_hits(
    corpus: DataFrame, countries: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Explode listings to one row per release country and instrument, limited to ``countries`` and ``instruments``."""
    return (
        candidate_recordings(corpus, countries)
        .withColumn("instrument_name", F.explode(listed_names()))
        .join(instruments.select("instrument_name"), "instrument_name", "left_semi")
    )


def page_of(position: Column, page_size: int) -> Column:
    """Return the 0-based page index for a 0-based position."""
    return F.call_function("div", position, F.lit(page_size))


def page_key(page_index: Column) -> Column:
    """Return the hash used to order a stratum's pages. The order changes only with the country's total."""
    return F.md5(
        F.concat_ws(":", "country_code", "total", "instrument_name", page_index)
    )


def stratum_counts(hits: DataFrame, page_size: int) -> DataFrame:
    """Count the hits and pages in each stratum."""
    last_position = F.col("hits") - 1
    return (
        hits.groupBy(*STRATUM)
        .agg(F.count("*").alias("hits"))
        .withColumns(
            {
                "pages": page_of(last_position, page_size) + 1,
                "last_page_hits": (last_position % page_size + 1).cast("int"),
            }
        )
    )


class RangedHits:
    """Hits partitioned into cells, one per stratum and source rank range.

    A skewed stratum may contain most of the corpus, but each cell fits in a single task.
    """

    def __init__(
        self,
        corpus: DataFrame,
        countries: DataFrame,
        instruments: DataFrame,
        official_only: bool = False,
        min_ranges: int = MIN_RANGES,
    ) -> None:
        # Compute range boundaries before filtering, so only the rank column has to be scanned.
        self.ranges = build_range_partitioner(
            corpus, ["source_rank"], min_ranges=min_ranges
        )
        listings = self.ranges.assign(
            filter_searchable(corpus, official_only), "rank_range"
        )
        self.hits = stratum_hits(listings, countries, instruments)

    def cells(self, *aggregates: Column) -> DataFrame:
        """Return each cell's row count, start offset within its stratum and any extra ``aggregates``."""
        return range_offsets(self.hits, STRATUM, "rank_range", *aggregates)

    def spread(self, cells: DataFrame) -> DataFrame:
        """Repartition cells across tasks. There are few rows, but each can explode into many pages."""
        return cells.repartition(task_count(cells.sparkSession), *CELL_KEY)

    def positioned(self, cells: DataFrame) -> DataFrame:
        """Join hits to the given cells and add ``hit_pos``, the 0-based position within the stratum."""
        return with_position(
            self.hits, cells, STRATUM, "rank_range", ["source_rank"], "hit_pos"
        )


def pages_of_cell(page_size: int) -> Column:
    """Return the indexes of the pages that overlap a cell."""
    start = F.col("range_start")
    return F.sequence(
        page_of(start, page_size), page_of(start + F.col("range_rows") - 1, page_size)
    )


def page_starts_in_cell(page_size: int) -> Column:
    """Return whether a page overlapping a cell starts in that cell. This is true for exactly one cell per page."""
    return F.col("page_index") * page_size >= F.col("range_start")


def _order_pages(
    ranged_hits: RangedHits, cells: DataFrame, page_size: int
) -> DataFrame:
    """Return one row per page and overlapping cell, with ``page_key`` and 1-based ``page_order``."""
    pages = (
        ranged_hits.spread(cells)
        .withColumn("page_index", F.explode(pages_of_cell(page_size)))
        .withColumns(
            {
                "page_key": page_key(F.col("page_index")),
                "is_start": page_starts_in_cell(page_size),
            }
        )
        .withColumn("key_range", F.substring("page_key", 1, _KEY_RANGE_DIGITS))
        .select(*CELL_KEY, "page_index", "page_key", "key_range", "is_start")
    )
    offsets = range_offsets(pages.filter("is_start"), STRATUM, "key_range")
    partition_keys = [*STRATUM, "key_range"]
    rank_in_range = F.dense_rank().over(
        Window.partitionBy(*partition_keys).orderBy("page_key")
    )
    return pages.join(offsets, partition_keys).withColumn(
        "page_order", F.col("range_start") + rank_in_range
    )


def _cells_with_totals(
    ranged_hits: RangedHits, corpus: DataFrame, countries: DataFrame
) -> DataFrame:
    totals = country_totals(corpus, countries).drop("candidate_pos")
    return materialize(ranged_hits.cells().join(totals, "country_code"), "cells")


def shuffle_pages(
    corpus: DataFrame, countries: DataFrame, instruments: DataFrame, page_size: int
) -> DataFrame:
    """Return every page of each stratum with its ``page_key`` and 1-based ``page_order``."""
    ranged_hits = RangedHits(corpus, countries, instruments)
    pages = _order_pages(
        ranged_hits, _cells_with_totals(ranged_hits, corpus, countries), page_size
    )
    return pages.filter("is_start").select(
        *STRATUM, "page_index", "page_key", "page_order"
    )


def paginate_hits(
    corpus: DataFrame, countries: DataFrame, instruments: DataFrame, page_size: int
) -> DataFrame:
    """Return each hit with its position and page within its stratum, and that page's rank in hash order.

    Page ranks are collected into an array per cell, so the hits are shuffled only once.
    """
    ranged_hits = RangedHits(corpus, countries, instruments)
    cells = _cells_with_totals(ranged_hits, corpus, countries)
    orders_by_index = F.sort_array(
        F.collect_list(F.struct("page_index", "page_order"))
    )["page_order"]
    page_orders = (
        _order_pages(ranged_hits, cells, page_size)
        .groupBy(*CELL_KEY)
        .agg(orders_by_index.alias("orders"))
    )
    position_in_cell = (
        F.row_number().over(Window.partitionBy(*CELL_KEY).orderBy("source_rank")) - 1
    )
    page_in_cell = F.col("page_index") - page_of(F.col("range_start"), page_size)
    return (
        ranged_hits.hits.withColumn("place", position_in_cell)
        .join(cells.join(page_orders, list(CELL_KEY)), list(CELL_KEY))
        .withColumn("hit_pos", F.col("range_start") + F.col("place"))
        .withColumn("page_index", page_of(F.col("hit_pos"), page_size))
        .withColumn("page_order", F.get("orders", page_in_cell.cast("int")))
        .select(*STRATUM, "source_rank", "hit_pos", "page_index", "page_order")
    )
