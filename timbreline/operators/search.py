"""Evaluate the service's recording search against the corpus."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timbreline.functions.credits import has_instrument, lists_instrument
from timbreline.functions.releases import is_official, released_in


@dataclass(frozen=True)
class Search:
    """A search for recordings with an instrument and a release in ``country``. An empty ``instrument`` matches any."""

    country: str
    instrument: str | None = None
    official_only: bool = False

    def matches(self) -> Column:
        """Return whether a corpus row matches this search."""
        condition = has_instrument() & released_in(self.country)
        if self.instrument:
            condition &= lists_instrument(self.instrument)
        if self.official_only:
            condition &= is_official()
        return condition


def filter_searchable(corpus: DataFrame, official_only: bool) -> DataFrame:
    """Return the listings a build can search: those with an official release if ``official_only``, otherwise all."""
    return corpus.filter(is_official()) if official_only else corpus


def _match_searches(corpus: DataFrame, searches: Sequence[Search]) -> DataFrame:
    matched_searches = F.array(
        *[
            F.when(search.matches(), search_no)
            for search_no, search in enumerate(searches, 1)
        ]
    )
    with_matches = corpus.withColumn("matched", matched_searches.cast("array<int>"))
    return with_matches.withColumn("search_no", F.explode_outer("matched")).dropna(
        subset="search_no"
    )


def count_recordings(corpus: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Compute ``match_count`` for each search in a single scan. Searches are numbered from 1."""
    counts = F.array(*[F.count_if(search.matches()) for search in searches]).cast(
        "array<bigint>"
    )
    indexed_counts = corpus.agg(counts.alias("counts")).select(
        F.posexplode("counts").alias("index", "match_count")
    )
    return indexed_counts.select((F.col("index") + 1).alias("search_no"), "match_count")


def search_recordings(corpus: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Return each search's hits with its total match count, without shuffling the hits."""
    # Small enough to broadcast: one row per search.
    counts = F.broadcast(count_recordings(corpus, searches))
    return (
        _match_searches(corpus, searches)
        .join(counts, "search_no")
        .select(
            "search_no",
            "source_rank",
            F.col("id").alias("recording_id"),
            "title",
            "match_count",
        )
    )
