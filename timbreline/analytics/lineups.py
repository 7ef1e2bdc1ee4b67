"""Instrument co-occurrence reports: pairs, centrality, frequent itemsets and greedy maximum coverage."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from timbreline import schemas
from timbreline.functions.arrays import length
from timbreline.functions.credits import credited_names
from timbreline.operators.catalog import known_instruments
from timbreline.operators.cooccurrence import cooccurrence_counts
from timbreline.operators.graphs import page_rank
from timbreline.session import task_count
from timbreline.sources.lists import create_small_dataframe
from timbreline.sources.scratch import checkpoint, materialize

_PICKS_SCHEMA = schemas.columns(
    pick_no=schemas.INT,
    instrument_name=schemas.TEXT,
    new_rows=schemas.BIGINT,
    covered_rows=schemas.BIGINT,
)

# Number of instruments evaluated per greedy coverage pass. The overlap table has at most 2**18 rows.
COVER_SHORTLIST_SIZE = 18


def _select_lineups(corpus: DataFrame) -> DataFrame:
    return corpus.select(credited_names().alias("lineup")).filter(length("lineup") > 0)


def instrument_pairs(corpus: DataFrame, min_cooccurrences: int = 2) -> DataFrame:
    """Compute the co-occurrence count and lift for pairs of instruments credited on the same recording."""
    credited_count = (
        _select_lineups(corpus).select(F.count("*").cast("double")).scalar()
    )
    return (
        cooccurrence_counts(corpus, credited_names())
        .filter(F.col("together") >= min_cooccurrences)
        .select(
            F.col("item_a").alias("instrument_a"),
            F.col("item_b").alias("instrument_b"),
            "together",
            F.col("own_a").alias("recordings_a"),
            F.col("own_b").alias("recordings_b"),
            (
                F.col("together")
                * credited_count
                / (F.col("own_a").cast("double") * F.col("own_b"))
            ).alias("lift"),
        )
    )


def instrument_centrality(
    corpus: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the instrument co-occurrence graph, weighting edges by shared recordings."""
    edges = cooccurrence_counts(corpus, credited_names()).select(
        "item_a", "item_b", "together"
    )
    scores = page_rank(edges.toDF("node_a", "node_b", "weight"), iterations, damping)
    return scores.select(
        F.col("node").alias("instrument"), F.col("degree").alias("partners"), "score"
    )


def frequent_lineups(
    corpus: DataFrame, min_recordings: int = 10, min_share: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Mine frequent itemsets of two or more instruments credited together, using parallel FP-growth."""
    observation = Observation()
    is_ensemble = length("lineup") > 1
    metrics = F.count("*").alias("credited"), F.count_if(is_ensemble).alias("ensembles")
    lineups = materialize(
        _select_lineups(corpus).observe(observation, *metrics), "lineups"
    ).filter(is_ensemble)
    credited_count = observation.get["credited"]
    min_count = max(min_recordings, math.ceil(credited_count * min_share), 1)
    # Subtract 0.5 so that rounding the support cannot shift the minimum count.
    min_support = min(1.0, (min_count - 0.5) / max(observation.get["ensembles"], 1))
    fp_growth = FPGrowth(
        itemsCol="lineup",
        minSupport=min_support,
        numPartitions=task_count(corpus.sparkSession),
    )
    return (
        fp_growth.fit(lineups)
        .freqItemsets.filter((F.size("items") >= 2) & (F.col("freq") >= min_count))
        .select(
            F.array_join(F.sort_array("items"), "|").alias("lineup"),
            F.size("items").alias("lineup_size"),
            F.col("freq").alias("recordings"),
            F.try_divide("freq", F.lit(credited_count)).alias("support"),
        )
    )


def _count_subsets(
    uncovered: DataFrame, names: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a boolean membership matrix of the subsets of ``names`` found in lineups, and their recording counts."""
    bitmask = sum(
        F.array_contains("lineup", name).cast("int") * (1 << bit)
        for bit, name in enumerate(names)
    )
    table = (
        uncovered.groupBy(bitmask.alias("subset"))
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    membership = (table["subset"].to_numpy()[:, None] >> np.arange(len(names))) & 1
    return membership.astype(bool), table["count"].to_numpy()


def _select_greedy_picks(
    uncovered: DataFrame, candidates: list[Row], shortlist_size: int
) -> list[tuple[str, int]]:
    """Return the next greedy picks that are guaranteed to come from the top ``shortlist_size`` candidates.

    Marginal gains never increase as instruments are picked. The current best gain outside the shortlist is
    therefore an upper bound for all excluded instruments, and a pick that beats it matches a full recomputation.
    """
    names = sorted(
        candidate.instrument_name for candidate in candidates[:shortlist_size]
    )
    cutoff_name, cutoff_gain = (
        candidates[shortlist_size] if len(candidates) > shortlist_size else ("", 0)
    )
    membership, counts = _count_subsets(uncovered, names)
    picks = []
    while True:
        gains = counts @ membership
        best_index = int(gains.argmax())
        if (-gains[best_index], names[best_index]) > (-cutoff_gain, cutoff_name):
            return picks
        picks.append((names[best_index], int(gains[best_index])))
        counts = np.where(membership[:, best_index], 0, counts)


def cover_instruments(
    corpus: DataFrame,
    catalog: DataFrame,
    max_picks: int,
    shortlist_size: int = COVER_SHORTLIST_SIZE,
) -> DataFrame:
    """Greedily pick the catalog instruments that each cover the most remaining recordings."""
    catalog_instruments = known_instruments(catalog)
    lineups = checkpoint(
        _select_lineups(corpus).groupBy(F.sort_array("lineup").alias("lineup")).count()
    )
    picks: list[tuple[str, int]] = []
    while len(picks) < max_picks:
        uncovered = lineups.filter(
            ~F.arrays_overlap("lineup", F.lit([name for name, _ in picks]))
        )
        candidates = (
            uncovered.select(F.explode("lineup").alias("instrument_name"), "count")
            .groupBy("instrument_name")
            .agg(F.sum("count").alias("gain"))
            .join(catalog_instruments, "instrument_name", "left_semi")
            .orderBy(F.desc("gain"), "instrument_name")
            .take(shortlist_size + 1)
        )
        if not candidates:
            break
        picks += _select_greedy_picks(uncovered, candidates, shortlist_size)
    cumulative_coverage = np.cumsum([gain for _, gain in picks]).tolist()
    rows = [
        (index + 1, name, gain, cumulative_coverage[index])
        for index, (name, gain) in enumerate(picks[:max_picks])
    ]
    return create_small_dataframe(corpus.sparkSession, rows, _PICKS_SCHEMA)
