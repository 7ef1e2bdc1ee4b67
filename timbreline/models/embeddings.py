"""Instrument embeddings based on co-occurring instruments, release decades and release countries.

Instruments used in similar contexts get similar vectors, even if they never share a recording. The
method is positive pointwise mutual information (PPMI) followed by a low-rank projection (Levy and Goldberg,
"Neural Word Embedding as Implicit Matrix Factorization", 2014).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from timbreline import schemas
from timbreline.functions.arrays import tagged_hashes
from timbreline.functions.credits import credited_names
from timbreline.functions.releases import decade_of, earliest_year, named_countries
from timbreline.models.ensembles import fit_k_means, with_cluster
from timbreline.operators.catalog import known_instruments
from timbreline.operators.low_rank import principal_scores
from timbreline.operators.recordings import drop_release_status
from timbreline.settings import YearRange
from timbreline.sources.lists import collect_list_entries, create_small_dataframe
from timbreline.sources.scratch import checkpoint_with_metrics

_INSTRUMENT_INDEX_SCHEMA = schemas.columns(
    row=schemas.INT, instrument_name=schemas.TEXT
)
_EMBEDDING_SCHEMA = schemas.columns(
    instrument_name=schemas.TEXT,
    recordings=schemas.BIGINT,
    substitute=schemas.TEXT,
    similarity=schemas.DOUBLE,
    stability=schemas.DOUBLE,
    vector=ArrayType(schemas.DOUBLE),
)

# Two random 16-dimensional vectors reach this cosine similarity less than 1% of the time.
STABILITY_THRESHOLD = 0.6


def _context_counts(
    corpus: DataFrame, instruments: DataFrame, years: YearRange
) -> DataFrame:
    """Count recordings per instrument and hashed context (including self-pairs), overall and in a random half."""
    decade = F.array(decade_of("release_year"))
    contexts = tagged_hashes(
        instrument=F.col("lineup"), decade=decade, country=named_countries()
    )
    return (
        drop_release_status(corpus)
        .withColumns({"lineup": credited_names(), "release_year": earliest_year(years)})
        .select(
            "lineup",
            contexts.alias("contexts"),
            (F.xxhash64("source_rank") < 0).alias("in_half"),
        )
        .select(
            F.explode_outer("lineup").alias("instrument_name"), "contexts", "in_half"
        )
        .join(instruments, "instrument_name", "left_semi")
        .select(
            "instrument_name", F.explode_outer("contexts").alias("context"), "in_half"
        )
        .groupBy("instrument_name", "context")
        .agg(F.count("*").alias("count"), F.count_if("in_half").alias("half"))
    )


def _normalized_ppmi(counts: DataFrame, total: float) -> DataFrame:
    """Compute the PPMI between each instrument and its contexts, normalized to unit length per instrument."""
    count = F.col("count").cast("double")
    instrument_window = Window.partitionBy("instrument_name")
    expected = (
        F.sum(count).over(Window.partitionBy("context"))
        * F.sum(count).over(instrument_window)
        / total
    )
    # Rare contexts can have high PMI by chance, so weight it by the co-occurrence count.
    weighted = counts.withColumn("information", count * F.log(count / expected)).filter(
        F.col("information") > 0
    )
    value = F.sqrt(F.col("information") / F.sum("information").over(instrument_window))
    return weighted.select(
        "instrument_name", F.col("context").alias("column"), value.alias("value")
    )


def _compute_vectors(
    samples: Sequence[tuple[DataFrame, int]],
    names: Sequence[str],
    dimensions: int,
    seed: int,
) -> np.ndarray:
    """Embed (context counts, total) samples in a shared space. Return unit vectors indexed by sample and name."""

    def build_matrix_entries(
        sample_index: int, counts: DataFrame, total: int
    ) -> DataFrame:
        row_indices = create_small_dataframe(
            counts.sparkSession,
            enumerate(names, sample_index * len(names)),
            _INSTRUMENT_INDEX_SCHEMA,
        )
        return _normalized_ppmi(counts.filter(F.col("count") > 0), total or 1).join(
            row_indices, "instrument_name"
        )

    matrix = reduce(
        DataFrame.union,
        [build_matrix_entries(i, *sample) for i, sample in enumerate(samples)],
    )
    scores = principal_scores(matrix, len(samples) * len(names), dimensions, seed)
    vectors = (
        scores / np.linalg.norm(scores, axis=1, keepdims=True).clip(min=1e-12)
    ).round(8)
    return vectors.reshape(len(samples), len(names), dimensions)


def _nearest_neighbour(
    vectors: np.ndarray, names: Sequence[str], query_index: int
) -> tuple[str | None, float | None]:
    similarities = vectors @ vectors[query_index]
    similarities[query_index] = -np.inf
    return (
        (names[similarities.argmax()], similarities.max())
        if len(names) > 1
        else (None, None)
    )


def instrument_embeddings(
    corpus: DataFrame,
    catalog: DataFrame,
    years: YearRange,
    dimensions: int = 16,
    families: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Return each credited catalogue instrument with its unit ``vector``, ``family`` and nearest ``substitute``.

    Embeddings based on few recordings are often noisy, so two random halves of the corpus are also
    embedded. ``stability`` is the cosine similarity between an instrument's two split-half vectors, and
    ``reliable`` indicates whether it is high enough to trust the family and substitute.
    """
    is_self_pair = F.col("context") == F.xxhash64(
        F.lit("instrument"), "instrument_name"
    )
    sums = {
        name: F.sum(F.when(~is_self_pair, F.col(name))) for name in ("count", "half")
    }
    counts, metrics = checkpoint_with_metrics(
        _context_counts(corpus, known_instruments(catalog), years), **sums
    )
    recording_counts = sorted(
        collect_list_entries(
            counts.filter(is_self_pair).select("instrument_name", "count")
        )
    )
    names = [name for name, _ in recording_counts]
    cooccurrences = counts.filter(~is_self_pair)
    total = metrics["count"] or 0
    half_total = metrics["half"] or 0
    halves = [(cooccurrences.withColumn("count", F.col("half")), half_total)]
    halves.append(
        (
            cooccurrences.withColumn("count", F.col("count") - F.col("half")),
            total - half_total,
        )
    )
    (vectors,) = _compute_vectors([(cooccurrences, total)], names, dimensions, seed)
    stability = (
        _compute_vectors(halves, names, dimensions, seed).prod(axis=0).sum(axis=1)
    )

    rows = [
        (
            *entry,
            *_nearest_neighbour(vectors, names, i),
            stability[i],
            vectors[i].tolist(),
        )
        for i, entry in enumerate(recording_counts)
    ]
    points = create_small_dataframe(
        corpus.sparkSession, rows, _EMBEDDING_SCHEMA
    ).withColumn("features", array_to_vector(F.col("vector")))
    clustered = with_cluster(
        points, fit_k_means(points, families, seed)
    ).withColumnRenamed("cluster", "family")
    return clustered.withColumn(
        "reliable", F.col("stability") >= STABILITY_THRESHOLD
    ).select(
        "instrument_name",
        "recordings",
        "family",
        "substitute",
        "similarity",
        "stability",
        "reliable",
        "vector",
    )


def find_substitutes(
    embeddings: DataFrame, instrument: str, top_k: int = 5
) -> DataFrame:
    """Return the ``top_k`` nearest neighbours of ``instrument``, with their cosine ``similarity``."""
    is_query = F.col("instrument_name") == instrument
    products = F.zip_with("vector", "asked", lambda left, right: left * right)
    cosine = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    return (
        embeddings.filter(~is_query)
        .withColumn("asked", embeddings.filter(is_query).select("vector").scalar())
        .select("instrument_name", cosine.alias("similarity"))
        .dropna()
        .orderBy(F.desc("similarity"), "instrument_name")
        .limit(top_k)
    )
