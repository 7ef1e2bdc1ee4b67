"""Toxicity scoring with k-nearest neighbours, using exact TF-IDF cosine similarity.

Abuse is usually a few words in an otherwise ordinary text, which barely affects cosine similarity over
the full vocabulary. Vectors are therefore restricted to words and stems associated with the toxic label,
plus a catch-all term that counts every word, so that similarity reflects the density of toxic terms.

A bounded sample of labelled examples is indexed once and sent to every task, so scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timbreline.functions.arrays import pushdown_barrier
from timbreline.llm.block_max import BlockMaxIndex, SparseVectors
from timbreline.llm.rows import doc_id, pack_rows, unpack_rows
from timbreline.llm.text import extract_words, let, null_to_empty
from timbreline.operators.groups import first_per_key
from timbreline.sources.scratch import materialize

STEM_LENGTH = 5

# Catch-all term whose count is the total number of words.
ANY_WORD = ""

# Select terms that are at least this many times as frequent in toxic examples and pass a G-test at p < 0.0001.
_MIN_LIFT = 4
_MIN_G_STATISTIC = 15.14

# Added to a neighbour's cosine distance, so that an exact match has a finite weight.
_DISTANCE_FLOOR = 0.01

_NEWTON_STEPS = 50

_PREDICTION_SCHEMA = "struct<score: double, evidence: array<struct<doc_id: long, similarity: double, toxic_share: double>>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Model settings. ``max_examples`` (sample size) and ``max_terms`` (vocabulary size) bound the index size."""

    neighbours: int = 7
    max_examples: int = 30_000
    max_terms: int = 2_000


def _stem(word: Column) -> Column:
    return F.substring(word, 1, STEM_LENGTH)


def _extract_terms(words: Column) -> Column:
    """Return all words, plus the stems of those longer than ``STEM_LENGTH``."""
    return F.concat(
        words,
        F.transform(F.filter(words, lambda word: F.length(word) > STEM_LENGTH), _stem),
    )


def term_counts(text: Column | str, vocabulary: Sequence[str]) -> Column:
    """Return a (term, count) array: ``ANY_WORD`` with a count of at least 1, then the sorted vocabulary matches."""
    stems = sorted({term[:STEM_LENGTH] for term in vocabulary})

    def make_entry(term: Column, count: Column) -> Column:
        return F.struct(term.alias("term"), count.alias("count"))

    def run_length_encode(terms: Column) -> Column:
        run_ends = F.array_compact(
            F.transform(
                terms,
                lambda term, i: F.when(~term.eqNullSafe(F.get(terms, i + 1)), i + 1),
            )
        )

        def build_entries(ends: Column) -> Column:
            return F.transform(
                ends,
                lambda end, i: make_entry(
                    terms[end - 1], end - F.zeroifnull(F.get(ends, i - 1))
                ),
            )

        return let(run_ends, build_entries)

    def count_terms(words: Column) -> Column:
        candidate_words = F.filter(words, lambda word: _stem(word).isin(stems))
        matched_terms = F.filter(
            let(candidate_words, _extract_terms),
            lambda term: term.isin(list(vocabulary)),
        )
        any_word = make_entry(F.lit(ANY_WORD), F.greatest(F.size(words), F.lit(1)))
        return F.concat(
            F.array(any_word), let(F.sort_array(matched_terms), run_length_encode)
        )

    return let(extract_words(text), count_terms)


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample of labelled documents (doc_id, toxic, text), deduplicated by text and label."""
    labels_by_doc = (
        labels.select(doc_id(), F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
    )
    sample = (
        labels_by_doc.agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    labelled = docs.select(doc_id(), null_to_empty("text").alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    labelled = labelled.withColumn("text_hash", F.xxhash64("text"))
    return first_per_key(labelled, ["text_hash", "toxic"], ["doc_id"])


def _select_toxic_terms(examples: DataFrame, limit: int) -> list[str]:
    """Select the terms most associated with toxic examples, ranked by Dunning's (1993) log-likelihood ratio."""
    class_counts = dict(examples.groupBy("toxic").count().collect())
    total_toxic = class_counts.get(True, 0)
    total_clean = class_counts.get(False, 0)
    if not total_toxic or not total_clean:
        return []
    toxic, clean = F.col("toxic"), F.col("clean")

    def log_likelihood_ratio(toxic_count: Column, clean_count: Column) -> Column:
        pooled_rate = (toxic_count + clean_count) / (total_toxic + total_clean)
        classes = (toxic_count, total_toxic), (clean_count, total_clean)
        return sum(
            F.when(
                observed > 0, observed * F.log(observed / (pooled_rate * size))
            ).otherwise(0.0)
            for observed, size in classes
        )

    ranked = (
        examples.select(
            "toxic",
            F.explode(
                F.array_distinct(let(extract_words("text"), _extract_terms))
            ).alias("term"),
        )
        .groupBy("term")
        .agg(F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("clean"))
        .withColumn(
            "g",
            2
            * (
                log_likelihood_ratio(toxic, clean)
                + log_likelihood_ratio(total_toxic - toxic, total_clean - clean)
            ),
        )
        .filter(
            (toxic * total_clean >= _MIN_LIFT * clean * total_toxic)
            & (F.col("g") >= _MIN_G_STATISTIC)
        )
        .orderBy(F.desc("g"), "term")
    )
    top_terms = ranked.take(limit)
    # Drop stems explained by a single word, as they don't generalize: "worthless" must not flag "worthy".
    redundant_stems = {
        (row.term[:STEM_LENGTH], row.toxic)
        for row in top_terms
        if len(row.term) > STEM_LENGTH
    }
    return [
        row.term for row in top_terms if (row.term, row.toxic) not in redundant_stems
    ]


def _compute_idf(docs: DataFrame, counts: Column, terms: Sequence[str]) -> np.ndarray:
    """Compute the smoothed IDF of each term over all documents."""
    doc_freq_by_term = dict(
        docs.select(F.explode(counts.term).alias("term"))
        .groupBy("term")
        .count()
        .collect()
    )
    doc_freqs = np.array([doc_freq_by_term.get(term, 0) for term in terms])
    return 1 + np.log((1 + doc_freq_by_term.get(ANY_WORD, 0)) / (1 + doc_freqs))


def _fit_sigmoid(
    votes: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit Platt (1999) scaling and return its slope and intercept. Uninformative votes get slope 0."""
    total_toxic = sample_weights[is_toxic].sum()
    total_clean = sample_weights[~is_toxic].sum()
    targets = np.where(
        is_toxic, (total_toxic + 1) / (total_toxic + 2), 1 / (total_clean + 2)
    )
    design = np.column_stack([votes, np.ones(len(votes))])
    baseline = coefs = np.array([0.0, np.log((total_toxic + 1) / (total_clean + 1))])

    def loss(candidate: np.ndarray) -> float:
        return sample_weights @ (
            np.logaddexp(0, design @ candidate) - targets * (design @ candidate)
        )

    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ coefs)
        hessian = (
            design.T * sample_weights * probs * (1 - probs)
        ) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (sample_weights * (targets - probs)))
        coefs = min((coefs + step / 2**halvings for halvings in range(12)), key=loss)
    return coefs if coefs[0] > 0 else baseline


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


class ExampleIndex:
    """A k-NN index of labelled examples. Identical vectors share one entry, so duplicates get a single vote."""

    def __init__(
        self, examples: pa.Table, terms: Sequence[str], idf: np.ndarray, neighbours: int
    ) -> None:
        self.terms = pa.array(terms, pa.string())
        self.idf = idf
        self.neighbours = neighbours
        entries, entry_indices = self.vectors(
            examples["counts"].combine_chunks()
        ).distinct()
        self.index = BlockMaxIndex(entries, len(terms))
        # These arrays end with a sentinel slot for index -1 (no neighbour).
        self.cases = np.bincount(entry_indices, minlength=len(entries) + 1)
        self.toxic = np.bincount(
            entry_indices, examples["toxic"].to_numpy(), len(entries) + 1
        )
        self.doc_ids = np.full(len(entries) + 1, np.iinfo(np.int64).max)
        np.minimum.at(self.doc_ids, entry_indices, examples["doc_id"].to_numpy())
        self.calibration = self._calibrate(entries)

    def vectors(self, counts: pa.ListArray) -> SparseVectors:
        """Convert a ``term_counts`` column to unit vectors, weighting each term by sqrt(count) * IDF."""
        entries = counts.flatten()
        term_indices = (
            pc.index_in(entries.field("term"), self.terms).to_numpy().astype(np.int64)
        )
        weights = np.sqrt(entries.field("count").to_numpy()) * self.idf[term_indices]
        return SparseVectors(
            counts.value_lengths().to_numpy().astype(np.int64), term_indices, weights
        ).normalized()

    def judge(self, counts: pa.ListArray) -> pa.StructArray:
        """Predict (score, evidence) for each row of a ``term_counts`` column."""
        queries, query_indices = self.vectors(counts).distinct()
        neighbour_indices, similarity = (
            result[query_indices]
            for result in self.index.nearest(queries, self.neighbours)
        )
        toxic_counts = self.toxic[neighbour_indices]
        example_counts = self.cases[neighbour_indices]
        is_valid = neighbour_indices >= 0
        scores = _sigmoid(
            np.polyval(
                self.calibration, self._vote(similarity, toxic_counts, example_counts)
            )
        )
        columns = [
            self.doc_ids[neighbour_indices[is_valid]],
            similarity[is_valid],
            toxic_counts[is_valid] / example_counts[is_valid],
        ]
        neighbours = pa.StructArray.from_arrays(
            columns, ["doc_id", "similarity", "toxic_share"]
        )
        evidence = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(is_valid.sum(axis=1))).astype(np.int32), neighbours
        )
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])

    def _vote(
        self,
        similarity: np.ndarray,
        toxic_counts: np.ndarray,
        example_counts: np.ndarray,
    ) -> np.ndarray:
        """Return the inverse-distance-weighted toxic share of the k nearest non-empty entries."""
        in_top_k = (example_counts > 0) & (
            np.cumsum(example_counts > 0, axis=1) <= self.neighbours
        )
        weights = in_top_k / (1 - similarity + _DISTANCE_FLOOR)
        return (weights * toxic_counts / np.maximum(example_counts, 1)).sum(
            axis=1
        ) / np.maximum(weights.sum(axis=1), 1e-9)

    def _calibrate(self, entries: SparseVectors) -> np.ndarray:
        """Fit the calibration sigmoid on leave-one-out votes."""
        neighbour_indices, similarity = self.index.nearest(entries, self.neighbours + 1)
        label_counts = np.stack([self.cases - self.toxic, self.toxic])
        label, entry = np.nonzero(label_counts)
        is_self = neighbour_indices[entry] == entry[:, None]
        toxic_counts = self.toxic[neighbour_indices[entry]] - is_self * label[:, None]
        example_counts = self.cases[neighbour_indices[entry]] - is_self
        return _fit_sigmoid(
            self._vote(similarity[entry], toxic_counts, example_counts),
            label == 1,
            label_counts[label, entry],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity scorer whose only input is each document's full ``text``."""

    counts: Column
    examples: ExampleIndex

    def _judged(self, docs: DataFrame) -> DataFrame:
        examples = self.examples

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_toxicity(counts: pa.Array) -> pa.Array:
            return examples.judge(counts)

        with_counts = pack_rows(docs, counts=pushdown_barrier(self.counts))
        return with_counts.withColumn("verdict", predict_toxicity("counts")).select(
            "row", "verdict.*"
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the toxicity probability as ``score`` and the contributing neighbours as ``evidence``.

        Evidence is a list of (doc_id, similarity, toxic_share), nearest first, with ties broken by the examples'
        terms. Null or empty text scores like any text without vocabulary terms, and long text is scored by their
        density. Every row is scored, including duplicates and rows without an id. Empty input gives empty output.
        """
        return unpack_rows(self._judged(docs), "score", "evidence")

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the documents that score below the threshold, with their columns unchanged."""
        return unpack_rows(self._judged(docs).filter(F.col("score") < threshold))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the documents listed in ``labels`` (doc_id, toxic). IDF is computed over all documents.

    Label rows containing a null are ignored, and an id with conflicting labels is treated as toxic. Examples
    are deduplicated by text and label. If no term separates the classes, every text scores roughly the toxic
    base rate, or 0.5 if there are no examples.
    """
    examples = materialize(
        _sample_examples(docs, labels, settings.max_examples), "toxicity-examples"
    )
    vocabulary = _select_toxic_terms(examples, settings.max_terms)
    counts = term_counts("text", vocabulary)
    terms = [ANY_WORD, *vocabulary]
    # Several texts can share a sampled id, so apply the limit again.
    with_counts = examples.select(
        "doc_id", "toxic", "text_hash", counts.alias("counts")
    )
    with_counts = (
        with_counts.orderBy("text_hash", "toxic").limit(settings.max_examples).toArrow()
    )
    idf = _compute_idf(docs, counts, terms)
    return ToxicityModel(
        counts, ExampleIndex(with_counts, terms, idf, settings.neighbours)
    )
