import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.rows import to_multiset
from timbreline.llm import defaults, queries
from timbreline.llm.block_max import BlockMaxIndex, SparseVectors
from timbreline.llm.toxicity import ToxicitySettings, fit_toxicity

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["zorg", "blap", "frub", "gnax", "wump"]


def generate_toxic_text(seed):
    return f"{generate_text(seed, 40 + seed % 50)} {' '.join(random.Random(seed).choices(TOXIC_WORDS, k=3))}"


ROWS = [
    (doc_id, generate_toxic_text(doc_id) if doc_id % 5 == 0 else generate_text(doc_id))
    for doc_id in range(400)
] + make_edge_case_documents()
LABEL_ROWS = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
    (0, 0),
    (1, None),
    (None, 1),
    (901, 0),
    (905, 0),
]


def to_sparse_vectors(matrix):
    return SparseVectors(
        (matrix > 0).sum(axis=1), np.nonzero(matrix)[1], matrix[matrix > 0]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(table(spark, ROWS), table(spark, LABEL_ROWS, LABELS_SCHEMA))


@pytest.mark.parametrize(
    ("entries", "block_size"), [(0, 4), (3, 4), (500, 1), (500, 16)]
)
def test_index_matches_brute_force_search(entries, block_size):
    rng = np.random.default_rng(entries)
    # Small integer weights keep scores exact and produce many ties.
    shapes = (entries, 30), (2000, 30)
    index_vectors, query_vectors = (
        rng.integers(1, 4, shape) * (rng.random(shape) < 0.1) * 1.0 for shape in shapes
    )
    ids, scores = BlockMaxIndex(
        to_sparse_vectors(index_vectors), 30, block_size
    ).nearest(to_sparse_vectors(query_vectors), 5)
    for products, actual_ids, actual_scores in zip(
        query_vectors @ index_vectors.T, ids, scores, strict=True
    ):
        expected = [
            (entry, products[entry])
            for entry in np.argsort(-products, kind="stable")[:5]
            if products[entry]
        ]
        assert list(zip(actual_ids, actual_scores, strict=True)) == expected + [
            (-1, 0)
        ] * (5 - len(expected))


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index_vectors = np.column_stack([np.ones(400), np.eye(20).repeat(20, axis=0)])
    index = BlockMaxIndex(to_sparse_vectors(index_vectors), 21, block_size=20)
    visited_blocks = []
    score_blocks = index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda query_vectors, blocks: visited_blocks.extend(blocks)
        or score_blocks(query_vectors, blocks),
    )
    assert index.nearest(to_sparse_vectors(index_vectors[[70]]), 3)[0].tolist() == [
        [60, 61, 62]
    ] and visited_blocks == [3]


def test_drops_unlabelled_toxic_documents_and_keeps_edge_cases(spark, model):
    docs_df = table(spark, ROWS)
    filtered_df = model.drop_toxic(docs_df, 0.7)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        row[:2] for row in ROWS if row[0] not in range(0, 400, 5)
    )


def test_evidence_reports_exact_cosine_similarity_of_nearest_examples(spark, model):
    def count_terms(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return Counter({"": max(len(words), 1)}) + Counter(
            word for word in words if word in TOXIC_WORDS
        )

    doc_freqs = Counter(term for row in ROWS for term in count_terms(row[1]))

    def compute_tfidf(text):
        term_freqs = count_terms(text)
        weights = [
            term_freqs[term] ** 0.5
            * (1 + math.log((1 + len(ROWS)) / (1 + doc_freqs[term])))
            for term in doc_freqs
        ]
        return tuple(np.array(weights) / math.hypot(*weights))

    examples = {compute_tfidf(text) for _, text in ROWS[:300]}
    assert sorted(model.examples.terms.to_pylist()) == sorted(doc_freqs)
    for row in model.score(table(spark, ROWS[300:320])).collect():
        expected = sorted(
            (np.dot(compute_tfidf(row.text), example) for example in examples),
            reverse=True,
        )[:7]
        assert [neighbour.similarity for neighbour in row.evidence] == pytest.approx(
            expected
        )
        assert np.dot(
            compute_tfidf(row.text), compute_tfidf(ROWS[row.evidence[0].doc_id][1])
        ) == pytest.approx(expected[0])


def test_stem_feature_requires_multiple_word_forms(spark):
    # One synthetic toxic word has a single form; the other has several inflections.
    word_forms = [
        "zorgaless",
        "zorgaless",
        "zorgaless",
        "blapoed",
        "blapoing",
        "blapoes",
    ]
    rows = [(doc_id, generate_text(doc_id, 30 + doc_id % 40)) for doc_id in range(200)]
    rows += [
        (200 + i, generate_text(i, 30 + i) + f" {word_forms[i % 6]}" * 3)
        for i in range(60)
    ]
    labels_df = table(
        spark, [(doc_id, int(doc_id >= 200)) for doc_id, _ in rows], LABELS_SCHEMA
    )
    unseen_rows = [
        (1, generate_text(1) + " zorgaless" * 3),
        (2, generate_text(2) + " zorgaful" * 3),
        (3, generate_text(3) + " blapoish" * 3),
    ]
    filtered_df = fit_toxicity(table(spark, rows), labels_df).drop_toxic(
        table(spark, unseen_rows), 0.7
    )
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset([(2,)])


def test_max_examples_limits_sample_size(spark):
    capped_model = fit_toxicity(
        table(spark, ROWS),
        table(spark, LABEL_ROWS, LABELS_SCHEMA),
        ToxicitySettings(max_examples=40),
    )
    assert capped_model.examples.cases.sum() == 40


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = table(spark, ROWS[:9])
    scores = (
        fit_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
        .score(docs_df)
        .select("score")
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx([score] * 9)


def test_held_out_labels_are_predicted_and_scores_are_calibrated(data):
    scores_df = queries.toxicity_scores(data.spark, data.folder).filter("held_out")
    rows = scores_df.join(
        defaults.table(data.spark, data.folder, "labels"), "doc_id"
    ).collect()
    confusion_matrix = Counter((row.toxic, row.predicted) for row in rows)
    base_rate = np.mean([row.toxic for row in rows])
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0] and confusion_matrix[
        0, 1
    ] <= 0.02 * len(rows)
    assert (
        np.mean([(row.score - row.toxic) ** 2 for row in rows])
        < base_rate * (1 - base_rate) / 2
    )
