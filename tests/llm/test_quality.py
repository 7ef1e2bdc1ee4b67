import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    split_words,
    run_reference_sql,
    table,
)
from tests.rows import to_multiset
from timbreline.llm import defaults, queries
from timbreline.llm.quality import LabelModel, assess_quality, drop_low_quality

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices(["a ", "b ", "a\n", " \n", "#\r\n"], k=doc_id)))
        for doc_id in range(80)
    ]
    text_at_threshold = f"a b c d e {generate_text(1, 40)} a b c d e"
    rows += [
        (100, text_at_threshold),
        (101, text_at_threshold.replace(" of ", " ", 1)),
        (102, "a " * 6),
        *make_edge_case_documents(),
    ]
    quality_df = assess_quality(table(spark, rows)).verdicts
    assert to_multiset(quality_df.select(*COUNT_COLUMNS)) == to_multiset(
        reference_counts(*row[:2]) for row in rows
    )
    assert quality_df.filter(
        "base_failed AND kept OR kept IS NULL OR quality NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = random.Random(2)
    accuracies_on_good = [0.98, 0.9, 0.8, 0.95, 0.6]
    accuracies_on_bad = [0.6, 0.9, 0.85, 0.4, 0.45]

    def sample_votes(is_good):
        accuracies, true_label = (
            (accuracies_on_good, 1) if is_good else (accuracies_on_bad, -1)
        )
        return tuple(
            (
                0
                if rng.random() < 0.2
                else true_label if rng.random() < accuracy else -true_label
            )
            for accuracy in accuracies
        )

    model = LabelModel.fit(
        Counter(sample_votes(rng.random() < 0.7) for _ in range(50_000)), 5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.right_on_good, *model.right_on_bad] == pytest.approx(
        accuracies_on_good + accuracies_on_bad, abs=0.03
    )


def test_tolerates_single_negative_vote_but_rejects_low_quality_documents(spark):
    rows = [(doc_id, generate_text(doc_id)) for doc_id in range(200)]
    rows += [(200 + i, generate_text(i).upper().replace(" ", "!! ")) for i in range(15)]
    rows += [(300 + i, generate_text(i).replace(" ", "$$$ ")) for i in range(15)]
    rows += [(-1, generate_text(400).rstrip("."))]
    results_by_id = {
        row.doc_id: row for row in assess_quality(table(spark, rows)).verdicts.collect()
    }
    assert {doc_id for doc_id, row in results_by_id.items() if row.kept} == set(
        range(-1, 200)
    )
    assert -1 in results_by_id[-1].votes


def test_filter_evaluates_text_per_row_and_preserves_columns(spark):
    good_rows = [(doc_id, generate_text(doc_id)) for doc_id in range(100)] + [
        (None, generate_text(100)),
        (5, generate_text(5)),
    ]
    bad_rows = [
        (1, generate_text(1).upper().replace(" ", "$$!! ")),
        (2, "Too short."),
        (None, None),
        (3, ""),
        (3, ""),
    ]
    docs = table(spark, good_rows + bad_rows)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns and to_multiset(
        filtered_df.select("doc_id", "text")
    ) == to_multiset(good_rows)
    assert drop_low_quality(table(spark, [])).isEmpty()


def test_retains_clean_corpus_and_handles_empty_input(spark):
    clean_df = table(
        spark, [(doc_id, generate_text(doc_id, 15 + doc_id)) for doc_id in range(200)]
    )
    assert assess_quality(clean_df).verdicts.filter("NOT kept").isEmpty()
    assert assess_quality(table(spark, [])).verdicts.isEmpty()


def test_query_matches_reference_sql_and_held_out_labels(data):
    quality_df = queries.quality_verdicts(data.spark, data.folder)
    assert to_multiset(quality_df.select(*COUNT_COLUMNS)) == to_multiset(
        run_reference_sql("text_counts", "documents", data.folder)
    )
    labels_df = defaults.table(data.spark, data.folder, "labels")
    labeled_rows = (
        quality_df.filter("NOT base_failed")
        .select("doc_id", "kept")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert sum(row.kept == row.quality for row in labeled_rows) > 0.97 * len(
        labeled_rows
    )
