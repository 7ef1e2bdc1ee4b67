import random
from itertools import combinations

import pytest
import regex

from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.rows import to_multiset
from timbreline.llm import defaults, queries
from timbreline.llm.decontamination import (
    SpacedSeeds,
    decontaminate,
    mark_contamination,
)
from timbreline.sources import scratch

BENCHMARK_ITEMS = [
    (1, generate_text(1, 30)),
    (2, generate_text(2, 13)),
    (3, generate_text(3, 8)),
    (4, generate_text(4, 5)),
]
BENCHMARK_ITEMS += [(5, None), (6, ""), (0, generate_text(2, 13))]


def replace_words(text, positions):
    return " ".join(
        "other" if position in positions else word
        for position, word in enumerate(text.split())
    )


def reference_overlap(doc_id, text):
    def tokenize(raw_text):
        return regex.findall(r"[\p{L}\p{N}\p{M}]+", (raw_text or "").lower())

    words = tokenize(text)
    overlap_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(passage))
        for item_id, passage in BENCHMARK_ITEMS
        if len(tokenize(passage)) >= 7
    ):
        ngram_size = min(13, len(item_words))
        for ngram in (
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        ):
            for start in range(len(words) - ngram_size + 1):
                if sum(
                    map(str.__ne__, ngram, words[start : start + ngram_size])
                ) <= 2 * (ngram_size == 13):
                    overlap_positions.update(range(start, start + ngram_size))
                    matched_item_ids.add(item_id)
    return (
        doc_id,
        bool(overlap_positions),
        len(overlap_positions),
        min(matched_item_ids, default=None),
    )


@pytest.mark.parametrize("broadcast_rows", [scratch.MAX_BROADCAST_ROWS, 0])
def test_overlaps_match_brute_force(strained_spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng, rows = random.Random(0), [
        *make_edge_case_documents(),
        (906, generate_text(2, 13).upper()),
        (None, generate_text(3, 8)),
    ]
    for doc_id in range(150):
        passage = replace_words(
            rng.choice(BENCHMARK_ITEMS[:4])[1], rng.sample(range(30), rng.randrange(10))
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id + 10, doc_id % 3)} {passage}, {generate_text(doc_id + 200, doc_id % 5)}",
            )
        )
    rows += [rows[-1], (200, f"{generate_text(500, 5000)} {BENCHMARK_ITEMS[0][1]}")]
    flagged_df = mark_contamination(
        table(strained_spark, rows),
        table(strained_spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    )
    actual_df = flagged_df.select(
        "doc_id", "contaminated", "overlap_words", "first_item"
    )
    assert to_multiset(actual_df) == to_multiset(
        reference_overlap(*row[:2]) for row in rows
    )


def test_matching_tolerates_any_two_substitutions_but_not_three(spark):
    rows = [
        (count, replace_words(generate_text(2, 13), positions))
        for count in (2, 3)
        for positions in combinations(range(13), count)
    ]
    docs = table(spark, rows)
    clean_df = decontaminate(
        docs, table(spark, [(None, generate_text(2, 13))], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs.columns and to_multiset(
        clean_df.select("doc_id")
    ) == {(3,): 286}


def test_rejects_seed_masks_that_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("111111",))


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert decontaminate(
        table(spark, make_edge_case_documents()), table(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(make_edge_case_documents())
    assert mark_contamination(
        table(spark, []), table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    ).isEmpty()


def test_query_flags_documents_containing_benchmark_items(data):
    benchmark_texts = [
        " ".join(row.text.split())
        for row in defaults.table(data.spark, data.folder, "benchmark").collect()
    ]
    docs = defaults.table(data.spark, data.folder, "documents").collect()
    expected_ids = {
        doc.doc_id
        for doc in docs
        if any(passage in " ".join(doc.text.split()) for passage in benchmark_texts)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_overlaps(data.spark, data.folder)
        .filter("contaminated")
        .collect()
    }
    assert expected_ids and expected_ids == flagged_ids
