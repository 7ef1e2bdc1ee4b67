import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_edge_case_documents, generate_text, table
from tests.rows import to_multiset
from timbreline.llm import defaults, queries
from timbreline.llm.repeats import RepeatSettings, remove_repeats
from timbreline.llm.suffix_array import build_lcp_array, build_suffix_array


def reference_remove_repeats(rows, min_length):
    docs = [
        (row[0], float("inf") if row[0] is None else row[0], (row[1] or "").encode())
        for row in rows
    ]
    first_seen_rank = {}
    for doc_id, rank, text in sorted(docs, key=lambda doc: doc[1]):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if (
                first_seen_rank.setdefault(text[start : start + min_length], rank)
                < rank
            ):
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )


def run_remove_repeats(docs, repeat_settings):
    rows = remove_repeats(docs, repeat_settings).collect()
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


@given(
    st.lists(st.sampled_from([0, 1, 1, 2, 255]), max_size=120) | st.binary(max_size=60),
    st.integers(1, 130),
)
@settings(deadline=None, max_examples=400)
def test_suffix_and_lcp_arrays_match_brute_force(values, depth):
    text = np.array(list(values), np.uint8)
    padded = bytes(values) + bytes(depth)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [padded[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        sum(a[:size] == b[:size] for size in range(1, depth + 1))
        for a, b in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(text, suffix_array, depth)[1:].tolist() == expected_lcp


def test_default_minimum_repeat_length_is_50_bytes(spark):
    passage = "".join(map(chr, range(48, 98)))
    rows = [
        (3, f"({passage})"),
        (2, f"[{passage[:49]}]"),
        (1, f"{passage} {passage}"),
        (4, passage[:25]),
    ]
    rows += [(5, passage[25:])]
    removed = {
        row[0]: row[2:]
        for row in run_remove_repeats(table(spark, rows), RepeatSettings())
        if row[2]
    }
    assert removed == {3: (((1, 51),), b"()")}


@pytest.mark.parametrize(
    "chosen", [RepeatSettings(), RepeatSettings(block_bytes=30_000, part_load=2)]
)
def test_removal_matches_brute_force(strained_spark, chosen):
    rng = random.Random(0)
    passages = [generate_text(seed, 40) for seed in range(6)] + [
        "ab" * 200,
        "\0" * 90,
        "é" * 60,
    ]
    rows = [
        (
            rng.randrange(150),
            "".join(
                rng.choice(passages)[rng.randrange(99) :] + generate_text(seed, 3)
                for _ in range(3)
            ),
        )
        for seed in range(150)
    ]
    rows += [
        *make_edge_case_documents(),
        (950, generate_text(909, 30_000)),
        (951, "x" * 9000),
        (None, passages[0]),
        (-1, generate_text(904)),
    ]
    assert run_remove_repeats(table(strained_spark, rows), chosen) == to_multiset(
        reference_remove_repeats(rows, 50)
    )


@pytest.mark.parametrize("length", [1, 9, 16])
def test_custom_minimum_lengths_match_brute_force_on_low_entropy_text(spark, length):
    rng = random.Random(length)
    rows = [
        (i // 2, "".join(rng.choices("ab", k=rng.randrange(120)))) for i in range(60)
    ]
    assert run_remove_repeats(
        table(spark, rows), RepeatSettings(length, part_load=3)
    ) == to_multiset(reference_remove_repeats(rows, length))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert run_remove_repeats(table(spark, rows), RepeatSettings()) == to_multiset(
        [(1, 0, (), b"")] * len(rows)
    )


def test_query_matches_brute_force_with_single_file_scan(data):
    docs = (
        defaults.table(data.spark, data.folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.repeated_passages(data.spark, data.folder)
    assert to_multiset(result_df) == to_multiset(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_remove_repeats(docs, 50)
    )
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
