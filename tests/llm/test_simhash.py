import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import make_edge_case_documents, generate_text, split_words, table
from tests.rows import to_multiset, count_shuffles_above_scans
from timbreline.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)

ROWS = [
    (doc_id, f"{generate_text(doc_id % 9, 500)} {generate_text(doc_id, doc_id % 4)}")
    for doc_id in range(60)
]
ROWS += [
    (70, "One two"),
    (71, "ONE\ttwo\n"),
    (72, "É"),
    (73, "é"),
    (None, generate_text(0, 500)),
    *make_edge_case_documents(),
]


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def expected():
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in ROWS]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(
        fingerprints, reference_close_pairs(fingerprints, 2)
    )
    assert any(len(component) > 1 for component in components.values())

    def get_min_doc_id(component):
        return min(
            (
                doc_id
                for doc_id, fingerprint in doc_fingerprints
                if fingerprint in component and doc_id is not None
            ),
            default=None,
        )

    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            get_min_doc_id(components[fingerprint]),
            components[fingerprint],
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_groups_match_brute_force(strained_spark, expected):
    groups_df = near_duplicate_groups(table(strained_spark, ROWS))
    assert to_multiset(groups_df.drop("component_size")) == to_multiset(
        row[:3] for row in expected
    )


def test_deduplication_keeps_one_row_per_group(strained_spark, expected):
    docs = table(strained_spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and count_shuffles_above_scans(
        deduplicated_df, "timbreline-texts"
    ) == [1]
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [canonical_id] for canonical_id, _ in {row[2:] for row in expected}
    )


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(2, 1024), (2, 5), (4, 1024), (6, 1024)]
)
def test_connected_components_match_all_pairs_comparison(spark, distance, cell_size):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(25):
        base_fingerprint, variable_bits = rng.getrandbits(64), rng.sample(
            range(64), rng.choice([8, 20, 64])
        )
        for _ in range(30):
            flip_mask = sum(
                1 << bit
                for bit in rng.sample(variable_bits, rng.randrange(distance + 3))
            )
            fingerprints.add((base_fingerprint ^ flip_mask) - 2**63)
    fingerprints_df = table(
        spark, zip(fingerprints), pa.schema({"value": pa.int64()})
    ).selectExpr("value AS fingerprint")
    edges = link_fingerprints(fingerprints_df, distance, cell_size).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_close_pairs(fingerprints, distance)
    )


def test_empty_input_produces_empty_output(spark):
    assert near_duplicate_groups(table(spark, [])).isEmpty()
