"""Near-duplicate detection with SimHash (Charikar, 2002) and a count filter on positional bytes.

Two 64-bit fingerprints that differ in at most d bits match in at least 8 - d of their 8 bytes. An
inverted index from (position, byte) to fingerprints counts the matching bytes of each pair. Pairs with
at least 8 - d matches become candidates and are verified by Hamming distance.

A single index over the whole corpus would have only 2,048 posting lists, and scanning them would take
quadratic time. So the index is partitioned into cells: a cell holds the fingerprints that match at a few
given positions, and those bytes give all its pairs their initial match count. Any candidate pair shares k
of the first k + d bytes, so it appears in the cell of its first k matching positions. An oversized cell is
split further on one more position.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timbreline.llm.batches import slice_by_budget, find_runs, spread
from timbreline.llm.rows import (
    document_key,
    nulls_last,
    deduplicate_by_key,
    unpack_rows,
)
from timbreline.llm.text import utf8_bytes
from timbreline.operators.graphs import connected_components
from timbreline.sources.scratch import materialize, materialize_for_join

HASH_SEED = 42

_FINGERPRINT_BYTES = 8
_FIRST_CELL_BYTES = 3

# Batch sizes that limit how much data a task processes at once.
_SHINGLE_BATCH_SIZE = 1 << 15
_FINGERPRINT_BATCH_SIZE = 1 << 15
_POSTING_BATCH_SIZE = 1 << 20


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a signed integer. A bit is set if it is set in over half of the shingle hashes.

    Only A-Z are lowercased. A text with too few words is one shingle, and one without words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[words[offset:] for offset in range(min(shingle_words, len(words)))],
            strict=False,
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while chunk := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(chunk, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk) // _FINGERPRINT_BYTES
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                compute_fingerprint(text.as_py(), shingle_words)
                for text in batch["text"]
            ]
            yield batch.select(["key"]).append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts = docs.select(document_key().alias("key"), utf8_bytes("text").alias("text"))
    return texts.mapInArrow(
        hash_texts, "key struct<doc_id: long, text_hash: long>, fingerprint long"
    )


def _assign_cells(entries: DataFrame, position_masks: Column) -> DataFrame:
    """Assign each fingerprint to one cell per bit mask of byte positions. Position 0 is the low byte."""
    byte_mask = " | ".join(
        f"shiftleft(255L * getbit(positions, {pos}), {8 * pos})"
        for pos in range(_FINGERPRINT_BYTES)
    )
    exploded = entries.select(
        "fingerprint", F.explode(position_masks).alias("positions")
    )
    return exploded.withColumn(
        "shared", F.col("fingerprint").bitwiseAND(F.expr(byte_mask))
    )


def _index_cells(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Index distinct fingerprints as (fingerprint, positions, shared). The last two columns are the cell key.

    A cell exceeds ``cell_size`` only if it already fixes 8 - d bytes, which limits it to 256^d entries.
    """
    cell_key = ["positions", "shared"]
    min_matches = _FINGERPRINT_BYTES - max_distance
    initial_bytes = min(_FIRST_CELL_BYTES, min_matches)
    initial_masks = [
        sum(1 << pos for pos in positions)
        for positions in combinations(
            range(initial_bytes + max_distance), initial_bytes
        )
    ]
    entries = _assign_cells(fingerprints, F.lit(initial_masks))
    finalized = []
    for fixed_bytes in range(initial_bytes, min_matches):
        oversized = (
            entries.groupBy(*cell_key)
            .count()
            .filter(F.col("count") > cell_size)
            .select(*cell_key)
        )
        oversized = materialize_for_join(oversized, "crowded-cells")
        if oversized.isEmpty():
            break
        finalized.append(entries.join(oversized, cell_key, "left_anti"))
        candidate_bits = F.lit(
            [1 << pos for pos in range(fixed_bytes + 1 + max_distance)]
        )
        higher_bits = F.filter(candidate_bits, lambda bit: bit > F.col("positions"))
        extended_masks = F.transform(higher_bits, lambda bit: bit + F.col("positions"))
        entries = _assign_cells(
            entries.join(oversized, cell_key, "left_semi"), extended_masks
        )
    return reduce(DataFrame.unionByName, finalized, entries)


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by cell into [fingerprints, positions, shared] arrays without splitting a cell."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [
                buffer,
                [
                    batch[name].to_numpy()
                    for name in ("fingerprint", "positions", "shared")
                ],
            ]
        )
        last_cell_start = find_runs(buffer[1], buffer[2])[0][-1]
        if last_cell_start >= _FINGERPRINT_BATCH_SIZE:
            yield buffer[:, :last_cell_start]
            buffer = buffer[:, last_cell_start:]
    yield buffer


def _find_close_pairs(
    fingerprints: np.ndarray,
    positions: np.ndarray,
    cell_ids: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of same-cell pairs within Hamming distance ``max_distance``, in bounded batches."""
    num_rows = len(fingerprints)
    min_matches = _FINGERPRINT_BYTES - max_distance
    base_matches = np.bitwise_count(positions).astype(np.int64)
    row_idx, byte_idx = np.nonzero(
        (positions[:, None] >> np.arange(_FINGERPRINT_BYTES) & 1 == 0)
        & (base_matches < min_matches)[:, None]
    )
    terms = byte_idx << 8 | fingerprints[row_idx] >> 8 * byte_idx & 255
    # If a cell's fixed bytes already meet the threshold, the last of them serves as its only posting list.
    at_threshold = np.flatnonzero(base_matches == min_matches)
    base_matches[at_threshold] -= 1
    row_idx = np.append(row_idx, at_threshold)
    terms = np.append(terms, np.zeros_like(at_threshold))

    order = np.lexsort((row_idx, cell_ids[row_idx] << 11 | terms))
    postings = row_idx[order]
    list_starts, list_sizes = find_runs(cell_ids[postings], terms[order])
    tail_sizes = (
        np.repeat(list_starts + list_sizes, list_sizes) - np.arange(len(postings)) - 1
    )
    # Scan all postings of a fingerprint in the same batch so that its match counts are complete.
    for chunk in slice_by_budget(
        np.bincount(postings, tail_sizes, num_rows).astype(np.int64),
        _POSTING_BATCH_SIZE,
    ):
        probes = np.flatnonzero((postings >= chunk.start) & (postings < chunk.stop))
        hits = (
            np.repeat(postings[probes], tail_sizes[probes]) * num_rows
            + postings[spread(probes + 1, tail_sizes[probes])]
        )
        pairs, match_counts = np.unique(hits, return_counts=True)
        left, right = np.divmod(
            pairs[base_matches[pairs // num_rows] + match_counts >= min_matches],
            num_rows,
        )
        verified = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        yield left[verified], right[verified]


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each pair in place, pointing every node at the smallest node in its tree."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_size: int = 1024
) -> DataFrame:
    """Return (fingerprint, root) edges among distinct fingerprints, with the same connectivity as all close pairs.

    Each task emits a spanning forest of the pairs it verifies, so the edge count grows linearly even when
    the pair count does not. ``cell_size`` affects only how the work is partitioned.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(f"the bit distance must be from 0 to {_FINGERPRINT_BYTES - 1}")

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, positions, shared in _rebatch_by_cell(batches):
            starts, sizes = find_runs(positions, shared)
            non_singleton = np.repeat(sizes > 1, sizes)
            values = values[non_singleton]
            positions = positions[non_singleton]
            cell_ids = np.repeat(starts, sizes)[non_singleton]
            nodes, node_idx = np.unique(values, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in _find_close_pairs(
                values, positions, cell_ids, max_distance
            ):
                _union_trees(roots, node_idx[left], node_idx[right])
            non_root = nodes[roots] != nodes
            yield pa.record_batch(
                {"fingerprint": nodes[non_root], "root": nodes[roots][non_root]}
            )

    cells = _index_cells(fingerprints, max_distance, cell_size).repartition(
        "positions", "shared"
    )
    return cells.sortWithinPartitions("shared", "positions").mapInArrow(
        build_edges, "fingerprint long, root long"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return (key, fingerprint, component) for every row. A component is identified by its smallest fingerprint."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    hashed = materialize(_fingerprint_documents(docs, shingle_words), "fingerprints")
    distinct = materialize(
        hashed.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    edges = materialize(link_fingerprints(distinct, max_distance), "fingerprint-links")
    members = hashed.join(
        connected_components(edges).toDF("fingerprint", "component"),
        "fingerprint",
        "left",
    )
    return members.withColumn("component", F.coalesce("component", "fingerprint"))


def _component_representatives(members: DataFrame) -> DataFrame:
    min_key = F.min(F.struct(nulls_last("key.doc_id"), "key")).key
    return members.groupBy("component").agg(
        min_key.alias("leader"), F.count("*").alias("component_size")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id, component_size) per row, with the fingerprint as 16 hex digits.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. It is null only if all those ids are null.
    Texts are hashed in full; null, empty and blank texts have fingerprint 0 and so form one group.
    Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    members = materialize(
        _assign_components(docs, shingle_words, max_distance), "near-duplicates"
    )
    return members.join(
        materialize(_component_representatives(members), "group-leaders"), "component"
    ).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row with the smallest id from each of the ``near_duplicate_groups``. Columns are unchanged."""
    representatives = _component_representatives(
        _assign_components(docs, shingle_words, max_distance)
    ).select(F.col("leader").alias("key"))
    return unpack_rows(
        deduplicate_by_key(docs, document_key()).join(
            representatives, "key", "left_semi"
        )
    )
