"""Minimizer-based partitioning that co-locates identical byte windows without shuffling every window.

A window's anchor is the minimum hash over its substrings of two thirds the window length (a minimizer;
Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same anchor, and adjacent windows usually
share one, so there are far fewer anchors than windows. Windows whose anchor occurs only once are pruned.

Every other anchor is assigned one of its locations as its "home", which serves as the routing key. Anchors
along a repeated passage occur in the same locations and share a home, so the passage is shuffled in one piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from timbreline.llm.batches import (
    is_run_start,
    pack_binary,
    find_runs,
    spread,
    unpack_binary,
)

# Record layouts: the anchor report a block sends to a hash bucket, and the result returned for a repeated anchor.
_REPORT_DTYPE = np.dtype([("key", "<u4"), ("place", "<u2")])
_RESULT_DTYPE = np.dtype([("anchor", "<u4"), ("home", "<u4"), ("part_bits", "u1")])

# Size of the byte range that a home covers within a block. Also the maximum number of windows per passage.
HOME_BYTES = 4096

_WINDOW_BATCH_SIZE = 1 << 16

# Odd multipliers with well-mixed bits, from SplitMix64.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xBF58476D1CE4E5B9)


def hash_columns(*columns: np.ndarray | int) -> np.ndarray:
    """Compute a row-wise 64-bit hash of integer columns. The first column must be an array."""
    state = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        state = (state + np.asarray(column).astype(np.uint64) + _STEP) * _FINISH
        state = (state ^ state >> 32) * _STEP
    return state ^ state >> 32


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a rolling aggregate from 1 to ``width`` positions, at most doubling each step."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        covered += shift
        yield shift


def _window_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    substring_size = max(1, 2 * window_size // 3)
    hashes = data.astype(np.uint64)
    for level, shift in enumerate(_doubling_shifts(substring_size)):
        hashes = hashes[:-shift] * (_STEP + np.uint64(2 * level)) + hashes[shift:]
    hashes = (hashes ^ hashes >> 32) * _FINISH
    for shift in _doubling_shifts(window_size - substring_size + 1):
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
    return hashes


@dataclass(frozen=True)
class DocumentBlock:
    """A block of documents, concatenated in a deterministic order regardless of input order."""

    number: int
    documents: pa.Table
    data: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, documents: pa.Table) -> DocumentBlock:
        """Build a block from (block, doc_id, rank, text) rows."""
        sorted_docs = documents.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        return cls(
            documents["block"][0].as_py(),
            sorted_docs.drop_columns("text"),
            *unpack_binary(sorted_docs["text"], np.uint8),
        )

    def stretches(self, window_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (start, window count, anchor) for each run of windows sharing an anchor. Windows never span documents."""
        doc_indices = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        runs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
        for offset in range(0, len(self.data) - window_size + 1, _WINDOW_BATCH_SIZE):
            anchors = _window_anchors(
                self.data[offset : offset + _WINDOW_BATCH_SIZE + window_size - 1],
                window_size,
            )
            start_doc = doc_indices[offset:][: len(anchors)]
            end_doc = doc_indices[offset + window_size - 1 :][: len(anchors)]
            starts, window_counts = find_runs(anchors, start_doc, end_doc)
            within_doc = start_doc[starts] == end_doc[starts]
            runs.append(
                (
                    offset + starts[within_doc],
                    window_counts[within_doc],
                    anchors[starts[within_doc]],
                )
            )
        starts, window_counts, anchors = map(np.concatenate, zip(*runs, strict=True))
        return starts, window_counts, hash_columns(anchors)

    def reports(self, window_size: int, num_buckets: int) -> pa.Table:
        """Return each distinct anchor's first location and load in this block, as one row per hash bucket (``ballot``)."""
        starts, window_counts, anchors = self.stretches(window_size)
        order = np.argsort(anchors)
        group_starts = np.flatnonzero(is_run_start(anchors[order]))
        distinct_anchors = anchors[order[group_starts]]
        reports = np.empty(len(distinct_anchors), _REPORT_DTYPE)
        reports["key"] = distinct_anchors
        reports["place"] = (
            np.minimum.reduceat(starts[order], group_starts) // HOME_BYTES
        )
        loads = np.add.reduceat(
            (1 + window_counts // window_size)[order], group_starts
        ).astype(np.uint32)
        buckets = ((distinct_anchors >> 32) * np.uint64(num_buckets) >> 32).astype(
            np.int64
        )
        bucket_starts = np.flatnonzero(is_run_start(buckets))
        return pa.table(
            {
                "ballot": buckets[bucket_starts],
                "block": np.full(len(bucket_starts), self.number),
                "first": bucket_starts,
                "reports": pack_binary(reports, bucket_starts),
                "loads": pack_binary(loads, bucket_starts),
            }
        )

    def passages(
        self, packed_results: pa.ChunkedArray, window_size: int, num_shards: int
    ) -> pa.Table:
        """Merge adjacent runs whose repeated anchors share a home into passages, and assign each to a shard.

        Passages of a skewed anchor are salted across ``part`` values n to 2n - 1. All others have part 1.
        """
        (results, _), (starts, window_counts, anchors) = unpack_binary(
            packed_results, _RESULT_DTYPE
        ), self.stretches(window_size)
        distinct_anchors, anchor_indices = np.unique(anchors, return_inverse=True)
        route_by_anchor = np.full(len(distinct_anchors), -1)
        route_by_anchor[results["anchor"]] = (
            results["home"].astype(np.int64) << 8 | results["part_bits"]
        )
        routes = route_by_anchor[anchor_indices]
        doc_indices = np.searchsorted(np.cumsum(self.sizes), starts, "right")
        first_runs, counts = find_runs(routes, doc_indices)
        first_runs, last_runs = (
            first_runs[routes[first_runs] >= 0],
            (first_runs + counts - 1)[routes[first_runs] >= 0],
        )

        ends = starts[last_runs] + window_counts[last_runs]
        passage_counts = (ends - starts[first_runs] - 1) // HOME_BYTES + 1
        run_indices = np.repeat(first_runs, passage_counts)
        offsets = starts[run_indices] + spread(0, passage_counts) * HOME_BYTES
        sizes = (
            np.minimum(np.repeat(ends, passage_counts) - offsets, HOME_BYTES)
            + window_size
            - 1
        )
        salt_bits = routes[run_indices] & 255
        salts = hash_columns(offsets, self.number).view(np.int64) & (1 << salt_bits) - 1
        text = self.data.tobytes()
        return pa.table(
            {
                "shard": (
                    hash_columns(routes[run_indices], salts) % np.uint64(num_shards)
                ).astype(np.int64),
                "part": (1 << salt_bits) + salts,
                "block": np.full(len(offsets), self.number),
                "start": offsets,
                "rank": self.documents["rank"].to_numpy()[doc_indices[run_indices]],
                "text": pa.array(
                    [
                        text[offset : offset + size]
                        for offset, size in zip(offsets, sizes, strict=True)
                    ],
                    pa.binary(),
                ),
            }
        )


def assign_anchor_homes(bucket: pa.Table, target_load: int) -> pa.Table:
    """Assign a home to each repeated anchor in one hash bucket's ``reports``, and group the results by block.

    Anchors whose truncated keys collide are treated as one. This shuffles slightly more text but misses no matches.
    """
    (reports, sizes), (loads, _) = unpack_binary(
        bucket["reports"], _REPORT_DTYPE
    ), unpack_binary(bucket["loads"], np.uint32)
    order = np.argsort(reports["key"])
    group_starts, counts = find_runs(reports["key"][order])
    totals = np.add.reduceat(loads[order], group_starts, dtype=np.int64)
    repeated = order[np.repeat(totals > 1, counts)]
    counts = counts[totals > 1]
    totals = totals[totals > 1]

    source_rows = np.repeat(np.arange(len(sizes)), sizes)[repeated]
    blocks = bucket["block"].to_numpy()
    candidate_homes = hash_columns(reports["place"][repeated], blocks[source_rows])
    results = np.empty(len(repeated), _RESULT_DTYPE)
    results["anchor"] = (
        repeated
        + (bucket["first"].to_numpy() - (np.cumsum(sizes) - sizes))[source_rows]
    )
    results["home"] = np.repeat(
        np.minimum.reduceat(candidate_homes, np.cumsum(counts) - counts), counts
    )
    results["part_bits"] = np.repeat(
        np.ceil(np.log2(np.maximum(totals / target_load, 1))), counts
    )
    input_order = np.argsort(repeated)
    block_starts = np.flatnonzero(is_run_start(source_rows[input_order]))
    return pa.table(
        {
            "block": blocks[source_rows[input_order][block_starts]],
            "results": pack_binary(results[input_order], block_starts),
        }
    )
