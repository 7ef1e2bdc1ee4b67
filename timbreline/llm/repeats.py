"""Exact substring deduplication against earlier documents, using suffix arrays (Lee et al., 2022).

The suffix array of a whole corpus does not fit on one machine, so one is built per shard of text:

1. Documents are hash-partitioned into blocks, and ``anchors`` routes every potentially duplicated passage
   to the same shard as all its copies.
2. Each shard sorts its suffixes. Adjacent suffixes with a long enough common prefix start identical windows,
   and all but those of the earliest document are marked for removal.
3. A very frequent passage is split across several shards to limit skew. Each shard forwards its earliest
   occurrence of every window to a merge stage as a candidate.
4. The removals are routed back to their blocks, which delete the bytes.

The texts are shuffled once, into the blocks, and every step works on groups of bounded size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbreline.llm.anchors import DocumentBlock, assign_anchor_homes, hash_columns
from timbreline.llm.batches import is_run_start, pack_binary, find_runs, unpack_binary
from timbreline.llm.rows import doc_id, nulls_last
from timbreline.llm.suffix_array import build_lcp_array, build_suffix_array
from timbreline.llm.text import utf8_bytes
from timbreline.session import task_count

# Removes the windows starting from ``first`` to ``last`` in a block; with ``only_equal``, just those equal to the first.
_REMOVAL_DTYPE = np.dtype(
    [("block", "<i8"), ("first", "<i8"), ("last", "<i8"), ("only_equal", "?")]
)

_BLOCKS_PER_ANCHOR_PARTITION = 4
_SHARDS_PER_BLOCK = 4

# A merge group (the ``heat`` field) handles this many times as many copies of a window as a shard does.
_LOADS_PER_MERGE_GROUP = 4

_REPORTS_SCHEMA = "ballot long, block long, first long, reports binary, loads binary"
_PASSAGES_SCHEMA = (
    "shard long, part long, block long, start long, rank long, text binary"
)
_MESSAGES_SCHEMA = "address long, is_strike boolean, items binary"
_CLEANED_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


@dataclass(frozen=True)
class RepeatSettings:
    """Repeats of ``min_bytes`` or more are removed. The other settings only cut the work.

    A block holds about ``block_bytes`` of text, and a shard takes about ``part_load`` copies of a passage.
    """

    min_bytes: int = 50
    block_bytes: int = 4 << 20
    part_load: int = 256

    def __post_init__(self) -> None:
        if min(self.min_bytes, self.block_bytes, self.part_load) < 1:
            raise ValueError(f"sizes must be positive: {self}")


def _candidate_dtype(window_size: int) -> np.dtype:
    """Return the dtype for a window's earliest occurrence in a part, with the removal to apply if another part's is earlier."""
    window_field = "window", "<u8", (math.ceil(window_size / 8),)
    return np.dtype(
        [window_field, ("rank", "<i8"), ("heat", "<i4"), ("strike", _REMOVAL_DTYPE)]
    )


def _pack_messages(partition_keys: np.ndarray, items: np.ndarray) -> pa.Table:
    order = np.argsort(partition_keys, kind="stable")
    run_starts = np.flatnonzero(is_run_start(partition_keys[order]))
    is_removal = np.full(len(run_starts), items.dtype == _REMOVAL_DTYPE)
    return pa.table(
        {
            "address": partition_keys[order][run_starts],
            "is_strike": is_removal,
            "items": pack_binary(items[order], run_starts),
        }
    )


def _route_messages(
    removals: np.ndarray, candidates: np.ndarray, num_partitions: int
) -> pa.Table:
    """Route removals to their blocks, and hash-partition candidates by window and merge group."""
    partition_ids = (
        hash_columns(*candidates["window"].T, candidates["heat"])
        % np.uint64(num_partitions)
    ).astype(np.int64)
    return pa.concat_tables(
        [
            _pack_messages(removals["block"], removals),
            _pack_messages(partition_ids, candidates),
        ]
    )


def _is_later(ranks: np.ndarray, *group_keys: np.ndarray) -> np.ndarray:
    """Return whether each rank exceeds the minimum of its group. The input must be sorted by group."""
    starts, sizes = find_runs(*group_keys)
    return ranks > np.repeat(np.minimum.reduceat(ranks, starts), sizes)


class _Shard:
    """The passages routed to one shard, concatenated into a single byte array."""

    def __init__(self, passages: pa.Table, window_size: int) -> None:
        self.passages, self.length = passages, window_size
        self.text, sizes = unpack_binary(passages["text"], np.uint8)
        self.bounds = np.append(0, np.cumsum(sizes))
        self.passage_at = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)

    def search(self, parts_per_merge_group: int) -> tuple[np.ndarray, np.ndarray]:
        """Return removals for windows an earlier document has in this shard, and candidates for the rest of split passages."""
        positions, window_ids = self._sorted_windows()
        is_duplicate = _is_later(self._at(positions, "rank"), window_ids)
        duplicate_positions = np.sort(positions[is_duplicate])
        removals = self._strikes(
            duplicate_positions,
            duplicate_positions - np.arange(len(duplicate_positions)),
            only_equal=False,
        )
        needs_merge = ~is_duplicate & (self._at(positions, "part") > 1)
        return removals, self._claims(
            positions[needs_merge], window_ids[needs_merge], parts_per_merge_group
        )

    def _at(self, positions: np.ndarray, column: str) -> np.ndarray:
        """Look up ``column`` for the passage containing each position."""
        return self.passages[column].to_numpy()[self.passage_at[positions]]

    def _sorted_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions where a window fits within its passage, in suffix order, and ids shared by equal windows."""
        suffix_array = build_suffix_array(self.text, self.length)
        window_ids = np.cumsum(
            build_lcp_array(self.text, suffix_array, self.length) < self.length
        )
        in_bounds = (
            suffix_array + self.length <= self.bounds[1:][self.passage_at[suffix_array]]
        )
        return suffix_array[in_bounds], window_ids[in_bounds]

    def _strikes(
        self, positions: np.ndarray, group_ids: np.ndarray, only_equal: bool
    ) -> np.ndarray:
        """Build one removal for each run of positions with the same group and passage."""
        run_starts, run_lengths = find_runs(group_ids, self.passage_at[positions])
        first = positions[run_starts]
        last = positions[run_starts + run_lengths - 1]
        block_shift = self._at(first, "start") - self.bounds[self.passage_at[first]]
        removals = np.empty(len(first), _REMOVAL_DTYPE)
        removals["block"], removals["only_equal"] = self._at(first, "block"), only_equal
        removals["first"], removals["last"] = first + block_shift, last + block_shift
        return removals

    def _claims(
        self, positions: np.ndarray, window_ids: np.ndarray, parts_per_merge_group: int
    ) -> np.ndarray:
        """Build one candidate per passage and distinct window, so that periodic text produces few candidates."""
        window_ids, positions = np.divmod(
            np.sort(window_ids * len(self.text) + positions), len(self.text)
        )
        first = positions[is_run_start(window_ids, self.passage_at[positions])]
        windows = sliding_window_view(self.text, self.length)[first]
        candidates = np.empty(len(first), _candidate_dtype(self.length))
        candidates["window"] = np.pad(windows, [(0, 0), (0, -self.length % 8)]).view(
            "<u8"
        )
        candidates["rank"], candidates["heat"] = (
            self._at(first, "rank"),
            self._at(first, "part") // parts_per_merge_group,
        )
        candidates["strike"] = self._strikes(positions, window_ids, only_equal=True)
        return candidates


def _resolve_candidates(
    messages: pa.Table, window_size: int, num_partitions: int
) -> pa.Table:
    """Emit removals for candidates with an earlier match, and forward the rest to the final merge group (0).

    Existing removals pass through unchanged.
    """
    is_removal = messages["is_strike"].to_numpy()
    candidates, _ = unpack_binary(
        messages["items"].filter(~is_removal), _candidate_dtype(window_size)
    )
    candidates = candidates[np.lexsort(candidates["window"].T)]
    is_duplicate = _is_later(candidates["rank"], *candidates["window"].T)
    remaining = candidates[~is_duplicate & (candidates["heat"] > 0)]
    remaining["heat"] = 0
    routed = _route_messages(
        candidates["strike"][is_duplicate], remaining, num_partitions
    )
    return pa.concat_tables([routed, messages.filter(is_removal).cast(routed.schema)])


def _find_removal_spans(
    text: bytes, removals: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the byte spans to remove, sorted by start. Spans may overlap."""
    is_sparse = removals["only_equal"] & (
        removals["last"] - removals["first"] > window_size
    )
    matches = []
    for first, last in removals[is_sparse][["first", "last"]].tolist():
        window = text[first : first + window_size]
        position = first
        while position >= 0:
            matches.append(position)
            position = text.find(window, position + 1, last + window_size)
    first_starts, last_starts = (
        np.append(removals[field][~is_sparse], np.array(matches, np.int64))
        for field in ("first", "last")
    )
    order = np.argsort(first_starts)
    return first_starts[order], last_starts[order] + window_size


def _apply_removals(
    block: DocumentBlock, removals: np.ndarray, window_size: int
) -> pa.Table:
    """Return the block's documents with the duplicate byte spans removed."""
    starts, ends = _find_removal_spans(block.data.tobytes(), removals, window_size)
    doc_offsets = np.append(0, np.cumsum(block.sizes))
    ends = np.maximum.accumulate(ends)
    doc_indexes = np.searchsorted(doc_offsets, starts, "right") - 1
    is_span_start = is_run_start(doc_indexes) | (starts > np.roll(ends, 1))
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    doc_indexes = doc_indexes[is_span_start]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), doc_offsets[-1:]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(doc_indexes, np.arange(len(doc_offsets))).astype(
        np.int32
    )
    output_offsets = doc_offsets - np.append(0, np.cumsum(ends - starts))[span_offsets]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets[doc_indexes], ends - doc_offsets[doc_indexes]],
        ["start", "end"],
    )
    return pa.table(
        {
            "doc_id": block.documents["doc_id"],
            "n_bytes": block.sizes,
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": pack_binary(block.data[keep_mask], output_offsets[:-1]),
        }
    )


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove every byte covered by a window of ``min_bytes`` that also occurs in a document with a lower id.

    Returns (doc_id, n_bytes, removed, kept) for every row, with the maximal [start, end) spans removed and
    the remaining UTF-8 bytes. A span boundary can split a character. Windows never cross documents and
    are matched against the original input, so the result does not depend on processing order.

    Null text is treated as empty. Repeats within a document or between rows sharing an id are not
    deduplicated, and null ids sort last. Texts of any length are searched in full. Other columns are
    ignored, and empty input gives empty output.
    """
    window_size = settings.min_bytes
    part_load = settings.part_load
    texts = docs.select(
        doc_id(), nulls_last(doc_id()).alias("rank"), utf8_bytes("text").alias("text")
    )
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / settings.block_bytes), task_count(docs.sparkSession)
    )
    num_anchor_partitions = max(
        num_blocks // _BLOCKS_PER_ANCHOR_PARTITION, task_count(docs.sparkSession)
    )
    num_shards = num_blocks * _SHARDS_PER_BLOCK
    docs_by_block = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
    ).groupBy("block")

    def report_anchors(documents: pa.Table) -> pa.Table:
        return DocumentBlock.of(documents).reports(window_size, num_anchor_partitions)

    def assign_anchors(reports: pa.Table) -> pa.Table:
        return assign_anchor_homes(reports, part_load)

    def route_passages(documents: pa.Table, assignments: pa.Table) -> pa.Table:
        return DocumentBlock.of(documents).passages(
            assignments["results"], window_size, num_shards
        )

    def search_shard(passages: pa.Table) -> pa.Table:
        return _route_messages(
            *_Shard(passages, window_size).search(part_load * _LOADS_PER_MERGE_GROUP),
            num_blocks,
        )

    def merge_candidates(messages: pa.Table) -> pa.Table:
        return _resolve_candidates(messages, window_size, num_blocks)

    def clean_block(documents: pa.Table, messages: pa.Table) -> pa.Table:
        return _apply_removals(
            DocumentBlock.of(documents),
            unpack_binary(messages["items"], _REMOVAL_DTYPE)[0],
            window_size,
        )

    assignments = (
        docs_by_block.applyInArrow(report_anchors, _REPORTS_SCHEMA)
        .groupBy("ballot")
        .applyInArrow(assign_anchors, "block long, results binary")
    )
    passages = docs_by_block.cogroup(assignments.groupBy("block")).applyInArrow(
        route_passages, _PASSAGES_SCHEMA
    )
    partial_groups = (
        passages.groupBy("shard")
        .applyInArrow(search_shard, _MESSAGES_SCHEMA)
        .groupBy("address")
    )
    final_groups = partial_groups.applyInArrow(
        merge_candidates, _MESSAGES_SCHEMA
    ).groupBy("address")
    return docs_by_block.cogroup(
        final_groups.applyInArrow(merge_candidates, _MESSAGES_SCHEMA).groupBy("address")
    ).applyInArrow(clean_block, _CLEANED_SCHEMA)
