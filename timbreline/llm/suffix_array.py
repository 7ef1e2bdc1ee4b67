"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999).

Only S-type suffixes, those smaller than their successors, are sorted by comparison. The order of the
remaining L-type suffixes is induced from them in one scan over the first-byte buckets.

Suffixes are ordered by their first ``depth`` bytes, as if the text were zero-padded. This is sufficient
to find matches of that length, and it bounds the work regardless of how long the repeats are.
"""

from __future__ import annotations

import numpy as np

from timbreline.llm.batches import is_run_start, find_runs, spread

_WORD_BYTES = 8


def _pack_words(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the big-endian 64-bit word at every byte offset, up to ``depth`` past the end of the text."""
    padded = np.append(text, np.zeros(depth + _WORD_BYTES, np.uint8))
    return np.ndarray(len(text) + depth, ">u8", padded, strides=(1,)).astype(np.uint64)


def _sort_by_words(suffixes: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes one 64-bit word at a time, refining only the groups that are still tied."""
    suffixes = suffixes[np.argsort(words[suffixes])]
    indices = np.arange(len(suffixes))
    is_group_start = is_run_start(words[suffixes])
    for offset in range(_WORD_BYTES, depth, _WORD_BYTES):
        tied = ~(is_group_start & np.roll(is_group_start, -1))
        indices = indices[tied]
        groups = np.cumsum(is_group_start[tied])
        keys = words[offset:][suffixes[indices]]
        # In repetitive text, most groups also match on the next word and need no sorting.
        needs_sort = np.zeros(len(indices) + 1, bool)
        needs_sort[groups[1:][(keys[1:] < keys[:-1]) & (groups[1:] == groups[:-1])]] = (
            True
        )
        unsorted = np.flatnonzero(needs_sort[groups])
        order = unsorted[np.lexsort((keys[unsorted], groups[unsorted]))]
        suffixes[indices[unsorted]], keys[unsorted] = (
            suffixes[indices[order]],
            keys[order],
        )
        is_group_start = is_run_start(groups, keys)
    return suffixes


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, run_starts: np.ndarray
) -> np.ndarray:
    """Place the sorted S-type suffixes at the bucket tails, then induce the L-type suffixes at the bucket heads."""
    bucket_sizes = np.bincount(text, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    suffix_array = np.empty(len(text), np.int64)
    next_free = bucket_ends - bucket_sizes
    first_bytes = text[s_suffixes]
    suffix_array[
        np.arange(len(s_suffixes))
        + (bucket_ends - np.cumsum(np.bincount(first_bytes, minlength=256)))[
            first_bytes
        ]
    ] = s_suffixes

    def append_to_buckets(suffixes: np.ndarray) -> None:
        counts = np.bincount(text[suffixes], minlength=256)
        suffix_array[spread(next_free, counts)] = suffixes[
            np.argsort(text[suffixes], kind="stable")
        ]
        next_free[:] += counts

    append_to_buckets(np.arange(len(text))[-1:])
    for byte in np.flatnonzero(bucket_sizes):
        bucket_start = bucket_ends[byte] - bucket_sizes[byte]
        # Entries induced by earlier buckets each end a run of this byte. A sequential scan would add the runs backwards, round-robin.
        run_ends = suffix_array[bucket_start : next_free[byte]]
        remaining = run_ends - run_starts[run_ends]
        steps = spread(1, remaining)
        append_to_buckets(
            (np.repeat(run_ends, remaining) - steps)[np.argsort(steps, kind="stable")]
        )
        predecessors = suffix_array[bucket_start : bucket_ends[byte]] - 1
        append_to_buckets(
            predecessors[(predecessors >= 0) & (text[predecessors] > byte)]
        )
    return suffix_array


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in sorted suffix order."""
    run_starts, run_lengths = find_runs(text)
    # A suffix is S-type if the run it starts in is followed by a greater byte.
    is_s_type = np.diff(text[run_starts].astype(np.int16), append=-1) > 0
    s_suffixes = _sort_by_words(
        np.flatnonzero(np.repeat(is_s_type, run_lengths)),
        _pack_words(text, depth),
        depth,
    )
    return _induced_sort(text, s_suffixes, np.repeat(run_starts, run_lengths))


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix length of each sorted suffix and the previous one, capped at ``depth`` bytes."""
    words = _pack_words(text, depth)
    lcp = np.zeros(len(suffix_array), np.int64)
    byte_limits = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    indices = np.arange(1, len(suffix_array))
    current = suffix_array[1:]
    previous = suffix_array[:-1]
    for offset in range(0, depth, _WORD_BYTES):
        difference = words[offset:][current] ^ words[offset:][previous]
        equal = difference == 0
        lcp[indices[~equal]] = (
            offset
            + _WORD_BYTES
            - np.searchsorted(byte_limits, difference[~equal], "right")
        )
        indices = indices[equal]
        current = current[equal]
        previous = previous[equal]
    lcp[indices] = depth
    return np.minimum(lcp, depth)
