"""Length-limited canonical Huffman codes, with encoding and decoding vectorized across blocks."""

from __future__ import annotations

import numpy as np

from timbreline.llm.batches import find_runs

# A code must fit in a 32-bit window that starts up to seven bits before it.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits``. Symbols that never occur get length 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"{len(used_symbols)} symbols cannot have codes of at most {max_bits} bits"
        )
    symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    weights, levels = np.empty(0, np.int64), []
    for _ in range(max_bits):
        weights = np.append(
            counts[symbols], weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        )
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        levels.append(order < len(symbols))
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(symbols) - 2, len(symbols))
    for is_leaf in reversed(levels):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[symbols[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code built from code lengths. Codes are assigned in order of length, then symbol."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self.bits = int(lengths.max(initial=1))
        used_symbols = np.flatnonzero(lengths)
        symbols = used_symbols[np.argsort(lengths[used_symbols], kind="stable")]
        slot_counts = 1 << self.bits - lengths[symbols].astype(np.int64)
        # Each code is left-aligned in a 64-bit word.
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[symbols] = (np.cumsum(slot_counts) - slot_counts).astype(
            np.uint64
        ) << np.uint64(64 - self.bits)
        # Decoding table: maps each ``bits``-bit pattern to the symbol whose code prefixes it, and that code's length.
        self.table = np.zeros(1 << self.bits, np.uint32)
        self.table[: slot_counts.sum()] = np.repeat(
            symbols << 5 | lengths[symbols], slot_counts
        )

    def encode(self, symbols: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty symbol array. Return the bitstream, padded to whole bytes, and each block's bit offset."""
        lengths = self.lengths[symbols]
        if not lengths.all():
            raise ValueError("a symbol has no code")
        bit_offsets = np.cumsum(lengths, dtype=np.uint64) - lengths
        codes = self.codes[symbols]
        shifts = bit_offsets & np.uint64(63)
        first_in_word, counts = find_runs(bit_offsets >> np.uint64(6))
        words = np.append(
            np.bitwise_or.reduceat(codes >> shifts, first_in_word), np.uint64(0)
        )
        # Only the last code that starts in a word can overflow into the next word.
        last_in_word = first_in_word + counts - 1
        words[1:] |= (
            codes[last_in_word] << np.uint64(63) - shifts[last_in_word] << np.uint64(1)
        )
        num_bytes = (int(bit_offsets[-1]) + int(lengths[-1]) + 7) // 8
        return words.astype(">u8").tobytes()[:num_bytes], bit_offsets[
            ::block_size
        ].astype(np.int64)

    def decode(
        self, stream: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode the blocks at the given bit offsets. A partial final block is padded with arbitrary symbols.

        Blocks are independent, so each vectorized table lookup decodes one symbol from every block.
        """
        windows = np.ndarray(
            len(stream) + 1, ">u4", stream + bytes(4), strides=(1,)
        ).astype(np.uint32)
        symbols = np.empty((block_size, len(block_offsets)), np.uint32)
        bit_offsets = block_offsets.astype(np.int64)
        for row in symbols:
            lookahead = windows.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            self.table.take(lookahead >> 32 - self.bits, out=row, mode="clip")
            bit_offsets += row & 31
        return symbols.T.ravel() >> 5
