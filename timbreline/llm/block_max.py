"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, 2011).

Entries are split into blocks, and each posting list stores its maximum weight per block. This gives an
upper bound on each block's scores, so a query scans blocks in descending order of that bound and stops at
the first block that cannot contain a top-k entry.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from timbreline.llm.batches import slice_by_budget, spread

# Allows for floating-point rounding, which can push an upper bound below the actual score.
_SCORE_TOLERANCE = 1e-9

_QUERY_TERM_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors stored contiguously. Vector i has ``sizes[i]`` distinct ``terms`` with positive ``weights``."""

    sizes: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, index: slice | np.ndarray) -> SparseVectors:
        positions = spread(
            (np.cumsum(self.sizes) - self.sizes)[index], self.sizes[index]
        )
        return SparseVectors(
            self.sizes[index], self.terms[positions], self.weights[positions]
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the vector that each term belongs to."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def normalized(self) -> SparseVectors:
        """Return L2-normalized vectors, whose dot products are cosine similarities."""
        norms = np.sqrt(np.bincount(self.owners, self.weights**2, len(self)))
        return SparseVectors(self.sizes, self.terms, self.weights / norms[self.owners])

    def distinct(self) -> tuple[SparseVectors, np.ndarray]:
        """Return the deduplicated vectors in lexicographic order, and each original vector's index among them."""
        ends = np.cumsum(self.sizes).tolist()
        terms = self.terms.tolist()
        weights = self.weights.tolist()
        keys = [
            (tuple(terms[start:end]), tuple(weights[start:end]))
            for start, end in zip([0, *ends], ends, strict=False)
        ]
        index_by_key = dict(
            sorted({key: index for index, key in enumerate(keys)}.items())
        )
        rank_by_key = {key: rank for rank, key in enumerate(index_by_key)}
        return self[np.fromiter(index_by_key.values(), np.int64)], np.fromiter(
            map(rank_by_key.get, keys), np.int64
        )


class BlockMaxIndex:
    """An inverted index of sparse vectors with term ids in ``[0, term_count)``."""

    def __init__(
        self, entries: SparseVectors, term_count: int, block_size: int = 64
    ) -> None:
        self.block_size = block_size
        self.blocks = -(-len(entries) // block_size)
        block, slot = np.divmod(entries.owners, block_size)
        term_block_ids = entries.terms * self.blocks + block
        order = np.argsort(term_block_ids, kind="stable")
        self.slots = slot[order]
        self.weights = entries.weights[order]
        self.starts = np.append(
            0,
            np.cumsum(np.bincount(term_block_ids, minlength=term_count * self.blocks)),
        )
        self.block_max = np.zeros((term_count, self.blocks))
        np.maximum.at(self.block_max, (entries.terms, block), entries.weights)

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k entry ids and scores, highest score first, breaking ties by lowest id.

        If fewer than ``k`` entries share a term with the query, the result is padded with id -1 and score 0.
        """
        top_ids = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        for batch in slice_by_budget(queries.sizes, _QUERY_TERM_BATCH_SIZE):
            self._search(queries[batch], top_ids[batch], scores[batch])
        return top_ids, scores

    def _search(
        self, queries: SparseVectors, top_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        bounds = np.zeros((len(queries), self.blocks))
        np.add.at(
            bounds,
            queries.owners,
            self.block_max[queries.terms] * queries.weights[:, None],
        )
        active = np.arange(len(queries))
        for next_blocks in np.argsort(-bounds, axis=1).T:
            bound = bounds[active, next_blocks[active]]
            active = active[
                (bound > 0) & (bound + _SCORE_TOLERANCE >= scores[active, -1])
            ]
            if not len(active):
                return
            blocks = next_blocks[active]
            candidate_ids = np.hstack(
                [
                    top_ids[active],
                    blocks[:, None] * self.block_size + np.arange(self.block_size),
                ]
            )
            candidate_scores = np.hstack(
                [scores[active], self._score_blocks(queries[active], blocks)]
            )
            top_k = np.lexsort((candidate_ids, -candidate_scores))[
                :, : top_ids.shape[1]
            ]
            top_ids[active], scores[active] = np.take_along_axis(
                candidate_ids, top_k, 1
            ), np.take_along_axis(candidate_scores, top_k, 1)

    def _score_blocks(self, queries: SparseVectors, blocks: np.ndarray) -> np.ndarray:
        """Compute each query's exact score against every entry in its corresponding block."""
        query_ids = queries.owners
        term_block_ids = queries.terms * self.blocks + blocks[query_ids]
        sizes = self.starts[term_block_ids + 1] - self.starts[term_block_ids]
        postings = spread(self.starts[term_block_ids], sizes)
        score_indices = (
            np.repeat(query_ids * self.block_size, sizes) + self.slots[postings]
        )
        products = np.repeat(queries.weights, sizes) * self.weights[postings]
        return np.bincount(
            score_indices, products, len(queries) * self.block_size
        ).reshape(-1, self.block_size)
