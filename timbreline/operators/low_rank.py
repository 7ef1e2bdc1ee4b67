"""PCA for a sparse matrix with a small number of rows and any number of columns.

Uses randomized subspace iteration (Halko et al., "Finding Structure with Randomness", 2011). The
matrix stays on the executors, grouped by column. Only a thin basis is exchanged with the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbreline.sources.scratch import checkpoint

# Basis vectors per requested component. Oversampling keeps the number of passes low.
_OVERSAMPLING = 5
_PASSES = 4


def _multiply_gram(columns: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute ``A @ A.T @ basis`` by summing partial products over the columns of ``A``."""
    num_rows, basis_width = basis.shape
    columns_per_block = max(1, 2**22 // num_rows)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros((num_rows, basis_width))
        for batch in batches:
            for start in range(0, batch.num_rows, columns_per_block):
                sparse_columns = batch.column("entries").slice(start, columns_per_block)
                entries = sparse_columns.flatten()
                block = np.zeros((len(sparse_columns), num_rows))
                column_indices = np.repeat(
                    np.arange(len(sparse_columns)),
                    sparse_columns.value_lengths().to_numpy(),
                )
                block[column_indices, entries.field("row").to_numpy()] = entries.field(
                    "value"
                ).to_numpy()
                product += block.T @ (block @ basis)
        yield pa.record_batch(
            {"cell": np.arange(product.size), "value": product.ravel()}
        )

    sums = (
        columns.mapInArrow(multiply_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return sums.sort_by("cell").column(1).to_numpy().reshape(num_rows, basis_width)


def principal_scores(
    entries: DataFrame, num_rows: int, num_components: int, seed: int
) -> np.ndarray:
    """Return each row's principal component scores, given (row, column, value) entries with row < ``num_rows``."""
    scores = np.zeros((num_rows, num_components))
    columns = checkpoint(
        entries.groupBy("column").agg(
            F.collect_list(F.struct("row", "value")).alias("entries")
        )
    )
    if columns.isEmpty():
        return scores
    sketch = np.random.default_rng(seed).standard_normal(
        (num_rows, min(num_rows, _OVERSAMPLING * num_components))
    )
    for _ in range(_PASSES):
        basis = np.linalg.qr(sketch)[0]
        sketch = _multiply_gram(columns, basis - basis.mean(axis=0))
        sketch = sketch - sketch.mean(axis=0)
    singular_vectors, variances, _ = np.linalg.svd(sketch, full_matrices=False)
    leading_scores = (singular_vectors * np.sqrt(variances))[:, :num_components]
    scores[:, : leading_scores.shape[1]] = leading_scores
    return scores
