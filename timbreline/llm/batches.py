"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

_ROW_BATCH_SIZE = 256


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Yield rows as dictionaries, converting them in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch.slice(start, _ROW_BATCH_SIZE).to_pylist()


def to_record_batches(
    rows: Iterable[dict[str, Any]], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Convert dictionaries to Arrow record batches. Inverse of ``iter_records``."""
    row_iter = iter(rows)
    arrow_schema = to_arrow_schema(schema)
    while chunk := list(islice(row_iter, _ROW_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(chunk, arrow_schema)


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``budget``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + budget, "right")),
        )
        yield slice(start, stop)
        start = stop


def spread(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive identical rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def pack_binary(items: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack an array's raw bytes into Arrow binary values, split at the item indices in ``starts``."""
    offsets = np.append(starts, len(items)).astype(np.int32) * np.int32(items.itemsize)
    return pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(items.tobytes())],
    )


def unpack_binary(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array and the item count of each value. Inverse of ``pack_binary``."""
    array = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(array)], array), pa.scalar(b"", array.type)
    )[0]
    sizes = (
        pc.binary_length(array).to_numpy().astype(np.int64) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(joined.as_buffer(), dtype), sizes
