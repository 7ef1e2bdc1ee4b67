"""Store documents as Huffman-coded token ids, in files that support random access by token offset.

All files share one canonical code, built from corpus-wide token frequencies. File layout, with all
numbers little-endian:

    bit stream    the codes of all ids, most significant bit first
    u8 × symbols  the code lengths
    i64 × blocks  the bit offset of each block of ids
    documents     per document: i64 doc_id, u8 non-null flag for doc_id, i64 token count
    trailer       i64 stream bytes, symbols, documents, ids per block; then the 8 bytes "HUFFIDS1"
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timbreline.llm.batches import pack_binary, slice_by_budget, unpack_binary
from timbreline.llm.huffman import CanonicalCode, compute_code_lengths
from timbreline.llm.rows import doc_id, nulls_last, with_offset
from timbreline.llm.shard_files import (
    read_files,
    read_manifest,
    compute_sort_ranges,
    write_files,
)
from timbreline.llm.text import null_to_empty
from timbreline.llm.tokenizing import Tokenizer
from timbreline.sources import files
from timbreline.sources.parquet import read_parquet
from timbreline.sources.scratch import get_checkpoint_folder

_MAGIC = b"HUFFIDS1"
_TRAILER_FORMAT = "<4q8s"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])

_ENCODE_BATCH_BLOCKS = 128
_DECODE_BATCH_TOKENS = 1 << 21


@dataclass(frozen=True)
class TokenFormat:
    """``end_id`` terminates every document. Each task writes about ``shard_tokens``, in files of about ``file_tokens``."""

    end_id: int
    max_code_bits: int = 18
    block_tokens: int = 1024
    shard_tokens: int = 1 << 24
    file_tokens: int = 1 << 28


class TokenFile:
    """Random-access reader for an open token file."""

    def __init__(self, source: pa.NativeFile) -> None:
        trailer_offset = source.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = source.read_at(struct.calcsize(_TRAILER_FORMAT), trailer_offset)
        stream_bytes, num_symbols, num_documents, self.block_tokens, magic = (
            struct.unpack(_TRAILER_FORMAT, trailer)
        )
        if magic != _MAGIC:
            raise ValueError("not a file of token ids")
        footer = source.read_at(trailer_offset - stream_bytes, stream_bytes)
        documents_offset = len(footer) - num_documents * _DOCUMENT_DTYPE.itemsize
        self.source = source
        self.code = CanonicalCode(np.frombuffer(footer[:num_symbols], np.uint8))
        self.checkpoints = np.append(
            np.frombuffer(footer[num_symbols:documents_offset], "<i8"), 8 * stream_bytes
        )
        self.documents = np.frombuffer(footer[documents_offset:], _DOCUMENT_DTYPE)
        self.n_tokens = int(self.documents["n_tokens"].sum())

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` ids from token offset ``start``. Only the blocks containing them are fetched and decoded."""
        if not 0 <= start <= start + count <= self.n_tokens:
            raise IndexError(f"the file has {self.n_tokens} ids")
        first_block, offset_in_block = divmod(start, self.block_tokens)
        bit_offsets = self.checkpoints[
            first_block : -(-(start + count) // self.block_tokens) + 1
        ]
        start_byte = int(bit_offsets[0]) // 8
        end_byte = -(-int(bit_offsets[-1]) // 8)
        ids = self.code.decode(
            self.source.read_at(end_byte - start_byte, start_byte),
            bit_offsets[:-1] - 8 * start_byte,
            self.block_tokens,
        )
        return ids[offset_in_block : offset_in_block + count]


def _write_token_file(
    sink: pa.NativeFile,
    rows: Iterator[dict[str, Any]],
    code: CanonicalCode,
    dtype: np.dtype,
    layout: TokenFormat,
) -> int:
    documents, checkpoints, buffer, num_tokens = [], [], bytearray(), 0
    chunk_bytes = _ENCODE_BATCH_BLOCKS * layout.block_tokens * dtype.itemsize

    def flush_chunk() -> None:
        stream, bit_offsets = code.encode(
            np.frombuffer(buffer[:chunk_bytes], dtype), layout.block_tokens
        )
        checkpoints.append(bit_offsets + 8 * sink.tell())
        sink.write(stream)
        del buffer[:chunk_bytes]

    for row in rows:
        documents.append(
            (row["doc_id"] or 0, row["doc_id"] is not None, row["n_tokens"])
        )
        buffer += row["ids"]
        num_tokens += row["n_tokens"]
        while len(buffer) >= chunk_bytes:
            flush_chunk()
        if num_tokens >= layout.file_tokens:
            break
    if buffer:
        flush_chunk()
    trailer = struct.pack(
        _TRAILER_FORMAT,
        sink.tell(),
        len(code.lengths),
        len(documents),
        layout.block_tokens,
        _MAGIC,
    )
    for section in (
        code.lengths,
        np.concatenate(checkpoints).astype("<i8"),
        np.array(documents, _DOCUMENT_DTYPE),
    ):
        sink.write(section.tobytes())
    sink.write(trailer)
    return num_tokens


def _tokenize_documents(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, dtype: np.dtype
) -> DataFrame:
    get_encoder = tokenizer.on_executors(docs.sparkSession)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids in get_encoder().encode(batch, "text"):
                offsets = ids.offsets.to_numpy().astype(np.int64)
                terminated_ids = np.insert(
                    ids.values.to_numpy().astype(dtype), offsets[1:], end_id
                )
                token_columns = np.diff(offsets) + 1, pack_binary(
                    terminated_ids, offsets[:-1] + np.arange(len(rows))
                )
                yield pa.record_batch(
                    [rows["doc_id"], rows["tie"], *token_columns],
                    ["doc_id", "tie", "n_tokens", "ids"],
                )

    texts = docs.select(
        doc_id(),
        F.xxhash64(null_to_empty("text")).alias("tie"),
        null_to_empty("text").alias("text"),
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, tie long, n_tokens long, ids binary"
    )


def _count_token_frequencies(
    tokenized: DataFrame, num_symbols: int, dtype: np.dtype
) -> np.ndarray:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(num_symbols, np.int64)
        for batch in batches:
            for chunk in slice_by_budget(
                batch["n_tokens"].to_numpy(), _DECODE_BATCH_TOKENS
            ):
                frequencies += np.bincount(
                    unpack_binary(batch["ids"][chunk], dtype)[0], minlength=num_symbols
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(frequencies), "seen": frequencies[frequencies > 0]}
        )

    partial_counts = tokenized.select("n_tokens", "ids").mapInArrow(
        count_tokens, "id long, seen long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("seen").alias("seen")).toArrow()
    counts = np.zeros(num_symbols, np.int64)
    counts[totals["id"].to_numpy()] = totals["seen"].to_numpy()
    return counts


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: Tokenizer, layout: TokenFormat
) -> DataFrame:
    """Tokenize each text in full and write the ids in ``doc_id`` order. Returns the manifest, with token counts.

    A null or empty text produces only the end id, and a document is never split across files. Null ids sort
    last; rows with duplicate ids are all written, with a hash of the text as the tiebreaker. Other columns
    are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    sort_cols = ["rank", "tie"]
    num_symbols = max(tokenizer.vocabulary_size, layout.end_id + 1)
    dtype = np.dtype("<u2" if num_symbols <= 1 << 16 else "<u4")
    tokenized = _tokenize_documents(docs, tokenizer, layout.end_id, dtype)
    with files.temporary_folder(
        spark, get_checkpoint_folder(spark), "timbreline-token-ids"
    ) as temp_folder:
        # Token ids contain few repeated sequences, so only a codec with entropy coding compresses them.
        tokenized.write.parquet(f"{temp_folder}/rows", compression="zstd")
        staged = read_parquet(
            spark, tokenized.schema, f"{temp_folder}/rows"
        ).withColumn("rank", nulls_last("doc_id"))
        code_lengths = compute_code_lengths(
            _count_token_frequencies(staged, num_symbols, dtype), layout.max_code_bits
        )
        ranges = compute_sort_ranges(
            staged, sort_cols, F.col("n_tokens"), layout.shard_tokens
        )
        partitioned = ranges.assign(staged, "shard").repartitionById(
            len(ranges), "shard"
        )

        def write_records(sink: pa.NativeFile, rows: Iterator[dict[str, Any]]) -> int:
            return _write_token_file(
                sink, rows, CanonicalCode(code_lengths), dtype, layout
            )

        return write_files(
            partitioned.sortWithinPartitions("shard", *sort_cols),
            folder,
            ".ids",
            write_records,
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) for every document in a token dataset.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian 32-bit integers.
    """

    def parse_file(
        source: pa.NativeFile, entry: dict[str, Any]
    ) -> Iterator[pa.RecordBatch]:
        file = TokenFile(source)
        token_counts = file.documents["n_tokens"].copy()
        offsets = np.cumsum(token_counts) - token_counts
        doc_ids = pa.array(
            file.documents["doc_id"].copy(), mask=~file.documents["has_id"]
        )
        for chunk in slice_by_budget(token_counts, _DECODE_BATCH_TOKENS):
            base_offset = int(offsets[chunk.start])
            ids = pack_binary(
                file.read(base_offset, int(token_counts[chunk].sum())).astype(
                    "<u4", copy=False
                ),
                offsets[chunk] - base_offset,
            )
            columns = [
                doc_ids[chunk],
                entry["start"] + offsets[chunk],
                token_counts[chunk],
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    manifest = with_offset(
        read_manifest(spark, folder), [], "shard", ["part"], F.col("n_items"), "start"
    )
    return read_files(
        manifest,
        folder,
        parse_file,
        "doc_id long, start long, n_tokens long, ids binary",
    )
