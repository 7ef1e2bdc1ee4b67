import heapq
import os
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_edge_case_documents, generate_text, table
from tests.rows import to_multiset
from timbreline.llm import defaults, queries, tokenizing
from timbreline.llm.huffman import CanonicalCode, compute_code_lengths
from timbreline.llm.token_files import (
    TokenFile,
    TokenFormat,
    read_token_files,
    write_token_files,
)
from timbreline.llm.tokenizing import Encoder, Tokenizer

SMALL_FILE_FORMAT = TokenFormat(
    end_id=1, max_code_bits=12, block_tokens=16, shard_tokens=30_000, file_tokens=4000
)
ROWS = [
    (number, generate_text(number, 5 * number)) for number in range(100)
] + make_edge_case_documents()


@pytest.fixture(scope="module")
def encoder():
    return Encoder(
        Path(defaults.tokenizer().path).read_text("utf-8"), word_by_word=True
    )


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6))
@settings(deadline=None, max_examples=40)
def test_length_limited_code_is_optimal(counts):
    codes = [
        code
        for code in product((1, 2, 3), repeat=len(counts))
        if sum(2.0**-bits for bits in code) <= 1
    ]
    lengths = compute_code_lengths(np.array(counts), 3)
    assert tuple(lengths) in codes and np.dot(lengths, counts) == min(
        np.dot(code, counts) for code in codes
    )


def test_code_matches_huffman_cost_when_length_limit_is_not_binding():
    counts = np.random.default_rng(0).integers(1, 500, 300)
    heap, huffman_bits = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        huffman_bits += merged
    assert compute_code_lengths(counts, 24) @ counts == huffman_bits
    with pytest.raises(ValueError):
        compute_code_lengths(counts, 8)


def test_codes_are_canonical():
    stream, checkpoints = CanonicalCode(np.array([3, 0, 1, 3, 2], np.uint8)).encode(
        np.array([2, 4, 0, 3]), 2
    )
    assert stream == bytes([0b0_10_110_11, 0b1_0000000]) and checkpoints.tolist() == [
        0,
        3,
    ]


@given(
    st.lists(st.integers(0, 29), min_size=1, max_size=300),
    st.integers(1, 9),
    st.integers(5, 24),
)
@settings(deadline=None)
def test_blocks_decode_independently(symbols, block_size, max_bits):
    code = CanonicalCode(compute_code_lengths(2 ** np.arange(30), max_bits))
    stream, checkpoints = code.encode(np.array(symbols), block_size)
    reversed_blocks = code.decode(stream, checkpoints[::-1], block_size).reshape(
        -1, block_size
    )
    assert reversed_blocks[::-1].ravel()[: len(symbols)].tolist() == symbols


@given(
    st.lists(
        st.text() | st.text(" \t\n\x1c\x85\xa0'sdAΣİé×ß1.,!)<|"),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=300)
def test_word_by_word_encoding_matches_full_text_encoding(encoder, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "_REMEMBERED_WORDS", 40)
        [(_, ids)] = encoder.encode(pa.record_batch({"text": texts}), "text")
    assert ids.to_pylist() == [
        reference_token_ids(encoder.tokenizer, text)[:-1] for text in texts
    ]


def test_word_by_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        Encoder(
            Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8"),
            word_by_word=True,
        )


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_token_files_round_trip_all_documents_in_order(
    spark, tmp_path, name, word_by_word
):
    docs_df = table(spark, ROWS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    manifest = write_token_files(
        docs_df, str(tmp_path), Tokenizer(path, word_by_word), SMALL_FILE_FORMAT
    ).collect()
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    tokenizer = tokenizers.Tokenizer.from_file(path)
    assert to_multiset(
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in actual
    ) == to_multiset((row[0], *reference_token_ids(tokenizer, row[1])) for row in ROWS)
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in ROWS), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]
    assert (
        max(file.shard for file in manifest) > 0
        and max(file.part for file in manifest) > 0
    )
    first_file = TokenFile(pa.OSFile(str(tmp_path / min(manifest).name)))
    assert (
        first_file.read(1003, 77).tobytes()
        == b"".join(row.ids for row in actual)[4 * 1003 : 4 * 1080]
    )


def test_empty_table_writes_no_files(spark, tmp_path):
    assert write_token_files(
        table(spark, []), str(tmp_path), defaults.tokenizer(), SMALL_FILE_FORMAT
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_tokenizer(data, encoder):
    docs = (
        defaults.table(data.spark, data.folder, "documents").orderBy("doc_id").collect()
    )
    ids = [
        np.array(reference_token_ids(encoder.tokenizer, doc.text), "<u4")
        for doc in docs
    ]
    expected = zip(
        (doc.doc_id for doc in docs),
        [0, *accumulate(map(len, ids))],
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert to_multiset(queries.token_id_files(data.spark, data.folder)) == to_multiset(
        expected
    )
