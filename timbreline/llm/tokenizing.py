"""Tokenize text inside Spark tasks with the Hugging Face ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from timbreline.llm.batches import slice_by_budget

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

_BATCH_BYTES = 16 << 20
_WORDS_PER_CALL = 64
_REMEMBERED_WORDS = 2_000_000

_LETTER_THEN_PUNCTUATION = "([A-Za-zÀ-ÖØ-öø-ÿ])([.,!?;:])"

# Word-by-word mode is allowed only if it produces the same ids as full-text tokenization on this sample.
_PROBE_TEXT = "The quick brown fox,  it's said, jumps\nover the lazy dog!? Déjà vu: 42."


def _encode_distinct_pieces(
    texts: pa.Array, encode_pieces: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Split texts on whitespace, encode each distinct piece once, and reassemble the token ids per text."""
    pieces = pc.ascii_split_whitespace(texts)
    dict_encoded = pieces.flatten().dictionary_encode()
    ids = encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)


class Encoder:
    """A loaded tokenizer that encodes without adding special tokens, truncating or padding."""

    def __init__(self, tokenizer_json: str, word_by_word: bool) -> None:
        # Disable parallelism by default, since each task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self.word_by_word = word_by_word
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], _TOKEN_IDS_TYPE)
        if word_by_word and self._by_word(pa.array([_PROBE_TEXT])) != self._whole(
            pa.array([_PROBE_TEXT])
        ):
            raise ValueError("this tokenizer does not work word by word")

    def encode(
        self, rows: pa.RecordBatch, text_col: str
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Yield chunks of ``rows`` with the token ids of ``text_col``, which must not contain nulls."""
        for chunk in slice_by_budget(
            pc.binary_length(rows[text_col]).to_numpy(), _BATCH_BYTES
        ):
            texts = rows[chunk][text_col].cast(pa.string())
            yield rows[chunk], (
                self._by_word(texts) if self.word_by_word else self._whole(texts)
            )

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self.tokenizer.encode_batch_fast([text.as_py()], add_special_tokens=False)[
                0
            ]
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings],
            _TOKEN_IDS_TYPE,
        )

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        def encode_words(words: pa.Array) -> pa.ListArray:
            spaced = pc.replace_substring_regex(
                words, _LETTER_THEN_PUNCTUATION, r"\1 \2"
            )
            return _encode_distinct_pieces(spaced, self._look_up)

        return _encode_distinct_pieces(texts, encode_words)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, tokenizing only cache misses."""
        if len(self.known_words) > _REMEMBERED_WORDS:
            # Frequent words are cached early, so keep the older half and evict the rest.
            self.known_words = self.known_words[: _REMEMBERED_WORDS // 2]
            self.known_ids = self.known_ids[: _REMEMBERED_WORDS // 2]
        word_idx = pc.index_in(self.known_words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        is_plain = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words)).to_numpy(
            zero_copy_only=False
        )
        plain_misses = np.flatnonzero((cache_idx < 0) & is_plain)
        other_misses = np.flatnonzero((cache_idx < 0) & ~is_plain)
        misses = np.append(plain_misses, other_misses)
        cache_idx[misses] = len(self.known_words) + np.arange(len(misses))
        new_ids = self._tokenize_plain(
            words.take(plain_misses).to_pylist()
        ), self._tokenize(words.take(other_misses).to_pylist())
        self.known_words = pa.concat_arrays([self.known_words, words.take(misses)])
        self.known_ids = pa.concat_arrays([self.known_ids, *new_ids])
        return self.known_ids.take(cache_idx)

    def _tokenize_plain(self, words: list[str]) -> pa.ListArray:
        """Pass words containing only a-z directly to the model, as they need no normalization or pre-tokenization."""
        model = self.tokenizer.model
        ids = []
        offsets = [0]
        for tokens in map(model.tokenize, words):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, np.uint32)
        )

    def _tokenize(self, words: list[str]) -> pa.ListArray:
        ids, word_ids = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL]
            encoding = self.tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            word_ids += [start + word_id for word_id in encoding.word_ids]
        offsets = np.searchsorted(word_ids, np.arange(len(words) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.array(ids, np.uint32))


@dataclass(frozen=True)
class Tokenizer:
    """A reference to a tokenizer's JSON file, which only needs to be readable from the driver.

    Set ``word_by_word`` if the tokenizer splits on whitespace, discards it, and splits punctuation from the
    preceding letters. Each distinct word is then tokenized once per worker, which produces the same ids
    several times faster.
    """

    path: str
    word_by_word: bool = False

    @property
    def vocabulary_size(self) -> int:
        """The maximum token id plus one."""
        return max(tokenizers.Tokenizer.from_file(self.path).get_vocab().values()) + 1

    def on_executors(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Broadcast the tokenizer and return a getter for the per-worker encoder, which is cached across tasks."""
        broadcast = spark.sparkContext.broadcast(
            {"settings": (Path(self.path).read_text("utf-8"), self.word_by_word)}
        )

        def get_encoder() -> Encoder:
            # A worker deserializes a broadcast value once, and frees it when a task no longer uses it.
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = Encoder(*broadcast.value["settings"])
            return broadcast.value["encoder"]

        return get_encoder
