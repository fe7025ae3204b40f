"""Encode text with the ``tokenizers`` library into little-endian uint32 token ids."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from itertools import batched
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from doorplate.llm.texts import TokenizedTexts, prefix_sums, to_string_list

ID_BYTES = 4
REMEMBERED_BYTES = 32 * 2**20
_WORDS_PER_CALL = 64
# A case- or whitespace-sensitive tokenizer encodes this text differently as a whole than word by word.
_PROBE_TEXT = "A Word,  it's 12 3.\n\nÉtés (x) - DON'T\tstop. e.g., so"


class Encoder:
    """Text encoder that caches token ids per word if the tokenizer is case- and whitespace-insensitive."""

    def __init__(self, description: str):
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(description)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._marks = "".join(
            char for char in punctuation if char not in added_token_chars
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())
        self._by_word = self._encode_by_word(pa.array([_PROBE_TEXT])) == [
            self._ids(_PROBE_TEXT).tobytes()
        ]

    def encode(self, texts: pa.Array) -> Iterable[bytes]:
        if self._by_word:
            return self._encode_by_word(texts)
        return (self._ids(text).tobytes() for text in to_string_list(texts))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        """Encode word by word. Words that differ only in case or trailing punctuation share a cache entry."""
        tokenized = TokenizedTexts.of(texts)
        parts = self._part_from_marks(tokenized.vocabulary)
        ids = self._remembered(
            pc.if_else(pc.utf8_is_alpha(parts), pc.ascii_lower(parts), parts)
        )
        return to_string_list(
            tokenized.joined(pc.binary_join_element_wise(ids[::2], ids[1::2], b""), b"")
        )

    def _part_from_marks(self, words: pa.Array) -> pa.Array:
        """Split each word in two, where the second part is any trailing punctuation after a Latin letter."""
        stripped = pc.ascii_rtrim(words, self._marks)
        prefix_lengths = pc.binary_length(
            pc.if_else(
                pc.match_substring_regex(stripped, "[A-Za-zÀ-ÖØ-öø-ÿ]$"),
                stripped,
                words,
            )
        )
        offsets = (
            prefix_sums(pc.binary_length(words).to_numpy())
            .astype(np.int32)
            .repeat(2)[:-1]
        )
        offsets[1::2] += prefix_lengths.to_numpy()
        return pa.StringArray.from_buffers(
            2 * len(words), pa.py_buffer(offsets), words.buffers()[2]
        )

    def _remembered(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids via the cache. A full cache evicts its newer half, which has the rarer words."""
        if self._words.nbytes + self._word_ids.nbytes > REMEMBERED_BYTES:
            self._words, self._word_ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._word_ids)
            )
        encoded = words.dictionary_encode()
        cache_hits = pc.index_in(self._words, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[cache_hits.drop_null()] = pc.indices_nonzero(
            cache_hits.is_valid()
        )
        is_alpha = pc.utf8_is_alpha(encoded.dictionary).to_numpy(zero_copy_only=False)
        word_chunks = [self._words]
        id_chunks = [self._word_ids]
        for mask, batch_size in [(is_alpha, _WORDS_PER_CALL), (~is_alpha, 1)]:
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[cache_misses] = sum(map(len, word_chunks)) + np.arange(
                len(cache_misses)
            )
            word_chunks.append(encoded.dictionary.take(cache_misses))
            id_chunks += map(
                self._each, batched(to_string_list(word_chunks[-1]), batch_size)
            )
        self._words, self._word_ids = pa.concat_arrays(word_chunks), pa.concat_arrays(
            id_chunks
        )
        return self._word_ids.take(cache_indices[encoded.indices])

    def _each(self, words: Sequence[str]) -> pa.Array:
        """Encode words in one call and split on end-of-word tokens. Encode them individually if the counts differ."""
        ids = self._ids(" ".join(words))
        word_ends = (
            self._ends_word[ids].nonzero()[0] + 1 if len(words) > 1 else [len(ids)]
        )
        if len(word_ends) != len(words):
            return pa.array([self._ids(word).tobytes() for word in words])
        offsets = ID_BYTES * np.concatenate([[0], word_ends], dtype=np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | Path
) -> Callable[[], Encoder]:
    """Return a getter for the per-worker encoder. The encoder and its word cache live as long as the broadcast."""
    broadcast = spark.sparkContext.broadcast(
        {"description": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["description"])
        return broadcast.value["encoder"]

    return get_encoder
