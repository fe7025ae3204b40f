"""Count byte-pair encoding (BPE) tokens without building the token sequence.

The symbols of a word form a linked list, and a heap orders adjacent pairs by merge rank. The token count
is the number of bytes minus the number of merges. It matches the length of the ``tokenizers`` library's
output for the same tokenizer file. There is no shuffle, and each task merges a distinct word only once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from doorplate.llm.texts import BoundedCache, TokenizedTexts, map_text_slices

# Byte-level vocabularies map printable bytes to themselves, and the rest to code points from U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_SYMBOL = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]
# In UTF-8, every whitespace character begins with one of these bytes.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add or overwrite ``n_bytes`` and ``n_tokens`` using a byte-level BPE tokenizer file, without truncating texts.

    BOS and EOS tokens are not added; a special token that appears in a text counts as one. Null and empty
    texts give zeros. Each row is counted independently, regardless of its id. Empty input gives empty output.
    """
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    _validate_byte_level_bpe(config)
    pairs = (
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in config["model"]["merges"]
    )
    ranks = docs.sparkSession.sparkContext.broadcast(
        {pair: rank for rank, pair in enumerate(pairs)}
    )
    special_tokens = [token["content"] for token in config["added_tokens"]]
    return docs.withColumns(
        {
            "n_bytes": F.expr("bigint(ifnull(octet_length(text), 0))"),
            "n_tokens": map_text_slices(
                partial(_TokenCounter, ranks, special_tokens), "bigint", F.col("text")
            ),
        }
    )


def count_bpe_tokens(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the symbols left in a word after repeatedly merging the lowest-ranked pair."""
    symbols: list[str | None] = [None, *word, None]
    next_index = list(range(1, len(word) + 3))
    prev_index = list(range(-1, len(word) + 1))
    get_rank = ranks.get
    pair_ranks = list(map(get_rank, pairwise(symbols)))
    heap = [(rank, left) for left, rank in enumerate(pair_ranks) if rank is not None]
    heapify(heap)
    merge_count = 0
    while heap:
        rank, left = heappop(heap)
        if pair_ranks[left] != rank:
            continue
        before, right = prev_index[left], next_index[left]
        after = next_index[left] = next_index[right]
        prev_index[after] = left
        merged = symbols[left] = symbols[left] + symbols[right]
        pair_ranks[right] = None
        merge_count += 1
        rank = pair_ranks[before] = get_rank((symbols[before], merged))
        if rank is not None:
            heappush(heap, (rank, before))
        rank = pair_ranks[left] = get_rank((merged, symbols[after]))
        if rank is not None:
            heappush(heap, (rank, left))
    return len(word) - merge_count


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "Token counts need a byte-level BPE tokenizer that leaves its text unchanged"
        )


class _TokenCounter:
    """Splits texts at boundaries that no token can cross, and caches the token count of each distinct chunk."""

    def __init__(self, ranks: Broadcast, special_tokens: list[str]):
        self._ranks = ranks.value
        self._special = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._count = BoundedCache(self._count_chunk)
        byte_values = np.arange(256)
        is_non_special = ~np.isin(byte_values, list("".join(special_tokens).encode()))
        self._letter = np.array([bytes([value]).isalpha() for value in range(256)])
        self._ends_word = (byte_values < 0x80) & ~self._letter & is_non_special
        self._starts_word = ~np.isin(
            byte_values,
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)],
        )
        self._starts_word &= is_non_special[ord(" ")]

    def __call__(self, texts: pa.Array) -> np.ndarray:
        chunks = self._chunks(texts)
        return chunks.totals(chunks.each(self._count))

    def _chunks(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts after the last letter of a word and before a word's leading space."""
        _, offsets_buffer, data_buffer = texts.buffers()
        bounds = np.frombuffer(
            offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
        )
        data = np.frombuffer(data_buffer, np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._letter[data[:-1]] & self._ends_word[data[1:]]
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & self._starts_word[data[1:]]
        is_boundary[bounds] = True
        chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        )
        return TokenizedTexts.encode(chunks, np.searchsorted(chunk_offsets, bounds))

    def _count_chunk(self, chunk: str) -> int:
        parts = self._special.split(chunk)
        count = len(parts) - 1
        for part in parts:
            if part.removeprefix(" ").isalpha():
                count += count_bpe_tokens(
                    part.encode().decode("latin-1").translate(_BYTE_TO_SYMBOL),
                    self._ranks,
                )
            else:
                count += sum(
                    count_bpe_tokens(word, self._ranks) for word, _ in self._split(part)
                )
        return count
