from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doorplate.llm import jobs
from doorplate.llm.token_counts import count_tokens, count_bpe_tokens
from tests.llm.corpora import (
    with_conflicting_columns,
    make_corpus,
    sort_rows,
    make_edge_case_rows,
)

FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    "|>",
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u2003",
    "\u3000",
    "'s",
    "'ll",
    "'S",
    "'",
    "a",
    "the",
    "The",
    "é",
    "e\u0301",
    "ß",
    "42",
    "²",
    ".",
    ",",
    "!!",
    "日本",
    "😀",
    "\x00",
    "\ufeff",
]


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_job_matches_reference_tokenizer(spark, corpus_dir, texts, library):
    expected = [
        (doc_id, len(text.encode()), library(text), library(text) > 1024)
        for doc_id, text in texts.items()
    ]
    assert sort_rows(
        jobs.document_token_counts(spark, corpus_dir).collect()
    ) == sort_rows(expected)


def test_edge_case_rows_and_unicode_match_reference_tokenizer(
    spark, tokenizer_dir, library
):
    rng = random.Random(0)
    unicode_chars = [
        chr(code_point)
        for code_point in range(0, 0x33000)
        if not 0xD800 <= code_point < 0xE000
    ]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(12)))) for n in range(5000)
    ]
    rows.append((9, " a".join(unicode_chars)))
    counts = count_tokens(
        with_conflicting_columns(make_corpus(spark, rows)),
        tokenizer_dir / "byte_bpe_50k.json",
    )
    expected = [
        (doc_id, len((text or "").encode()), library(text), "theirs")
        for doc_id, text in rows
    ]
    assert sort_rows(
        counts.select("doc_id", "n_bytes", "n_tokens", "count").collect()
    ) == sort_rows(expected)


@given(
    st.text("ab", max_size=30),
    st.permutations([("a", "a"), ("a", "b"), ("aa", "a"), ("b", "ab"), ("ab", "ab")]),
)
def test_heap_based_bpe_matches_linear_scan(word, merges):
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    symbols = list(word)
    while candidates := [
        (ranks[pair], i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    assert count_bpe_tokens(word, ranks) == len(symbols)


def test_empty_input_and_unsupported_tokenizer(spark, tokenizer_dir):
    assert (
        count_tokens(
            make_corpus(spark, []), tokenizer_dir / "byte_bpe_50k.json"
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_corpus(spark, []), tokenizer_dir / "word_bpe_49k.json")
