from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, batched, combinations
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doorplate.llm import jobs, packing, token_ids
from doorplate.session import create_literal_df
from tests.llm.corpora import (
    with_conflicting_columns,
    make_corpus,
    sort_rows,
    make_edge_case_rows,
)
from tests.llm.test_token_counts import FRAGMENTS


def expected_pieces(tokenizer_file, rows, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def count_gapless_sequences(rows, capacity) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


def test_job_pieces_match_reference_tokenizer_and_use_at_most_one_extra_sequence(
    spark, corpus_dir, texts, tokenizer_dir
):
    rows = jobs.packed_sequences(spark, corpus_dir).collect()
    pieces = expected_pieces(tokenizer_dir / "word_bpe_49k.json", texts.items(), 4096)
    assert sort_rows(row[:5] for row in rows) == sort_rows(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    assert (
        count_gapless_sequences(rows, 4096)
        <= ceil(sum(row.length for row in rows) / 4096) + 1
    )


def test_edge_case_rows_round_trip_across_many_shards(spark, tokenizer_dir):
    tokenizer_file = tokenizer_dir / "word_bpe_49k.json"
    pieces = packing.tokenise_and_split(
        with_conflicting_columns(make_corpus(spark, make_edge_case_rows())),
        tokenizer_file,
        300,
        1,
    )
    packed = packing.pack_pieces(
        pieces.selectExpr("*", "1 AS _spare", "2 AS key", "3 AS offset"), 300, 100
    )
    expected = list(expected_pieces(tokenizer_file, make_edge_case_rows(), 300))
    assert sort_rows(row[:5] for row in packed.collect()) == sort_rows(expected)
    count_gapless_sequences(packed.collect(), 300)
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in packing.assemble_sequences(packed).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 300])
    ]
    assert sort_rows(unpacked) == sort_rows((piece[0], piece[4]) for piece in expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_on_edge_case_text(
    tokenizer_dir, name, monkeypatch
):
    monkeypatch.setattr(token_ids, "REMEMBERED_BYTES", 20_000)
    rng = random.Random(1)
    fragments = [*FRAGMENTS, "<|ENDOFTEXT|>", "İ", "ΟΣ", "J\u030c", "क़", "ǅ"]
    samples = [
        "".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(5000)
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    encoder = token_ids.Encoder((tokenizer_dir / name).read_text())
    encoded = [
        ids
        for batch in batched(samples, 100)
        for ids in encoder.encode(pa.array(batch))
    ]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(samples, add_special_tokens=False)
    ]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


@given(st.lists(st.integers(1, 40), max_size=9), st.integers(0, 60))
def test_subset_sum_is_optimal(lengths, capacity):
    length_counts = Counter(lengths)
    selected = packing.find_best_subset_sum(
        sorted(length_counts), length_counts, capacity
    )
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert Counter(selected) <= length_counts and sum(selected) == max(
        total for total in subset_sums if total <= capacity
    )


def test_minimum_slack_packing_beats_first_fit_decreasing():
    assert list(packing.minimum_slack_bins([4, 4, 3, 3, 3, 3], 10)) == [
        [4, 3, 3],
        [4, 3, 3],
    ]


def test_handles_empty_input_and_rejects_invalid_lengths(spark, tokenizer_dir):
    assert jobs.packing_plan(make_corpus(spark, []), str(tokenizer_dir)).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            create_literal_df(spark, [(0,), (None,), (11,), (10,)], "length int"), 10
        )
