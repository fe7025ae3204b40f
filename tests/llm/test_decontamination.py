from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from doorplate.llm import decontamination, jobs, window_search
from doorplate.llm.decontamination import WINDOW_STRIDES, ContaminationConfig
from doorplate.operators import joins
from doorplate.session import create_literal_df
from tests.llm.corpora import (
    with_conflicting_columns,
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def make_benchmark(spark, rows):
    return create_literal_df(spark, rows, "item_id bigint, text string")


def brute_force_contamination(rows, items):
    """Map each contaminated document ID to (matching item count, best item ID, best similarity)."""

    def get_shingles(text):
        words = re.findall(r"\w+", text)
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    item_index = {
        item_id: (set(get_shingles(text)), len(get_shingles(text)))
        for item_id, text in items
    }
    item_frequency = Counter(
        shingle for item_shingles, _ in item_index.values() for shingle in item_shingles
    )
    contaminated = {}

    def sum_weights(shingles):
        return sum(1 / item_frequency[shingle] for shingle in sorted(shingles))

    for doc_id, text in rows:
        doc_shingles, matches = get_shingles(text), []
        for item_id, (item_shingles, size) in item_index.items():
            if not item_shingles.isdisjoint(doc_shingles):
                similarity = max(
                    sum_weights(item_shingles.intersection(doc_shingles[i : i + size]))
                    for i in range(len(doc_shingles))
                ) / sum_weights(item_shingles)
                matches += [(-similarity, item_id)] * (similarity >= 0.8)
        if matches:
            contaminated[doc_id] = (
                len(matches),
                min(matches)[1],
                pytest.approx(-min(matches)[0]),
            )
    return contaminated


def collect_contaminated(spark, rows, items, config=ContaminationConfig()):
    flagged = decontamination.flag_contaminated(
        make_corpus(spark, rows), make_benchmark(spark, items), config
    )
    return {
        row.doc_id: (row.n_items, row.item_id, row.similarity)
        for row in flagged.collect()
        if row.contaminated
    }


def test_job_flags_exactly_the_documents_quoting_a_benchmark_item(
    spark, corpus_dir, texts
):
    def normalise(text):
        return f" {' '.join(re.findall(r'\w+', text.upper()))} "

    items = [
        normalise(text)
        for text in pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    expected = {
        doc_id: sum(item in words for item in items)
        for doc_id, words in zip(texts, map(normalise, texts.values()))
    }
    rows = jobs.benchmark_contamination(spark, corpus_dir).collect()
    assert (
        any(expected.values()) and {row.doc_id: row.n_items for row in rows} == expected
    )
    assert all(
        row.contaminated == bool(row.n_items) == (row.similarity >= 0.8) for row in rows
    )


def test_flags_copies_of_any_length_or_offset_and_edited_copies(spark):
    items = {
        length: generate_text(1000 + length, length)
        for length in (12, 14, 18, 33, 50, 67, 300)
    }
    rows = [
        (
            1000 * length + offset,
            f"{generate_text(offset, offset)} {text.upper().replace(' ', ',\n')} {generate_text(7, offset % 2)}",
        )
        for length, text in items.items()
        for offset in range(9)
    ]
    edited = items[300].split()
    edited[100], edited[200:202] = "changed", ["shorter"]
    shuffled = random.Random(0).sample(items[50].split(), 50)
    clean_rows = [
        (11, " ".join(items[67].split()[:45])),
        (12, " ".join(shuffled)),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [*rows, (300_999, " ".join(edited)), *clean_rows])
    )
    benchmark = make_benchmark(
        spark, [*items.items(), (999, items[12]), (1, None), (2, ""), (3, "one")]
    )
    flagged = decontamination.flag_contaminated(docs, benchmark).collect()
    clean_rows.remove((4, "one"))
    assert sort_rows(row[:2] for row in flagged if not row.contaminated) == sort_rows(
        clean_rows
    )
    for row in (row for row in flagged if row.contaminated):
        assert (row.item_id, row.n_items, row.item) == (
            3 if row.doc_id == 4 else row.doc_id // 1000,
            1,
            "theirs",
        )
        assert row.similarity == pytest.approx(
            285 / 296 if row.doc_id == 300_999 else 1
        )


def test_truncated_and_edited_quotes_of_every_length_match_brute_force(spark):
    # The benchmark items and their perturbed quotes are synthetic.
    rng, quotes = random.Random(0), []
    items = [
        *((length, generate_text(2000 + length, length)) for length in range(5, 81)),
        (99, f"{generate_text(99, 7)} " * 6),
    ]
    for _, text in items:
        words = text.split()
        max_trim = (len(words) - 4) // 5
        for i in rng.choices(range(len(words)), k=3):
            prefix, suffix = words[:i], words[i:]
            quotes += [
                words[: len(words) - max_trim],
                words[max_trim:],
                words[max_trim + 1 :],
                suffix + prefix,
            ]
            quotes += [
                [*prefix, "changed", *suffix[1:]],
                [*prefix, "added", *suffix],
                prefix + suffix[1:],
            ]
            quotes += [[*prefix, *["apart"] * len(words), *suffix]]
    rows = [
        (
            n,
            f"{generate_text(n, rng.randrange(90))} {' '.join(q)} {generate_text(n, n % 7)}",
        )
        for n, q in enumerate(quotes)
    ]
    expected = brute_force_contamination(rows, items)
    actual = collect_contaminated(spark, rows, items)
    assert len(rows) / 2 < len(expected) < len(rows)
    assert (
        collect_contaminated(spark, rows, items, ContaminationConfig(exact=True))
        == expected
    )
    assert actual == {doc_id: expected[doc_id] for doc_id in actual} and len(
        actual
    ) >= 0.98 * len(expected)
    assert all(
        doc_id in actual for doc_id in expected if doc_id % 8 < 3
    ), "a quote that is only clipped is never missed"


def test_candidates_come_only_from_hamming_search(spark, monkeypatch):
    original_search = window_search.hamming_matches
    rows = [(1, generate_text(1, 30))]
    monkeypatch.setattr(
        decontamination,
        "hamming_matches",
        lambda *args: original_search(*args).limit(0),
    )
    assert (
        collect_contaminated(spark, rows, rows)
        == {}
        != brute_force_contamination(rows, rows)
    )


def test_similarity_uses_full_length_of_very_long_item(spark):
    words = generate_text(1, 40_004, 10**6).split()
    rows = [
        (1, f"{generate_text(2, 777)} {' '.join(words[4000:])}"),
        (2, " ".join(words[9000:])),
    ]
    assert collect_contaminated(spark, rows, [(1, " ".join(words))]) == {1: (1, 1, 0.9)}


def test_common_short_item_is_reported_without_dropping_documents(spark, corpus_dir):
    # The benchmark items and the quiz text are synthetic.
    docs = jobs.read_documents(spark, corpus_dir).select("doc_id", "text")
    docs = docs.union(make_corpus(spark, [(-1, "Quiz: name three moons.")] * 50))
    benchmark = make_benchmark(spark, [(1, "the"), (2, "No."), (3, "Name three moons")])
    flagged = decontamination.flag_contaminated(docs, benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in flagged if row.contaminated} == {
        (-1, 3)
    }
    for row in flagged:
        assert row.n_short_items == len(
            {"the", "no", "moons"} & set(re.findall(r"[^\W_]+", row.text.lower()))
        )
    assert (
        decontamination.drop_contaminated(docs, benchmark).count() == len(flagged) - 50
    )


def test_flags_short_quote_covering_most_of_the_shingle_weight(spark):
    items = [
        (n, f"{generate_text(0, 60)} {generate_text(n, 10)}") for n in range(1, 60)
    ]
    rows = [(1, " ".join(items[6][1].split()[-14:]))]
    assert (
        collect_contaminated(spark, rows, items)
        == brute_force_contamination(rows, items)
        != {}
    )


def test_items_shorter_than_a_shingle_require_full_match(spark):
    # These questions are synthetic.
    short_questions = [
        "Photosynthesis?",
        "define entropy",
        "name three moons",
        "who built this bridge",
        "哪颗行星的卫星最多，为什么？",
    ]
    items = [*enumerate(short_questions), (9, generate_text(9, 20))]
    quotes = [
        *items,
        *(
            (
                10 + n,
                f"{generate_text(n, 30)}: {text.upper()} {generate_text(n, n % 2)}",
            )
            for n, text in items[:-1]
        ),
    ]
    clean_rows = [
        (20, "who built this"),
        (21, "name three small moons"),
        (22, "entropy define"),
        (23, "redefine entropy"),
    ]
    assert collect_contaminated(spark, quotes + clean_rows, items) == {
        doc_id: (1, doc_id % 10, 1.0) for doc_id, _ in quotes
    }


def test_drops_rows_by_text_not_id_when_broadcast_is_disabled(
    spark, monkeypatch, session_settings
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(window_search, "INDEX_BYTES", 0)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    item = "which planet has most moons"
    clean_rows = [(1, "which planet has rings"), (None, None), (2, "")]
    docs = with_conflicting_columns(
        make_corpus(
            spark, [(1, item), (1, item), (None, f"Quiz: {item}?"), *clean_rows]
        )
    )
    clean_df = decontamination.drop_contaminated(
        docs, make_benchmark(spark, [(None, item)])
    )
    assert clean_df.columns == docs.columns and sort_rows(
        row[:2] for row in clean_df.collect()
    ) == sort_rows(clean_rows)


def test_shingles_shared_by_all_items_are_downweighted(spark):
    preamble = generate_text(0, 90)
    benchmark = make_benchmark(
        spark, [(n, f"{preamble} {generate_text(n, 10)}") for n in range(1, 20)]
    )
    docs = make_corpus(
        spark,
        [
            (1, f"{preamble} {generate_text(99, 10)}"),
            (2, f"{preamble} {generate_text(7, 10)}"),
        ],
    )
    flagged = decontamination.flag_contaminated(docs, benchmark).select(
        "doc_id", "n_items", "item_id"
    )
    assert sort_rows(flagged.collect()) == [(1, 0, None), (2, 1, 7)]


def test_window_fingerprints_match_reference_simhash(spark):
    words = generate_text(0, 80, 40).split()
    strides = dict.fromkeys(WINDOW_STRIDES.keys() - {1}, 3)
    windows = window_search.window_fingerprints(
        create_literal_df(spark, [(words,)], "words array<string>"), strides
    )
    hashes = [xxh64_intdigest(word.encode(), 42) for word in words]
    for i, word in enumerate(words[:-1]):
        if len(word) < 4:
            hashes[i] = xxh64_intdigest(words[i + 1].encode(), hashes[i])
    full_windows = [
        row for row in windows.collect() if row.start + row.size <= len(words)
    ]
    assert {row.size for row in full_windows} == set(strides)
    for start, size, fingerprint in full_windows:
        bit_counts = [
            sum(value >> bit & 1 for value in hashes[start : start + size])
            for bit in range(64)
        ]
        assert fingerprint % 2**64 == sum(
            (2 * count > size) << bit for bit, count in enumerate(bit_counts)
        )


@pytest.mark.parametrize(
    "radius, index_bytes", [(3, 2**20), (7, 1000), (7, 0), (9, 2**20)]
)
def test_index_finds_every_fingerprint_within_hamming_radius(
    spark, monkeypatch, radius, index_bytes
):
    monkeypatch.setattr(window_search, "INDEX_BYTES", index_bytes)
    rng = random.Random(radius)
    bit_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 13)) for n in range(2000)
    ]
    rows = [(n, 5, (mask + 2**63) % 2**64 - 2**63) for n, mask in enumerate(bit_masks)]
    windows = create_literal_df(spark, rows, "start int, size int, fingerprint bigint")
    targets = create_literal_df(spark, [(5, 0)], "size int, fingerprint bigint")
    matched_starts = {
        row.start
        for row in window_search.hamming_matches(windows, targets, radius).collect()
    }
    assert matched_starts == {n for n in range(2000) if n % 13 <= radius}


def test_empty_tables(spark):
    docs = make_corpus(spark, [(1, generate_text(1, 20))])
    benchmark = make_benchmark(spark, [(1, generate_text(1, 20))])
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 1
    assert decontamination.flag_contaminated(docs.limit(0), benchmark).collect() == []
