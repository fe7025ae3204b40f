from __future__ import annotations

import random

import duckdb
import pytest

from doorplate.llm import jobs, substrings
from doorplate.llm.substrings import remove_repeated_passages
from doorplate.operators import joins
from tests.llm.corpora import (
    with_conflicting_columns,
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def brute_force_deduplicate(rows, window):
    tokenized = [
        (
            doc_id,
            float("inf") if doc_id is None else doc_id,
            (text or "").encode().split(),
        )
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, words in sorted(tokenized, key=lambda row: row[1]):
        for i in range(len(words) - window + 1):
            first_seen.setdefault(b" ".join(words[i : i + window]), sort_key)
    for doc_id, sort_key, words in tokenized:
        duplicate_starts = [
            i
            for i in range(len(words) - window + 1)
            if first_seen[b" ".join(words[i : i + window])] < sort_key
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        yield doc_id, [
            word for i, word in enumerate(words) if i not in removed_positions
        ], len(words), len(removed_positions)


def assert_matches_brute_force(spark, rows, window, first_length):
    result = remove_repeated_passages(
        with_conflicting_columns(make_corpus(spark, rows)), window, first_length
    ).collect()
    actual = [
        (row.doc_id, (row.text or "").encode().split(), row.n_words, row.n_removed)
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_deduplicate(rows, window))
    assert all(
        row.start == "theirs" and (row.n_removed or (row.doc_id, row.text) in rows)
        for row in result
    )


def test_job_matches_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(jobs.REPEATED_PASSAGES_SQL).fetchall()
    assert sort_rows(jobs.repeated_passages(spark, corpus_dir).collect()) == sort_rows(
        expected
    )


def test_passages_near_window_length_and_edge_case_rows(spark):
    shared_words = generate_text(4, 200).split()
    rows = [
        (
            n,
            f"{generate_text(100 + n, n)}\n{' '.join(shared_words[n : 2 * n])}\t{generate_text(200 + n, 9)}",
        )
        for n in range(45, 56)
    ]
    assert_matches_brute_force(
        spark,
        [
            *rows,
            *make_edge_case_rows(),
            (20, f"{generate_text(9, 60)} {generate_text(9, 60)}"),
        ],
        50,
        13,
    )


@pytest.mark.parametrize(("window", "first_length"), [(12, 2), (9, 4), (7, 13)])
def test_small_vocabulary_without_broadcast_joins(
    spark, monkeypatch, session_settings, window, first_length
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(window)
    rows = [
        (
            rng.randrange(60),
            " ".join(rng.choices(["a", "A\u00a0b"], k=rng.randrange(40))),
        )
        for _ in range(80)
    ]
    assert_matches_brute_force(spark, rows, window, first_length)


def test_windows_are_not_aggregated_across_texts_with_duplicate_ids(spark, monkeypatch):
    original_with_owned = substrings._with_owned
    captured_dfs = []
    monkeypatch.setattr(
        substrings,
        "_with_owned",
        lambda *args: captured_dfs.append(original_with_owned(*args))
        or captured_dfs[-1],
    )
    rows = [
        (doc_id, generate_text(n, 60)) for n in range(40) for doc_id in (0, n + 1, None)
    ]
    assert_matches_brute_force(
        spark,
        [
            *rows,
            *[(0, generate_text(0, 60))] * 30,
            (50, generate_text(99, 60)),
            (None, generate_text(99, 60)),
        ],
        50,
        50,
    )
    assert [df.selectExpr("max(size(owned))").first()[0] for df in captured_dfs] == [
        11,
        11,
    ]


def test_preserves_whitespace_around_remaining_words(spark):
    deduplicated = remove_repeated_passages(
        make_corpus(spark, [(1, "x y z"), (2, " a\n\nb x  y\tz c\n")]), 3
    )
    assert deduplicated.filter("doc_id = 2").first().text == " a\n\nb c\n"


def test_no_duplicates_and_empty_input(spark):
    assert_matches_brute_force(
        spark, [(1, generate_text(1, 70)), (2, generate_text(2, 70))], 50, 13
    )
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []
