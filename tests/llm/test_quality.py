from __future__ import annotations

import math
import unicodedata
import zlib

import numpy as np
import pytest

from doorplate.llm import jobs, quality
from doorplate.session import create_literal_df
from tests.expected import assert_tables_equal
from tests.llm.corpora import (
    with_conflicting_columns,
    make_corpus,
    make_edge_case_rows,
    generate_text,
)


def make_labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, label int")


@pytest.fixture(scope="module")
def mixed(spark):
    """Return documents and labels. IDs 100-159 are prose and 160-179 are deliberately corrupted prose."""
    high_quality = [(100 + n, generate_text(n, 60 + n)) for n in range(60)]
    low_quality = [
        (160 + n, generate_text(n, 70 + n).replace(" ", "### ")) for n in range(20)
    ]
    labels = [(doc_id, int(doc_id < 160)) for doc_id in range(100, 180, 2)] + [
        (101, None),
        (None, 0),
        (103, 0),
        (103, 1),
    ]
    return with_conflicting_columns(
        make_corpus(spark, high_quality + low_quality + make_edge_case_rows())
    ), make_labels(spark, labels)


def test_held_out_accuracy(spark, corpus_dir):
    scores = jobs.quality_scores(spark, corpus_dir)
    rows = scores.join(
        spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id", "left"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == row.quality
                for row in rows
                if row.held_out and row.quality is not None
            ]
        )
        > 0.97
    )


def test_bradley_terry_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights, (first, second) = np.array([2.0, -1.0, 0.0]), rng.normal(
        size=(2, 20_000, 3)
    )
    first_wins = (
        rng.random(20_000) < 1 / (1 + np.exp((second - first) @ true_weights))
    )[:, None]
    fitted_weights = quality.fit_bradley_terry(
        np.where(first_wins, first, second), np.where(first_wins, second, first)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_edge_case_rows_and_labels(mixed):
    docs, labels = mixed
    ranker = quality.fit_ranker(docs, labels)
    scored = quality.score_quality(docs, ranker).collect()
    filtered = quality.filter_by_quality(docs, ranker)
    assert all(
        row.predicted == (row.doc_id < 160)
        for row in scored
        if (row.doc_id or 0) >= 100
    )
    assert [row.score for row in scored if not (row.text or "").strip()] == [0.0] * 4
    assert [row.predicted for row in scored if row.doc_id == 5] == [1] * 3
    assert filtered.columns == docs.columns and filtered.count() == sum(
        row.predicted for row in scored
    )


def test_rejects_requested_fraction_of_documents(spark, mixed):
    docs, labels = mixed
    docs = docs.filter("doc_id >= 100")
    ranker = quality.fit_ranker(docs, labels, reject_share=0.5, max_labelled=30)
    assert 0.45 <= ranker.quantile <= 0.5
    assert quality.filter_by_quality(docs, ranker).count() == round(
        80 * (1 - ranker.quantile)
    )


def test_ranker_learns_from_pairwise_preferences(spark, mixed):
    docs, _ = mixed
    # The winner is shorter in some pairs and longer in others, so length does not predict the preference.
    preferences = [(100 + 7 * n, 179 - 2 * n) for n in range(8)] + [
        (100, 179),
        (None, 160),
        (100, 999),
        (1, 100),
    ]
    pairs = create_literal_df(spark, preferences, "winner_id bigint, loser_id bigint")
    ranker = quality.fit_ranker_to_pairs(
        docs.filter("doc_id >= 100 OR doc_id = 1"), pairs, reject_share=0.25
    )
    filtered = quality.filter_by_quality(docs.filter("doc_id >= 100"), ranker)
    assert sorted(row.doc_id for row in filtered.collect()) == list(range(100, 160))


def test_keeps_all_non_blank_texts_without_labels(spark):
    docs, empty_labels = make_corpus(
        spark, [(1, "a b"), (2, "### ###"), (3, None)]
    ), make_labels(spark, [])
    assert sorted(
        row.doc_id
        for row in quality.filter_by_quality(
            docs, quality.fit_ranker(docs, empty_labels)
        ).collect()
    ) == [1, 2]
    empty_docs = make_corpus(spark, [])
    assert (
        quality.score_quality(
            empty_docs, quality.fit_ranker(empty_docs, empty_labels)
        ).collect()
        == []
    )


def reference_features(text):
    words = [word.decode() for word in text.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))

    def has_category(chars, categories):
        return any(unicodedata.category(char)[0] in categories for char in chars)

    counts = [
        sum(min(len(word), 40) for word in words),
        sum(len(word) < 4 for word in words),
        sum(len(word) > 25 for word in words),
        sum(has_category(set(word) - set(".,;:'\"’()?-"), "PSZC") for word in words),
        sum(not has_category(word, "L") for word in words),
        sum(word.isupper() and len(word) > 1 for word in words),
        sum(has_category(word, "N") for word in words),
        sum(word[-1] in ".?" for word in words),
        min(text.count("\n"), len(words)),
        sum(word == next_word for word, next_word in zip(words, words[1:])),
        len(trigrams) - len(set(trigrams)),
    ]
    return (
        [math.log1p(len(words)), *(count / (len(words) + 10) for count in counts)]
        if words
        else None
    )


def test_features_and_scores_match_reference_implementation(spark, mixed, texts):
    docs = (
        mixed[0]
        .select("doc_id", "text")
        .union(make_corpus(spark, [(1000 + n, texts[n]) for n in range(300)]))
    )
    ranker = quality.fit_ranker(docs, mixed[1])
    scored = quality.score_quality(
        docs.withColumn("features", quality.text_features(docs["text"])), ranker
    )
    for row in scored.collect():
        expected = reference_features(row.text or "")
        assert row.features == pytest.approx(expected)
        odds = (
            7 / 3 * math.exp(math.sumprod(expected, ranker.weights) - ranker.cut)
            if expected
            else 0
        )
        assert row.score == pytest.approx(odds / (1 + odds))
    assert_tables_equal(
        quality.fit_and_score(docs, mixed[1]),
        scored.select("doc_id", "score", "predicted"),
    )
