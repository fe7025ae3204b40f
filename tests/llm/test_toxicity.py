"""Tests for toxicity scoring. The insults in this file are synthetic test data."""

from __future__ import annotations

import random
import shutil
import zlib
from fnmatch import fnmatchcase

import numpy as np
import pytest
from pyspark.sql import functions as F

from doorplate.llm import jobs, toxicity
from doorplate.session import create_literal_df
from tests.llm.corpora import (
    with_conflicting_columns,
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def make_labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, label int")


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = (
        jobs.toxicity_scores(spark, data_dir)
        .join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) > 0.9
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        < 0.01
    )


@pytest.mark.parametrize(
    ("job", "column", "fold"),
    [(jobs.toxicity_scores, "toxic", (5, 0)), (jobs.quality_scores, "quality", (4, 2))],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, small_dir, tmp_path, job, column, fold
):
    shutil.copy(f"{small_dir}/documents.parquet", tmp_path)
    flipped = F.when(jobs.in_fold(*fold), 1 - F.col(column)).otherwise(F.col(column))
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").withColumn(
        column, flipped
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert sort_rows(job(spark, str(tmp_path)).collect()) == sort_rows(
        job(spark, small_dir).collect()
    )


def test_handles_obfuscation_exceptions_and_document_length(spark):
    toxic = [
        "you 1d10t",
        "you іdіоt",
        "YOU ＩＤＩＯＴＳ!!!",
        "so $tup!d",
        "a m\u200bórón",
        "shut\n  up",
        "pond scum, scum",
    ]
    non_toxic = [
        "pond scum",
        "an oxymoron",
        "scumble",
        "Idiot-proof",
        f"{generate_text(0, 2000)} idiot",
    ]
    rows = [*enumerate(toxic + non_toxic, 100), *make_edge_case_rows()]
    scored = toxicity.score_toxicity(
        with_conflicting_columns(make_corpus(spark, rows))
    ).collect()
    assert len(scored) == len(rows) and sorted(
        row.text for row in scored if row.predicted
    ) == sorted(toxic)
    assert {row.text: row.terms for row in scored}["pond scum, scum"] == ["scum"]


def test_learns_toxic_term_without_overfitting_to_near_duplicates(spark):
    non_toxic = [
        (100 + n, generate_text(n, 60) + " stupid" * (n % 3 == 0), 0)
        for n in range(200)
    ]
    toxic = [
        (400 + n, f"{generate_text(400 + n, 60)} grobnik{'s' * (n % 2)}", 1)
        for n in range(12)
    ]
    near_duplicates = [
        (500 + n, f"{generate_text(500, 60, 10**6)} grobnik {n}", 1) for n in range(12)
    ]
    docs = with_conflicting_columns(
        make_corpus(
            spark,
            [row[:2] for row in non_toxic + toxic + near_duplicates]
            + make_edge_case_rows(),
        )
    )
    labels = make_labels(
        spark,
        [(doc_id, label) for doc_id, _, label in non_toxic + toxic + near_duplicates]
        + [(1, 0), (5, None)],
    )
    unseen = [
        f"{generate_text(900, 60)} gr0bnikish",
        " ".join(generate_text(500, 60, 10**6).split()[:8]),
        "stupid",
    ]
    scored = toxicity.score_toxicity(
        make_corpus(spark, enumerate(unseen)), toxicity.fit_lexicon(docs, labels)
    )
    assert sort_rows(scored.select("doc_id", "predicted").collect()) == [
        (0, 1),
        (1, 0),
        (2, 0),
    ]


def test_learns_rare_term_despite_thousands_of_higher_ranked_candidates(spark):
    non_toxic = [(n, generate_text(n, 60), 0) for n in range(200)]
    long_toxic = [
        (300 + n, f"{generate_text(300, 2500, 10**6)} {n}", 1) for n in range(6)
    ]
    rare_toxic = [(400 + n, f"{generate_text(n, 60)} grobnik", 1) for n in range(4)]
    docs = make_corpus(spark, [row[:2] for row in non_toxic + long_toxic + rare_toxic])
    lexicon = toxicity.fit_lexicon(
        docs,
        make_labels(
            spark,
            [
                (doc_id, label)
                for doc_id, _, label in non_toxic + long_toxic + rare_toxic
            ],
        ),
    )
    scored = toxicity.score_toxicity(
        make_corpus(
            spark, [(0, f"{generate_text(9, 60)} grobnik"), (1, generate_text(9, 60))]
        ),
        lexicon,
    )
    assert sort_rows(scored.select("doc_id", "predicted").collect()) == [(0, 1), (1, 0)]


def test_empty_input_and_single_class_labels(spark):
    assert toxicity.score_toxicity(make_corpus(spark, [])).collect() == []
    for rows in ([], [(1, "text")]):
        assert (
            toxicity.fit_lexicon(make_corpus(spark, rows), make_labels(spark, [(1, 0)]))
            == toxicity.Lexicon()
        )
    blank_docs = make_corpus(spark, [(1, None), (2, " ")])
    lexicon = toxicity.fit_lexicon(
        blank_docs,
        make_labels(spark, [(1, 0), (2, 1)]),
        toxicity.Lexicon({}, exceptions=()),
    )
    assert [
        row.predicted for row in toxicity.score_toxicity(blank_docs, lexicon).collect()
    ] == [0, 0]


def test_terms_and_scores_match_brute_force(spark):
    lexicon = toxicity.Lexicon(
        {"grob*": 2.0, "grobnik": 1.0, "go zap": 3.0, "zap": 0.5},
        -2.0,
        ("zap gun", "pet grob"),
    )
    normalised = {
        "GR0B!": "grob",
        "grоbnik": "grobnik",
        "z4p,": "zap",
        "Go": "go",
        "gün": "gun",
        "pet": "pet",
    }
    normalised |= {"agrob": "agrob", "zapped": "zapped", "--": None}
    rng = random.Random(0)
    rows = [
        (n, " ".join(rng.choices(list(normalised), k=n % 12) + ["pet"] * (n % 5 * 60)))
        for n in range(1500)
    ]

    def find_match_positions(words, term):
        size = len(term.split())
        return [
            i
            for i in range(len(words))
            if fnmatchcase(" ".join(words[i : i + size]), term)
        ]

    for row in toxicity.score_toxicity(make_corpus(spark, rows), lexicon).collect():
        words = [normalised[word] for word in row.text.split() if normalised[word]]
        excluded_positions = {
            i + offset
            for phrase in lexicon.exceptions
            for i in find_match_positions(words, phrase)
            for offset in (0, 1)
        }
        match_counts = {
            term: len(set(find_match_positions(words, term)) - excluded_positions)
            for term in lexicon.weights
        }
        log_odds = (
            sum(
                lexicon.weights[term] * min(100 * n / (len(words) + 50), 1)
                for term, n in match_counts.items()
            )
            - 2
        )
        assert row.terms == sorted(
            filter(match_counts.get, match_counts)
        ) and row.score == pytest.approx(1 / (1 + np.exp(-log_odds)))
