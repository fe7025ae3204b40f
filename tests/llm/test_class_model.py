"""Tests for the class-based language model. The toy grammar and its sentences are synthetic."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from doorplate.llm import class_model, jobs, word_classes
from doorplate.llm.class_model import fit_and_score, score_texts
from doorplate.llm.word_classes import END, END_CLASS, POOL, ClusteringOptions
from tests.expected import assert_rows_equal, assert_tables_equal, connect
from tests.llm.corpora import (
    with_conflicting_columns,
    make_corpus,
    make_edge_case_rows,
    generate_text,
)

WORD_CLASS_SIZES = {"det": 3, "noun": 60, "verb": 40, "adverb": 20}


def generate_sentences(seed, count):
    rng = random.Random(seed)
    return " ".join(
        f"{pos_tag}{int(n * rng.random() ** 2)}"
        for _ in range(count)
        for pos_tag, n in WORD_CLASS_SIZES.items()
    )


def tokens(text):
    return [
        word.decode()
        for word in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    ] + [END]


def brute_force_scores(rows, training_texts, word_to_class):
    """Yield the expected score rows, computed only from the texts and the word-to-class mapping."""
    counts = Counter(token for text in training_texts for token in tokens(text))
    class_counts = Counter({POOL: 1})
    transition_counts = defaultdict(Counter)
    for word, count in counts.items():
        class_counts[word_to_class[word]] += count + 1

    def iter_class_trigrams(text):
        classes = [
            END_CLASS,
            END_CLASS,
            *(word_to_class.get(token, POOL) for token in tokens(text)),
        ]
        return zip(tokens(text), classes, classes[1:], classes[2:])

    for _, first, second, third in (
        trigram for text in training_texts for trigram in iter_class_trigrams(text)
    ):
        transition_counts[first, second][third] += 1
        transition_counts[second,][third] += 1

    def probability(token, first, second, third):
        class_prob = class_counts[third] / class_counts.total()
        for successors in (
            transition_counts[second,],
            transition_counts[first, second],
        ):
            class_prob = (successors[third] + max(len(successors), 1) * class_prob) / (
                successors.total() + max(len(successors), 1)
            )
        return class_prob * (counts[token] + 1) / class_counts[third]

    for doc_id, text in rows:
        doc_tokens, score = tokens(text), sum(
            math.log10(probability(*trigram)) for trigram in iter_class_trigrams(text)
        )
        base_score = sum(
            math.log10((counts[token] + 1) / class_counts.total())
            for token in doc_tokens
        )
        yield doc_id, len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), base_score, score, 10 ** (-score / len(doc_tokens))


def test_job_matches_sql_unigram_baseline_and_beats_it_on_held_out_texts(
    spark, corpus_dir, texts
):
    database = connect(corpus_dir)
    held_out = [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts]
    database.register("folds", pa.table({"doc_id": list(texts), "held_out": held_out}))
    scores = jobs.language_model_scores(spark, corpus_dir)
    assert_tables_equal(
        scores.drop("score", "perplexity"),
        pa.table(database.sql(jobs.UNIGRAM_SCORES_SQL)),
    )
    assert (
        scores.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.1
    )


@pytest.mark.parametrize("broadcast_words", [0, 50, 500_000])
def test_edge_case_rows_match_brute_force_for_any_broadcast_limit(
    spark, monkeypatch, session_settings, broadcast_words
):
    monkeypatch.setattr(class_model, "BROADCAST_WORDS", broadcast_words)
    monkeypatch.setattr(word_classes, "SLICE_BYTES", 3000)
    monkeypatch.setattr(word_classes, "_COUNT_BITS", 15)
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    rows = [
        *make_edge_case_rows(),
        *((n, generate_sentences(n, 30)) for n in range(10, 60)),
        (9, "ONE É é one\x1f\x0bunseen"),
    ]
    is_training = F.expr("doc_id % 3 != 0 AND count = 'theirs'")
    model, scores = fit_and_score(
        with_conflicting_columns(make_corpus(spark, rows)),
        is_training,
        clustering=ClusteringOptions(8, 40),
    )
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 3
    ]
    vocabulary = model.vocabulary.collect()
    assert_rows_equal(
        (row[:2] for row in vocabulary),
        Counter(t for text in training_texts for t in tokens(text)).items(),
    )
    assert_rows_equal(
        scores,
        brute_force_scores(
            rows, training_texts, {row.word: row.word_class for row in vocabulary}
        ),
    )


def test_common_and_rare_words_cluster_by_part_of_speech_and_word_order_affects_perplexity(
    spark,
):
    docs = make_corpus(spark, [(n, generate_sentences(n, 20)) for n in range(200)])
    model, _ = fit_and_score(
        docs, F.lit(True), clustering=ClusteringOptions(classes=8, leaders=60)
    )
    tags_by_class = defaultdict(set)
    for row in model.vocabulary.collect():
        tags_by_class[row.word_class].add(row.word.rstrip("0123456789"))
    assert (
        model.vocabulary.count() == 124
        and POOL not in tags_by_class
        and {len(tags) for tags in tags_by_class.values()} == {1}
    )
    assert np.allclose(model.transitions.sum(axis=-1), 1)

    fluent_text = generate_sentences(999, 20)
    eval_texts = [
        fluent_text,
        " ".join(random.Random(0).sample(fluent_text.split(), 80)),
        generate_text(0, 80),
    ]
    fluent, shuffled, out_of_vocab = (
        score_texts(make_corpus(spark, enumerate(eval_texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert 10 * fluent.perplexity < min(shuffled.perplexity, out_of_vocab.perplexity)


def test_exchange_clustering_converges_to_local_optimum():
    sequence = np.random.default_rng(0).zipf(1.3, 3000) % 25
    bigrams = np.zeros((25, 25))
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)

    def log_likelihood(classes):
        class_ids = classes[sequence].tolist()
        bigram_counts = Counter(zip(class_ids[-1:] + class_ids, class_ids))
        unigram_counts = Counter(class_ids)
        return sum(
            n * math.log(n / unigram_counts[a] / unigram_counts[b])
            for (a, b), n in bigram_counts.items()
        )

    assignments = word_classes.run_exchange_clustering(bigrams, 6, 100)
    moves = (
        np.where(np.arange(25) == word, target, assignments)
        for word in range(2, 25)
        for target in range(2, 6)
    )
    assert max(map(log_likelihood, moves)) == pytest.approx(
        log_likelihood(assignments), abs=1e-6
    )
    assert log_likelihood(assignments) > log_likelihood(
        word_classes.run_exchange_clustering(bigrams, 6, 0)
    )


def test_handles_empty_input_and_empty_training_set(spark):
    assert fit_and_score(make_corpus(spark, []), F.lit(True))[1].collect() == []
    model, scores = fit_and_score(
        make_corpus(spark, [(1, "a b"), (2, None)]), F.lit(False)
    )
    assert model.tokens == 0
    assert_rows_equal(scores, [(1, 3, 0, 0.0, 0.0, 1.0), (2, 1, 0, 0.0, 0.0, 1.0)])
