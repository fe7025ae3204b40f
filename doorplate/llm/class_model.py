"""Score texts with a class-based n-gram language model (Brown et al. 1992).

A token's probability is P(class | preceding classes) * P(token | class). Transitions are interpolated with
lower-order models (Witten and Bell 1991). Emissions use add-one smoothing, with a single entry for all
out-of-vocabulary words, so the next-token probabilities always sum to 1.

The vocabulary grows with the corpus and is never truncated. The most frequent words would skew a join, so they
are looked up in a broadcast variable. The remaining tokens are joined to the vocabulary, with identical results.
Texts are encoded as one byte per token, which is then used to count transitions and compute scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.llm.texts import prefix_sums, iter_text_slices
from doorplate.llm.word_classes import (
    END_CLASS,
    POOL,
    ClusteringOptions,
    cluster_words,
    get_most_frequent_words,
    distributed_bincount,
    concat_binary_values,
    lookup_word_indices,
    tokenize_batches,
)
from doorplate.sources.storage import materialise, release_materialised

# Maximum number of words to broadcast. Each is at most 64 bytes long.
BROADCAST_WORDS = 500_000
_MAX_TRANSITIONS = 2**21


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``transitions`` has one axis per n-gram position; ``masses`` holds smoothed token counts per class."""

    vocabulary: DataFrame
    tokens: int
    masses: np.ndarray
    transitions: np.ndarray


def fit_and_score(
    docs_df: DataFrame,
    is_training: Column,
    order: int = 3,
    clustering: ClusteringOptions = ClusteringOptions(),
) -> tuple[ClassModel, DataFrame]:
    """Fit a model on the rows where ``is_training`` is true and return it with the ``score_texts`` output for all rows.

    If there are no training rows, every token is out of vocabulary and has probability 1.
    """
    if order < 1 or clustering.classes**order > _MAX_TRANSITIONS:
        raise ValueError(f"Cannot hold {order}-grams of {clustering.classes} classes")
    vocabulary_df = cluster_words(docs_df.filter(is_training), clustering)
    class_totals = np.eye(clustering.classes)[POOL]
    num_tokens = 0
    for word_class, token_count, vocab_size in (
        vocabulary_df.groupBy("word_class").agg(F.sum("count"), F.count("*")).collect()
    ):
        class_totals[word_class] += token_count + vocab_size
        num_tokens += token_count
    encoded_df = _encode_texts(docs_df, vocabulary_df, is_training)
    shape = (clustering.classes,) * order
    ngram_counts = distributed_bincount(
        encoded_df.filter("is_training").select("classes"),
        partial(_iter_batch_ngram_ids, shape),
        np.prod(shape),
    )
    model = ClassModel(
        vocabulary_df,
        num_tokens,
        class_totals,
        smooth_ngram_counts(
            ngram_counts.reshape(shape), class_totals / class_totals.sum()
        ),
    )
    return model, _score_encoded_texts(encoded_df, model)


def score_texts(docs_df: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    Scores are log10 probabilities of the whole text, regardless of length. ``base_score`` uses a unigram model with
    add-one smoothing. Null or empty text is scored as just the end token. Rows are scored independently, so null
    and duplicate ids are safe. No other columns are read or returned, and empty input produces empty output.
    """
    return _score_encoded_texts(
        _encode_texts(docs_df, model.vocabulary, F.lit(False)), model
    )


def smooth_ngram_counts(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Return Witten-Bell smoothed P(class | history). More distinct successors give the lower order more weight."""
    if counts.ndim == 1:
        return prior
    num_successors = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (
        counts + num_successors * smooth_ngram_counts(counts.sum(axis=0), prior)
    ) / (counts.sum(axis=-1, keepdims=True) + num_successors)


def _encode_texts(
    docs_df: DataFrame, vocabulary_df: DataFrame, is_training: Column
) -> DataFrame:
    """Encode each text as its token ``classes``, with ``n_known`` and the sum of the tokens' smoothed ``log_counts``."""
    common = docs_df.sparkSession.sparkContext.broadcast(
        get_most_frequent_words(vocabulary_df, BROADCAST_WORDS)
    )
    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"),
        is_training.alias("is_training"),
        F.col("text").cast("string"),
    )
    partially_encoded_df = materialise(
        texts_df.mapInArrow(
            partial(_encode_common_words, common),
            "doc_id bigint, is_training boolean, classes binary, n_known bigint, log_counts double,"
            " others array<struct<place: int, word: string>>",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    common.unpersist()
    rare_words_df = (
        partially_encoded_df.selectExpr("row", "inline(others)")
        .join(vocabulary_df.hint("merge"), "word")
        .repartition("row")
        .groupBy("row")
        .agg(
            F.expr("collect_list(struct(place, word_class)) AS found"),
            F.expr("sum(log10(count + 1)) AS more"),
        )
    )
    encoded_df = materialise(
        partially_encoded_df.drop("others")
        .join(rare_words_df.hint("merge"), "row", "left")
        .select(
            "doc_id",
            "is_training",
            F.arrow_udf(_fill_rare_word_classes, "binary")("classes", "found").alias(
                "classes"
            ),
            F.expr("n_known + ifnull(array_size(found), 0) AS n_known"),
            F.expr("log_counts + ifnull(more, 0) AS log_counts"),
        )
    )
    release_materialised(partially_encoded_df)
    return encoded_df


def _encode_common_words(
    common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode texts with the broadcast vocabulary, treating all other words as unknown and listing them in ``others``."""
    words = common.value["word"].combine_chunks()
    classes = np.append(common.value["word_class"], POOL).astype(np.uint8)
    log_counts = np.log10(np.append(common.value["count"], 0) + 1)
    for batch, tokens in tokenize_batches(batches):
        word_indices = lookup_word_indices(words, tokens.vocabulary, len(words))[
            tokens.codes
        ]
        rare_indices = np.flatnonzero(word_indices == len(words))
        rare_offsets = np.searchsorted(rare_indices, tokens.bounds)
        positions = (
            rare_indices - np.repeat(tokens.bounds[:-1], np.diff(rare_offsets))
        ).astype(np.int32)
        rare_words = pa.StructArray.from_arrays(
            [positions, tokens.vocabulary.take(tokens.codes[rare_indices])],
            ["place", "word"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "is_training": batch["is_training"],
                "classes": _serialise_classes(classes[word_indices], tokens.bounds),
                "n_known": tokens.counts - np.diff(rare_offsets),
                "log_counts": np.add.reduceat(
                    log_counts[word_indices], tokens.bounds[:-1]
                ),
                "others": pa.ListArray.from_arrays(rare_offsets, rare_words),
            }
        )


def _serialise_classes(class_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(class_ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _deserialise_classes(classes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(concat_binary_values(classes), np.uint8).copy(), prefix_sums(
        pc.binary_length(classes).to_numpy()
    )


def _fill_rare_word_classes(classes: pa.Array, found: pa.Array) -> pa.Array:
    class_ids, offsets = _deserialise_classes(classes)
    positions, word_classes = found.flatten().flatten()
    class_ids[
        np.repeat(offsets[:-1], found.value_lengths().fill_null(0))
        + positions.to_numpy()
    ] = word_classes.to_numpy()
    return _serialise_classes(class_ids, offsets)


def _iter_ngram_ids(
    shape: tuple[int, ...], classes: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of texts, yield the id of the n-gram ending at each token and the start offset of each text."""
    for row_slice in iter_text_slices(classes):
        class_ids, offsets = _deserialise_classes(classes[row_slice])
        ngram_ids = class_ids.astype(np.int64)
        lagged_classes = class_ids
        for lag in range(1, len(shape)):
            lagged_classes = np.roll(lagged_classes, 1)
            lagged_classes[offsets[:-1]] = END_CLASS
            ngram_ids += lagged_classes * np.int64(shape[0] ** lag)
        yield ngram_ids, offsets[:-1]


def _iter_batch_ngram_ids(
    shape: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    return (
        ngram_ids
        for batch in filter(len, batches)
        for ngram_ids, _ in _iter_ngram_ids(shape, batch["classes"])
    )


def _score_encoded_texts(encoded_df: DataFrame, model: ClassModel) -> DataFrame:
    # The emission probability is (count + 1) / smoothed class total. ``log_counts`` already covers the numerator.
    ngram_scores = np.log10(
        np.where(model.masses > 0, model.transitions, 1) / np.maximum(model.masses, 1)
    )

    def sum_ngram_scores(classes: pa.Array) -> pa.Array:
        sums = [
            np.add.reduceat(ngram_scores.ravel()[ngram_ids], offsets)
            for ngram_ids, offsets in _iter_ngram_ids(ngram_scores.shape, classes)
        ]
        return pa.array(np.concatenate(sums))

    return encoded_df.select(
        "doc_id",
        F.expr("bigint(length(classes)) AS n_tokens"),
        "n_known",
        (F.col("log_counts") - F.length("classes") * log10(model.masses.sum())).alias(
            "base_score"
        ),
        (
            F.col("log_counts") + F.arrow_udf(sum_ngram_scores, "double")("classes")
        ).alias("score"),
    ).withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
