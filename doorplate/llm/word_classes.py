"""Count every word in a corpus and assign it a class using exchange clustering (Kneser and Ney 1993).

Each word is moved to the class that maximises the corpus likelihood under a class bigram model. All counts cover
the full corpus, and the vocabulary stays in a DataFrame, so its size is not limited.

1. The most frequent words (``leaders``) dominate the class counts, so they are reassigned sequentially until
   convergence, using a fixed-size bigram count matrix. Meanwhile, all other words share the default class ``POOL``.
2. The remaining words are then reassigned in parallel, based on the classes of all their neighbours. A word leaves
   ``POOL`` only if the gain exceeds the cost of encoding a class, so one chance occurrence is rarely enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.llm.texts import TokenizedTexts, prefix_sums, iter_text_slices
from doorplate.session import task_count
from doorplate.sources.storage import materialise, release_materialised

# End-of-text token. Words never contain whitespace, so it cannot collide with one.
END = "\n"
# Reserved classes: one for END alone, and a default for unknown words and words with no clear class.
END_CLASS, POOL = 0, 1

SLICE_BYTES = 2**23
_MAX_COMMON_WORD_LENGTH = 64
_COUNT_BITS = 23


@dataclass(frozen=True)
class ClusteringOptions:
    """``classes`` includes the two reserved classes. ``leaders`` is the number of words reassigned sequentially."""

    classes: int = 32
    leaders: int = 1000
    most_sweeps: int = 20

    def __post_init__(self) -> None:
        if not 3 <= self.classes <= 256:
            raise ValueError(f"There must be 3 to 256 classes, not {self.classes}")


def cluster_words(
    docs: DataFrame, clustering: ClusteringOptions = ClusteringOptions()
) -> DataFrame:
    """Return a materialised table of ``word``, ``count`` and ``word_class`` for each distinct token in ``text``.

    A null text is treated as empty and yields only ``END``. Texts are not deduplicated. Empty input returns no rows.
    """
    texts_df = docs.select(F.col("text").cast("string"))
    partial_counts_df = texts_df.mapInArrow(_count_words, "word string, count bigint")
    counts_df = materialise(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    top_words = get_most_frequent_words(
        counts_df.filter(F.col("word") != END), clustering.leaders
    )["word"].to_pylist()
    release_materialised(counts_df)
    # The first two indices are reserved for END and a null placeholder for all other words.
    leaders = pa.array([END, None, *top_words], pa.string())
    size = len(top_words) + 2
    bigrams = distributed_bincount(
        texts_df, partial(_encode_leader_bigrams, leaders), size**2
    ).reshape(size, size)
    classes = run_exchange_clustering(
        bigrams, clustering.classes, clustering.most_sweeps
    )

    schema = "word string, neighbours binary"
    neighbours_df = texts_df.mapInArrow(
        partial(_count_neighbour_classes, leaders, classes, clustering.classes), schema
    )
    sorted_df = neighbours_df.repartition(
        task_count(docs.sparkSession), "word"
    ).sortWithinPartitions("word")
    gains = _approximate_neighbour_gains(
        aggregate_class_bigrams(bigrams, classes, clustering.classes)
    )
    reassign_words = partial(_reassign_remaining_words, leaders, classes, gains)
    return materialise(
        sorted_df.mapInArrow(
            reassign_words, "word string, count bigint, word_class int"
        )
    )


def tokenize_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    """Yield each batch slice with the tokens of its ``text``: ASCII-lowercased words, with ``END`` after each text."""
    for batch in filter(len, batches):
        texts = batch["text"].cast(pa.string()).fill_null("")
        for row_slice in iter_text_slices(texts, SLICE_BYTES):
            tokenized = TokenizedTexts.of(pc.ascii_lower(texts[row_slice]))
            vocabulary = pa.concat_arrays([tokenized.vocabulary, pa.array([END])])
            codes = np.insert(
                tokenized.codes, tokenized.bounds[1:], len(tokenized.vocabulary)
            )
            yield batch[row_slice], TokenizedTexts(
                vocabulary, codes, tokenized.bounds + np.arange(len(tokenized.bounds))
            )
        pa.default_memory_pool().release_unused()


def get_most_frequent_words(vocabulary: DataFrame, max_words: int) -> pa.Table:
    """Return up to ``max_words`` short words by descending count. Each log-frequency bucket is kept or dropped whole."""
    short_words_df = vocabulary.filter(
        f"octet_length(word) <= {_MAX_COMMON_WORD_LENGTH}"
    )
    bucket = F.expr("floor(16 * log2(count))")
    bucket_sizes = sorted(
        short_words_df.groupBy(bucket).count().collect(), reverse=True
    )
    cutoff_index = np.searchsorted(
        np.cumsum([size for _, size in bucket_sizes]), max_words, side="right"
    )
    top_words = short_words_df.filter(
        bucket
        > (bucket_sizes[cutoff_index][0] if cutoff_index < len(bucket_sizes) else -1)
    ).toArrow()
    return top_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ).combine_chunks()


def lookup_word_indices(
    vocabulary: pa.Array, words: pa.Array, absent: int
) -> np.ndarray:
    """Return the index of each word in ``vocabulary``, or ``absent`` if it is not found."""
    return pc.index_in(words, vocabulary.cast(words.type)).fill_null(absent).to_numpy()


def distributed_bincount(
    df: DataFrame,
    get_bin_indices: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Count how often ``get_bin_indices`` yields each index in ``range(size)`` across all rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (
                np.bincount(indices, minlength=size)
                for indices in get_bin_indices(batches)
            ),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        df.mapInArrow(count_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(size)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def aggregate_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, size: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    membership = np.eye(size)[classes]
    return membership.T @ bigrams @ membership


def run_exchange_clustering(
    bigrams: np.ndarray, size: int, max_sweeps: int
) -> np.ndarray:
    """Assign classes until no single move improves the likelihood, up to ``max_sweeps``. Words 0 and 1 are fixed."""
    classes = np.concatenate(
        [[END_CLASS, POOL], 2 + np.arange(len(bigrams) - 2) % (size - 2)]
    )
    class_bigrams = aggregate_class_bigrams(bigrams, classes, size)
    for _ in range(max_sweeps):
        prev_classes = classes.copy()
        for word in range(2, len(bigrams)):
            old_class = classes[word]
            self_count = bigrams[word, word]
            left, right = (
                np.bincount(classes, counts, size)
                for counts in (bigrams[:, word], bigrams[word])
            )
            left[old_class] -= self_count
            right[old_class] -= self_count
            _update_class_counts(class_bigrams, old_class, -left, -right, -self_count)
            gains = _log_likelihood_gains(class_bigrams, left, right, self_count)
            best_class = 2 + gains[2:].argmax()
            classes[word] = (
                old_class
                if np.isclose(gains[best_class], gains[old_class], rtol=1e-12)
                else best_class
            )
            _update_class_counts(class_bigrams, classes[word], left, right, self_count)
        if np.array_equal(classes, prev_classes):
            break
    return classes


def _update_class_counts(
    class_bigrams: np.ndarray,
    target_class: int,
    left: np.ndarray,
    right: np.ndarray,
    self_count: float,
) -> None:
    class_bigrams[:, target_class] += left
    class_bigrams[target_class] += right
    class_bigrams[target_class, target_class] += self_count


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    """Return the change in ``n log n`` when an integer-valued ``increment`` is added to the counts."""
    return increment * np.log(np.maximum(counts + increment, 1)) + counts * np.log1p(
        increment / np.maximum(counts, 1)
    )


def _log_likelihood_gains(
    class_bigrams: np.ndarray, left: np.ndarray, right: np.ndarray, self_count: float
) -> np.ndarray:
    """Return the log-likelihood gain from adding an unassigned word to each class."""
    diagonal = class_bigrams.diagonal()
    within = (
        _n_log_n_delta(diagonal, left + right + self_count)
        - _n_log_n_delta(diagonal, left)
        - _n_log_n_delta(diagonal, right)
    )
    between = _n_log_n_delta(class_bigrams, left[:, None]).sum(axis=0) + _n_log_n_delta(
        class_bigrams, right
    ).sum(axis=1)
    return (
        between
        + within
        - 2 * _n_log_n_delta(class_bigrams.sum(axis=1) + left, right.sum() + self_count)
    )


def _approximate_neighbour_gains(class_bigrams: np.ndarray) -> np.ndarray:
    """Return first-order gains per left, then right, neighbour class. Assumes word counts are far below class counts."""
    totals = class_bigrams.sum(axis=1) + 1
    pmi = np.log((class_bigrams + 1) / (np.outer(totals, totals) / totals.sum() + 1))
    return np.vstack([pmi, pmi.T])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, tokens in tokenize_batches(batches):
        yield pa.record_batch(
            {"word": tokens.vocabulary, "count": np.bincount(tokens.codes)}
        )


def _encode_leader_bigrams(
    leaders: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield flat bigram indices. Each slice ends with ``END``, so wrapping around also puts ``END`` before every text."""
    for _, tokens in tokenize_batches(batches):
        word_indices = lookup_word_indices(leaders, tokens.vocabulary, POOL)[
            tokens.codes
        ]
        yield np.roll(word_indices, 1).astype(np.int64) * len(leaders) + word_indices


def _count_neighbour_classes(
    leaders: pa.Array, classes: np.ndarray, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each word's neighbouring classes per slice, packing the side, class and count into uint32 values."""
    for _, tokens in tokenize_batches(batches):
        token_classes = classes[
            lookup_word_indices(leaders, tokens.vocabulary, POOL)
        ].astype(np.uint16)[tokens.codes]
        neighbour_classes = np.stack(
            [np.roll(token_classes, 1), size + np.roll(token_classes, -1)]
        )
        for start in range(0, len(token_classes), 2**_COUNT_BITS - 1):
            chunk = slice(start, start + 2**_COUNT_BITS - 1)
            keys, counts = np.unique(
                tokens.codes[chunk] * np.int64(2 * size) + neighbour_classes[:, chunk],
                return_counts=True,
            )
            codes, context_indices = np.divmod(keys, 2 * size)
            offsets = 4 * prefix_sums(
                np.bincount(codes, minlength=len(tokens.vocabulary))
            )
            buffers = [
                offsets.astype(np.int32),
                (context_indices << _COUNT_BITS | counts).astype("<u4"),
            ]
            packed = pa.Array.from_buffers(
                pa.binary(), len(tokens.vocabulary), [None, *map(pa.py_buffer, buffers)]
            )
            yield pa.record_batch({"word": tokens.vocabulary, "neighbours": packed})


def concat_binary_values(values: pa.Array) -> pa.Buffer:
    """Concatenate all values of a binary array into one buffer."""
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(values)], values.cast(pa.binary())), b""
    )[0].as_buffer()


def _sum_counts_by_word(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Sum neighbour counts over input sorted by word. Only a running total is kept for a word that spans batches."""
    pending_words = pa.array([], pa.string())
    pending_totals = np.empty((0, width))
    for batch in filter(len, batches):
        encoded = pa.concat_arrays(
            [pending_words, batch["word"].cast(pa.string())]
        ).dictionary_encode()
        word_indices = np.repeat(
            encoded.indices[len(pending_words) :],
            pc.binary_length(batch["neighbours"]).to_numpy() // 4,
        )
        context_indices, counts = np.divmod(
            np.frombuffer(concat_binary_values(batch["neighbours"]), "<u4"),
            2**_COUNT_BITS,
        )
        totals = np.bincount(
            word_indices * width + context_indices,
            counts,
            len(encoded.dictionary) * width,
        ).reshape(-1, width)
        totals = totals.astype(float, copy=False)
        totals[: len(pending_totals)] += pending_totals
        yield encoded.dictionary[:-1], totals[:-1]
        pending_words = encoded.dictionary[-1:]
        pending_totals = totals[-1:]
    yield pending_words, pending_totals


def _reassign_remaining_words(
    leaders: pa.Array,
    classes: np.ndarray,
    gain_per_neighbour: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    num_classes = gain_per_neighbour.shape[1]
    for words, neighbour_counts in _sum_counts_by_word(batches, 2 * num_classes):
        gains = neighbour_counts @ gain_per_neighbour
        gains[:, POOL] += np.log(num_classes)
        current_classes = classes[lookup_word_indices(leaders, words, POOL)]
        new_classes = np.where(
            current_classes == POOL,
            POOL + gains[:, POOL:].argmax(axis=1),
            current_classes,
        ).astype(np.int32)
        counts = neighbour_counts[:, :num_classes].sum(axis=1).astype(np.int64)
        yield pa.record_batch(
            {"word": words, "count": counts, "word_class": new_classes}
        )
