"""Rank documents by quality with a Bradley-Terry model and filter out the lowest quantile.

The probability that one document is preferred to another is the sigmoid of the difference between their
raw scores. A raw score is linear in the text features, so the weights are fitted with a logistic loss on
feature differences. Only that fit uses a sample; the threshold is a quantile of the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.llm.corpus import sample_labels, get_valid_labels
from doorplate.llm.regression import fit_logistic, logit
from doorplate.llm.texts import TokenizedTexts, map_text_slices, prefix_sums
from doorplate.sources.storage import materialise, release_materialised

PASS_THRESHOLD = 0.7
FEATURES = (
    "log_words",
    "word_length",
    "short_words",
    "long_words",
    "symbol_words",
    "letterless_words",
    "upper_case_words",
    "numeric_words",
    "sentence_ends",
    "line_breaks",
    "stutters",
    "repeated_triples",
)
# Added to the denominator of each ratio, so that one unusual word cannot get a short text rejected.
_SMOOTHING_WORDS = 10
# Raw scores are binned on an inverse-sinh scale, which bounds the size of the histogram.
_HISTOGRAM_RESOLUTION = 1024


@dataclass(frozen=True)
class QualityRanker:
    """Fitted weights for ``FEATURES``, the minimum passing raw score, and the fraction of the corpus below it."""

    weights: tuple[float, ...]
    cut: float
    quantile: float

    def score(self, text: Column) -> Column:
        """Return a score from 0 to 1, equal to ``PASS_THRESHOLD`` at ``cut``. Null and blank texts score 0."""
        return self.score_features(text_features(text))

    def score_features(self, features: Column) -> Column:
        log_odds = _linear_score(features, self.weights) + float(
            logit(PASS_THRESHOLD) - self.cut
        )
        return F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))


def fit_ranker(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_labelled: int = 20_000,
    pairs_per_doc: int = 4,
) -> QualityRanker:
    """Fit a ranker from ``doc_id`` and ``label`` rows, where label 1 is preferred to label 0.

    Samples at most ``max_labelled`` documents and pairs each with ``pairs_per_doc`` of the opposite label. The
    threshold is the ``reject_share`` quantile of all raw scores, by default the quantile that best fits the labels.
    Tied documents pass together. Null and conflicting labels are ignored, and duplicate ids count once.
    If either class is missing, as with an empty table, nothing is learned and every non-blank text passes.
    """
    features_df = _featurise_docs(docs)
    ranker = _fit_to_labels(
        features_df.dropna(subset="features"),
        labels,
        reject_share,
        max_labelled,
        pairs_per_doc,
    )
    release_materialised(features_df)
    return ranker


def fit_and_score(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_labelled: int = 20_000,
    pairs_per_doc: int = 4,
) -> DataFrame:
    """Fit as in ``fit_ranker`` and return each row's ``doc_id``, ``score`` and ``predicted``, reading texts once."""
    features_df = _featurise_docs(docs)
    ranker = _fit_to_labels(
        features_df.dropna(subset="features"),
        labels,
        reject_share,
        max_labelled,
        pairs_per_doc,
    )
    return _with_score(features_df, ranker.score_features(F.col("features"))).drop(
        "features"
    )


def fit_ranker_to_pairs(
    docs: DataFrame,
    preferences: DataFrame,
    reject_share: float,
    max_pairs: int = 50_000,
) -> QualityRanker:
    """Fit a ranker from at most ``max_pairs`` pairwise preferences of a ``winner_id`` over a ``loser_id``.

    Duplicate pairs count once. Pairs with a null or unknown id, or a null or blank text, are ignored.
    """
    materialised_df = _featurise_docs(docs)
    id_columns = ("winner_id", "loser_id")
    features_df = materialised_df.dropna(subset="features")
    pairs = sample_labels(
        preferences.select(*id_columns).dropna().distinct(), max_pairs, id_columns
    )
    sample, features = _collect_sample_features(
        features_df, pairs.select(F.explode(F.array(*id_columns)).alias("doc_id"))
    )
    index = {doc_id: row for row, doc_id in enumerate(sample["doc_id"].to_pylist())}
    index_pairs = [
        (index[winner], index[loser])
        for winner, loser in pairs.collect()
        if winner in index and loser in index
    ]
    winners, losers = np.array(index_pairs, int).reshape(-1, 2).T
    thresholds = _ThresholdCandidates(
        features_df, fit_bradley_terry(features[winners], features[losers])
    )
    release_materialised(materialised_df)
    return thresholds.at_quantile(reject_share)


def score_quality(docs: DataFrame, ranker: QualityRanker) -> DataFrame:
    """Add or overwrite ``score`` and ``predicted``, which is 1 for scores of at least ``PASS_THRESHOLD``.

    Each row is scored independently on its full text, without truncation. Empty input gives empty output.
    """
    return _with_score(docs, ranker.score(F.col("text")))


def filter_by_quality(docs: DataFrame, ranker: QualityRanker) -> DataFrame:
    """Return the rows that meet ``PASS_THRESHOLD``, with columns unchanged. Null and empty texts are dropped."""
    return docs.filter(ranker.score(F.col("text")) >= PASS_THRESHOLD)


def fit_bradley_terry(
    winner_features: np.ndarray, loser_features: np.ndarray
) -> np.ndarray:
    """Fit Bradley-Terry weights to the winner and loser features of each preference pair."""
    differences = winner_features - loser_features
    if not len(differences):
        return np.zeros(winner_features.shape[1])
    scale = np.sqrt(np.mean(differences**2, axis=0)).clip(min=0.01)
    ones = np.ones(len(differences))
    return fit_logistic(differences / scale, ones, ones, np.zeros(len(scale))) / scale


def text_features(text: Column) -> Column:
    """Return the ``FEATURES`` vector of the full text, or null if it has no words."""
    return map_text_slices(lambda: _compute_features, "array<double>", text)


def _with_score(df: DataFrame, score: Column) -> DataFrame:
    return df.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= PASS_THRESHOLD).cast("int")
    )


def _featurise_docs(docs: DataFrame) -> DataFrame:
    return materialise(
        docs.select("doc_id", text_features(F.col("text")).alias("features"))
    )


def _fit_to_labels(
    features_df: DataFrame,
    labels: DataFrame,
    reject_share: float | None,
    max_labelled: int,
    pairs_per_doc: int,
) -> QualityRanker:
    sample, features = _collect_sample_features(
        features_df, sample_labels(get_valid_labels(features_df, labels), max_labelled)
    )
    is_positive = sample["label"].to_numpy() == 1
    weights = fit_bradley_terry(
        *_build_preference_pairs(
            features[is_positive], features[~is_positive], pairs_per_doc
        )
    )
    thresholds = _ThresholdCandidates(features_df, weights)
    return (
        thresholds.best_for(features @ weights, is_positive)
        if reject_share is None
        else thresholds.at_quantile(reject_share)
    )


def _collect_sample_features(
    features_df: DataFrame, sample: DataFrame
) -> tuple[pa.Table, np.ndarray]:
    """Collect a bounded sample, deduplicated and sorted by ``doc_id``, along with its feature matrix."""
    joined = (
        features_df.join(sample, "doc_id")
        .groupBy(*sample.columns)
        .agg(F.min("features").alias("features"))
    )
    table = joined.toArrow().sort_by("doc_id")
    return table, pc.list_flatten(table["features"]).to_numpy().reshape(
        -1, len(FEATURES)
    )


def _compute_features(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    vocabulary = words.vocabulary
    codes = words.codes.astype(np.int64)
    text_ids = words.owners
    lengths = pc.utf8_length(vocabulary)

    def sum_by_text(vocab_values: pa.Array) -> np.ndarray:
        return words.totals(vocab_values.to_numpy(zero_copy_only=False)[codes])

    def count_matches(pattern: str) -> np.ndarray:
        return sum_by_text(pc.match_substring_regex(vocabulary, pattern))

    repeated_word_text_ids = text_ids[1:][
        (codes[1:] == codes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    counts = [
        sum_by_text(pc.min_element_wise(lengths, 40)),
        sum_by_text(pc.less(lengths, 4)),
        sum_by_text(pc.greater(lengths, 25)),
        count_matches(r"""[^\pL\pM\pN.,;:'"’()?-]"""),
        count_matches(r"^\PL*$"),
        sum_by_text(pc.and_(pc.utf8_is_upper(vocabulary), pc.greater(lengths, 1))),
        count_matches(r"\pN"),
        count_matches(r"[.?]$"),
        pc.count_substring(texts, "\n").to_numpy().clip(max=words.counts),
        np.bincount(repeated_word_text_ids, minlength=len(texts)),
        _count_repeated_trigrams(codes, text_ids, len(texts)),
    ]
    features = np.column_stack(
        [np.log1p(words.counts), *(counts / (words.counts + _SMOOTHING_WORDS))]
    )
    offsets = np.arange(len(texts) + 1) * len(FEATURES)
    return pa.ListArray.from_arrays(
        offsets, features.ravel(), mask=pa.array(words.counts == 0)
    )


def _count_repeated_trigrams(
    codes: np.ndarray, text_ids: np.ndarray, texts: int
) -> np.ndarray:
    """Count the word trigrams in each text that already occurred in it. Trigrams are compared by a 40-bit hash."""
    multiplier = 0x5851F42D4C957F2D
    hashes = (
        (codes[:-2] * multiplier + codes[1:-1]) * multiplier + codes[2:]
    ) * multiplier >> 24 & 2**40 - 1
    sorted_keys = np.sort((text_ids[2:] << 40 | hashes)[text_ids[2:] == text_ids[:-2]])
    return np.bincount(
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 40, minlength=texts
    )


def _linear_score(features: Column, weights: tuple[float, ...]) -> Column:
    products = F.zip_with(
        features, F.lit(list(weights)), lambda value, weight: value * weight
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _build_preference_pairs(
    positives: np.ndarray, negatives: np.ndarray, pairs_per_doc: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return winner and loser features, pairing each document with the other class at least ``pairs_per_doc`` times."""
    if not len(positives) or not len(negatives):
        return positives[:0], negatives[:0]
    indices = np.arange(pairs_per_doc * max(len(positives), len(negatives)))
    return (
        positives[indices % len(positives)],
        negatives[np.random.default_rng(0).permutation(indices) % len(negatives)],
    )


class _ThresholdCandidates:
    """Candidate thresholds between the bins of a corpus's raw score histogram, and their quantiles."""

    def __init__(self, features_df: DataFrame, weights: np.ndarray):
        self._weights = tuple(weights.tolist())
        bin_index = F.floor(
            F.asinh(_linear_score(F.col("features"), self._weights))
            * _HISTOGRAM_RESOLUTION
        )
        bins, counts = np.array(
            sorted(features_df.groupBy(bin_index.alias("step")).count().collect())
            or [(0, 1)]
        ).T
        gap_ends = np.sinh(bins / _HISTOGRAM_RESOLUTION)
        gap_starts = np.concatenate(
            [gap_ends[:1] - 2, np.sinh((bins[:-1] + 1) / _HISTOGRAM_RESOLUTION)]
        )
        self._cuts = (gap_starts + gap_ends) / 2
        self._gaps = gap_ends - gap_starts
        self._quantiles = prefix_sums(counts)[:-1] / counts.sum()

    def at_quantile(self, quantile: float) -> QualityRanker:
        return self._ranker(np.searchsorted(self._quantiles, quantile, "right") - 1)

    def best_for(
        self, raw_scores: np.ndarray, is_positive: np.ndarray
    ) -> QualityRanker:
        """Return the ranker that misclassifies the fewest labelled documents, breaking ties by the widest gap."""
        false_neg, true_neg = (
            np.searchsorted(np.sort(raw_scores[mask]), self._cuts)
            for mask in (is_positive, ~is_positive)
        )
        return self._ranker(np.lexsort((-self._gaps, false_neg - true_neg))[0])

    def _ranker(self, index: int) -> QualityRanker:
        return QualityRanker(
            self._weights, float(self._cuts[index]), float(self._quantiles[index])
        )
