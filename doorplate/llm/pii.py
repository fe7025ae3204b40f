"""Detect and mask personally identifiable information (PII) using weak supervision.

Email addresses, IP addresses, card numbers and international phone numbers that pass validation are accepted
deterministically. Regex, gazetteer and context labelers vote on all other candidate spans. Vote patterns are
counted across the corpus, and expectation-maximization estimates each labeler's accuracy from their
agreement (Dawid and Skene 1979). The inferred labels train a span classifier, which also uses surface
features (traits) and can therefore accept spans on which every labeler abstains. No manual labels are needed.

Only the vote pattern counts are shuffled, and the rules bound their cardinality.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from doorplate.llm.pii_rules import LABELERS, RULES, TRAITS, RuleMatcher, traits
from doorplate.llm.regression import fit_logistic, logit, sigmoid
from doorplate.llm.texts import map_text_slices, to_string_list
from doorplate.sources.storage import materialise

ACCEPT_THRESHOLD = 0.7
# Prior on labeler accuracy, expressed as pseudo-counts: 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_NO_VOTE_PROBABILITY = 0.1
_TOLERANCE = 1e-7
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, chance: double>>"


@dataclass(frozen=True)
class SpanModel:
    """Labeler accuracies and classifier weights, keyed by span kind."""

    accuracies: Mapping[str, Mapping[str, float]]
    weights: Mapping[str, np.ndarray]

    def chance(
        self, kind: str, votes: tuple[int, ...], span_traits: tuple[bool, ...]
    ) -> float:
        return float(
            sigmoid(
                _build_features(np.array([votes]), np.array([span_traits]))[0]
                @ self.weights[kind]
            )
        )


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit a model on all candidate spans. Kinds with no candidates (e.g. on empty input) keep their priors."""
    return _fit_to_candidates(docs.select(F.inline(_candidates_column())))


def fit_and_find_spans(docs: DataFrame) -> DataFrame:
    """Fit and apply a model in one scan, returning ``doc_id`` and ``spans`` as in ``find_personal_data``."""
    candidates_df = materialise(
        docs.select("doc_id", _candidates_column().alias("candidates"))
    )
    model = _fit_to_candidates(candidates_df.select(F.inline("candidates")))

    def classify_candidates(batch: pa.Array) -> pa.Array:
        spans = [
            _select_accepted_spans(
                model, [_Candidate(**fields) for fields in candidates]
            )
            for candidates in batch.to_pylist()
        ]
        return pa.array(spans, span_type)

    span_type = to_arrow_type(DataType.fromDDL(_SPANS_SCHEMA))
    return candidates_df.select(
        "doc_id",
        F.arrow_udf(classify_candidates, _SPANS_SCHEMA)("candidates").alias("spans"),
    )


def _candidates_column() -> Column:
    fields = (
        "kind: string, start: int, end: int, votes: array<int>, traits: array<boolean>"
    )
    return map_text_slices(
        lambda: _CandidateScanner().candidates,
        f"array<struct<{fields}>>",
        F.col("text"),
    )


def _fit_to_candidates(candidates_df: DataFrame) -> SpanModel:
    pattern_counts = sorted(
        candidates_df.dropna(subset="votes")
        .groupBy("kind", "votes", "traits")
        .count()
        .collect()
    )
    accuracies, weights = {}, {}
    for kind in (rule.kind for rule in RULES if not rule.certain):
        rows = [
            [*row["votes"], *row["traits"], row["count"]]
            for row in pattern_counts
            if row["kind"] == kind
        ]
        matrix = np.array(rows, float).reshape(-1, len(LABELERS) + len(TRAITS) + 1)
        votes = matrix[:, : len(LABELERS)]
        span_traits = matrix[:, len(LABELERS) : -1]
        counts = matrix[:, -1]
        accuracy = estimate_labeler_accuracies(votes, counts)
        accuracies[kind] = dict(zip(LABELERS, accuracy.tolist()))
        weights[kind] = _fit_classifier(votes, span_traits, counts, accuracy)
    return SpanModel(accuracies, weights)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add or overwrite ``spans`` (``kind``, ``start``, ``end``, ``chance``), ordered by rule and then by start.

    Offsets are in code points, with an exclusive end. Weakly labeled spans inside a deterministic match are dropped.
    Null and empty texts have no spans. Rows are scored independently, without truncation. Empty input returns no rows.
    """
    return docs.withColumn(
        "spans",
        map_text_slices(
            lambda: partial(_CandidateScanner().accepted, model),
            _SPANS_SCHEMA,
            F.col("text"),
        ),
    )


def mask_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``. Overlapping spans share one mask.

    All rows and other columns are preserved. Texts without spans, including null and empty texts, are unchanged.
    """
    masked_col = map_text_slices(
        lambda: partial(_CandidateScanner().masked, model), "string", F.col("text")
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), masked_col))


def estimate_labeler_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labeler accuracies from vote patterns (1, -1, or 0 for abstain) weighted by ``counts``.

    Each EM iteration infers labels from the accuracies, then re-estimates the accuracies from those labels. The
    posterior never decreases, so the loop converges. Accuracies are clipped so no labeler is worse than chance.
    """
    accuracy = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    prev_accuracy = 0.0
    while np.abs(accuracy - prev_accuracy).max() > _TOLERANCE:
        label_probs = sigmoid(votes @ logit(accuracy))
        expected_correct = (counts * label_probs) @ (votes > 0) + (
            counts * (1 - label_probs)
        ) @ (votes < 0)
        estimate = (expected_correct + _PRIOR_RIGHT) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        accuracy, prev_accuracy = estimate.clip(0.5, 0.999), accuracy
    return accuracy


def _build_features(votes: np.ndarray, span_traits: np.ndarray) -> np.ndarray:
    """Build the feature matrix: votes, then separate intercept and trait columns for spans with and without votes."""
    has_votes = votes.any(axis=1, keepdims=True)
    base_features = np.column_stack([np.ones(len(span_traits)), span_traits])
    return np.column_stack(
        [votes, base_features * has_votes, base_features * ~has_votes]
    )


def _fit_classifier(
    votes: np.ndarray, span_traits: np.ndarray, counts: np.ndarray, accuracy: np.ndarray
) -> np.ndarray:
    """Fit the inferred labels, adding a copy of each row with its votes zeroed to learn from traits alone."""
    labels = np.where(
        votes.any(axis=1), sigmoid(votes @ logit(accuracy)), _NO_VOTE_PROBABILITY
    )
    features = _build_features(
        np.vstack([votes, np.zeros_like(votes)]), np.vstack([span_traits, span_traits])
    )
    trait_prior = np.zeros(len(TRAITS))
    prior = np.r_[
        logit(accuracy), 0, trait_prior, logit(_NO_VOTE_PROBABILITY), trait_prior
    ]
    return fit_logistic(features, np.tile(labels, 2), np.tile(counts, 2), prior)


class _Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    votes: tuple[int, ...] | None = None
    traits: tuple[bool, ...] | None = None


class _CandidateScanner:
    """Scans texts for candidate PII spans. Deterministic matches have ``votes=None``."""

    def __init__(self):
        self._finders = [RuleMatcher(rule) for rule in RULES]

    def candidates(self, texts: pa.Array) -> list[list[_Candidate]]:
        return list(self._candidates(texts))

    def accepted(self, model: SpanModel, texts: pa.Array) -> list[list[tuple]]:
        return [
            _select_accepted_spans(model, candidates)
            for candidates in self._candidates(texts)
        ]

    def masked(self, model: SpanModel, texts: pa.Array) -> list[str]:
        return [
            _mask_spans(text, spans)
            for text, spans in zip(to_string_list(texts), self.accepted(model, texts))
        ]

    def _candidates(self, texts: pa.Array) -> Iterator[list[_Candidate]]:
        triggers = {rule.trigger for rule in RULES}
        trigger_matches = {
            trigger: to_string_list(pc.match_substring_regex(texts, trigger))
            for trigger in triggers
        }
        for row_index, text in enumerate(to_string_list(texts)):
            matchers = [
                matcher
                for matcher in self._finders
                if trigger_matches[matcher.rule.trigger][row_index]
            ]
            yield list(_find_candidates(text, matchers)) if matchers else []


def _find_candidates(text: str, matchers: list[RuleMatcher]) -> Iterator[_Candidate]:
    validated_spans = [
        _Candidate(m.rule.kind, *span)
        for m in matchers
        if m.rule.certain
        for span in m.spans(text)
    ]
    yield from validated_spans
    intervals = sorted((span.start, span.end) for span in validated_spans)
    starts = [start for start, _ in intervals]
    max_ends = list(accumulate((end for _, end in intervals), max, initial=0))
    for matcher in (matcher for matcher in matchers if not matcher.rule.certain):
        for start, end in matcher.spans(text):
            if max_ends[bisect_right(starts, start)] < end:
                yield _Candidate(
                    matcher.rule.kind,
                    start,
                    end,
                    matcher.votes(text, start, end),
                    traits(text, start, end),
                )


def _select_accepted_spans(
    model: SpanModel, candidates: list[_Candidate]
) -> list[tuple]:
    scored_spans = (
        (
            c.kind,
            c.start,
            c.end,
            model.chance(c.kind, c.votes, c.traits) if c.votes else 1.0,
        )
        for c in candidates
    )
    return [span for span in scored_spans if span[-1] >= ACCEPT_THRESHOLD]


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
