"""Detect license notices using the Dice coefficient over word bigrams.

A notice is usually a small part of a document, so the text is scanned with a template-sized sliding window that
keeps a running bigram overlap count. Only local maxima are evaluated, and their boundaries are refined to get
the best-matching span. Runtime is linear in the text length, regardless of the number of notices.

Multisets of ``a`` and ``b`` bigrams can reach a coefficient ``t`` only if the smaller is at least ``t / (2 - t)``
of the larger. This length filter prunes templates that are too large for the text or for their overlap with it.

Similar licenses may differ only in a name, a version or one clause. Templates mark these required phrases in
braces, and a span that lacks them is rejected regardless of its similarity. The scan requires no shuffle.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise, repeat
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.llm.license_templates import PROPRIETARY, UNKNOWN, standard_templates
from doorplate.llm.texts import map_text_slices, to_string_list

_WORD = re.compile(r"[^\W\d_]+|\d+(?:\.(?!0\b)\d+)*")
_STOP_WORDS = frozenset({"a", "an", "the", "v", "version"})
_VERSION_AFFIX = re.compile(r"v(?=\d)|\.(?<=\d\.)0\b")
_SPDX_TAG = re.compile(
    r"spdx\W+license\W+identifier\W+([\w.+-]+(?:[ )]+(?:or|and|with)[ (]+[\w.+-]+)*)"
)
_SPDX_QUALIFIER = re.compile(r"-only\b|-or-later\b| with [\w.+-]+")
_MARKED_PHRASE = re.compile(r"\{(.*?)\}", re.DOTALL)
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Add or overwrite ``licenses``: each notice's ``license``, ``similarity``, ``first_word`` and ``end_word``.

    ``templates`` are (license ID, template text) pairs. Offsets index the tokens returned by ``words``. Notices
    do not overlap, and are sorted by their bigram margin above the threshold, then by offset and license ID.
    A grant without a recognized license and version is labeled "unknown" and sorted last. "All rights
    reserved" is reported only if the text has no other notice.

    Each row is scanned independently, without truncation. Null and empty texts have no notices, and an empty
    input returns an empty DataFrame.
    """
    template_specs = standard_templates() if templates is None else list(templates)
    licenses_col = map_text_slices(
        partial(_LicenseScanner, template_specs, threshold),
        "array<struct<license: string, similarity: double, first_word: int, end_word: int>>",
        F.col("text"),
    )
    return docs.withColumn("licenses", licenses_col)


def words(text: str) -> list[str]:
    """Tokenize text into lowercase words, dropping punctuation and articles. "Version 2.0" and "v2" both become "2".

    SPDX expressions expand to one tag per license, each with a terminator so an ID cannot prefix-match a longer one.
    """

    def expand_spdx_expression(match: re.Match) -> str:
        spdx_ids = re.split(r"[ )]+(?:or|and)[ (]+", _SPDX_QUALIFIER.sub("", match[1]))
        return " ".join(
            f"spdx license identifier {spdx_id} spdx" for spdx_id in spdx_ids
        )

    normalized = _SPDX_TAG.sub(
        expand_spdx_expression,
        unicodedata.normalize("NFKC", text).lower().replace("licenc", "licens"),
    )
    return [
        word
        for word in _WORD.findall(_VERSION_AFFIX.sub(" ", normalized))
        if word not in _STOP_WORDS
    ]


class _Notice(NamedTuple):
    is_vague: bool
    shortfall: float
    first_word: int
    license: str
    end_word: int
    similarity: float


class _Template:
    """A license template as a multiset of bigram IDs. ID 0 represents any bigram not in the template."""

    def __init__(self, name: str, template_text: str, threshold: float):
        bigram_counts = Counter(pairwise(words(template_text)))
        self.name = name
        self.size = bigram_counts.total()
        self._threshold = threshold
        self.marks = {
            _to_padded_phrase(words(phrase))
            for phrase in _MARKED_PHRASE.findall(template_text)
        }
        self.fewest = self.size * (threshold / (2 - threshold) - _EPSILON)
        self._most = int(self.size * ((2 - threshold) / threshold + _EPSILON))
        self._numbers = {
            bigram: bigram_id for bigram_id, bigram in enumerate(bigram_counts, 1)
        }
        self._counts = np.array([0, *bigram_counts.values()])

    def notices(self, tokens: list[str]) -> Iterator[_Notice]:
        bigram_ids = np.fromiter(
            map(self._numbers.get, pairwise(tokens), repeat(0)), np.int32
        )
        if (
            np.minimum(
                np.bincount(bigram_ids, minlength=len(self._counts)), self._counts
            ).sum()
            < self.fewest
        ):
            return
        matched = np.zeros(len(bigram_ids), bool)
        visited = np.zeros(len(bigram_ids), bool)
        for window_start, overlap in self._best_windows(bigram_ids):
            if visited[window_start]:
                continue
            start = window_start
            end = window_start + self.size
            if overlap < self.size:
                start, end, overlap = self._fitted(bigram_ids, window_start, matched)
            visited[min(start, window_start) : max(end, window_start + 1)] = visited[
                max(window_start - self.size // 4, 0) : window_start
            ] = True
            total_size, span_text = self.size + end - start, _to_padded_phrase(
                tokens[start : end + 1]
            )
            if 2 * overlap / total_size >= self._threshold and all(
                phrase in span_text for phrase in self.marks
            ):
                matched[start:end] = True
                shortfall = self._threshold * total_size - 2 * overlap
                is_vague = self.name in (UNKNOWN, PROPRIETARY)
                yield _Notice(
                    is_vague,
                    round(shortfall, 6),
                    start,
                    self.name,
                    end + 1,
                    2 * overlap / total_size,
                )

    def _outnumbered_from(
        self, bigram_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return template bigram positions and the last window start at which each exceeds its template count, or -1."""
        positions = np.flatnonzero(bigram_ids)
        positions = positions[np.argsort(bigram_ids[positions], kind="stable")]
        lag_indices = np.arange(len(positions)) - self._counts[bigram_ids[positions]]
        lag_positions = positions[lag_indices.clip(min=0)]
        return positions, np.where(
            (lag_indices >= 0) & (bigram_ids[lag_positions] == bigram_ids[positions]),
            lag_positions,
            -1,
        )

    def _best_windows(self, bigram_ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return (start, overlap) for each window that could contain or lie within a match, highest overlap first."""
        positions, last_excess_starts = self._outnumbered_from(bigram_ids)
        first_valid_starts = np.maximum(last_excess_starts, positions - self.size) + 1
        entering, leaving = (
            np.bincount(bounds, minlength=len(bigram_ids) + 1)
            for bounds in (first_valid_starts, positions + 1)
        )
        overlaps = np.cumsum(entering - leaving)[:-1]
        starts = np.flatnonzero(
            (overlaps >= min(self.fewest, 2 * self.size - self._most))
            & (bigram_ids > 0)
        )
        starts = starts[np.argsort(-overlaps[starts], kind="stable")]
        return zip(starts.tolist(), overlaps[starts].tolist())

    def _fitted(
        self, bigram_ids: np.ndarray, start: int, matched: np.ndarray
    ) -> tuple[int, int, int]:
        """Refine span boundaries in two passes, each optimizing the end and then the start."""
        for _ in range(2):
            end = start + self._best_prefix(bigram_ids[start:], matched[start:])[0]
            length, overlap = self._best_prefix(
                bigram_ids[:end][::-1], matched[:end][::-1]
            )
            start = end - length
        return start, end, overlap

    def _best_prefix(
        self, bigram_ids: np.ndarray, matched: np.ndarray
    ) -> tuple[int, int]:
        max_length = np.append(matched[: self._most], True).argmax()
        positions, last_excess_starts = self._outnumbered_from(bigram_ids[:max_length])
        overlaps = np.bincount(
            positions[last_excess_starts < 0], minlength=max_length
        ).cumsum()
        best_index = np.argmax(
            np.round(2 * overlaps - self._threshold * np.arange(max_length), 6)
        )
        return int(best_index) + 1, int(overlaps[best_index])


class _LicenseScanner:
    def __init__(self, template_specs: list[tuple[str, str]], threshold: float):
        self._templates = [
            template
            for template in (_Template(*spec, threshold) for spec in template_specs)
            if template.size
        ]
        self._unmarked = [
            template for template in self._templates if not template.marks
        ]
        self._marks = ahocorasick.Automaton()
        for phrase in (
            phrase for template in self._templates for phrase in template.marks
        ):
            self._marks.add_word(phrase, phrase)
        self._marks.make_automaton()

    def __call__(self, texts: pa.Array) -> list[list[tuple]]:
        return [self._best(words(text)) for text in to_string_list(texts)]

    def _best(self, tokens: list[str]) -> list[tuple]:
        phrases = (
            {phrase for _, phrase in self._marks.iter(_to_padded_phrase(tokens))}
            if len(self._marks)
            else set()
        )
        candidates = (
            t
            for t in (self._templates if phrases else self._unmarked)
            if t.marks <= phrases
        )
        notices = sorted(
            notice
            for template in candidates
            if template.fewest < len(tokens)
            for notice in template.notices(tokens)
        )
        covered, selected = bytearray(len(tokens)), []
        for _, _, start, license_id, end, similarity in notices:
            if not any(covered[start:end]):
                covered[start:end] = b"\1" * (end - start)
                selected.append((license_id, similarity, start, end))
        return [notice for notice in selected if notice[0] != PROPRIETARY] or selected


def _to_padded_phrase(tokens: list[str]) -> str:
    return f" {' '.join(tokens)} "
