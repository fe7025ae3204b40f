"""Score toxicity with a weighted lexicon.

Text is normalised by mapping homoglyphs and leetspeak digits to plain letters. An Aho-Corasick automaton
matches all terms in one pass, ignoring matches inside allowlisted phrases. The score is the logistic function
of the weighted hits per hundred words. Labelled data is used to learn terms in any language and fit the weights.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.llm.corpus import sample_labels, get_valid_labels, with_struct_fields
from doorplate.llm.regression import fit_sparse_logistic, sigmoid
from doorplate.llm.texts import (
    BoundedCache,
    TokenizedTexts,
    map_text_slices,
    iter_text_slices,
    to_string_list,
)
from doorplate.session import task_count
from doorplate.sources.storage import materialise_with_metrics, release_materialised

# Common English insults. A trailing asterisk is a wildcard that matches any suffix.
TOXIC_TERMS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "dickhead*",
    "dimwit*",
    "dumbass*",
    "fuck*",
    "go to hell",
    "halfwit*",
    "idiot*",
    "imbecile*",
    "jackass*",
    "kill yourself",
    "loser*",
    "moron*",
    "piece of shit",
    "scum",
    "scumbag*",
    "shut up",
    "stupid",
)
# Allowlist of harmless phrases containing a word that is, or may be learned as, an insult.
HARMLESS_PHRASES = (
    "bastard file",
    "bastard sword",
    "circus clown",
    "clown fish",
    "idiot light",
    "idiot proof",
    "losers bracket",
    "pathetic fallacy",
    "pond scum",
    "shut up shop",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
    "winners and losers",
)
# Maps each letter to its Cyrillic, Greek, phonetic and digit homoglyphs. Since 1 can
# represent both i and l, those two letters are normalised to the same character.
HOMOGLYPHS = {
    "a": "аαɑ4",
    "b": "вβ8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ9",
    "h": "нһ",
    "i": "іιıl1ӏ",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "оοø0",
    "p": "рρ",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
STEM_LENGTHS = (4, 5, 6)

_HOMOGLYPH_TRANSLATION = {
    ord(glyph): letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_SYMBOL_TO_LETTER = {"@": "a", "!": "i", "|": "i", "$": "s"}
_SYMBOL_IN_WORD_PATTERN = re.compile(r"(?<=\w)[@!|](?=\w)|\$(?=\$?\w)")
_WORD_PATTERN = re.compile(r"[^\W_]+")
_SMOOTHING_WORDS = 50
# Minimum log-likelihood ratio for a candidate term, comparing its own toxic rate against the base rate.
_MIN_EVIDENCE = 6.0
# Cap the bias so that a text with no matches is never classified as toxic, however poor the fit.
_MAX_BIAS = -1.0


@dataclass(frozen=True)
class Lexicon:
    """Term weights, the bias (log-odds of a text with no matches), and allowlisted phrases that suppress a match."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(TOXIC_TERMS, 6.0)
    )
    bias: float = -3.0
    exceptions: tuple[str, ...] = HARMLESS_PHRASES


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add or overwrite ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and the sorted matching ``terms``.

    Each row is scored independently on its full text, without truncation. Null and empty texts score the
    same as texts with no matches. Empty input returns an empty DataFrame.
    """
    score_struct = map_text_slices(
        lambda: partial(
            _compute_scores,
            lexicon,
            _LexiconMatcher(lexicon.weights, lexicon.exceptions),
        ),
        "struct<score: double, terms: array<string>>",
        F.col("text"),
    )
    scored_df = with_struct_fields(docs, score_struct, ["score", "terms"])
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    max_labelled: int = 30_000,
) -> Lexicon:
    """Extend and reweight a lexicon using at most ``max_labelled`` documents with a ``label`` (1 for toxic).

    All words and stems associated with the label are candidates. Sparse logistic regression keeps the predictive
    ones and drops words that merely co-occur with them. Null and conflicting labels are ignored, and duplicate
    ids or texts count once. The lexicon is returned unchanged unless both classes are present.
    """
    sample_df, num_docs, num_toxic = materialise_with_metrics(
        docs.selectExpr("doc_id", "ifnull(string(text), '') AS text")
        .join(sample_labels(get_valid_labels(docs, labels), max_labelled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("label", "text")
        .distinct()
        .repartition(task_count(docs.sparkSession), "text"),
        "count(*)",
        "sum(label)",
    )
    if num_toxic in (0, num_docs):
        return base_lexicon
    terms = list(
        dict.fromkeys(
            [
                *base_lexicon.weights,
                *_select_predictive_terms(sample_df, num_toxic / num_docs),
            ]
        )
    )
    hits = map_text_slices(
        lambda: _LexiconMatcher(terms, base_lexicon.exceptions).rates,
        "array<struct<term: int, rate: double>>",
        F.col("text"),
    )
    table = sample_df.select(
        F.xxhash64("text", "label").alias("order"), "label", hits.alias("hits")
    ).toArrow()
    release_materialised(sample_df)
    table = table.sort_by("order")
    hits_per_doc = table["hits"].combine_chunks()
    term_indices, rates = (
        values.to_numpy() for values in hits_per_doc.flatten().flatten()
    )
    prior = np.array([base_lexicon.weights.get(term, 0.0) for term in terms])
    weights, bias = fit_sparse_logistic(
        hits_per_doc.value_parent_indices().to_numpy(),
        term_indices,
        rates,
        table["label"].to_numpy(),
        prior,
    )
    nonzero_weights = {
        term: weight for term, weight in zip(terms, weights.tolist()) if weight
    }
    return replace(base_lexicon, weights=nonzero_weights, bias=min(bias, _MAX_BIAS))


def fold(text: str) -> str:
    """Normalise text to single-spaced lowercase words without accents, invisible characters or obfuscation."""
    if not text.isascii():
        decomposed = unicodedata.normalize("NFKD", text)
        text = "".join(
            char
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Cf")
        )
    text = text.casefold().translate(_HOMOGLYPH_TRANSLATION)
    if text.isalnum():
        return text
    return " ".join(
        _WORD_PATTERN.findall(
            _SYMBOL_IN_WORD_PATTERN.sub(lambda match: _SYMBOL_TO_LETTER[match[0]], text)
        )
    )


def _normalize_texts(texts: pa.Array, fold_word: BoundedCache) -> pa.Array:
    tokenized = TokenizedTexts.of(texts)
    return tokenized.joined(
        pa.array(map(fold_word, to_string_list(tokenized.vocabulary)), pa.string()), " "
    )


class _LexiconMatcher:
    """Matches terms and exceptions with one automaton. Patterns are space-padded to enforce word boundaries."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self._fold_word = BoundedCache(fold)
        self._automaton = ahocorasick.Automaton()
        for term_index, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            pattern = f" {fold(term)}" + ("" if term.endswith("*") else " ")
            if pattern.strip() and (
                term_index is None or pattern not in self._automaton
            ):
                self._automaton.add_word(pattern, (term_index, len(pattern)))
        self._automaton.make_automaton()

    def rates(self, texts: pa.Array) -> list[list[tuple[int, float]]]:
        """Return (term index, rate) pairs for each text. The rate is hits per hundred words, capped at 1."""
        return [
            self._rates(text)
            for text in to_string_list(_normalize_texts(texts, self._fold_word))
        ]

    def _rates(self, folded_text: str) -> list[tuple[int, float]]:
        matches = (
            list(self._automaton.iter(f" {folded_text} "))
            if len(self._automaton)
            else []
        )
        allowlisted_positions = {
            pos
            for end, (index, length) in matches
            if index is None
            for pos in range(end - length, end - 1)
        }
        hit_counts = Counter(
            index
            for end, (index, length) in matches
            if end - length not in allowlisted_positions
        )
        smoothed_word_count = folded_text.count(" ") + 1 + _SMOOTHING_WORDS
        return [
            (index, min(100 * count / smoothed_word_count, 1.0))
            for index, count in hit_counts.items()
        ]


def _compute_scores(
    lexicon: Lexicon, matcher: _LexiconMatcher, texts: pa.Array
) -> list[tuple[float, list[str]]]:
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    return [
        (
            sigmoid(
                lexicon.bias
                + sum(weights[term_index] * rate for term_index, rate in rates)
            ),
            sorted(terms[term_index] for term_index, _ in rates),
        )
        for rates in matcher.rates(texts)
    ]


def _select_predictive_terms(sample_df: DataFrame, base_rate: float) -> list[str]:
    """Return words and stems whose toxic rate is well above the base rate, by descending log-likelihood ratio."""
    log_likelihood_ratio_sql = (
        f"toxic * ln(toxic / documents / {base_rate}D)"
        f" + ifnull((documents - toxic) * ln((1 - toxic / documents) / {1 - base_rate}D), 0)"
    )
    candidates_df = (
        sample_df.mapInArrow(
            _count_document_frequencies, "term string, documents bigint, toxic bigint"
        )
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic"))
        .withColumn("evidence", F.expr(log_likelihood_ratio_sql))
        .filter(
            f"toxic / documents > {(1 + base_rate) / 2}D AND evidence >= {_MIN_EVIDENCE}"
        )
        .orderBy(F.desc("evidence"), "term")
    )
    return [row["term"] for row in candidates_df.collect()]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the total and toxic document frequencies of each word and stem, per slice."""
    fold_word = BoundedCache(fold)
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            tokenized, labels = (
                TokenizedTexts.of(
                    _normalize_texts(batch["text"][row_slice], fold_word)
                ),
                batch["label"][row_slice].to_numpy(),
            )
            stems = (
                pc.utf8_replace_slice(tokenized.vocabulary, stem_length, 2**31, "*")
                for stem_length in STEM_LENGTHS
            )
            for stem_length, forms in zip(
                [0, *STEM_LENGTHS], [tokenized.vocabulary, *stems]
            ):
                terms = forms.dictionary_encode()
                doc_term_keys = np.sort(
                    tokenized.owners << 32 | terms.indices.to_numpy()[tokenized.codes]
                )
                doc_indices, term_indices = np.divmod(
                    doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0], 2**32
                )
                counts = {
                    "term": terms.dictionary,
                    "documents": np.bincount(term_indices),
                    "toxic": np.bincount(
                        term_indices[labels[doc_indices] == 1],
                        minlength=len(terms.dictionary),
                    ),
                }
                yield pa.record_batch(counts).filter(
                    pc.greater(pc.utf8_length(terms.dictionary), stem_length)
                )
