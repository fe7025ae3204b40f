"""Tests for PII detection and masking. All names, numbers, addresses and credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from doorplate.llm import jobs, pii
from doorplate.llm.pii_rules import CERTAIN_KINDS, RULES, RuleMatcher, traits
from tests.llm.corpora import (
    with_conflicting_columns,
    make_corpus,
    sort_rows,
    make_edge_case_rows,
)

VOTED_PII_CASES = {
    "Ask Dr. Quillon Vesk about it": ("person", "Quillon Vesk"),
    "we met Alice Smith there": ("person", "Alice Smith"),
    "he lives at 12 Tinder Mill Road, they say": (
        "street_address",
        "12 Tinder Mill Road",
    ),
    "call me on (020) 555-0147 today": ("other_phone", "(020) 555-0147"),
    "ssn: 123-45-6789": ("national_id", "123-45-6789"),
    "pay to GB82 WEST 1234 5698 7654 32 now": (
        "bank_account",
        "GB82 WEST 1234 5698 7654 32",
    ),
    "she was born on 01/02/1990": ("birth_date", "01/02/1990"),
    "amex 3782 822463 10005": ("other_card", "3782 822463 10005"),
    "see ann [at] example [dot] org": ("spelled_email", "ann [at] example [dot] org"),
    'set password = "n0t-a-real-one" here': ("secret", "n0t-a-real-one"),
}
NON_PII_TEXTS = [
    "The Grand Hotel is open",
    "published on 01/02/1990",
    "order number 123456789",
    "commit 0123456789abcdef0123456789abcdef01234567",
    "password = changeme",
    "Note: something else",
]


def reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits):
        return (
            sum(
                n if i % 2 == 0 else 2 * n - 9 * (n > 4)
                for i, n in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules_by_kind = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules_by_kind.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_job_finds_all_certain_spans_and_adds_only_secrets_and_missed_cards(
    spark, corpus_dir, texts
):
    rows = jobs.personal_data(spark, corpus_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = [
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_spans(texts[row.doc_id])
        ]
        spans = row.spans.split(",") if row.spans else []
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in expected) for kind in CERTAIN_KINDS
        ]
        card_matches = re.finditer(r"\b[0-9]{16}\b", texts[row.doc_id])
        cards = [
            f"card:{match.start()}:{match.end()}"
            for match in card_matches
            if reference_spans(match[0])
        ]
        expected += [f"other_{card}" for card in cards if card not in expected]
        assert spans[: len(expected)] == expected
        secrets = re.findall(
            'password=|token = "|AKIA[A-Z0-9]{16}', texts[row.doc_id], re.IGNORECASE
        )
        assert [span.split(":")[0] for span in spans[len(expected) :]] == [
            "secret"
        ] * len(secrets)


def test_certain_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        "x@y.z",
        ".",
        "1",
        "0255",
        "256",
        "1.2.3",
        " ",
        "-",
        "+1",
        "(",
        "😀",
    ]
    fragments += ["4111 1111", "1111"]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=rng.randrange(14)))) for n in range(5000)
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    actual = pii.find_personal_data(docs, pii.fit_span_model(docs)).collect()
    assert len(actual) == len(rows) and {
        span.kind for row in actual for span in row.spans
    } >= set(CERTAIN_KINDS)
    for row in actual:
        assert [
            span[:3] for span in row.spans if span.kind in CERTAIN_KINDS
        ] == reference_spans(row.text)


def test_voting_detects_pii_and_ignores_non_pii_text(spark):
    docs = make_corpus(spark, enumerate([*VOTED_PII_CASES, *NON_PII_TEXTS] * 3))
    for row in pii.find_personal_data(docs, pii.fit_span_model(docs)).collect():
        actual = [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        assert actual == (
            [VOTED_PII_CASES[row.text]] if row.text in VOTED_PII_CASES else []
        )


def test_classified_spans_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        *VOTED_PII_CASES,
        *NON_PII_TEXTS,
        "+1 202 555 0147",
        "4111 1111 1111 1111",
        "é",
        "\n",
    ]
    docs = make_corpus(
        spark,
        [(n, " ".join(rng.choices(fragments, k=n % 5))) for n in range(600)]
        + [(None, None)],
    )
    model = pii.fit_span_model(docs)
    matchers = [RuleMatcher(rule) for rule in RULES if not rule.certain]

    def iter_accepted_spans(text):
        for matcher in matchers:
            for start, end in matcher.spans(text):
                votes, surface_features = matcher.votes(text, start, end), [
                    1,
                    *traits(text, start, end),
                ]
                features = [
                    *votes,
                    *(x * any(votes) for x in surface_features),
                    *(x * (not any(votes)) for x in surface_features),
                ]
                is_covered = any(
                    ref_start <= start and end <= ref_end
                    for _, ref_start, ref_end in reference_spans(text)
                )
                if not is_covered and np.dot(
                    features, model.weights[matcher.rule.kind]
                ) >= np.log(7 / 3):
                    yield matcher.rule.kind, start, end

    actual = pii.find_personal_data(docs, model).collect()
    assert (
        sum(span.kind not in CERTAIN_KINDS for row in actual for span in row.spans)
        > 400
    )
    assert all(
        [span[:3] for span in row.spans]
        == [*reference_spans(row.text), *iter_accepted_spans(row.text or "")]
        for row in actual
    )
    assert sort_rows(pii.fit_and_find_spans(docs).collect()) == sort_rows(
        (row.doc_id, row.spans) for row in actual
    )


def test_voting_detects_adjacent_phone_and_card_numbers(spark):
    docs = make_corpus(spark, [(0, "see +1 (202) 555-0147 4111111111111111 there")])
    masked = pii.mask_personal_data(docs, pii.fit_span_model(docs))
    assert masked.first().text == "see [OTHER_PHONE] [OTHER_CARD] there"


def test_classifier_generalises_to_similar_spans_without_votes(spark):
    docs_without_votes = make_corpus(spark, [(0, 'vault = "f00dfeed12345678"')])
    docs_with_votes = make_corpus(
        spark, [(n, f'token = "c0ffee{n:010}"') for n in range(200)]
    )
    assert (
        pii.find_personal_data(
            docs_without_votes, pii.fit_span_model(docs_without_votes)
        )
        .first()
        .spans
        == []
    )
    assert (
        len(
            pii.find_personal_data(
                docs_without_votes,
                pii.fit_span_model(docs_with_votes.union(docs_without_votes)),
            )
            .first()
            .spans
        )
        == 1
    )


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(
        rng.random((20_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 4)) < 0.7)
    assert pii.estimate_labeler_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)


def test_masking_changes_only_pii_spans(spark):
    backtracking_rows = [
        (20, "a" * 300_000 + "@"),
        (21, "1" * 300_000 + ".1.1.1"),
        (22, "+1 " * 100_000),
    ]
    non_pii_rows = make_edge_case_rows() + backtracking_rows
    docs = with_conflicting_columns(
        make_corpus(
            spark, [(0, "é 1.2.3.4@example.org, +44 20 5550 0147!"), *non_pii_rows]
        )
    )
    masked = pii.mask_personal_data(docs, pii.fit_span_model(docs))
    assert masked.columns == docs.columns
    assert sort_rows(masked.select("doc_id", "text").collect()) == sort_rows(
        [(0, "é [EMAIL], [PHONE]!"), *non_pii_rows]
    )
    empty_df = make_corpus(spark, [])
    assert (
        pii.mask_personal_data(empty_df, pii.fit_span_model(empty_df)).collect() == []
    )
