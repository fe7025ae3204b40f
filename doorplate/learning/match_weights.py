"""Match weights in the sense of Fellegi and Sunter (1969), estimated without labels.

For each field, ``m`` is the chance that a request agrees with the address that it means, and ``u``
the chance that it agrees with a random one. The estimate is the maximum likelihood of the hit-miss
model of Copas and Hilton (1990): a request means one address, and each of its fields is either
copied from there or drawn at random.

Every request is weighed against every address, yet no pair is formed. Grouping counts the addresses
that agree with a request on each subset of the fields, and those counts are all that is needed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.errors import ConvergenceError
from doorplate.functions.text import postcode_key
from doorplate.learning.address_parser import (
    normalise_fields,
    structured_addresses,
    train_parser,
)
from doorplate.operators.columns import with_pushdown_barrier
from doorplate.operators.joins import lookup, hint_shuffle_join
from doorplate.plans.gazetteer import Gazetteer
from doorplate.plans.properties import select_best_property_records
from doorplate.session import create_literal_df, task_count
from doorplate.sources.storage import materialise, materialise_with_metrics

COMPARISON_FIELDS = ("postcode", "number", "flat", "street", "town")

_FIELD_INDICES = range(len(COMPARISON_FIELDS))
# For each subset of the fields, by number, whether each field is in it.
_SUBSET_MASKS = (
    np.arange(2 ** len(COMPARISON_FIELDS))[:, None] >> np.array(_FIELD_INDICES)
) % 2 == 1

MAX_ITERATIONS = 200
_TOLERANCE = 2e-3
_MIN_PROBABILITY = 1e-12
_ADDRESSES_PER_TASK = 100_000

# The prior odds that a request means no address of the gazetteer.
_NO_MATCH_ODDS = 0.05

_WEIGHTS_SCHEMA = """field string, requests bigint, m_probability double, u_probability double,
    agreement_weight double, disagreement_weight double"""


def learn_weights(requests: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """The weights for typed addresses, split by the parser, against official and postal addresses."""
    parsed = train_parser(gazetteer).parse(requests, "request_id", "address_text")
    typed = parsed.join(
        hint_shuffle_join(requests.select("request_id", "postcode")), "request_id"
    )
    own_postcodes = select_best_property_records(gazetteer).selectExpr(
        "uprn", "postcode AS own_postcode"
    )
    known = lookup(
        normalise_fields(structured_addresses(gazetteer)),
        hint_shuffle_join(own_postcodes),
        "uprn",
    )
    known = known.withColumn("postcode", F.ifnull("postcode", "own_postcode"))
    return estimate_weights(
        _select_comparison_fields(typed, "request_id"),
        _select_comparison_fields(known.dropna(subset="uprn"), "uprn").distinct(),
    )


def _select_comparison_fields(addresses: DataFrame, key: str) -> DataFrame:
    """Having no number or no flat is a value to agree on, unless nothing of the address is known."""
    described = "coalesce(flat, building, street, town)"
    numbers = (
        "array_join(regexp_extract_all(ifnull(building, ''), r'\\b[0-9]\\S*', 0), ' ')"
    )
    return addresses.withColumn("postcode", postcode_key("postcode")).selectExpr(
        key,
        "postcode",
        f"nvl2({described}, {numbers}, NULL) AS number",
        f"nvl2({described}, regexp_replace(ifnull(flat, ''), '^[^0-9]+(?=[0-9])', ''), NULL) AS flat",
        "street",
        "town",
    )


def estimate_weights(typed: DataFrame, known: DataFrame) -> DataFrame:
    """One row per field of ``COMPARED``, which both sides have. Weights are in bits."""
    known, addresses = materialise_with_metrics(known.select(*COMPARISON_FIELDS))
    profiles = materialise(_compute_agreement_profiles(typed, known, addresses))
    present, agreeing = _sum_terms(
        profiles,
        [f"int(has[{f}])" for f in _FIELD_INDICES]
        + [f"agreeing[{1 << f}]" for f in _FIELD_INDICES],
    ).reshape(2, -1)
    u = np.clip(agreeing / np.maximum(present, 1), _MIN_PROBABILITY, 1 - 1e-6)
    hit = _estimate_field_accuracies(profiles)
    m = hit + (1 - hit) * u
    weights = zip(m, u, np.log2(m / u), np.log2(1 - hit))
    rows = [
        (field, int(requests), *(figures if requests and addresses else [None] * 4))
        for field, requests, figures in zip(COMPARISON_FIELDS, present, weights)
    ]
    return create_literal_df(typed.sparkSession, rows, _WEIGHTS_SCHEMA)


def _compute_agreement_profiles(
    typed: DataFrame, known: DataFrame, addresses: int
) -> DataFrame:
    """Each distinct request with the share of addresses that agree with it on each subset."""

    def subset_keys(rows: DataFrame, *kept: str) -> DataFrame:
        hashes = [
            f"nvl2({name}, xxhash64('{name}', {name}), NULL) AS _{name}"
            for name in COMPARISON_FIELDS
        ]
        keys = ", ".join(
            " ^ ".join(
                f"_{name}" for name, member in zip(COMPARISON_FIELDS, members) if member
            )
            for members in _SUBSET_MASKS[1:]
        )
        hashed = rows.selectExpr(*kept, *hashes)
        return hashed.selectExpr(*kept, f"posexplode(array({keys})) AS (subset, key)")

    forms = typed.groupBy(*COMPARISON_FIELDS).agg(F.expr("count(*) AS requests"))
    forms = materialise(forms.withColumn("form", F.monotonically_increasing_id()))
    asked = subset_keys(forms, "form").dropna()
    # Neighbours share most of their keys, so in one task those are counted before they are shuffled.
    tasks = max(task_count(known.sparkSession), addresses // _ADDRESSES_PER_TASK)
    neighbours = known.repartitionByRange(
        tasks, "street", "postcode", "town", "number", "flat"
    )
    held = subset_keys(neighbours).dropna().groupBy("key").count()
    wanted = held.join(hint_shuffle_join(asked.select("key").distinct()), "key")
    found = (
        lookup(asked, hint_shuffle_join(wanted), "key", "inner")
        .select("form", "subset", "count")
        .repartition("form")
    )
    subsets = range(len(_SUBSET_MASKS) - 1)
    counts = found.groupBy("form").agg(
        *(F.expr(f"max(IF(subset = {s}, count, 0)) AS count{s}") for s in subsets)
    )
    shares = ", ".join(f"ifnull(count{s}, 0) / {max(addresses, 1)}" for s in subsets)
    return forms.join(hint_shuffle_join(counts), "form", "left").selectExpr(
        "requests",
        f"array(1D, {shares}) AS agreeing",
        f"array({', '.join(f'isnotnull({c})' for c in COMPARISON_FIELDS)}) AS has",
    )


def _estimate_field_accuracies(profiles: DataFrame) -> np.ndarray:
    """The chance that each field is copied rightly, by a few Newton-like steps of one job each.

    A request's likelihood has one term per subset of fields that may have been copied: the subset's
    odds times its lift, which is how much more often its values occur together than by chance.
    """
    lifts = []
    for subset, members in enumerate(_SUBSET_MASKS):
        by_chance = " * ".join(
            ["1", *(f"agreeing[{1 << f}]" for f in _FIELD_INDICES if members[f])]
        )
        lifts.append(
            f"ifnull(try_divide(agreeing[{subset}], {by_chance}), 0) AS lift{subset}"
        )
    profiles = materialise(profiles.selectExpr("requests", "has", *lifts))

    odds = np.full(len(COMPARISON_FIELDS), 6.0)
    pace = 1.0
    before = np.zeros(len(COMPARISON_FIELDS))
    for _ in range(MAX_ITERATIONS):
        hit = odds / (1 + odds)
        slope, curvature = _compute_gradient_and_information(profiles, hit)
        # One imagined hit and one miss per field keep the odds finite.
        step = np.linalg.solve(
            curvature + np.eye(len(COMPARISON_FIELDS)), slope + 1 - 2 * hit
        ).clip(-1, 1)
        pace = pace / 2 if step @ before < 0 else pace
        before = step
        odds *= np.exp(pace * step)
        if np.abs(odds / (1 + odds) - hit).max() < pace * _TOLERANCE:
            return odds / (1 + odds)
    raise ConvergenceError(
        f"The match weights have not converged after {MAX_ITERATIONS} iterations"
    )


def _compute_gradient_and_information(
    profiles: DataFrame, hit: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The sums of the requests' slopes in the log odds, and of their products (Berndt et al., 1974)."""
    subset_odds = np.where(_SUBSET_MASKS, hit / (1 - hit), 1).prod(axis=1)
    terms = np.array([f"term{subset}" for subset in range(len(_SUBSET_MASKS))])
    all_missed = " * ".join(f"IF(has[{f}], {1 - hit[f]}D, 1)" for f in _FIELD_INDICES)
    weighed = profiles.selectExpr(
        "requests",
        "has",
        *(f"lift{s} * {each}D AS {terms[s]}" for s, each in enumerate(subset_odds)),
    ).selectExpr(
        "*",
        f"{' + '.join(terms)} AS meant",
        f"{_NO_MATCH_ODDS} / ({all_missed}) AS none",
    )
    slopes = ", ".join(
        f"({' + '.join(terms[_SUBSET_MASKS[:, f]])} - IF(has[{f}], {hit[f]}D, 0) * meant) / (meant + none)"
        for f in _FIELD_INDICES
    )
    upper = np.triu_indices(len(COMPARISON_FIELDS))
    sums = _sum_terms(
        with_pushdown_barrier(weighed, "slope", F.expr(f"array({slopes})")),
        [f"slope[{f}]" for f in _FIELD_INDICES]
        + [f"slope[{f}] * slope[{g}]" for f, g in zip(*upper)],
    )
    curvature = np.zeros((len(COMPARISON_FIELDS), len(COMPARISON_FIELDS)))
    curvature[upper] = curvature.T[upper] = sums[len(COMPARISON_FIELDS) :]
    return sums[: len(COMPARISON_FIELDS)], curvature


def _sum_terms(profiles: DataFrame, terms: list[str]) -> np.ndarray:
    sums = [f"ifnull(sum(requests * {term}), 0)" for term in terms]
    return np.array(profiles.selectExpr(*sums).first(), float)
