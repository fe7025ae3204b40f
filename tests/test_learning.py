"""Tests for model accuracy on held-out data and for label leakage."""

import random

import pytest
from doorplate.learning import match_weights
from doorplate.session import create_literal_df
from doorplate.sources.storage import materialise
from doorplate.sources.tables import read_table
from tests.expected import connect
from tests.test_query_plans import explained


@pytest.fixture(scope="module")
def data_dir(data_root, with_flatfile):
    return with_flatfile(data_root / "sf0.01")


def test_match_weights_recover_simulated_error_rates(spark):
    rng = random.Random(2)
    accuracy_rates = [0.85, 0.95, 0.9, 0.7, 0.8]
    reference_rows = [
        (
            f"P{street}-{number // 10}",
            str(number),
            str(rng.randrange(20)),
            f"S{street}",
            f"T{street // 10}",
        )
        for street in range(100)
        for number in rng.sample(range(60), 20)
    ]
    request_rows = [
        [
            true_row[i] if rng.random() < rate else rng.choice(reference_rows)[i]
            for i, rate in enumerate(accuracy_rates)
        ]
        for true_row in rng.choices(reference_rows, k=3000)
    ]
    for request in request_rows[::4]:
        request[0] = None
    schema = ", ".join(f"{name} string" for name in match_weights.COMPARISON_FIELDS)
    weights = match_weights.estimate_weights(
        *(
            create_literal_df(spark, rows, schema)
            for rows in (request_rows, reference_rows)
        )
    ).collect()
    assert [row.requests for row in weights] == [2250, 3000, 3000, 3000, 3000]
    assert [row.u_probability for row in weights[2:]] == pytest.approx(
        [0.05, 0.01, 0.1], rel=0.1
    )
    expected_m = [
        rate + (1 - rate) * row.u_probability
        for rate, row in zip(accuracy_rates, weights)
    ]
    assert [row.m_probability for row in weights] == pytest.approx(expected_m, abs=0.04)


def test_agreement_profiles_are_computed_without_broadcast(spark, capsys):
    schema = ", ".join(f"{name} string" for name in match_weights.COMPARISON_FIELDS)
    requests_df = create_literal_df(
        spark, [("P", "1", None, "S", "X")] * 2 + [(None,) * 5], schema
    )
    reference_df = materialise(
        create_literal_df(
            spark, [("P", "1", "", "S", "T"), ("P", "2", "", "S", "T")], schema
        )
    )
    profiles_df = match_weights._compute_agreement_profiles(
        requests_df, reference_df, 2
    )
    rates = {
        row.requests: {i: rate for i, rate in enumerate(row.agreeing) if rate}
        for row in profiles_df.collect()
    }
    assert rates == {
        1: {0: 1},
        2: {0: 1, 1: 1, 2: 0.5, 3: 0.5, 8: 1, 9: 1, 10: 0.5, 11: 0.5},
    }
    assert "Broadcast" not in explained(capsys, profiles_df)
