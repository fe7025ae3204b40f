"""Tests that large and small key sets select the same rows. Large sets broadcast only a Bloom filter."""

import pytest

from doorplate.operators import key_sets
from doorplate.operators.key_sets import KeySet
from doorplate.session import create_literal_df
from tests.expected import assert_rows_equal


@pytest.mark.parametrize("few", [0, 10**6])
def test_duplicate_and_null_keys_give_exact_results_even_with_saturated_filter(
    spark, monkeypatch, few
):
    monkeypatch.setattr(key_sets, "FEW_KEYS", few)
    monkeypatch.setattr(key_sets, "_MOST_PAGES", 1)
    rows = [(n, n // 2 if n % 50 else None) for n in range(600)]
    keys = KeySet(spark.range(40_000).selectExpr("nullif(id DIV 2 * 3, 30000) AS key"))
    df = create_literal_df(spark, rows, "value int, key bigint")
    matching_rows = [row for row in rows if row[1] is not None and row[1] % 3 == 0]
    assert_rows_equal(keys.only(df), matching_rows)
    assert_rows_equal(
        keys.without(df), [row for row in rows if row not in matching_rows]
    )


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = KeySet(spark.range(100_000))
    assert not keys.is_small
    assert keys.likely(spark.range(100_000)).count() == 100_000
    assert keys.likely(spark.range(100_000, 200_000)).count() < 4000
