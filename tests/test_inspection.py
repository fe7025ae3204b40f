"""Tests for the sort order, filtering and error bounds of the inspection reports."""

import math

import pytest

from doorplate.jobs import inspection
from tests.expected import connect, run_named_query


@pytest.fixture(scope="module")
def data_dir(data_root, with_flatfile):
    return with_flatfile(data_root / "sf0.01")


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def estimated(request, with_flatfile):
    """Return an input directory for estimates and its ground-truth flatfile rows."""
    input_dir = request.getfixturevalue(request.param)
    return (
        with_flatfile(input_dir),
        run_named_query(connect(input_dir), "build_flatfile").to_pylist(),
    )


def test_primary_variants_sort_first(spark, data_dir):
    rows = inspection.property_variants(spark, data_dir).collect()
    sort_keys = [(not row.is_primary, row.source, row.variant_label) for row in rows]
    assert len(set(sort_keys)) > 3 and sort_keys == sorted(sort_keys)


def test_unknown_property_logs_warning_and_returns_no_rows(spark, data_dir, caplog):
    assert inspection.property_variants(spark, data_dir, uprn=-5).isEmpty()
    assert "-5 has no variants" in caplog.text


def test_or_predicate_returns_only_sampled_property(spark, data_dir):
    predicate = "source = 'ORGANISATION' OR source = 'DELIVERY_POINT'"
    rows = inspection.sample_large_property(
        spark, data_dir, predicate, seed=3
    ).collect()
    assert len({row.uprn for row in rows}) == 1
    assert {row.source for row in rows} <= {"ORGANISATION", "DELIVERY_POINT"}


def test_larger_sample_is_superset_of_smaller_sample(spark, data_dir):
    small_sample, large_sample = (
        set(inspection.stratified_review_sample(spark, data_dir, n).collect())
        for n in (5, 9)
    )
    assert small_sample < large_sample
