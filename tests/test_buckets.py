"""Tests for bucketing tables by UPRN, which produces the same flatfile without shuffling them."""

import re
from doorplate.jobs import publishing
from doorplate.plans import flatfile
from doorplate.session import task_count
from doorplate.sources import buckets
from doorplate.sources.buckets import bucket_count, overwrite_bucketed
from doorplate.sources.outputs import Output
from tests.builders import write_tables
from tests.expected import connect, read_all_parquet
from tests.test_query_plans import explained


def test_empty_bucketed_table_preserves_schema_and_metadata(spark, tmp_path):
    output = Output(spark, tmp_path)
    overwrite_bucketed(
        output,
        spark.range(0).selectExpr("id AS uprn", "'' AS level"),
        2,
        {"made": "first"},
    )
    assert (
        read_all_parquet(tmp_path).column_names == ["uprn", "level"]
        and output.read().isEmpty()
    )
    assert (
        output.notes() == {"made": "first", "buckets": 2}
        and bucket_count(output) is None
    )


def test_default_bucket_count_scales_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 10, raising=False)
    expected_buckets = task_count(spark) + 3
    rows = [
        {"uprn": n, "logical_status": 1, "pao_start_number": 7}
        for n in range(5 * expected_buckets)
    ]
    result = publishing.bucketed_flatfile(
        spark, write_tables(tmp_path / "in", blpu=rows, lpi=rows), str(tmp_path)
    )
    assert (
        result.count() == len(rows)
        and bucket_count(Output(spark, tmp_path / "lpi")) == expected_buckets
    )
