"""Test that writers produce the same output when tasks fail midway and are retried, as after executor loss."""

import pytest
from pyspark import TaskContext
from doorplate.layouts import LAYOUTS
from doorplate.plans import records
from doorplate.sources.outputs import Output
from doorplate.sources.ranges import MIN_KEY, RangePartitionedOutput
from doorplate.sources.storage import Location
from doorplate.sources.volumes import read_volumes
from doorplate.steps.split import split, get_split_outputs
from tests.expected import (
    assert_rows_equal,
    assert_tables_equal,
    connect,
    read_all_parquet,
)


@pytest.fixture
def dying_once(spark):
    """Yield a DataFrame transform that fails each task's first attempt after it has emitted its rows."""
    retry_count = spark.sparkContext.accumulator(0)

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test")
        retry_count.add(1)

    yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert retry_count.value


@pytest.fixture
def dying_writers(monkeypatch, dying_once):
    original_writer = Output.writer
    monkeypatch.setattr(
        Output,
        "writer",
        lambda output, df, notes=None: original_writer(output, dying_once(df), notes),
    )


def test_retried_scan_counts_and_splits_each_line_exactly_once(
    spark, small_dir, tmp_path, dying_once
):
    lines_df = read_volumes(spark, small_dir)
    report_df = split(
        dying_once(lines_df), get_split_outputs(spark, Location(spark, tmp_path))
    )
    expected_counts = (
        records.count_by_table(lines_df).select("table_name", "lines").collect()
    )
    assert_rows_equal(
        report_df.select("table_name", "input_lines"), map(tuple, expected_counts)
    )
    assert_tables_equal(
        records.parse(lines_df, LAYOUTS["lpi"]), read_all_parquet(tmp_path / "lpi")
    )


def test_retried_range_rewrites_do_not_drop_or_duplicate_rows(
    spark, tmp_path, dying_writers
):
    def make_state_df(start, end, state):
        return spark.range(start, end).selectExpr("id", f"'{state}' AS state")

    table = RangePartitionedOutput(Output(spark, tmp_path), "id")
    table.replace(make_state_df(0, 90, "old"), [MIN_KEY, 30, 60])
    table.replace_keys(spark.range(40), make_state_df(5, 40, "new"))
    assert_tables_equal(
        make_state_df(5, 40, "new").union(make_state_df(40, 90, "old")),
        read_all_parquet(tmp_path),
    )
