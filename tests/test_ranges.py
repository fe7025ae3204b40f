"""Tests for range-partitioned tables: partition pruning, partial rewrites and external reader compatibility."""

import pyarrow.parquet as pq
import pytest

from doorplate.sources import ranges
from doorplate.sources.chunks import ChunkedOutput, ChunkFiles
from doorplate.sources.outputs import Output
from doorplate.sources.ranges import (
    MIN_KEY,
    RangePartitionedOutput,
    compute_range_bounds,
)
from tests.expected import assert_rows_equal, assert_tables_equal, read_all_parquet


def make_state_rows(keys, salt):
    return keys.selectExpr("id", f"md5(id || '{salt}') AS state")


def snapshot_parquet_files(directory):
    return {(path, path.stat().st_mtime_ns) for path in directory.rglob("*.parquet")}


def test_files_are_sorted_and_key_lookup_prunes_partitions(spark, tmp_path):
    keys_df = spark.range(1001).selectExpr("nullif(id * 37 % 1001, 1000) - 500 AS id")
    table = RangePartitionedOutput(Output(spark, tmp_path), "id")
    table.replace(
        make_state_rows(keys_df, "old"), compute_range_bounds(keys_df, "id", 5)
    )
    lower_bounds = table.starts()
    assert len(lower_bounds) == 5 and lower_bounds[0] == MIN_KEY
    for start, end in zip(lower_bounds, [*lower_bounds[1:], 500]):
        (partition_file,) = tmp_path.glob(f"id_from={start}/*.parquet")
        ids = pq.ParquetFile(partition_file).read()["id"].to_pylist()
        assert (
            ids == [None] * (start == MIN_KEY) + list(range(max(start, -500), end))
            and 100 < len(ids) < 300
        )
    (scanned_file,) = table.around(
        spark.range(lower_bounds[3], lower_bounds[3] + 2)
    ).inputFiles()
    assert f"/id_from={lower_bounds[3]}/" in scanned_file
    assert_tables_equal(spark.read.parquet(str(tmp_path)).drop("id_from"), table.read())


@pytest.mark.parametrize("layout", [RangePartitionedOutput, ChunkedOutput, ChunkFiles])
def test_replace_keys_rewrites_only_affected_partitions_and_reads_are_consistent(
    spark, tmp_path, layout
):
    table = layout(Output(spark, tmp_path), "id")
    partitioning = (
        [MIN_KEY, 1, *range(10, 200, 20)] if layout is RangePartitionedOutput else 12
    )
    table.replace(
        make_state_rows(spark.range(200), "old"), partitioning, notes={"made": "first"}
    )
    files_before = snapshot_parquet_files(tmp_path)
    for num_keys in (3, 3, 0):
        table.replace_keys(
            spark.range(num_keys), make_state_rows(spark.range(1, num_keys), "new")
        )
    assert len(files_before - snapshot_parquet_files(tmp_path)) <= len(files_before) / 3
    assert_tables_equal(
        table.read(),
        make_state_rows(spark.range(1, 3), "new").union(
            make_state_rows(spark.range(3, 200), "old")
        ),
    )
    assert_tables_equal(table.read(), read_all_parquet(tmp_path))
    assert layout(Output(spark, tmp_path), "id").notes() == {"made": "first"}


def test_oversized_partition_is_split_unless_it_has_a_single_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranges, "RANGE_BYTES", 10_000)
    table = RangePartitionedOutput(Output(spark, tmp_path), "id")
    table.replace(make_state_rows(spark.range(0), "old"))
    hot_key_df = make_state_rows(spark.range(2000), "hot").selectExpr(
        "-1L AS id", "state"
    )
    table.replace_keys(spark.range(-1, 0), hot_key_df)
    assert table.starts() == [MIN_KEY]
    table.replace_keys(spark.range(4000), make_state_rows(spark.range(4000), "new"))
    assert len(table.starts()) > 4
    assert_tables_equal(
        hot_key_df.union(make_state_rows(spark.range(4000), "new")),
        read_all_parquet(tmp_path),
    )
    assert_rows_equal(
        table.around(spark.range(3999, 4000)).selectExpr("max(id)", "count(*) < 1000"),
        [(3999, True)],
    )


def test_replace_keys_does_not_broadcast_large_key_sets(
    spark, tmp_path, broadcast_rows
):
    table = RangePartitionedOutput(Output(spark, tmp_path), "id")
    odd_keys_df = spark.range(1, 120_000, 2)
    table.replace(
        spark.range(120_000).selectExpr("id", "'old' AS state"), [MIN_KEY, 60_000]
    )
    table.replace_keys(odd_keys_df, odd_keys_df.selectExpr("id", "'new' AS state"))
    counts_df = (
        table.read()
        .selectExpr("id % 2 AS parity", "state")
        .groupBy("parity", "state")
        .count()
    )
    assert_rows_equal(counts_df, [(0, "old", 60_000), (1, "new", 60_000)])
    assert max(broadcast_rows) < 1000
