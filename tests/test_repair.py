"""Audits of written outputs by content, and their repair. All damage is made up for the tests."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from doorplate.errors import MissingInputError, OutputConflictError
from doorplate.jobs import publishing, streams, supply
from doorplate.operators.digests import compare_group_digests, hash_rows
from doorplate.plans import records
from doorplate.session import create_literal_df
from doorplate.sources.buckets import bucket_count
from doorplate.sources.outputs import Output
from tests.builders import snapshot_file_stats, make_record_line, write_files
from tests.expected import assert_rows_equal, connect, read_all_parquet

WRITERS = [
    publishing.flatfile_chunks,
    publishing.deliver_chunk_files,
    publishing.ranged_flatfile,
]


def collect_failures(report_df):
    return {row[0]: row.status for row in report_df.collect() if row.status != "sound"}


def swap_file_contents(first_path, second_path):
    contents = first_path.read_bytes(), second_path.read_bytes()
    for path, content in zip((second_path, first_path), contents):
        path.write_bytes(content)
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def test_digests_ignore_row_order_but_detect_duplicates_and_null_position(spark):
    full_row, null_row = ("a", "b"), ("c", None)
    cases = {
        "reordered": (
            [full_row, null_row, (None, None)],
            [(None, None), null_row, full_row],
        ),
        "lost and doubled": ([full_row, null_row], [full_row, full_row]),
        "other pair of copies": ([full_row, full_row], [null_row, null_row]),
        "slipped": ([null_row], [(None, "c")]),
        "emptied": ([null_row], [("c", "")]),
        "recut": ([("ab", "c")], [("a", "bc")]),
        "absent": ([full_row], []),
        "unexpected": ([], [full_row]),
    }
    rows_by_side = (
        [(name, *row) for name, case in cases.items() for row in case[side]]
        for side in (0, 1)
    )
    dfs = (
        create_literal_df(spark, rows, "group string, sign string, digest string")
        for rows in rows_by_side
    )
    comparison_df = compare_group_digests(
        *(hash_rows(df, F.col("group")) for df in dfs)
    )
    assert_rows_equal(
        comparison_df,
        [(name, *map(len, case), name == "reordered") for name, case in cases.items()],
    )


def test_audit_detects_corruption_despite_matching_counts_and_repairs_only_affected_tables(
    spark, tmp_path
):
    lines = [
        make_record_line(table, uprn=uprn)
        for table in ("blpu", "lpi", "successor")
        for uprn in (1, 2)
    ]
    input_dir = write_files(tmp_path / "in", {"1.csv": "\n".join([*lines, "21,cut"])})
    output_dir = tmp_path / "out"
    supply.split_supply(spark, input_dir, str(output_dir), buckets=2)
    lpi_output = Output(spark, output_dir / "lpi")
    lpi_output.replace(
        lpi_output.read().withColumn("uprn", F.expr("1L")), notes=lpi_output.notes()
    )
    (output_dir / "successor" / "_SUCCESS").unlink()
    blpu_stats = snapshot_file_stats(output_dir / "blpu")

    report_df = supply.audit_split(spark, input_dir, str(output_dir), repair=True)
    assert collect_failures(report_df) == {"lpi": "differs", "successor": "unfinished"}
    assert {
        ("lpi", 2, 2, "differs"),
        ("quarantine", 1, 1, "sound"),
        ("street", 0, 0, "sound"),
    } < set(report_df.collect())
    assert (
        sorted(read_all_parquet(output_dir / "lpi")["uprn"].to_pylist()) == [1, 2]
        and bucket_count(lpi_output) == 2
    )
    repaired_stats = snapshot_file_stats(output_dir)
    supply.split_supply(spark, input_dir, str(output_dir), buckets=2)
    assert (
        snapshot_file_stats(output_dir) == repaired_stats
        and snapshot_file_stats(output_dir / "blpu") == blpu_stats
    )


def test_audit_is_read_only_and_repair_rejects_different_source_tables(
    spark, small_dir, awkward_dir, tmp_path
):
    with pytest.raises(MissingInputError):
        publishing.audit_flatfile(spark, awkward_dir, str(tmp_path))
    publishing.deliver_chunk_files(
        spark, awkward_dir, str(tmp_path), 2, tidy_spaces=True
    )
    (tmp_path / "flatfile.chunk_001_of_002.parquet").write_bytes(b"PAR1")
    stats_before = snapshot_file_stats(tmp_path)
    assert collect_failures(
        publishing.audit_flatfile(spark, awkward_dir, str(tmp_path))
    ) == {1: "unfinished"}
    with pytest.raises(OutputConflictError):
        publishing.audit_flatfile(spark, small_dir, str(tmp_path), repair=True)
    assert snapshot_file_stats(tmp_path) == stats_before


def test_stream_fails_on_row_count_mismatch_and_replays_batch_on_restart(
    spark, tmp_path, monkeypatch
):
    lines = [make_record_line(table, uprn=1) for table in ("blpu", "successor")]
    input_dir = write_files(tmp_path / "in", {"1.csv": "\n".join(lines)})
    output_dir = str(tmp_path / "out")
    original_route = records.route
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="successor: 1 lines, 0 rows"
    ):
        patch.setattr(
            records,
            "route",
            lambda lines_df: original_route(lines_df).filter(
                "table_name != 'successor'"
            ),
        )
        streams.stream_split_supply(spark, input_dir, output_dir)
    streams.stream_split_supply(spark, input_dir, output_dir)
    assert collect_failures(supply.audit_split(spark, input_dir, output_dir)) == {}
    with pytest.raises(OutputConflictError):
        supply.audit_split(spark, input_dir, output_dir, repair=True)
