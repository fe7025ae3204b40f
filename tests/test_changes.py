"""Tests for validating changes and finding the properties they affect. The malformed lines are synthetic."""

from datetime import datetime

import pytest

from doorplate.errors import OutputConflictError
from doorplate.inputs import load_gazetteer
from doorplate.jobs import updates
from doorplate.layouts import FLATFILE_TABLES
from doorplate.plans import changes
from doorplate.plans.flatfile import FlatfileOptions
from doorplate.sources.outputs import Output
from doorplate.sources.tables import read_table, read_tables
from doorplate.steps.flatfile import get_flatfile_output, write_chunks
from doorplate.steps.merge import build_property_rows
from tests.builders import snapshot_file_stats, make_record_line, write_tables
from tests.expected import assert_rows_equal, connect


def make_change_feed(*lines):
    timestamp = datetime(2025, 1, 1)
    return [
        {
            "change_id": change_id,
            "issued_at": timestamp,
            "received_at": timestamp,
            "line": line,
        }
        for change_id, line in enumerate(lines)
    ]


def test_affects_only_changed_properties_their_parents_and_properties_on_changed_streets(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        blpu=[{"uprn": 1, "parent_uprn": 2}, {"uprn": 8, "parent_uprn": 1}],
        lpi=[{"uprn": 6, "usrn": 1}, {"uprn": 9, "usrn": 2}],
        organisation=[{"uprn": 4, "org_key": "moves"}, {"uprn": 9, "org_key": "stays"}],
        change_lines=make_change_feed(
            make_record_line("blpu", uprn=1, parent_uprn=3),
            make_record_line("organisation", uprn=5, org_key="moves"),
            make_record_line(
                "street_descriptor", usrn=1, language="CYM", change_type="D"
            ),
            make_record_line(
                "classification", uprn=9, class_key="unknown", change_type="D"
            ),
        ),
    )
    change_set = changes.ChangeSet(
        changes.get_latest_changes(
            changes.parse_valid_changes(read_table(spark, data_dir, "change_lines"))
        )
    )
    affected = changes.find_affected_properties(
        change_set, read_tables(spark, data_dir, FLATFILE_TABLES)
    )
    assert sorted(row.uprn for row in affected.collect()) == [1, 2, 3, 4, 5, 6]


def test_merge_quarantines_invalid_changes_and_leaves_inputs_unmodified(
    spark, tmp_path
):
    valid_lines = [
        make_record_line("blpu", uprn=1, pro_order=2, blpu_state="3"),
        make_record_line("blpu", uprn=1, pro_order=1, change_type="D"),
        make_record_line("blpu", uprn=1, change_type="D"),
    ]
    invalid_lines = [
        "",
        "21,cut",
        make_record_line("blpu"),
        make_record_line("successor", succ_key="K"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        blpu=[{"uprn": 1}] * 2 + [{}],
        change_lines=make_change_feed(*valid_lines, *invalid_lines),
    )
    stats_before = snapshot_file_stats(data_dir)

    report = updates.merge_change_supply(spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(report.filter("rows_before > 0"), [("blpu", 3, 0, 1, 0, 0, 2)])
    merged = read_table(spark, str(tmp_path / "out"), "blpu")
    assert_rows_equal(merged.select("uprn", "blpu_state"), [(1, "3"), (None, None)])
    assert_rows_equal(
        Output(spark, tmp_path / "out/quarantine").read().select("line"),
        zip(invalid_lines),
    )
    assert snapshot_file_stats(data_dir) == stats_before


def test_refresh_preserves_chunk_count_and_options_of_existing_flatfile(
    spark, tmp_path
):
    change_line = make_record_line(
        "delivery_point", uprn=2, udprn=2, postcode="B1", post_town="NEW MILL  END"
    )
    existing_rows = [{"uprn": 1, "postcode": "B1", "post_town": "OLD MILL  END"}]
    data_dir = write_tables(
        tmp_path / "in",
        delivery_point=existing_rows,
        change_lines=make_change_feed(change_line),
    )
    target = get_flatfile_output(spark, tmp_path / "flatfile")
    write_chunks(
        load_gazetteer(spark, data_dir), target, 3, FlatfileOptions(tidy_spaces=True)
    )

    refreshed = updates.refresh_flatfile(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        refreshed.select("address_concat"), [("OLD MILL END",), ("NEW MILL END",)]
    )
    assert target.chunk_count() == 3
    with pytest.raises(OutputConflictError):
        updates.refresh_flatfile(spark, data_dir, data_dir)


def test_build_property_rows_does_not_broadcast_large_key_set(
    spark, tmp_path, broadcast_rows
):
    data_dir = write_tables(
        tmp_path,
        blpu=[{"uprn": n, "parent_uprn": 0 if n == 1 else None} for n in range(1000)],
        lpi=[
            {"uprn": n, "logical_status": 1, "pao_start_number": 7} for n in range(1000)
        ],
    )
    even_uprns = spark.range(0, 120_000, 2).toDF("uprn")
    result = build_property_rows(
        even_uprns, read_tables(spark, data_dir, FLATFILE_TABLES)
    )
    assert_rows_equal(
        result.select("uprn", "hierarchy_level"),
        [(n, "S" if n else "P") for n in range(0, 1000, 2)],
    )
    assert max(broadcast_rows) < 1000
