"""Tests for writing, resuming and replacing the flatfile and its extracts."""

import json
import logging
import subprocess
import sys

import pyarrow.parquet as pq
import pytest

from doorplate.errors import MissingInputError, OutputConflictError
from doorplate.jobs import inspection, publishing
from doorplate.plans.properties import PREFERRED_SCHEME
from tests.builders import snapshot_file_stats, write_tables
from tests.expected import (
    assert_rows_equal,
    assert_tables_equal,
    connect,
    read_all_parquet,
)


def test_error_lists_all_missing_tables(spark, small_dir, tmp_path):
    for table in ("blpu", "lpi", "organisation", "classification"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{small_dir}/{table}.parquet")
    with pytest.raises(MissingInputError, match=": street_descriptor, delivery_point$"):
        publishing.build_flatfile(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="No flatfile"):
        inspection.variant_statistics(spark, str(tmp_path))


def test_rerun_is_noop_even_with_empty_chunks(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        delivery_point=[{"uprn": 1, "postcode": "", "post_town": "ELY"}],
    )
    assert (
        publishing.flatfile_chunks(spark, data_dir, str(tmp_path / "out")).count() == 1
    )
    stats_before = snapshot_file_stats(tmp_path)
    assert (
        not publishing.finish_flatfile(spark, data_dir, str(tmp_path / "out"))
        .first()
        .rebuilt
    )
    assert snapshot_file_stats(tmp_path) == stats_before


def test_rechunk_preserves_options_and_source_changes_are_detected(
    spark, tmp_path, caplog
):
    def write_source_tables(post_town):
        return write_tables(
            tmp_path,
            delivery_point=[{"uprn": 1, "postcode": "B1", "post_town": post_town}],
        )

    data_dir = write_source_tables("OLD MILL  END")
    output_dir = str(tmp_path / "flatfile")
    publishing.flatfile_chunks(
        spark, data_dir, output_dir, chunks=1, scheme="Ours", tidy_spaces=True
    )
    assert "preferred scheme 'Ours'" in caplog.text
    with pytest.raises(OutputConflictError, match="Theirs"):
        publishing.build_flatfile(spark, data_dir, output_dir, scheme="Theirs")
    assert (
        publishing.rechunk_flatfile(spark, data_dir, data_dir, chunks=2)
        .first()
        .address_concat
        == "OLD MILL END"
    )

    write_source_tables("NEW MILL  END")
    assert (
        inspection.property_variants(spark, data_dir, uprn=1).first().address_concat
        == "NEW MILL END"
    )
    assert "older than the tables" in caplog.text
    assert (
        publishing.build_flatfile(spark, data_dir, output_dir).first().address_concat
        == "NEW MILL END"
    )


def test_flatfile_can_be_rebuilt_from_each_authority_package(spark, tmp_path):
    blpu = [{"uprn": 1, "local_custodian_code": 10}, {"uprn": 2, "parent_uprn": 1}]
    lpi = [
        {"uprn": uprn, "usrn": 5, "logical_status": 1, "pao_start_number": uprn}
        for uprn in (1, 2)
    ]
    streets = [{"usrn": usrn, "street_description": "MILL LANE"} for usrn in (5, 6)]
    data_dir = write_tables(
        tmp_path / "in", blpu=blpu, lpi=lpi, street_descriptor=streets
    )
    publishing.authority_packages(spark, data_dir, str(tmp_path / "out"))
    for authority, expected in {
        "10": ("1 MILL LANE", "P"),
        "UNKNOWN": ("2 MILL LANE", "C"),
    }.items():
        package_dir = tmp_path / f"out/authority={authority}"
        rebuilt_df = publishing.build_flatfile(spark, str(package_dir))
        assert_rows_equal(
            rebuilt_df.select("address_concat", "hierarchy_level"), [expected]
        )
        assert_tables_equal(
            rebuilt_df, read_all_parquet(package_dir / "flatfile.parquet")
        )
