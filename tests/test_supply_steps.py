"""Test the verify, extract and split steps on disk, using synthetic and partly corrupt archives and lines."""

import hashlib
import json
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from doorplate import cli
from doorplate.errors import CorruptSupplyError, MissingInputError, ReconciliationError
from doorplate.jobs import supply
from doorplate.layouts import LAYOUTS
from doorplate.plans import records
from doorplate.plans.flatfile import COLUMNS
from doorplate.settings import Settings
from doorplate.sources import archives, hidden, landed
from doorplate.sources.outputs import FileFormat, Output
from doorplate.sources.storage import Location
from doorplate.sources.tables import read_table
from doorplate.sources.volumes import read_volumes
from doorplate.steps.flatfile import get_flatfile_output
from doorplate.steps.run import run
from doorplate.steps.split import (
    RoutedLines,
    get_split_outputs,
    get_table_shapes,
    write_tables,
)
from tests.builders import snapshot_file_stats, make_record_line, write_files, make_zip
from tests.expected import (
    CHUNK_PATTERN,
    assert_rows_equal,
    assert_tables_equal,
    read_chunk_files,
    read_all_parquet,
)
from tests.test_query_plans import explained

SAMPLE_LINE_BY_TABLE = {
    table: make_record_line(table, uprn=7, usrn=3) for table in LAYOUTS
} | {
    "lpi": make_record_line(
        "lpi", uprn=7, usrn=3, logical_status=1, pao_start_number=5
    ),
    "street_descriptor": make_record_line(
        "street_descriptor", usrn=3, street_description="HIGH ST"
    ),
}
SAMPLE_VOLUME = "\r\n".join(SAMPLE_LINE_BY_TABLE.values())


def manifest(**md5_by_name):
    return json.dumps(
        {
            "id": "1",
            "downloads": [
                {"fileName": f"{name}.zip", "md5": md5}
                for name, md5 in md5_by_name.items()
            ],
        }
    )


def test_checksum_audit_reports_status_per_archive(spark, tmp_path, caplog):
    expected_md5 = hashlib.md5(b"abc").hexdigest()
    manifest_json = manifest(
        good=expected_md5,
        bad=expected_md5,
        empty=expected_md5,
        open=None,
        lost=expected_md5,
    )
    files = {"good.zip": "abc", "bad.zip": "abd", "empty.zip": "", "open.zip": "x"}
    input_dir = write_files(
        tmp_path, {**files, "1.json": manifest_json, "2.json": manifest_json[:-1]}
    )
    statuses = [
        row.status
        for row in supply.checksum_audit(spark, input_dir).orderBy("position").collect()
    ]
    assert statuses == ["match", "mismatch", "mismatch", "unverified", "missing"]
    assert "1 manifests are not valid JSON" in caplog.text
    with pytest.raises(CorruptSupplyError):
        supply.checksum_audit(spark, input_dir, strict=True)


def test_extraction_prevents_path_traversal(spark, tmp_path):
    names = [
        "../up.csv",
        "../../../up.csv",
        "/abs.csv",
        "a/./b.csv",
        "a//b.csv",
        "a/b.csv",
    ]
    names += ["long" * 99 + ".csv", "docs/c.csv"]
    members = [
        *((name, name) for name in names),
        ("docs/", ""),
        ("docs", ""),
        ("docs/notes.txt", "hello"),
    ]
    input_dir = write_files(tmp_path / "in", {"x.zip": make_zip(*members)})
    lines_df = supply.extract_archives(spark, input_dir, str(tmp_path / "out"))
    assert_rows_equal(lines_df, [(f"x/{name}", 1, name) for name in names])
    archive_dir = tmp_path / "out/files/x"
    assert (
        len(list(archive_dir.rglob("*.csv")))
        == len(list(tmp_path.rglob("*.csv")))
        == len(names)
    )
    assert (archive_dir / "docs/notes.txt").read_text() == "hello"


def test_line_numbers_are_preserved_when_archive_is_split_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archives, "RANGE_BYTES", 300)
    monkeypatch.setattr(archives, "BLOCK_BYTES", 16)
    rng = random.Random(1)
    members = {
        f"{n}.csv": "".join(rng.choices(["é", "ab" * 20, "\r", "\n", "\r\n"], k=90))
        for n in range(9)
    }
    input_dir = write_files(tmp_path, {"x.zip": make_zip(*members.items())})
    expected = [
        (f"x/{name}", *line)
        for name, text in members.items()
        for line in enumerate(text.splitlines(), 1)
    ]
    assert_rows_equal(supply.extract_archives(spark, input_dir), expected)


def test_partially_corrupt_archive_yields_no_lines(spark, tmp_path):
    valid_zip = make_zip(("a.csv", "fine"), ("b.txt", bytes(range(256))))
    files = {
        "bad.zip": valid_zip[:200] + b"\0\0" + valid_zip[202:],
        "latin.zip": make_zip(("a.csv", b"\xe9")),
        "ok.zip": valid_zip,
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    assert_rows_equal(
        supply.extract_archives(spark, input_dir, output_dir), [("ok/a.csv", 1, "fine")]
    )
    inventory_df = supply.archive_inventory(spark, input_dir, output_dir).selectExpr(
        "* EXCEPT (size, error)", "isnull(error)"
    )
    assert_rows_equal(
        inventory_df,
        [
            ("bad.zip", 0, 0, 0, False),
            ("latin.zip", 0, 0, 0, False),
            ("ok.zip", 2, 1, 260, True),
        ],
    )
    with pytest.raises(CorruptSupplyError, match="2 archives"):
        supply.extract_archives(spark, input_dir, output_dir, strict=True)


def test_extraction_skips_unchanged_archives_and_removes_stale_volumes(
    spark, tmp_path, new_run
):
    output_dir = tmp_path / "out"

    def extract_lines(force=False, **members):
        input_dir = write_files(
            tmp_path / "in",
            {f"{name}.zip": make_zip(member) for name, member in members.items()},
        )
        lines = sorted(
            row.line
            for row in supply.extract_archives(
                spark, input_dir, str(output_dir), force
            ).collect()
        )
        assert sorted(path.read_text() for path in output_dir.rglob("*.csv")) == lines
        return lines

    assert (
        extract_lines(a=("1.csv", "one"), b=("1.csv", "two"))
        == extract_lines(force=True)
        == ["one", "two"]
    )
    assert not (output_dir / "_retired").exists()
    stats_before = snapshot_file_stats(output_dir / "files/b")
    assert extract_lines(a=("2.csv", "uno")) == ["two", "uno"]
    assert snapshot_file_stats(output_dir / "files/b") == stats_before
    new_run()
    assert extract_lines(force=True) == ["two", "uno"]


def test_interrupted_extraction_reprocesses_only_unfinished_archives(
    spark, tmp_path, monkeypatch
):
    def fail_final_commit(output, entries_df, notes):
        if notes["finished"]:
            raise OSError("stopped for the test")
        original_replace(output, entries_df, notes=notes)

    original_replace = Output.replace
    input_dir = write_files(tmp_path / "in", {"a.zip": make_zip(("1.csv", "one"))})
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Output, "replace", fail_final_commit)
        supply.extract_archives(spark, input_dir, str(output_dir))
    with pytest.raises(MissingInputError, match="did not finish"):
        read_volumes(spark, str(output_dir))

    write_files(tmp_path / "in", {"b.zip": make_zip(("1.csv", "two"))})
    lines_df = supply.extract_archives(spark, input_dir, str(output_dir))
    assert_rows_equal(lines_df, [("a/1.csv", 1, "one"), ("b/1.csv", 1, "two")])
    assert len(list(output_dir.rglob("*.csv*"))) == 2


def test_split_writes_tables_and_quarantine_from_directory_tree(spark, tmp_path):
    files = {
        "a b+%/1.csv": "\ufeff" + SAMPLE_LINE_BY_TABLE["blpu"] + "\n\n77,x\n21,cut",
        "2.csv.bak": SAMPLE_VOLUME,
        "3.CSV": SAMPLE_VOLUME,
    }
    input_dir = write_files(tmp_path / "my volumes", files)
    output_dir = tmp_path / "out"
    report_df = supply.split_supply(spark, input_dir, str(output_dir))
    assert_rows_equal(
        report_df,
        [
            (table, 2, 1, 1) if table == "blpu" else (table, 0, 0, 0)
            for table in LAYOUTS
        ],
    )
    quarantine = get_split_outputs(spark, Location(spark, output_dir))["quarantine"]
    assert_rows_equal(quarantine.read(), [("a b+%/1.csv", "blpu", "21,cut", "shape")])
    assert (
        read_table(spark, str(output_dir), "organisation").columns
        == LAYOUTS["organisation"].columns
    )
    assert (
        pq.read_schema(next(output_dir.glob("lpi/*.parquet"))).names
        == LAYOUTS["lpi"].columns
    )

    def get_codecs():
        footers = [pq.read_metadata(file) for file in output_dir.glob("blpu/*.parquet")]
        return {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }

    assert get_codecs() == {"ZSTD"}
    with pytest.raises(CorruptSupplyError, match="1.csv"):
        supply.split_supply(spark, input_dir, str(output_dir), force=True, strict=True)
    supply.split_supply(
        spark,
        input_dir,
        str(output_dir),
        force=True,
        file_format=FileFormat(compression="gzip"),
    )
    assert get_codecs() == {"GZIP"}


def test_each_volume_in_directory_tree_is_read_once_regardless_of_name(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landed, "FOLDERS_PER_PASS", 2)
    monkeypatch.setattr(hidden, "BLOCK_BYTES", 7)
    monkeypatch.setattr(hidden, "_LOOK_AHEAD_BYTES", 3)
    rng = random.Random(2)
    names = [
        "a.csv",
        "_b.csv",
        "_d/c.csv",
        ".e.csv",
        "f/.g/h.csv",
        "_j=k/l.csv",
        "_metadata.csv",
        "m._COPYING_/n.csv",
    ]
    files = {
        name: "".join(rng.choices(["é", "ab" * 9, "\r", "\n", "\r\n"], k=60))
        for name in names
    }
    lines_df = read_volumes(
        spark, write_files(tmp_path / "_in", files | {"_empty.csv": ""})
    )
    assert_rows_equal(
        lines_df,
        [(name, line) for name, text in files.items() for line in text.splitlines()],
    )


def test_each_extracted_volume_is_read_once_regardless_of_name(spark, tmp_path):
    names = [
        "a.csv",
        "_b.csv",
        "__MACOSX/._a.csv",
        "c:d.csv",
        "../e.csv",
        "f.csv",
        "f.csv/g.csv",
        "[h]*.csv",
        "i.txt",
    ]
    members = [(name, f"{name}\r\nend") for name in names]
    input_dir = write_files(
        tmp_path / "in", {"x.zip": make_zip(*members), "_y.zip": make_zip(members[0])}
    )
    extracted_df = supply.extract_archives(spark, input_dir, str(tmp_path / "out"))
    assert extracted_df.count() == 18
    assert_tables_equal(
        read_volumes(spark, str(tmp_path / "out")).select("line"),
        extracted_df.select("line"),
    )


def test_split_scans_volumes_once_without_python_udfs_or_shuffles(
    spark, tmp_path, monkeypatch, capsys
):
    def spy_init(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    input_dir = write_files(
        tmp_path / "in", {"a.zip": make_zip(("1.csv", SAMPLE_VOLUME))}
    )
    extract_dir = str(tmp_path / "out")
    supply.extract_archives(spark, input_dir, extract_dir)
    original_init = DataFrameWriter.__init__
    written_dfs = []
    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    assert_rows_equal(
        supply.split_supply(spark, extract_dir), [(table, 1, 0, 1) for table in LAYOUTS]
    )
    plans = "".join(explained(capsys, df) for df in written_dfs)
    assert len(written_dfs) == 1 + 13 and plans.count("FileScan text") == 1
    assert not re.search("Python|Arrow|Pandas|Exchange", plans)


def test_reconciliation_fails_when_routing_drops_a_line(spark, tmp_path, monkeypatch):
    original_route = records.route
    monkeypatch.setattr(
        records,
        "route",
        lambda lines_df: original_route(lines_df).where("table_name != 'successor'"),
    )
    with pytest.raises(ReconciliationError, match="successor: 1 lines, 0 rows"):
        supply.split_supply(spark, write_files(tmp_path, {"1.csv": SAMPLE_VOLUME}))


def test_numeric_overflow_is_quarantined(spark, tmp_path):
    lines = [
        make_record_line("blpu", x_coordinate=number)
        for number in ("1e999", "9" * 400, "1e-999", "1.5E+12")
    ]
    quarantined_df = supply.quarantine_bad_lines(
        spark, write_files(tmp_path, {"1.csv": "\n".join(lines)})
    )
    assert_rows_equal(
        quarantined_df.select("line", "reason"), [(line, "value") for line in lines[:2]]
    )


def test_split_fails_when_no_volumes_are_found(spark, tmp_path):
    for input_dir in (
        write_files(tmp_path, {"notes.txt": SAMPLE_VOLUME}),
        str(tmp_path / "absent"),
    ):
        with pytest.raises(MissingInputError):
            supply.split_supply(spark, input_dir)


def test_split_resumes_after_interruption_and_detects_missing_rows(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"1.csv": SAMPLE_VOLUME})
    output_dir = Location(spark, tmp_path / "out")
    outputs = get_split_outputs(spark, output_dir)
    write_tables(RoutedLines(read_volumes(spark, input_dir)), {"blpu": outputs["blpu"]})
    stats_before = snapshot_file_stats(tmp_path)
    write_files(
        tmp_path / "out/lpi",
        dict.fromkeys(["part-0.parquet", "_staging-0/part-0.parquet"], "cut off"),
    )
    supply.split_supply(spark, input_dir, output_dir.uri)
    assert_rows_equal(
        get_table_shapes(spark, output_dir),
        [(table, 1, len(layout.fields)) for table, layout in LAYOUTS.items()],
    )
    assert stats_before.items() < snapshot_file_stats(tmp_path).items()
    assert len(read_all_parquet(tmp_path / "out/lpi")) == 1

    write_files(tmp_path / "in", {"2.csv": SAMPLE_VOLUME})
    write_tables(
        RoutedLines(read_volumes(spark, input_dir)),
        {"blpu": outputs["blpu"]},
        generation=2,
    )
    assert_rows_equal(
        supply.split_supply(spark, input_dir, output_dir.uri),
        [(table, 2, 0, 2) for table in LAYOUTS],
    )

    write_files(tmp_path / "in", {"3.csv": SAMPLE_VOLUME})
    (tmp_path / "out/street/_SUCCESS").unlink()
    assert_rows_equal(
        supply.split_supply(spark, input_dir, output_dir.uri),
        [(table, 3, 0, 3) for table in LAYOUTS],
    )

    outputs["lpi"].replace(outputs["lpi"].read().limit(0), notes=outputs["lpi"].notes())
    with pytest.raises(ReconciliationError, match="lpi"):
        supply.split_supply(spark, input_dir, output_dir.uri)


def test_cli_runs_individual_steps_and_rerun_is_a_no_op(spark, tmp_path, capsys):
    valid_zip = make_zip(("1.csv", SAMPLE_VOLUME))
    tampered_zip = make_zip(("1.csv", SAMPLE_VOLUME.replace(",7,", ",8,")))
    manifest_json = manifest(good=hashlib.md5(valid_zip).hexdigest(), forged="0" * 32)
    write_files(
        tmp_path / "downloads",
        {"good.zip": valid_zip, "forged.zip": tampered_zip, "1.json": manifest_json},
    )
    write_files(
        tmp_path, {"settings": f"--work-dir {tmp_path}  # a comment\n--chunks 2\n"}
    )

    assert cli.main(["run", "flatfile", f"@{tmp_path}/settings"]) == 1
    assert "Missing tables" in capsys.readouterr().err
    for step in ("verify", "extract", "split", "flatfile"):
        assert cli.main(["run", step, f"@{tmp_path}/settings"]) == 0
    assert_rows_equal(
        get_flatfile_output(spark, tmp_path / "flatfile")
        .read()
        .select("uprn", "address_concat"),
        [(7, "5 HIGH ST")],
    )

    stats_before = snapshot_file_stats(tmp_path)
    assert cli.main(["run", "all", f"@{tmp_path}/settings"]) == 0
    assert snapshot_file_stats(tmp_path) == stats_before
    assert (
        cli.main(["--quiet", "job", "property_variants", str(tmp_path), "uprn=7"]) == 0
    )
    assert "5 HIGH ST" in capsys.readouterr().out


def test_archive_with_checksum_mismatch_is_not_published_until_redownloaded(
    spark, tmp_path, new_run
):
    def publish_and_get_uprns():
        new_run()
        flatfile_df = supply.supply_to_flatfile(
            spark, str(tmp_path / "downloads"), str(tmp_path), chunks=1
        )
        return sorted(row.uprn for row in flatfile_df.collect())

    valid_zip, mismatched_zip, other_zip = (
        make_zip(("1.csv", SAMPLE_VOLUME.replace(",7,", f",{uprn},")))
        for uprn in (7, 8, 9)
    )
    valid_zip, mismatched_zip = (
        content.ljust(2000, b"\0") for content in (valid_zip, mismatched_zip)
    )
    files = {
        "a.zip": mismatched_zip,
        "b.zip": other_zip,
        "_1.json": manifest(a=hashlib.md5(valid_zip).hexdigest()),
    }
    write_files(tmp_path / "downloads", files)
    run(spark, Settings(str(tmp_path)), "extract")
    assert publish_and_get_uprns() == [9]
    write_files(
        tmp_path / "downloads", {"a.zip": valid_zip, "late.json": manifest(b="0" * 32)}
    )
    with pytest.raises(CorruptSupplyError, match="b.zip"):
        run(spark, Settings(str(tmp_path), chunks=1), "verify", "flatfile")
    with pytest.raises(MissingInputError, match="since the split"):
        run(spark, Settings(str(tmp_path), chunks=1), "extract", "flatfile")
    assert publish_and_get_uprns() == [7]
    assert [path.name for path in tmp_path.glob("extracted/files/*")] == ["a"]


def test_release_is_written_to_fixed_paths_even_after_forced_rerun(
    spark, tmp_path, new_run
):
    schemes = {"RD": "Premium Classification Scheme", "12": "Rating List Scheme"}
    classification_lines = [
        make_record_line(
            "classification", uprn=7, classification_code=c, class_scheme=s
        )
        for c, s in schemes.items()
    ]
    downloads_dir = write_files(
        tmp_path / "in",
        {
            "a.zip": make_zip(
                ("1.csv", "\n".join([SAMPLE_VOLUME, *classification_lines]))
            )
        },
    )
    work_dir = write_files(tmp_path / "work", {"output/notes.txt": "keep"})
    with pytest.raises(ValueError, match="at least 1"):
        supply.publish_release(spark, downloads_dir, work_dir, chunks=0)
    first_release_df = supply.publish_release(spark, downloads_dir, work_dir)
    assert first_release_df.first().classification_code == "12"
    assert_tables_equal(
        first_release_df.drop("chunk_name"), read_chunk_files(f"{work_dir}/output")
    )
    new_run()
    (row,) = supply.publish_release(
        spark, downloads_dir, work_dir, 2, schemes["RD"], force=True
    ).collect()
    chunks = {
        path.name: pq.ParquetFile(path).read()
        for path in tmp_path.glob(f"work/output/{CHUNK_PATTERN}")
    }
    assert read_chunk_files(f"{work_dir}/output")[
        "classification_code"
    ].to_pylist() == ["RD"]
    assert sorted(chunks) == [
        "flatfile.chunk_001_of_002.parquet",
        "flatfile.chunk_002_of_002.parquet",
    ]
    assert all(chunk.column_names == list(COLUMNS) for chunk in chunks.values())
    assert chunks[row.chunk_name]["classification_code"].to_pylist() == ["RD"]
    for table, layout in LAYOUTS.items():
        raw_table = read_all_parquet(f"{work_dir}/parquet/raw/{table}.parquet")
        assert raw_table.column_names == layout.columns and len(raw_table) == 1 + 2 * (
            table == "classification"
        )
    assert (tmp_path / "work/output/notes.txt").exists()


def test_unknown_step_fails_before_any_step_runs(spark, tmp_path):
    with pytest.raises(ValueError, match="'polish'"):
        run(spark, Settings(str(tmp_path)), "verify", "polish")
    assert not snapshot_file_stats(tmp_path)
