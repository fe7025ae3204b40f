"""Tests for record routing, validation and parsing. The malformed lines are synthetic."""

import calendar
import random
from datetime import date

import pytest

from doorplate.functions.records import VALUE_PATTERNS, matches_sql
from doorplate.jobs.supply import parse_inferred
from doorplate.layouts import LAYOUTS
from doorplate.plans import records
from doorplate.session import create_literal_df
from doorplate.steps.split import RoutedLines
from tests.builders import read_rows, make_record_line, write_files
from tests.expected import assert_rows_equal, assert_tables_equal


def make_lines_df(spark, lines):
    return create_literal_df(
        spark, [("a.csv", line) for line in lines], "file_path string, line string"
    )


def accepted(spark, data_type, values):
    return {
        row.line
        for row in make_lines_df(spark, values)
        .filter(matches_sql("line", VALUE_PATTERNS[data_type]))
        .collect()
    }


def split_rows(lines_df, table):
    """Return the DataFrames that the split step writes for the given table and the quarantine."""
    return list(map(RoutedLines(lines_df).rows, [table, "quarantine"]))


def test_layouts_have_expected_field_counts():
    field_counts = [len(layout.fields) for layout in LAYOUTS.values()]
    assert field_counts == [9, 24, 13, 22, 12, 26, 29, 17, 10, 11, 12, 5]


@pytest.mark.parametrize("kind, bits", [("smallint", 16), ("int", 32), ("bigint", 64)])
def test_accepts_only_integers_within_type_range(spark, kind, bits):
    limit = 2 ** (bits - 1)
    numbers = {0, limit} | {
        limit + sign * 10**power for sign in (1, -1) for power in range(21)
    }
    values = {
        f"{sign}{zeros}{abs(n)}"
        for n in numbers
        for sign in ("", "+", "-")
        for zeros in ("", "000")
    }
    expected = {value for value in values if -limit <= int(value) < limit}
    assert (
        accepted(spark, kind, values | {" 1", "1 ", "1.0", "２", "-", "1e3"})
        == expected
    )


def test_accepts_only_valid_dates_and_times(spark):
    candidates = [
        (y, m, d)
        for y in (0, 4, 1900, 2000, 2023, 2024, 9999)
        for m in range(14)
        for d in range(33)
    ]
    valid_dates = [
        (y, m, d)
        for y, m, d in candidates
        if y and 1 <= m <= 12 and 1 <= d <= calendar.monthrange(y, m)[1]
    ]
    values = [f"{y:04d}-{m:02d}-{d:02d}" for y, m, d in candidates] + [
        "2024-1-1",
        "2024-01-01T00",
        "01/02/2024",
    ]
    assert accepted(spark, "date", values) == {
        date(*date_parts).isoformat() for date_parts in valid_dates
    }
    assert accepted(
        spark, "time", ["00:00:00", "23:59:59", "24:00:00", "9:00:00", "12:60:00"]
    ) == {"00:00:00", "23:59:59"}


def test_routing_strips_single_bom_and_drops_unknown_record_types(spark):
    routed_df = records.route(
        make_lines_df(
            spark,
            ["\ufeff21,x", "\ufeff\ufeff21,x", " 21", "77,x", "", "2", "10 a disc"],
        )
    )
    assert_rows_equal(
        routed_df.drop("file_path"),
        [("21", "blpu", "21,x"), ("10", "header", "10 a disc")],
    )


def test_validation_reports_rejection_reasons(spark):
    cases = {
        "99,0,12,2024-02-29,16:00:30": None,
        '99,"0",  "12","",': None,
        "99,0,12,2023-02-29,16:00:30": "value",
        "99,0, 12,,": "value",
        '99,0,"1,2",,': "value",
        "99,0,12,": "shape",
        "99,0,12,,,": "shape",
        '99,0,"12" ,,': "shape",
        '99,x,,,"16:00:30': "shape",
    }
    validated_df = records.validate_lines(records.route(make_lines_df(spark, cases)))
    assert dict(validated_df.select("line", "reason").collect()) == cases


def test_parses_quoted_fields(spark):
    cases = {
        '"A, ""B"" \\"': 'A, "B" \\',
        '   " A "': " A ",
        " A ": " A ",
        'A""B': 'A""B',
        '""""': '"',
        '""': None,
        '"' + 'A,""' * 30_000 + '"': 'A,"' * 30_000,
    }
    lines = [f'31,"I",{i},1,"K",{field},"X",,,,' for i, field in enumerate(cases)]
    parsed_df = records.parse(make_lines_df(spark, lines), LAYOUTS["organisation"])
    expected = [(i, value, "X") for i, value in enumerate(cases.values())]
    assert_rows_equal(
        parsed_df.select("pro_order", "organisation", "legal_name"), expected
    )


def test_random_text_round_trips_through_csv_quoting(spark):
    rng = random.Random(1)

    def encode_field(value):
        skip_quotes = (
            rng.random() < 0.4
            and "," not in value
            and not value.lstrip(" ").startswith('"')
        )
        return (
            value
            if skip_quotes
            else rng.choice(["", "  "]) + '"' + value.replace('"', '""') + '"'
        )

    alphabet = '"",  \\a#\t\0\r\n\u00a0'
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(9000)
    ]
    lines_df = make_lines_df(
        spark, [f"31,I,1,1,{','.join(map(encode_field, row))},,,," for row in rows]
    )
    parsed_df = records.parse(lines_df, LAYOUTS["organisation"]).select(
        "org_key", "organisation", "legal_name"
    )
    assert_rows_equal(
        parsed_df, [tuple(value or None for value in row) for row in rows]
    )
    assert_tables_equal(
        split_rows(lines_df, "organisation")[0].select(parsed_df.columns), parsed_df
    )
    assert_rows_equal(
        records.with_fields(lines_df).selectExpr("fields[4]", "fields[5]", "fields[6]"),
        map(tuple, rows),
    )


def test_split_validation_and_parsing_match_column_expressions_on_edge_cases(spark):
    rng, layout = random.Random(2), LAYOUTS["blpu"]
    numbers = ["+7", "-0", "007", "32768", "-2147483648", "9" * 19, "0" * 5000 + "1"]
    numbers += [".5", "1.", "1e-400", "1e999", "２"]
    dates = ["0001-01-01", "0000-01-01", "1582-10-10", "2023-02-29", "9999-12-31"]
    lines = [None, "", "2", "\ufeff\ufeff21,x"]
    for _ in range(12_000):
        fields = [rng.choice(["21", "\ufeff21"])] + [""] * (len(layout.fields) - 1)
        template = rng.choice(["{}", '"{}"', ' "{}"', '"{}', "{},", " {}"])
        fields[rng.randrange(1, len(fields))] = template.format(
            rng.choice([*numbers, *dates, "NULL", "nan", ""])
        )
        lines.append(",".join(fields))
    lines = make_lines_df(spark, lines).coalesce(1)
    valid_df, quarantine_df = split_rows(lines, "blpu")
    assert_tables_equal(valid_df, records.parse(lines, layout))
    assert_tables_equal(
        quarantine_df, records.bad_lines(records.validate_lines(records.route(lines)))
    )


def test_split_replaces_invalid_utf8_bytes(spark):
    lines_df = spark.sql(
        "SELECT 'a.csv' AS file_path, '31,I,1,1,K,CAF' || string(X'C9') || ',,,,,' AS line"
    )
    assert split_rows(lines_df, "organisation")[0].first().organisation == "CAF\ufffd"


@pytest.mark.parametrize(
    "table", ["blpu", "lpi", "delivery_point", "successor", "classification"]
)
def test_stored_tables_round_trip_through_record_lines(spark, small_dir, table):
    rows = read_rows(small_dir, table)
    layout = LAYOUTS[table]
    parsed_df = records.parse(
        make_lines_df(spark, [make_record_line(table, **row) for row in rows]), layout
    )
    expected = [
        tuple(None if row[name] == "" else row[name] for name in layout.columns)
        for row in rows
    ]
    assert_rows_equal(parsed_df, expected)


def test_parses_with_inferred_schema(spark, tmp_path):
    lines = [
        '11,1,"2024-01-01",10:00:00,,7',
        "11,2.5,,23:00:00,,x",
        "11,too,short",
        '11,"left open,,,,',
    ]
    parsed_df = parse_inferred(
        spark, write_files(tmp_path, {"1.csv": "\n".join(lines)}), "street"
    )
    assert [dtype for _, dtype in parsed_df.dtypes] == [
        "bigint",
        "double",
        "date",
        "string",
        "string",
        "string",
    ]
    assert_rows_equal(
        parsed_df,
        [
            (11, 1.0, date(2024, 1, 1), "10:00:00", None, "7"),
            (11, 2.5, None, "23:00:00", None, "x"),
        ],
    )
