"""Raw record lines: routing by type, validation, parsing, schema inference and volume checks."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions import records as patterns
from doorplate.layouts import LAYOUTS, Layout
from doorplate.operators.columns import with_pushdown_barrier
from doorplate.operators.joins import union_all
from doorplate.session import create_literal_df

QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = "file_path string, table_name string, line string, reason string"
ALL_LINES = "all_lines"

_BYTE_ORDER_MARK = "\ufeff"
_CONTROL_TABLES = ("header", "metadata", "trailer")

# Candidate types for schema inference, narrowest first. Every bigint also matches the double pattern.
_TYPE_PATTERNS = {
    "bigint": r"-?\d{1,18}+",
    "double": r"-?\d++(?:\.\d++)?",
    "date": patterns.DATE,
    "time": patterns.TIME,
}


def route(lines: DataFrame, tables: Iterable[str] = LAYOUTS) -> DataFrame:
    """Tag each ``line`` with ``record_id`` and ``table_name``, dropping record types not in ``tables``."""
    map_entries = ", ".join(
        f"'{LAYOUTS[table].record_id}', '{table}'" for table in tables
    )
    return (
        lines.selectExpr(
            "* EXCEPT (line)",
            f"IF(startswith(line, '{_BYTE_ORDER_MARK}'), substr(line, 2), line) AS line",
        )
        .selectExpr(
            "* EXCEPT (line)",
            "left(line, 2) AS record_id",
            f"try_element_at(map({map_entries}), left(line, 2)) AS table_name",
            "line",
        )
        .filter("table_name IS NOT NULL")
    )


def validate_lines(
    routed_lines: DataFrame, tables: Iterable[str] = LAYOUTS
) -> DataFrame:
    """Add ``reason``: null for a valid line, ``shape`` for invalid quoting or field count, otherwise ``value``."""

    def case_by_table_sql(build_predicate: Callable[[Layout], str]) -> str:
        cases = " ".join(
            f"WHEN '{table}' THEN {build_predicate(LAYOUTS[table])}" for table in tables
        )
        return f"CASE table_name {cases} END"

    is_valid = case_by_table_sql(patterns.fits_sql)
    is_well_formed = case_by_table_sql(
        lambda layout: patterns.is_valid_csv_sql(len(layout.fields))
    )
    reason = f"CASE WHEN {is_valid} THEN NULL WHEN {is_well_formed} THEN 'value' ELSE 'shape' END"
    return with_pushdown_barrier(routed_lines, "reason", F.expr(reason))


def bad_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, in the quarantine schema."""
    return validated_lines.filter("reason IS NOT NULL").selectExpr(
        "file_path", "table_name", "line", "reason"
    )


def with_destination(lines: DataFrame) -> DataFrame:
    """Return each ``line`` of a known record type with its ``destination``: its table or the quarantine.

    The other columns are populated only for quarantined lines. Invalid UTF-8 bytes become replacement characters.
    """
    validated_lines = validate_lines(
        route(lines.selectExpr("file_path", "make_valid_utf8(line) AS line"))
    )
    return validated_lines.selectExpr(
        "nvl2(reason, file_path, NULL) AS file_path",
        "nvl2(reason, table_name, NULL) AS table_name",
        "line",
        "reason",
        f"nvl2(reason, '{QUARANTINE}', table_name) AS destination",
    )


def line_count_aggregates() -> list[Column]:
    """Return aggregates that count raw lines per table and in total (``ALL_LINES``).

    These counts verify ``route``, so they are computed independently of it.
    """
    count_exprs = {
        table: f"count_if(startswith(line, '{layout.record_id}') OR startswith(line, '\\uFEFF{layout.record_id}'))"
        for table, layout in LAYOUTS.items()
    }
    return [
        F.expr(f"{expr} AS {name}")
        for name, expr in (count_exprs | {ALL_LINES: "count(*)"}).items()
    ]


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line into a ``fields`` array. Lines must have valid CSV quoting."""
    return with_pushdown_barrier(lines, "fields", F.expr(patterns.split_fields_sql()))


def parse_valid_lines(
    lines: DataFrame, layout: Layout, keep: Iterable[str] = ()
) -> DataFrame:
    """Parse lines already validated against ``layout`` into typed columns, preceded by the ``keep`` columns."""
    parsed = with_pushdown_barrier(
        lines, "record", F.expr(patterns.parse_record_sql(layout))
    )
    return parsed.selectExpr(*keep, "record.*")


def parse(lines: DataFrame, layout: Layout, keep: Iterable[str] = ()) -> DataFrame:
    """Filter raw lines to the valid records of one type and parse them into typed columns."""
    valid_lines = route(lines, [layout.table]).filter(patterns.fits_sql(layout))
    return parse_valid_lines(valid_lines, layout, keep)


def count_by_table(lines: DataFrame) -> DataFrame:
    """Count the lines of each of the twelve record types, including types with no lines."""
    zero_rows = [(layout.record_id, table, 0) for table, layout in LAYOUTS.items()]
    zeros = create_literal_df(
        lines.sparkSession, zero_rows, "record_id string, table_name string, lines int"
    )
    ones = route(lines).selectExpr("record_id", "table_name", "1 AS lines")
    return (
        ones.union(zeros)
        .groupBy("record_id", "table_name")
        .agg(F.expr("sum(lines) AS lines"))
    )


def infer_columns(routed_lines: DataFrame) -> DataFrame:
    """Infer each column's narrowest type from the lines with their record type's most common field count.

    All field counts are aggregated in one pass, and the most common is then selected from the summary.
    """
    type_cases = " ".join(
        f"WHEN {patterns.matches_sql('text', pattern)} THEN {index}"
        for index, pattern in enumerate(_TYPE_PATTERNS.values())
    )
    field_values = with_fields(
        routed_lines.filter(patterns.is_valid_csv_sql())
    ).selectExpr(
        "record_id", "size(fields) AS width", "posexplode(fields) AS (place, text)"
    )
    summary = (
        field_values.selectExpr(
            "*",
            f"CASE WHEN text = '' THEN NULL {type_cases} ELSE {len(_TYPE_PATTERNS)} END AS type",
        )
        .groupBy("record_id", "width", "place")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count(type) AS filled"),
            F.expr("min(type) AS narrowest"),
            F.expr("max(type) AS widest"),
        )
    )
    widest_type = f"get(array{tuple(_TYPE_PATTERNS)}, widest)"
    common_type = (
        f"IF(narrowest = widest OR {widest_type} = 'double', {widest_type}, NULL)"
    )
    return (
        summary.selectExpr(
            "*", "min(struct(-lines, width)) OVER (PARTITION BY record_id) AS usual"
        )
        .filter("width = usual.width")
        .selectExpr(
            "record_id",
            "place + 1 AS position",
            "filled",
            f"ifnull({common_type}, 'string') AS inferred_type",
        )
    )


def infer_layout(lines: DataFrame, table: str) -> Layout:
    """Infer the layout of one record type from its lines, naming the columns by position."""
    columns = sorted(
        infer_columns(route(lines, [table]))
        .select("position", "inferred_type")
        .collect()
    )
    column_defs = [
        f"column_{position:02d} {data_type}"
        for position, data_type in columns or [(1, "string")]
    ]
    return Layout(LAYOUTS[table].record_id, table, (), ", ".join(column_defs))


def audit_volumes(lines: DataFrame) -> DataFrame:
    """Report whether each volume has a header, a trailer and a record count that matches the trailer."""
    headers = parse(lines, LAYOUTS["header"], keep=["file_path"])
    trailers = parse(lines, LAYOUTS["trailer"], keep=["file_path"])
    flagged_rows = union_all(
        [
            route(lines).selectExpr(
                "file_path", f"table_name NOT IN {_CONTROL_TABLES} AS record"
            ),
            headers.selectExpr("file_path", "true AS header", "volume_number"),
            trailers.selectExpr("file_path", "true AS trailer", "record_count"),
        ]
    )
    status = """CASE WHEN count(header) = 0 THEN 'no_header'
                     WHEN count(trailer) = 0 THEN 'no_trailer'
                     WHEN max(record_count) = count_if(record) THEN 'ok'
                     ELSE 'count_differs' END"""
    return flagged_rows.groupBy("file_path").agg(
        F.expr("min(volume_number) AS volume_number"),
        F.expr("count_if(record) AS records"),
        F.expr("max(record_count) AS claimed_records"),
        F.expr(f"{status} AS status"),
    )
