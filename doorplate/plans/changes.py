"""Validate change-only updates, merge them into tables, and find the affected properties."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.functions.records import cast_field_sql
from doorplate.layouts import FLATFILE_TABLES, LAYOUTS
from doorplate.operators.intervals import with_next_time
from doorplate.operators.joins import union_all
from doorplate.operators.key_sets import KeySet
from doorplate.plans import flatfile, records
from doorplate.session import create_literal_df
from doorplate.sources.storage import materialise_with_metrics

DELETE = "D"
CHANGE_TYPES = ("I", "U", DELETE)


def _table_field_sql(table: str, field_name: str) -> str:
    position = LAYOUTS[table].columns.index(field_name)
    return cast_field_sql(position, LAYOUTS[table].fields[position].sql_type)


# Every record that has a property id has it in the same position.
_UPRN_SQL = _table_field_sql("blpu", "uprn")


def key_text_sql(key_exprs: Iterable[str]) -> str:
    """Return SQL that concatenates the key parts with ``/``. The key is null if any part is null."""
    return " || '/' || ".join(f"string({expr})" for expr in key_exprs)


def parse_valid_changes(
    feed: DataFrame, tables: Iterable[str] = FLATFILE_TABLES
) -> DataFrame:
    """Return the feed's valid inserts, updates and deletes for ``tables`` that have a non-null key.

    Adds ``table_name``, ``record_key``, ``change_type``, ``pro_order``, ``uprn`` and
    ``delivered_line``, which unlike ``line`` may begin with a byte order mark. Supports streaming.
    """
    key_cases = " ".join(
        f"WHEN '{table}' THEN {key_text_sql(_table_field_sql(table, name) for name in LAYOUTS[table].key)}"
        for table in tables
    )
    routed = records.route(feed.selectExpr("*", "line AS delivered_line"), tables)
    valid_lines = records.validate_lines(routed, tables).filter("reason IS NULL")
    return (
        records.with_fields(valid_lines)
        .selectExpr(
            "* EXCEPT (record_id, reason, fields)",
            f"CASE table_name {key_cases} END AS record_key",
            f"{_table_field_sql('blpu', 'change_type')} AS change_type",
            f"{_table_field_sql('blpu', 'pro_order')} AS pro_order",
            f"IF(table_name = 'street_descriptor', NULL, {_UPRN_SQL}) AS uprn",
        )
        .filter(f"record_key IS NOT NULL AND change_type IN {CHANGE_TYPES}")
    )


def get_rejected_changes(feed: DataFrame) -> DataFrame:
    """Return the feed rows that ``parse_valid_changes`` rejects, unmodified."""
    return feed.join(
        parse_valid_changes(feed).select("change_id"), "change_id", "left_anti"
    )


def get_latest_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest valid change per record, also grouping by any ``extra_keys``. Supports streaming.

    Changes are ordered by issue time, never by arrival time.
    """
    latest_change = F.expr(
        "max(struct(issued_at, pro_order, change_id, change_type, line)) AS last"
    )
    grouped = changes.groupBy("table_name", "record_key", *extra_keys).agg(
        latest_change
    )
    return grouped.selectExpr("table_name", "record_key", "last.*")


class ChangeSet:
    """The output of ``get_latest_changes``, materialised once to apply to each of the changed ``tables``."""

    def __init__(self, latest_changes: DataFrame):
        count_exprs = (f"count_if(table_name = '{table}')" for table in FLATFILE_TABLES)
        self.rows, *change_counts = materialise_with_metrics(
            latest_changes, *count_exprs
        )
        self.tables = list(compress(FLATFILE_TABLES, change_counts))
        self.counts = dict(zip(FLATFILE_TABLES, change_counts))
        self._key_sets: dict[str, KeySet] = {}

    def keys(self, table: str) -> DataFrame:
        """Return the changed keys, parsed into the table's key columns."""
        layout = LAYOUTS[table]
        sql_types = {field.name: field.sql_type for field in layout.fields}
        key_exprs = [
            f"cast(split(record_key, '/', {len(layout.key)})[{index}] AS {sql_types[name]}) AS {name}"
            for index, name in enumerate(layout.key)
        ]
        return self._of(table).selectExpr(*key_exprs)

    def upserts(self, table: str) -> DataFrame:
        """Return the records to insert or update."""
        upsert_lines = self._of(table).filter(f"change_type != '{DELETE}'")
        return records.parse_valid_lines(upsert_lines, LAYOUTS[table])

    def apply(self, table: str, existing: DataFrame) -> DataFrame:
        """Drop all existing rows for the changed keys and add the upserts. This is idempotent."""
        return self.upserts(table).unionByName(self._key_set(table).without(existing))

    def overwritten(self, table: str, existing: DataFrame) -> DataFrame:
        """Return the existing rows that the changes replace or delete."""
        return self._key_set(table).only(existing)

    def new_owners(self) -> DataFrame:
        """Return the ``uprn`` of each upserted record and of each upserted property's parent."""
        upserts = self.rows.filter(
            f"change_type != '{DELETE}' AND table_name != 'street_descriptor'"
        )
        parent_sql = (
            f"IF(table_name = 'blpu', {_table_field_sql('blpu', 'parent_uprn')}, NULL)"
        )
        return records.with_fields(upserts).selectExpr(
            f"explode(array({_UPRN_SQL}, {parent_sql})) AS uprn"
        )

    def _key_set(self, table: str) -> KeySet:
        if table not in self._key_sets:
            self._key_sets[table] = KeySet(self.keys(table), self.counts[table])
        return self._key_sets[table]

    def _of(self, table: str) -> DataFrame:
        return self.rows.filter(f"table_name = '{table}'")


def find_affected_properties(
    changes: ChangeSet, existing_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return every ``uprn`` whose flatfile rows may be affected by the changes.

    These are the old and new properties of each changed record, the old and new parents of each changed
    property, and all properties with an address on a changed street.
    """
    street_keys = KeySet(
        changes.keys("street_descriptor").select("usrn"),
        changes.counts["street_descriptor"],
    )
    affected = [
        street_keys.only(existing_tables["lpi"]).select("uprn"),
        changes.new_owners(),
    ]
    for table in FLATFILE_TABLES:
        if table != "street_descriptor":
            uprn_sql = (
                "explode(array(uprn, parent_uprn)) AS uprn"
                if table == "blpu"
                else "uprn"
            )
            affected.append(
                changes.overwritten(table, existing_tables[table]).selectExpr(uprn_sql)
            )
    return union_all(affected).filter("uprn IS NOT NULL").distinct()


def build_merge_report(
    changes: ChangeSet,
    existing_tables: Mapping[str, DataFrame],
    merged_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Report each table's row counts before and after the merge, and its changed key counts by outcome."""
    matched_keys = union_all(
        changes.overwritten(table, df).selectExpr(
            f"'{table}' AS table_name",
            f"{key_text_sql(LAYOUTS[table].key)} AS record_key",
            "true AS present",
        )
        for table, df in existing_tables.items()
    )
    outcome_sql = (
        f"IF(change_type = '{DELETE}', IF(present, 'deleted', 'unmatched_deletes'), "
        "IF(present, 'replaced', 'inserted'))"
    )
    outcomes = changes.rows.join(
        matched_keys.distinct(), ["table_name", "record_key"], "left"
    )
    metric_dfs = [
        outcomes.selectExpr("table_name", f"{outcome_sql} AS tally"),
        create_literal_df(
            outcomes.sparkSession,
            [(table,) for table in existing_tables],
            "table_name string",
        ),
    ]
    for metric, tables in (
        ("rows_before", existing_tables),
        ("rows_after", merged_tables),
    ):
        for table, df in tables.items():
            metric_dfs.append(
                df.selectExpr(f"'{table}' AS table_name", f"'{metric}' AS tally")
            )
    columns = (
        "rows_before",
        "inserted",
        "replaced",
        "deleted",
        "unmatched_deletes",
        "rows_after",
    )
    count_exprs = [
        F.expr(f"count_if(tally = '{column}') AS {column}") for column in columns
    ]
    return union_all(metric_dfs).groupBy("table_name").agg(*count_exprs)


def compare_flatfiles(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the variants that were added, removed or changed, with the names of the changed columns."""
    value_columns = sorted(set(flatfile.COLUMNS) - set(flatfile.KEY))

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            *flatfile.KEY, f"struct({', '.join(value_columns)}) AS {alias}"
        )

    changed_columns_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in value_columns
    )
    joined = pack_values(old, "old").join(
        pack_values(new, "new"), list(flatfile.KEY), "full"
    )
    return joined.filter("NOT old <=> new").selectExpr(
        *flatfile.KEY,
        "IF(old IS NULL, 'added', IF(new IS NULL, 'removed', 'changed')) AS change",
        f"IF(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
        "old.variant_label AS old_label",
        "new.variant_label AS new_label",
    )


def build_property_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 property history, with each version valid until the next change or deletion."""
    latest_changes = get_latest_changes(
        parse_valid_changes(feed, ["blpu"]), "issued_at"
    )
    versions = records.parse_valid_lines(
        latest_changes, LAYOUTS["blpu"], keep=["issued_at"]
    )
    history = with_next_time(versions, "uprn", "issued_at", into="valid_to")
    return history.filter(f"change_type != '{DELETE}'").selectExpr(
        "uprn",
        "issued_at AS valid_from",
        "valid_to",
        "logical_status",
        "blpu_state",
        "postcode_locator",
        "parent_uprn",
    )
