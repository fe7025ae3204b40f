"""Data quality checks on the typed tables: uniqueness, referential integrity, cardinality, profiling and coverage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.functions.text import postcode_key
from doorplate.layouts import LAYOUTS
from doorplate.operators.columns import with_non_empty_text
from doorplate.operators.joins import lookup, union_all
from doorplate.plans import addresses, variants
from doorplate.plans.gazetteer import Gazetteer
from doorplate.session import create_literal_df

KEYED_TABLES = (
    "blpu",
    "lpi",
    "delivery_point",
    "organisation",
    "classification",
    "successor",
)

# Maps each referenced (table, column) to the foreign keys that reference it.
FOREIGN_KEYS = {
    ("street_descriptor", "usrn"): [("lpi", "usrn")],
    ("blpu", "uprn"): [
        ("lpi", "uprn"),
        ("delivery_point", "uprn"),
        ("organisation", "uprn"),
        ("classification", "uprn"),
        ("successor", "uprn"),
        ("successor", "successor"),
        ("blpu", "parent_uprn"),
    ],
}


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate primary keys with their total and distinct record counts.

    Keys are counted first, so full rows are compared only for duplicate keys.
    """

    def find_table_duplicates(table: str) -> DataFrame:
        (key,) = LAYOUTS[table].key
        df = tables[table].filter(f"{key} IS NOT NULL")
        duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
        versions = (
            lookup(df, duplicate_keys, key, "left_semi").groupBy(*df.columns).count()
        )
        return (
            versions.groupBy(key)
            .agg(F.expr("sum(count) AS row_count"), F.expr("count(*) AS versions"))
            .selectExpr(
                f"'{table}' AS table_name",
                f"string({key}) AS record_key",
                "row_count",
                "versions",
            )
        )

    return union_all(find_table_duplicates(table) for table in tables)


def find_orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return referenced property and street ids that do not exist, with their referencing row counts."""
    orphan_dfs = []
    for (target, key), sources in FOREIGN_KEYS.items():
        references = union_all(
            tables[table].selectExpr(
                f"'{table}' AS table_name",
                f"'{column}' AS column_name",
                f"{column} AS missing_id",
            )
            for table, column in sources
        )
        reference_counts = (
            references.filter("missing_id IS NOT NULL")
            .groupBy("table_name", "column_name", "missing_id")
            .agg(F.expr("count(*) AS row_count"))
        )
        existing_keys = tables[target].selectExpr(f"{key} AS missing_id").distinct()
        orphan_dfs.append(
            reference_counts.join(existing_keys, "missing_id", "left_anti")
        )
    return union_all(orphan_dfs).select(
        "table_name", "column_name", "missing_id", "row_count"
    )


def find_cardinality_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return properties with no address, no classification, multiple delivery points or a child count mismatch."""
    relationships = {
        "addresses": ("lpi", "uprn", "lpi_key"),
        "classifications": ("classification", "uprn", "class_key"),
        "delivery_points": ("delivery_point", "uprn", "udprn"),
        "children": ("blpu", "parent_uprn", "uprn"),
    }
    flag_dfs = [tables["blpu"].selectExpr("uprn", "true AS known", "multi_occ_count")]
    for name, (table, foreign_key, key) in relationships.items():
        pairs = (
            tables[table]
            .selectExpr(f"{foreign_key} AS uprn", f"{key} AS member")
            .dropna()
            .distinct()
        )
        flag_dfs.append(pairs.selectExpr("uprn", f"true AS {name}"))
    counts = (
        union_all(flag_dfs)
        .filter("uprn IS NOT NULL")
        .groupBy("uprn")
        .agg(
            *(F.expr(f"count({name}) AS {name}") for name in (*relationships, "known")),
            F.expr("int(max(multi_occ_count)) AS claimed_children"),
        )
    )
    violation_sql = "addresses = 0 OR classifications = 0 OR delivery_points > 1 OR claimed_children != children"
    return counts.filter(f"known > 0 AND ({violation_sql})").drop("known")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, distinct and blank counts and the maximum length for every column of every table.

    Each table is scanned once. Values are partially aggregated before the shuffle, so a constant or
    mostly null column shuffles about one row per task.
    """
    column_metadata, unpivoted_dfs = [], []
    for table, df in tables.items():
        stack_args = []
        for name, dtype in df.dtypes:
            stack_args.append(
                f"{len(column_metadata)}, {_typed_value_sql(name, dtype)}"
            )
            column_metadata.append(
                (len(column_metadata), table, name, dtype == "string")
            )
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (id, number, text)"
            )
        )
    value_counts = union_all(unpivoted_dfs).groupBy("id", "number", "text").count()
    column_stats = value_counts.groupBy("id").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(IF(number IS NULL AND text IS NULL, count, 0)) AS null_count"),
        F.expr("count(number) + count(text) AS distinct_count"),
        F.expr("sum(IF(trim(text) = '', count, 0)) AS blank_count"),
        F.expr("max(length(text)) AS max_length"),
    )
    metadata_df = create_literal_df(
        value_counts.sparkSession,
        column_metadata,
        "id int, table_name string, column_name string, is_text boolean",
    )
    return metadata_df.join(column_stats, "id", "left").selectExpr(
        "table_name",
        "column_name",
        *(
            f"ifnull({name}, 0) AS {name}"
            for name in ("row_count", "null_count", "distinct_count")
        ),
        "IF(is_text, ifnull(blank_count, 0), NULL) AS blank_count",
        "IF(is_text, max_length, NULL) AS max_length",
    )


def _typed_value_sql(column: str, dtype: str) -> str:
    """Return SQL that encodes a value as a number or text, whichever is cheaper and preserves distinctness."""
    if dtype.endswith("int"):
        return f"bigint({column}), string(NULL)"
    if dtype == "date":
        return f"bigint(unix_date({column})), string(NULL)"
    # Adding zero normalises -0.0 to 0.0.
    return f"bigint(NULL), string({column}{' + 0' if dtype == 'double' else ''})"


def find_coverage_gaps(gazetteer: Gazetteer) -> DataFrame:
    """Return properties that produce no flatfile row, each with the first applicable reason."""
    statuses = tuple(addresses.STATUS_LABELS)
    flag_sources = {
        "known": gazetteer["blpu"],
        "mailable": gazetteer["blpu"].filter(
            "postal_address_code IS DISTINCT FROM 'N'"
        ),
        "addressed": gazetteer["lpi"],
        "eligible": gazetteer["lpi"].filter(f"logical_status IN {statuses}"),
        "rendered": addresses.get_valid_addresses(gazetteer),
        "posted": variants.build_postal_variants(gazetteer["delivery_point"]),
    }
    flagged = union_all(
        df.selectExpr("uprn", f"true AS {flag}") for flag, df in flag_sources.items()
    )
    reason_sql = """CASE WHEN NOT mailable THEN 'non_postal'
                     WHEN NOT addressed THEN 'no_address'
                     WHEN NOT eligible THEN 'no_eligible_status'
                     ELSE 'blank_address' END"""
    return (
        flagged.filter("uprn IS NOT NULL")
        .groupBy("uprn")
        .agg(*(F.expr(f"count({flag}) > 0 AS {flag}") for flag in flag_sources))
        .filter("known AND NOT posted AND NOT (mailable AND rendered)")
        .selectExpr("uprn", f"{reason_sql} AS reason")
    )


def find_postcode_conflicts(blpu: DataFrame, delivery_points: DataFrame) -> DataFrame:
    """Return properties whose postcode differs from that of one of their active delivery points."""

    def get_distinct_postcodes(df: DataFrame, column: str, alias: str) -> DataFrame:
        keyed = with_non_empty_text(
            df.filter("uprn IS NOT NULL"), alias, postcode_key(column)
        )
        return keyed.select("uprn", alias).distinct()

    property_postcodes = get_distinct_postcodes(
        blpu, "postcode_locator", "property_postcode"
    )
    delivery_postcodes = get_distinct_postcodes(
        delivery_points.filter("end_date IS NULL"), "postcode", "delivery_postcode"
    )
    return (
        lookup(delivery_postcodes, property_postcodes, "uprn", "inner")
        .filter("property_postcode != delivery_postcode")
        .select("uprn", "property_postcode", "delivery_postcode")
    )
