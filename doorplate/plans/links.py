"""A secondary index from change record keys to the properties they affect.

Tables range-partitioned by ``uprn`` support direct lookup of a property, but not of a record's owner, a
street's addresses or a parent's children. Links are narrow index rows (a hashed ``link`` and a ``uprn``) that
serve those lookups. They only identify candidates, so a false positive costs time but never affects results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from doorplate.layouts import LAYOUTS
from doorplate.operators.joins import union_all
from doorplate.sources.ranges import MIN_KEY

_CHILDREN = "children"
# Links indexed in addition to each record's owner, as (link type, key column, target column).
_OTHER_LINKS = {
    "blpu": [("blpu", "uprn", "parent_uprn"), (_CHILDREN, "parent_uprn", "uprn")],
    "lpi": [("street_descriptor", "usrn", "uprn")],
}


def extract_links(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Extract the distinct links from ``tables``. Records without a ``uprn`` map to ``MIN_KEY``."""
    link_dfs = []
    for table, df in tables.items():
        owner_sql = f"ifnull({'uprn' if 'uprn' in df.columns else 'NULL'}, {MIN_KEY}L)"
        for link_type, key, target in [
            (table, LAYOUTS[table].key[0], owner_sql),
            *_OTHER_LINKS.get(table, []),
        ]:
            non_null = df.filter(f"{key} IS NOT NULL AND {target} IS NOT NULL")
            link_dfs.append(
                non_null.selectExpr(
                    f"xxhash64('{link_type}', string({key})) AS link",
                    f"{target} AS uprn",
                )
            )
    return union_all(link_dfs).distinct()


def get_change_links(latest_changes: DataFrame) -> DataFrame:
    """Return the ``link`` for looking up the properties each change affects, with the change's ``table_name``."""
    key_sql = "IF(table_name = 'street_descriptor', substring_index(record_key, '/', 1), record_key)"
    return latest_changes.selectExpr(
        f"xxhash64(table_name, {key_sql}) AS link", "table_name"
    ).distinct()


def get_child_links(properties: DataFrame) -> DataFrame:
    """Return the ``link`` for looking up each property's children."""
    return properties.selectExpr(f"xxhash64('{_CHILDREN}', string(uprn)) AS link")
