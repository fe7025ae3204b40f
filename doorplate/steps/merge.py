"""Merge a change-only supply into the stored tables and incrementally update an existing flatfile."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from doorplate.operators.key_sets import KeySet
from doorplate.plans import flatfile
from doorplate.plans.changes import ChangeSet, find_affected_properties
from doorplate.plans.flatfile import FlatfileOptions
from doorplate.plans.gazetteer import Gazetteer
from doorplate.session import map_concurrently
from doorplate.sources.keyed import KeyedOutput
from doorplate.sources.outputs import Output
from doorplate.sources.storage import Location, materialise
from doorplate.steps.flatfile import resolve_options

log = logging.getLogger(__name__)


def merge_tables(
    changes: ChangeSet, stored_tables: Mapping[str, DataFrame], folder: Location
) -> dict[str, DataFrame]:
    """Write a merged copy of each stored table under ``folder``, then read the copies back and return them.

    The inputs are not modified, so a rerun after an interruption produces the same tables.
    """
    spark = changes.rows.sparkSession

    def merge_table(table: str) -> DataFrame:
        output = Output(spark, folder / table)
        merged_df = changes.apply(table, stored_tables[table])
        output.replace(merged_df)
        return output.read(merged_df.schema)

    return map_concurrently(spark, merge_table, stored_tables)


def merge_and_find_affected(
    changes: ChangeSet, stored_tables: Mapping[str, DataFrame]
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the merged tables, without writing them, and the properties affected by the changes."""
    merged_tables = {
        table: changes.apply(table, df) for table, df in stored_tables.items()
    }
    return merged_tables, materialise(find_affected_properties(changes, stored_tables))


def build_property_rows(
    properties: DataFrame,
    tables: Mapping[str, DataFrame],
    options: FlatfileOptions = FlatfileOptions(),
) -> DataFrame:
    """Build the flatfile rows for the given properties without shuffling any full table.

    A build scans each table several times, so for large key sets the candidate rows are materialised first.
    """
    key_set = KeySet(properties.select("uprn"))
    log.info("Building %d properties", key_set.count)
    subset = Gazetteer(tables).subset(key_set.likely)
    if key_set.is_small:
        return flatfile.build(subset, options)
    property_tables = [
        "parents",
        *(table for table in tables if table != "street_descriptor"),
    ]
    prefiltered_tables = map_concurrently(
        properties.sparkSession,
        lambda table: materialise(subset[table]),
        property_tables,
    )
    return flatfile.build(
        Gazetteer({**tables, **prefiltered_tables}),
        options,
        owners=key_set.keys.distinct(),
    )


def rebuild_properties(
    target: KeyedOutput, affected_properties: DataFrame, tables: Mapping[str, DataFrame]
) -> None:
    """Replace the flatfile rows of the affected properties with rows rebuilt from ``tables``."""
    target.replace_keys(
        affected_properties,
        build_property_rows(affected_properties, tables, resolve_options(target)),
    )
