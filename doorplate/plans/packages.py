"""Split the gazetteer into one self-contained set of tables per local authority."""

from __future__ import annotations

from pyspark.sql import DataFrame

from doorplate.layouts import FLATFILE_TABLES
from doorplate.operators.joins import lookup, hint_shuffle_join, union_all
from doorplate.plans.gazetteer import Gazetteer

NO_AUTHORITY = "UNKNOWN"

_PROPERTY_TABLES = [table for table in FLATFILE_TABLES if table != "street_descriptor"]


def map_properties_to_authorities(gazetteer: Gazetteer) -> DataFrame:
    """Map each ``uprn`` to every ``authority`` its records reference."""
    property_authorities = (
        gazetteer["blpu"]
        .selectExpr("uprn", "string(local_custodian_code) AS authority")
        .dropna()
        .distinct()
    )
    all_uprns = (
        union_all(gazetteer[table].select("uprn") for table in _PROPERTY_TABLES)
        .dropna()
        .distinct()
    )
    return all_uprns.join(
        hint_shuffle_join(property_authorities), "uprn", "left"
    ).fillna({"authority": NO_AUTHORITY})


def split_by_authority(
    gazetteer: Gazetteer, property_authorities: DataFrame, flatfile: DataFrame
) -> dict[str, DataFrame]:
    """Return the six input tables and the flatfile, with one copy of each row per ``authority`` that needs it.

    An authority needs all rows for its properties and the streets their addresses reference. It also needs
    their children's records, even from other authorities, or its parents would be classified as singletons.

    ``flatfile`` must already be joined to ``property_authorities``; joining during its build avoids a shuffle.
    """
    tables = {
        table: _join_authorities(gazetteer[table], property_authorities, "uprn")
        for table in _PROPERTY_TABLES
    }
    children = _join_authorities(
        gazetteer["blpu"],
        property_authorities.toDF("parent_uprn", "authority"),
        "parent_uprn",
    )
    cross_authority_children = lookup(
        children,
        hint_shuffle_join(property_authorities),
        ["uprn", "authority"],
        "left_anti",
    )
    street_authorities = tables["lpi"].select("usrn", "authority").distinct()
    return tables | {
        "blpu": tables["blpu"].unionByName(cross_authority_children),
        "flatfile": flatfile,
        "street_descriptor": _join_authorities(
            gazetteer["street_descriptor"], street_authorities, "usrn"
        ),
    }


def _join_authorities(
    df: DataFrame, authorities: DataFrame, join_key: str
) -> DataFrame:
    """Add ``authority`` with a shuffle hash join built on the narrow side, so wide rows are not sorted or spilled."""
    return df.join(authorities.hint("shuffle_hash"), join_key).select(
        *df.columns, "authority"
    )
