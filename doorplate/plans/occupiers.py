"""Derive names, addresses and occupancy periods for business occupiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from doorplate.functions.ordering import MAX_DATE
from doorplate.functions.text import trim_spaces
from doorplate.operators.intervals import join_best_overlap, merge_intervals
from doorplate.operators.joins import lookup
from doorplate.operators.ranking import ranking_struct_sql
from doorplate.plans import addresses
from doorplate.plans.gazetteer import Gazetteer, build_with_skew_split
from doorplate.plans.properties import select_best_property_records

NAME_COLUMNS = ("uprn", "name_source", "name_value", "start_date", "end_date")

_CHOSEN_ADDRESS_COLUMNS = ("base_address", "logical_status", "official_flag")


def names(organisations: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each occupier's trading name, and its legal name if different. A null end date means current."""
    trimmed = organisations.filter("uprn IS NOT NULL").withColumns(
        {"trading": trim_spaces("organisation"), "legal": trim_spaces("legal_name")}
    )
    unpivot_sql = "stack(2, 'ORGANISATION', trading, 'LEGAL_NAME', IF(legal = trading, NULL, legal))"
    return trimmed.selectExpr(
        "uprn",
        f"{unpivot_sql} AS (name_source, name_value)",
        "start_date",
        "end_date",
        "end_date IS NULL AS is_current",
        *keep,
    ).filter("name_value != ''")


def choose_addresses(
    gazetteer: Gazetteer, crowded: bool, keep: Sequence[str] = ()
) -> DataFrame:
    """Match each occupier name to the official address it should prefix.

    Current occupiers get the top-ranked address and are dropped if it is historical. Former occupiers
    get the top-ranked address that overlaps their occupancy (``periods_overlap``), falling back to the
    top-ranked overall. ``keep`` lists extra columns to retain from the occupier's record.
    """
    occupied = gazetteer.only(gazetteer["occupied"])
    address_periods = addresses.get_valid_addresses(occupied).selectExpr(
        "uprn",
        "start_date",
        "end_date",
        f"{ranking_struct_sql(addresses.ADDRESS_ORDER, _CHOSEN_ADDRESS_COLUMNS)} AS choice",
    )
    chosen_address_sql = "IF(is_current, best, ifnull(best_overlapping, best))"
    return (
        join_best_overlap(
            names(gazetteer["organisation"], keep), address_periods, "uprn", crowded
        )
        .filter(f"NOT (is_current AND best.logical_status = {addresses.HISTORICAL})")
        .selectExpr(
            *NAME_COLUMNS,
            *keep,
            "is_current",
            "best_overlapping IS NOT NULL AS periods_overlap",
            *(
                f"{chosen_address_sql}.{column} AS {column}"
                for column in _CHOSEN_ADDRESS_COLUMNS
            ),
        )
    )


def with_addresses(gazetteer: Gazetteer) -> DataFrame:
    """Return occupier names for mailable properties, with the chosen address and property attributes."""
    occupier_addresses = build_with_skew_split(gazetteer, choose_addresses)
    return lookup(
        occupier_addresses, select_best_property_records(gazetteer), "uprn", "inner"
    )


def find_property_with_most_occupiers(organisations: DataFrame) -> int | None:
    """Return the ``uprn`` with the most occupier records, breaking ties by smallest ``uprn``."""
    counts = organisations.filter("uprn IS NOT NULL").groupBy("uprn").count()
    return counts.selectExpr("min(struct(-count, uprn)).uprn").first()[0]


def build_occupancy_periods(organisations: DataFrame) -> DataFrame:
    """Return each property's continuous occupancy periods and the number of vacant days before each."""
    intervals = organisations.selectExpr(
        "uprn",
        "unix_date(start_date) AS first",
        f"unix_date(ifnull(end_date, {MAX_DATE})) AS last",
        "1 AS weight",
    ).filter("uprn IS NOT NULL AND first <= last")
    return merge_intervals(intervals, "uprn", gap=1).selectExpr(
        "uprn",
        "date_from_unix_date(first) AS spell_start",
        f"nullif(date_from_unix_date(last), {MAX_DATE}) AS spell_end",
        "weight AS stays",
        "first - previous_last - 1 AS vacant_days_before",
    )
