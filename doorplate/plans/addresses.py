"""Format official addresses, join them to their properties, and rank them."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame

from doorplate.functions.addresses import base_address
from doorplate.functions.ordering import LAST_UPDATE_DESC, nulls_last
from doorplate.operators.columns import with_non_empty_text
from doorplate.operators.joins import lookup
from doorplate.operators.ranking import first_row_per_key
from doorplate.plans.gazetteer import Gazetteer
from doorplate.plans.properties import (
    select_best_property_records,
    get_mailable_records,
    with_hierarchy_level,
)
from doorplate.plans.streets import with_street_text

# Labels for the address statuses that produce variants, in priority order.
STATUS_LABELS = {1: "APPROVED", 3: "ALTERNATIVE", 6: "PROVISIONAL", 8: "HISTORICAL"}
APPROVED, HISTORICAL = 1, 8

_STATUS_RANK_CASES = " ".join(
    f"WHEN {status} THEN {rank}" for rank, status in enumerate(STATUS_LABELS)
)
STATUS_RANK = f"CASE logical_status {_STATUS_RANK_CASES} ELSE {len(STATUS_LABELS)} END"

# Rank a property's addresses by status priority, then latest update, then address text.
ADDRESS_ORDER = (
    "status_rank",
    LAST_UPDATE_DESC,
    "base_address",
    *nulls_last("official_flag"),
)

_DATE_COLUMNS = ("start_date", "end_date", "last_update_date")
_LPI_COLUMNS = (
    "base_address",
    "logical_status",
    "official_flag",
    "status_rank",
    *_DATE_COLUMNS,
)

ADDRESS_COLUMNS = (
    "base_address",
    "postcode",
    "logical_status",
    "official_flag",
    "blpu_state",
    "postal_address_code",
    "parent_uprn",
    "hierarchy_level",
)


def _get_eligible_addresses(gazetteer: Gazetteer) -> DataFrame:
    is_eligible = f"uprn IS NOT NULL AND logical_status IN {tuple(STATUS_LABELS)}"
    ranked = (
        gazetteer["lpi"]
        .filter(is_eligible)
        .selectExpr("*", f"{STATUS_RANK} AS status_rank")
    )
    return with_street_text(ranked, gazetteer["street_texts"])


def get_valid_addresses(gazetteer: Gazetteer) -> DataFrame:
    """Return addresses with a property id, a known status and non-empty text, added as ``base_address``."""
    return with_non_empty_text(
        _get_eligible_addresses(gazetteer), "base_address", base_address()
    )


def join_property_records(gazetteer: Gazetteer) -> DataFrame:
    """Join each eligible address to every mailable record of its property. Duplicates cause fan-out."""
    property_records = with_hierarchy_level(
        get_mailable_records(gazetteer["blpu"]), gazetteer
    )
    addresses = _get_eligible_addresses(gazetteer).withColumn(
        "base_address", base_address()
    )
    return lookup(addresses, property_records, "uprn", "inner").select(
        "uprn",
        "lpi_key",
        "language",
        *ADDRESS_COLUMNS,
        "level",
        *_DATE_COLUMNS,
        "status_rank",
    )


def join_distinct_property_records(gazetteer: Gazetteer) -> DataFrame:
    """Join non-blank addresses, with their validity periods, to mailable property records.

    Both sides are deduplicated before the join to limit fan-out.
    """
    addresses = get_valid_addresses(gazetteer).select("uprn", *_LPI_COLUMNS).distinct()
    property_records = with_hierarchy_level(
        get_mailable_records(gazetteer["blpu"]).distinct(), gazetteer
    )
    joined = lookup(addresses, property_records, "uprn", "inner")
    return joined.select("uprn", *ADDRESS_COLUMNS, *_DATE_COLUMNS, "status_rank")


def select_best_current(gazetteer: Gazetteer) -> DataFrame:
    """Return the top-ranked non-historical address for each property."""
    best_addresses = _select_best_where(
        gazetteer, f"logical_status != {HISTORICAL}", ["last_update_date"]
    )
    return best_addresses.select(
        "uprn", *ADDRESS_COLUMNS, "status_rank", "last_update_date"
    )


def select_best_as_of(gazetteer: Gazetteer, as_of_date: datetime.date) -> DataFrame:
    """Return each property's top-ranked address in effect on ``as_of_date``, including historical ones."""
    date_sql = f"DATE '{as_of_date.isoformat()}'"
    is_effective = f"ifnull(start_date <= {date_sql}, true) AND ifnull(end_date >= {date_sql}, true)"
    return _select_best_where(
        gazetteer, is_effective, ["start_date", "end_date"]
    ).select(
        "uprn", "base_address", "postcode", "logical_status", "start_date", "end_date"
    )


def _select_best_where(
    gazetteer: Gazetteer, condition: str, tie_breakers: Sequence[str]
) -> DataFrame:
    candidates = get_valid_addresses(gazetteer).filter(condition)
    order_by = (*ADDRESS_ORDER, *nulls_last(*tie_breakers))
    best_addresses = first_row_per_key(candidates, ["uprn"], order_by, _LPI_COLUMNS)
    return best_addresses.join(select_best_property_records(gazetteer), "uprn")
