"""Property-level attributes: hierarchy, postcode, delivery point and classification."""

from __future__ import annotations

from pyspark.sql import DataFrame

from doorplate.functions.ordering import MOST_RECENT_FIRST, nulls_last
from doorplate.operators.joins import lookup, hint_shuffle_join
from doorplate.operators.ranking import first_row_per_key
from doorplate.plans.gazetteer import Gazetteer

PREFERRED_SCHEME = "Premium Classification Scheme"

_PROPERTY_ATTRIBUTES = ("postcode", "blpu_state", "postal_address_code", "parent_uprn")
_HIERARCHY_LEVEL_SQL = (
    "CASE WHEN parent_uprn IS NOT NULL THEN 'C' WHEN is_parent THEN 'P' ELSE 'S' END"
)


def _get_parent_ids(gazetteer: Gazetteer) -> DataFrame:
    parents = gazetteer["parents"].distinct()
    return (
        gazetteer.by_property(parents) if gazetteer.buckets else parents
    ).selectExpr("uprn", "true AS is_parent")


def with_hierarchy_level(df: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Add ``hierarchy_level`` to property rows: child (C), else parent (P), else singleton (S)."""
    flagged = lookup(df, _get_parent_ids(gazetteer), "uprn")
    return flagged.selectExpr(*df.columns, f"{_HIERARCHY_LEVEL_SQL} AS hierarchy_level")


def get_mailable_records(blpu: DataFrame) -> DataFrame:
    """Filter to property records that can receive mail and select the attributes that addresses inherit."""
    return blpu.filter(
        "uprn IS NOT NULL AND postal_address_code IS DISTINCT FROM 'N'"
    ).selectExpr(
        "uprn",
        "postcode_locator AS postcode",
        "blpu_state",
        "postal_address_code",
        "parent_uprn",
    )


def select_best_property_records(gazetteer: Gazetteer) -> DataFrame:
    """Return one mailable record per property, with its hierarchy level.

    All address rankings use the same tie-breakers between a property's records. Deduplicating the
    records first gives the same result without joining every address to every record.
    """
    records = get_mailable_records(gazetteer["blpu"])
    best_records = first_row_per_key(
        records, ["uprn"], nulls_last(*_PROPERTY_ATTRIBUTES), _PROPERTY_ATTRIBUTES
    )
    return best_records.join(
        hint_shuffle_join(_get_parent_ids(gazetteer)), "uprn", "left"
    ).selectExpr(
        "uprn", *_PROPERTY_ATTRIBUTES, f"{_HIERARCHY_LEVEL_SQL} AS hierarchy_level"
    )


def get_latest_delivery_points(delivery_points: DataFrame) -> DataFrame:
    """Return the latest delivery point id (``udprn``) for each property."""
    valid_records = delivery_points.filter("uprn IS NOT NULL AND udprn IS NOT NULL")
    return first_row_per_key(valid_records, ["uprn"], MOST_RECENT_FIRST, ["udprn"])


def select_preferred_classifications(
    classifications: DataFrame, scheme: str = PREFERRED_SCHEME
) -> DataFrame:
    """Return one classification per property, preferring those in ``scheme``, then the most recent."""
    columns = ("classification_code", "class_scheme")
    valid_records = classifications.filter("uprn IS NOT NULL")
    flagged = valid_records.withColumn(
        "other_scheme", ~valid_records["class_scheme"].eqNullSafe(scheme)
    )
    order = ("other_scheme", *MOST_RECENT_FIRST, *nulls_last(*columns))
    return first_row_per_key(flagged, ["uprn"], order, columns)
