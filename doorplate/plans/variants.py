"""The four types of address variant: official, business, postal and floor.

Each builder adds ``raw_address`` and ``variant_label`` to its input rows. ``conform_to_variant_schema``
projects any of their outputs onto the shared twelve-column schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.addresses import PLACE_FIELDS, floor_word, postal_address
from doorplate.operators.columns import with_non_empty_text
from doorplate.plans.addresses import APPROVED, STATUS_LABELS

# Variant labels by source, with sources in descending priority.
SOURCE_LABELS = {
    "LPI": tuple(STATUS_LABELS.values()),
    "ORGANISATION": (
        "BUSINESS_CURRENT",
        "BUSINESS_CURRENT_LEGAL",
        "BUSINESS_HISTORICAL",
        "BUSINESS_HISTORICAL_LEGAL",
    ),
    "DELIVERY_POINT": ("DELIVERY",),
    "CUSTOM_LEVEL": ("CUSTOM_LEVEL",),
}
LABEL_TO_SOURCE = {
    label: source
    for source, labels in SOURCE_LABELS.items()
    for label in sorted(labels)
}
PRIMARY_LABEL = STATUS_LABELS[APPROVED]

_STATUS_LABEL_CASES = " ".join(
    f"WHEN {status} THEN '{label}'" for status, label in STATUS_LABELS.items()
)
_STATUS_LABEL_SQL = f"CASE logical_status {_STATUS_LABEL_CASES} END"
_INHERITED_COLUMN_TYPES = {
    "logical_status": "int",
    "official_flag": "string",
    "blpu_state": "string",
    "postal_address_code": "string",
    "parent_uprn": "bigint",
    "hierarchy_level": "string",
}


def build_official_variants(addresses: DataFrame) -> DataFrame:
    """Return each official address unchanged, labelled by its status."""
    return addresses.selectExpr(
        "*", "base_address AS raw_address", f"{_STATUS_LABEL_SQL} AS variant_label"
    )


def build_floor_variants(addresses: DataFrame) -> DataFrame:
    """Prefix each address that has a known level with its floor name. Only the postcode is inherited."""
    with_level = addresses.filter(floor_word("level").isNotNull())
    rendered = with_non_empty_text(
        with_level,
        "raw_address",
        F.when(F.expr("base_address != ''"), _floor_prefixed_address()),
    )
    return rendered.drop(*_INHERITED_COLUMN_TYPES).selectExpr(
        "*", "'CUSTOM_LEVEL' AS variant_label"
    )


def build_official_and_floor_variants(
    addresses: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the text, label and status of the official and floor variants in one pass over the addresses."""
    stack_sql = f"stack(2, base_address, {_STATUS_LABEL_SQL}, logical_status, on_floor, 'CUSTOM_LEVEL', NULL)"
    return (
        addresses.withColumn("on_floor", _floor_prefixed_address())
        .selectExpr(
            "uprn",
            *keep,
            f"{stack_sql} AS (raw_address, variant_label, logical_status)",
        )
        .filter("raw_address IS NOT NULL")
    )


def _floor_prefixed_address() -> Column:
    return F.concat(floor_word("level"), F.expr("' ' || base_address"))


def build_business_variants(occupiers: DataFrame) -> DataFrame:
    """Prefix each occupier's selected address with the occupier's name."""
    label = (
        "IF(is_current, 'BUSINESS_CURRENT', 'BUSINESS_HISTORICAL') "
        "|| IF(name_source = 'LEGAL_NAME', '_LEGAL', '')"
    )
    return occupiers.selectExpr(
        "*",
        "name_value || ' ' || base_address AS raw_address",
        f"{label} AS variant_label",
    )


def _filter_valid_delivery_points(delivery_points: DataFrame) -> DataFrame:
    return delivery_points.filter("uprn IS NOT NULL AND postcode IS NOT NULL")


def build_postal_variants(
    delivery_points: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Format delivery points as postal addresses, including end-dated ones and those with no matching property."""
    rendered = with_non_empty_text(
        _filter_valid_delivery_points(delivery_points), "raw_address", postal_address()
    )
    return rendered.selectExpr(
        "uprn", "postcode", "raw_address", "'DELIVERY' AS variant_label", *keep
    )


def build_welsh_postal_variants(delivery_points: DataFrame) -> DataFrame:
    """Return the distinct Welsh postal addresses that differ from the default postal address."""
    bilingual = delivery_points.filter(
        " OR ".join(f"welsh_{name} != ''" for name in PLACE_FIELDS)
    )
    rendered = with_non_empty_text(
        _filter_valid_delivery_points(bilingual),
        "raw_address",
        postal_address(welsh=True),
    )
    welsh_variants = rendered.filter(postal_address() != F.col("raw_address"))
    return welsh_variants.select("uprn", "postcode", "raw_address").distinct()


def conform_to_variant_schema(variants: DataFrame) -> DataFrame:
    """Select the twelve shared columns, filling attributes that a variant type does not inherit with null."""
    input_columns = variants.columns
    inherited_exprs = [
        name if name in input_columns else f"{dtype}(NULL) AS {name}"
        for name, dtype in _INHERITED_COLUMN_TYPES.items()
    ]
    source_cases = " ".join(
        f"WHEN '{label}' THEN '{source}'" for label, source in LABEL_TO_SOURCE.items()
    )
    return variants.selectExpr(
        "uprn",
        "postcode",
        "raw_address",
        f"CASE variant_label {source_cases} END AS source",
        *inherited_exprs,
        "variant_label",
        f"variant_label = '{PRIMARY_LABEL}' AS is_primary",
    )
