"""Build the flatfile, which holds every distinct address variant of each property.

Variants are projected to narrow rows (property, text and a small precedence value) and shuffled once,
by property. Deduplication, the join with property attributes and primary selection all reuse that
partitioning. The shuffle is skipped when the input tables are bucketed by property.
Skewed properties go through the same steps, distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.functions.text import normalise_address, tidy_address
from doorplate.layouts import LAYOUTS
from doorplate.operators.columns import with_pushdown_barrier, with_non_empty_text
from doorplate.operators.joins import lookup, hint_shuffle_join, union_all
from doorplate.plans import addresses, occupiers, properties, variants
from doorplate.plans.gazetteer import Gazetteer, build_with_skew_split
from doorplate.sources.storage import materialise

COLUMNS = (
    "uprn",
    "postcode",
    "address_concat",
    "classification_code",
    "logical_status",
    "blpu_state",
    "postal_address_code",
    "udprn",
    "parent_uprn",
    "hierarchy_level",
    "source",
    "variant_label",
    "is_primary",
)
KEY = ("uprn", "address_concat")

# Precedence encodes a variant's status rank in the tens digit and its label index in the units digit.
# Labels are ordered by source, then alphabetically.
_LABELS = tuple(variants.LABEL_TO_SOURCE)
_LABEL_COUNT = len(_LABELS)
_LABEL_INDEX_SQL = f"precedence % {_LABEL_COUNT}"
_LABEL_INDEX_CASES = " ".join(
    f"WHEN '{label}' THEN {index}" for index, label in enumerate(_LABELS)
)
_PRECEDENCE_SQL = f"{addresses.STATUS_RANK} * {_LABEL_COUNT} + CASE variant_label {_LABEL_INDEX_CASES} END"
_IS_APPROVED_SQL = f"{_LABEL_INDEX_SQL} = {_LABELS.index(variants.PRIMARY_LABEL)}"
_POSTAL_PRECEDENCE = len(addresses.STATUS_LABELS) * _LABEL_COUNT + _LABELS.index(
    "DELIVERY"
)

# Rows with the lowest sort key for their property are primary. Approved rows all tie for first;
# the rest are ordered by source, label and text.
_PRIMARY_SORT_KEY_SQL = f"struct(IF({_IS_APPROVED_SQL}, -1, {_LABEL_INDEX_SQL}), IF({_IS_APPROVED_SQL}, '', address_concat))"


@dataclass(frozen=True)
class FlatfileOptions:
    """Build options. ``tidy_spaces`` collapses whitespace, deduplicating variants that differ only in spacing."""

    preferred_scheme: str = properties.PREFERRED_SCHEME
    tidy_spaces: bool = False


def build(
    gazetteer: Gazetteer,
    options: FlatfileOptions = FlatfileOptions(),
    owners: DataFrame | None = None,
) -> DataFrame:
    """Return one row per property and address string, with at least one primary row per property.

    If ``owners`` is given, it is joined on ``uprn`` while the rows are still partitioned by property.
    """
    columns = COLUMNS
    if owners is not None:
        gazetteer, columns = gazetteer.with_tables(owners=owners), (
            *COLUMNS,
            *owners.drop("uprn").columns,
        )

    def build_subset(subset: Gazetteer, skewed: bool) -> DataFrame:
        df = _select_best_variants(subset, options, skewed).selectExpr(
            "*", f"{_PRIMARY_SORT_KEY_SQL} AS claim"
        )
        if skewed:
            df = materialise(df)
            min_sort_keys = df.groupBy("uprn").agg(F.expr("min(claim) AS best_claim"))
            df = lookup(
                df,
                materialise(_enrich_variants(min_sort_keys, subset, options)),
                "uprn",
                "inner",
            )
        else:
            df = df.selectExpr("*", "min(claim) OVER (PARTITION BY uprn) AS best_claim")
            df = _enrich_variants(df, subset, options)
        return _format_output(df, columns, is_primary="claim = best_claim")

    return build_with_skew_split(gazetteer, build_subset)


def deduplicate_variants(
    gazetteer: Gazetteer, options: FlatfileOptions = FlatfileOptions()
) -> DataFrame:
    """Return the best variant per property and address string, without assigning fallback primaries."""
    best_variants = build_with_skew_split(
        gazetteer, lambda subset, skewed: _select_best_variants(subset, options, skewed)
    )
    columns = [name for name in COLUMNS if name not in ("classification_code", "udprn")]
    return _format_output(best_variants, columns, is_primary=_IS_APPROVED_SQL)


def build_provenance(
    gazetteer: Gazetteer, options: FlatfileOptions = FlatfileOptions()
) -> DataFrame:
    """Map each flatfile address to all its source records, including those dropped by deduplication.

    ``table_name`` and ``record_key`` identify the source record, and ``variant_label`` is its own variant.
    ``published_label`` and ``is_primary`` describe the flatfile row. Two aggregations derive them from the same
    rows, so the flatfile is not built and no property has to fit in a single task.
    """
    occupier_addresses = build_with_skew_split(
        gazetteer, partial(occupiers.choose_addresses, keep=["org_key"])
    )
    variants_by_table = {
        "lpi": variants.build_official_and_floor_variants(
            addresses.get_valid_addresses(gazetteer), ["lpi_key"]
        ),
        "organisation": variants.build_business_variants(occupier_addresses),
        "delivery_point": variants.build_postal_variants(
            gazetteer["delivery_point"], ["udprn", "int(NULL) AS logical_status"]
        ),
    }
    official, business, postal = (
        _with_normalised_address(df, options).selectExpr(
            *KEY,
            "variant_label",
            f"'{table}' AS table_name",
            f"string({LAYOUTS[table].key[0]}) AS record_key",
            f"{_PRECEDENCE_SQL} AS precedence",
        )
        for table, df in variants_by_table.items()
    )
    mailable = (
        properties.get_mailable_records(gazetteer["blpu"]).select("uprn").distinct()
    )
    candidates = materialise(
        lookup(official.union(business), mailable, "uprn", "left_semi").unionByName(
            postal
        )
    )
    published = materialise(
        candidates.groupBy(*KEY).agg(F.expr("min(precedence) AS precedence"))
    )
    min_sort_keys = published.groupBy("uprn").agg(
        F.expr(f"min({_PRIMARY_SORT_KEY_SQL}) AS best_claim")
    )
    published_labels = lookup(published, min_sort_keys, "uprn", "inner").selectExpr(
        *KEY,
        f"array{_LABELS}[{_LABEL_INDEX_SQL}] AS published_label",
        f"{_PRIMARY_SORT_KEY_SQL} = best_claim AS is_primary",
    )
    return lookup(
        candidates.drop("precedence").distinct(), published_labels, KEY, "inner"
    )


def _with_normalised_address(df: DataFrame, options: FlatfileOptions) -> DataFrame:
    if options.tidy_spaces:
        return with_non_empty_text(df, "address_concat", tidy_address("raw_address"))
    return with_pushdown_barrier(df, "address_concat", normalise_address("raw_address"))


def _select_best_variants(
    gazetteer: Gazetteer, options: FlatfileOptions, skewed: bool
) -> DataFrame:
    """Deduplicate each property's address strings by best ``precedence`` and join the property's attributes."""
    business = variants.build_business_variants(
        occupiers.choose_addresses(gazetteer, skewed)
    )
    candidates = union_all(
        [
            variants.build_official_and_floor_variants(
                addresses.get_valid_addresses(gazetteer)
            ),
            business.selectExpr(
                "uprn", "raw_address", "variant_label", "logical_status"
            ),
            variants.build_postal_variants(gazetteer["delivery_point"]),
        ]
    ).selectExpr("uprn", "raw_address", "postcode", f"{_PRECEDENCE_SQL} AS precedence")
    deduplicated = (
        _with_normalised_address(
            candidates if skewed else gazetteer.by_property(candidates), options
        )
        .groupBy(*KEY)
        .agg(
            F.expr("min(precedence) AS best"),
            F.expr("min(postcode) AS postal_postcode"),
        )
    )
    property_records = properties.select_best_property_records(gazetteer)
    if skewed:
        joined = lookup(deduplicated, materialise(property_records), "uprn")
    else:
        joined = deduplicated.join(hint_shuffle_join(property_records), "uprn", "left")
    # A property without a mailable record keeps only its delivery point addresses.
    return joined.filter(
        "hierarchy_level IS NOT NULL OR postal_postcode IS NOT NULL"
    ).selectExpr(
        "*", f"nvl2(hierarchy_level, best, {_POSTAL_PRECEDENCE}) AS precedence"
    )


def _enrich_variants(
    df: DataFrame, gazetteer: Gazetteer, options: FlatfileOptions
) -> DataFrame:
    classifications = properties.select_preferred_classifications(
        gazetteer["classification"], options.preferred_scheme
    )
    delivery_points = properties.get_latest_delivery_points(gazetteer["delivery_point"])
    df = df.join(hint_shuffle_join(classifications), "uprn", "left").join(
        hint_shuffle_join(delivery_points), "uprn", "left"
    )
    return (
        df.join(hint_shuffle_join(gazetteer["owners"]), "uprn")
        if "owners" in gazetteer
        else df
    )


def _format_output(df: DataFrame, columns: Sequence[str], is_primary: str) -> DataFrame:
    """Decode ``precedence`` into output columns. Only rows with a status inherit property attributes."""
    status_sql = f"get(array{tuple(addresses.STATUS_LABELS)}, int(precedence DIV {_LABEL_COUNT}))"
    inherited_columns = (
        "blpu_state",
        "postal_address_code",
        "parent_uprn",
        "hierarchy_level",
    )
    expressions = {
        "postcode": f"IF(precedence = {_POSTAL_PRECEDENCE}, postal_postcode, postcode)",
        "logical_status": status_sql,
        **{name: f"nvl2({status_sql}, {name}, NULL)" for name in inherited_columns},
        "source": f"array{tuple(variants.LABEL_TO_SOURCE.values())}[{_LABEL_INDEX_SQL}]",
        "variant_label": f"array{_LABELS}[{_LABEL_INDEX_SQL}]",
        "is_primary": is_primary,
    }
    return df.selectExpr(
        *(f"{expressions.get(name, name)} AS {name}" for name in columns)
    )
