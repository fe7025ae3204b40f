"""Flatfile exports for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.functions.text import postcode_district
from doorplate.operators.joins import lookup
from doorplate.operators.ranking import first_row_per_key


def select_primary_addresses(flatfile: DataFrame) -> DataFrame:
    """Return one primary row per property, breaking ties by ascending address text."""
    columns = ("address_concat", "postcode", "classification_code")
    return first_row_per_key(
        flatfile.filter("is_primary"), ["uprn"], columns[:1], columns
    )


def build_district_export(flatfile: DataFrame, code_prefix: str) -> DataFrame:
    """Return the variants whose classification code starts with ``code_prefix``, with their postcode district."""
    filtered = flatfile.filter(F.col("classification_code").startswith(code_prefix))
    return filtered.withColumn("district", postcode_district("postcode"))


def documents(flatfile: DataFrame) -> DataFrame:
    """Build one nested document per property, with its variants sorted and primary variants first.

    Each document is a single row, so this is the only place where a property must fit in a
    task's memory. Load larger properties from the flatfile itself.
    """
    variant_sql = "struct(address_concat, postcode, variant_label, is_primary)"
    sorted_variants_sql = f"sort_array(collect_list(struct(NOT is_primary, {variant_sql} AS variant))).variant"
    nested = flatfile.groupBy("uprn", "classification_code", "udprn").agg(
        F.expr("count(*) AS variant_count"),
        F.expr(f"{sorted_variants_sql} AS variants"),
    )
    return nested.selectExpr(
        "uprn",
        "variants[0].address_concat AS primary_address",
        "variants[0].postcode AS postcode",
        "classification_code",
        "udprn",
        "variant_count",
        "variants",
    )


def build_external_id_lookup(
    cross_references: DataFrame, flatfile: DataFrame
) -> DataFrame:
    """Map each active external id (no end date) to its properties and their primary addresses."""
    id_columns = ["source", "cross_reference"]
    active_links = (
        cross_references.filter("end_date IS NULL")
        .select(*id_columns, "uprn")
        .dropna()
        .distinct()
    )
    property_counts = active_links.groupBy(*id_columns).agg(
        F.expr("count(uprn) AS shared_by")
    )
    enriched = lookup(
        lookup(active_links, property_counts, id_columns),
        select_primary_addresses(flatfile),
        "uprn",
    )
    return enriched.select(
        *id_columns, "uprn", "shared_by", "address_concat", "postcode"
    )
