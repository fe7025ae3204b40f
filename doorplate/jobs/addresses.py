"""Jobs that expose each intermediate stage between the typed tables and the address variants."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from doorplate.functions.addresses import (
    STREET_FIELDS,
    address_component,
    base_address,
    register_sql_functions,
)
from doorplate.inputs import ADDRESS_TABLES, load_gazetteer
from doorplate.operators.joins import union_all
from doorplate.plans import (
    addresses,
    flatfile,
    occupiers,
    properties,
    streets,
    variants,
)
from doorplate.sources.tables import read_table, read_tables

_STREET_TABLES = ("lpi", "street_descriptor")


def best_street_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest descriptor for each street and language."""
    return streets.get_latest_by_language(
        read_table(spark, data_dir, "street_descriptor")
    )


def best_street_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each street's latest descriptor in any language, used as the fallback for addresses."""
    return streets.get_latest_in_any_language(
        read_table(spark, data_dir, "street_descriptor")
    )


def referenced_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the street descriptors referenced by addresses, flagging whether the language matches."""
    lpi_df, descriptors_df = read_tables(spark, data_dir, _STREET_TABLES).values()
    projected_df = descriptors_df.select(
        "usrn", "language", *STREET_FIELDS, "end_date", "last_update_date"
    )
    return streets.get_referenced_descriptors(projected_df, lpi_df)


def resolve_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add street, locality and town to each official address, in its own language where available."""
    lpi_df, descriptors_df = read_tables(spark, data_dir, _STREET_TABLES).values()
    return streets.with_street_fields(
        lpi_df.select("lpi_key", "uprn", "usrn", "language"), descriptors_df
    )


def render_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the flat component, building component and full text of each official address.

    Also registers the ``address_component`` and ``base_address`` SQL functions in the session.
    """
    register_sql_functions(spark)
    lpi_df, descriptors_df = read_tables(spark, data_dir, _STREET_TABLES).values()
    return streets.with_street_text(
        lpi_df, streets.street_texts(descriptors_df)
    ).select(
        "lpi_key",
        "uprn",
        address_component("sao").alias("sao"),
        address_component("pao").alias("pao"),
        base_address().alias("base_address"),
    )


def sql_address_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct flats per building using Spark SQL and the registered address functions."""
    register_sql_functions(spark)
    lpi_df, descriptors_df = read_tables(spark, data_dir, _STREET_TABLES).values()
    return spark.sql(
        """
        SELECT usrn, building_address, count(DISTINCT nullif(flat, '')) AS flats
        FROM (
            SELECT usrn,
                   address_component(sao_text, sao_start_number, sao_start_suffix,
                                     sao_end_number, sao_end_suffix) AS flat,
                   base_address(NULL, NULL, NULL, NULL, NULL,
                                pao_text, pao_start_number, pao_start_suffix,
                                pao_end_number, pao_end_suffix,
                                street_description, locality, town_name) AS building_address
            FROM {addresses}
        )
        GROUP BY usrn, building_address
        """,
        addresses=streets.with_street_fields(lpi_df, descriptors_df),
    )


def parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct parent UPRNs, including those with no matching property record."""
    return load_gazetteer(spark, data_dir, "blpu")["parents"].distinct()


def hierarchy_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each property record as a child, parent or singleton."""
    gazetteer = load_gazetteer(spark, data_dir, "blpu")
    blpu_df = gazetteer["blpu"].filter("uprn IS NOT NULL").select("uprn", "parent_uprn")
    return properties.with_hierarchy_level(blpu_df, gazetteer)


def address_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the eligible official addresses to their property, hierarchy and street."""
    return addresses.join_property_records(
        load_gazetteer(spark, data_dir, *ADDRESS_TABLES)
    )


def distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct, non-blank eligible addresses with their validity periods."""
    return addresses.join_distinct_property_records(
        load_gazetteer(spark, data_dir, *ADDRESS_TABLES)
    )


def best_current_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest-ranked non-historical official address for each property."""
    return addresses.select_best_current(
        load_gazetteer(spark, data_dir, *ADDRESS_TABLES)
    )


def addresses_as_of(
    spark: SparkSession, data_dir: str, day: str = "2015-06-30"
) -> DataFrame:
    """Return each property's official address as of the given date."""
    gazetteer = load_gazetteer(spark, data_dir, *ADDRESS_TABLES)
    return addresses.select_best_as_of(gazetteer, datetime.date.fromisoformat(day))


def best_delivery_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery point ID for each property."""
    return properties.get_latest_delivery_points(
        read_table(spark, data_dir, "delivery_point")
    )


def best_classification(
    spark: SparkSession, data_dir: str, scheme: str = properties.PREFERRED_SCHEME
) -> DataFrame:
    """Select one classification per property, using the preferred scheme where available."""
    return properties.select_preferred_classifications(
        read_table(spark, data_dir, "classification"), scheme
    )


def occupier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trading and legal names of current and historical business occupiers."""
    return occupiers.names(read_table(spark, data_dir, "organisation"))


def _load_occupiers_with_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupiers.with_addresses(
        load_gazetteer(spark, data_dir, "organisation", *ADDRESS_TABLES)
    )


def current_occupiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current occupier to its property's highest-ranked current address."""
    current_df = _load_occupiers_with_addresses(spark, data_dir).filter("is_current")
    return current_df.select(*occupiers.NAME_COLUMNS, *addresses.ADDRESS_COLUMNS).drop(
        "end_date"
    )


def historical_occupiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each historical occupier to its property's address during the occupancy period."""
    historical_df = _load_occupiers_with_addresses(spark, data_dir).filter(
        "NOT is_current"
    )
    return historical_df.select(
        *occupiers.NAME_COLUMNS, "periods_overlap", *addresses.ADDRESS_COLUMNS
    )


def official_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the approved, alternative, provisional and historical variants."""
    return variants.conform_to_variant_schema(
        variants.build_official_variants(distinct_addresses(spark, data_dir))
    )


def business_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build variants prefixed with the name of a current or historical occupier."""
    return variants.conform_to_variant_schema(
        variants.build_business_variants(
            _load_occupiers_with_addresses(spark, data_dir)
        )
    )


def postal_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a postal address variant for each delivery point."""
    return variants.conform_to_variant_schema(
        variants.build_postal_variants(read_table(spark, data_dir, "delivery_point"))
    )


def welsh_postal_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build additional postal variants from the Welsh place names of delivery points."""
    return variants.build_welsh_postal_variants(
        read_table(spark, data_dir, "delivery_point")
    )


def floor_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build variants prefixed with a floor name."""
    return variants.conform_to_variant_schema(
        variants.build_floor_variants(address_base(spark, data_dir))
    )


def union_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the official, business, postal and floor variants for inspection before deduplication."""
    variant_jobs = (
        official_variants,
        business_variants,
        postal_variants,
        floor_variants,
    )
    return union_all(job(spark, data_dir) for job in variant_jobs)


def dedupe_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and deduplicate variants, keeping the highest-ranked row per property and address string."""
    gazetteer = load_gazetteer(
        spark, data_dir, *ADDRESS_TABLES, "organisation", "delivery_point"
    )
    return flatfile.deduplicate_variants(gazetteer)


def variant_provenance(
    spark: SparkSession, data_dir: str, tidy_spaces: bool = False
) -> DataFrame:
    """Trace each flatfile address to all of its source records so errors can be corrected upstream."""
    return flatfile.build_provenance(
        load_gazetteer(spark, data_dir),
        flatfile.FlatfileOptions(tidy_spaces=tidy_spaces),
    )
