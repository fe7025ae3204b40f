"""Data quality and profiling jobs for the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorplate.inputs import ADDRESS_TABLES, load_gazetteer
from doorplate.layouts import FLATFILE_TABLES
from doorplate.plans import occupiers, places, quality
from doorplate.sources.tables import read_table, read_tables


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the properties missing from the flatfile, with the reason for each."""
    return quality.find_coverage_gaps(
        load_gazetteer(spark, data_dir, *ADDRESS_TABLES, "delivery_point")
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, distinguishing exact duplicates from conflicting records."""
    return quality.find_duplicate_keys(
        read_tables(spark, data_dir, quality.KEYED_TABLES)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference properties or streets missing from the source data."""
    return quality.find_orphan_keys(
        read_tables(spark, data_dir, (*FLATFILE_TABLES, "successor"))
    )


def cardinality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List properties with too few or too many addresses, classifications, delivery points or children."""
    tables = read_tables(
        spark, data_dir, ("blpu", "lpi", "classification", "delivery_point")
    )
    return quality.find_cardinality_violations(tables)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the flatfile's source tables for comparison across releases."""
    return quality.profile_columns(read_tables(spark, data_dir, FLATFILE_TABLES))


def postcode_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties whose postcode differs from that of an active delivery point."""
    blpu_df, delivery_points_df = read_tables(
        spark, data_dir, ("blpu", "delivery_point")
    ).values()
    return quality.find_postcode_conflicts(blpu_df, delivery_points_df)


def postcode_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each postcode's property count and centroid, for geocoding unmatched addresses."""
    return places.compute_postcode_centroids(read_table(spark, data_dir, "blpu"))


def occupancy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge occupier date ranges into continuous occupancy periods and report the vacancies between them."""
    return occupiers.build_occupancy_periods(
        read_table(spark, data_dir, "organisation")
    )
