"""Jobs that traverse relationships between properties to any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorplate.inputs import load_flatfile
from doorplate.plans import lineage, matching
from doorplate.sources.tables import read_table, read_tables


def hierarchy_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root ancestor of each property, and detect dangling parent references and cycles."""
    return lineage.find_roots(read_table(spark, data_dir, "blpu"))


def hierarchy_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the descendant units of each block or site across all hierarchy levels."""
    return lineage.descendants(read_table(spark, data_dir, "blpu"))


def resolve_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each retired property id to its final successor ids."""
    successors_df, blpu_df = read_tables(
        spark, data_dir, ("successor", "blpu")
    ).values()
    return lineage.resolve_final_successors(successors_df, blpu_df)


def lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stable id to each connected component of the property successor graph."""
    successors_df = read_table(spark, data_dir, "successor")
    return lineage.find_property_groups(
        successors_df.selectExpr("uprn AS a", "successor AS b")
    )


def confusable_property_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the properties that share an address variant, directly or transitively."""
    return lineage.find_property_groups(
        matching.shared_key_edges(load_flatfile(spark, data_dir))
    )
