"""Jobs that summarise and sample a flatfile.

The data directory may contain an existing flatfile with any number of chunks, or its source tables.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from doorplate.inputs import ADDRESS_TABLES, load_flatfile, load_gazetteer
from doorplate.plans import occupiers, reports, vocabulary
from doorplate.sources.storage import materialise_with_metrics
from doorplate.sources.tables import read_table

log = logging.getLogger(__name__)


def variant_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise variant counts per property: total, mean, median, minimum and maximum."""
    return reports.compute_variant_statistics(load_flatfile(spark, data_dir))


def variant_counts(
    spark: SparkSession, data_dir: str, where: Column | str | None = None
) -> DataFrame:
    """Count variants per property, optionally filtered by ``where``."""
    return reports.count_variants_per_property(load_flatfile(spark, data_dir), where)


def variant_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the uplift in address string count relative to property count."""
    return reports.compute_uplift(load_flatfile(spark, data_dir))


def key_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the flatfile against the official addresses, counting missing and extra properties."""
    gazetteer = load_gazetteer(spark, data_dir, *ADDRESS_TABLES)
    return reports.reconcile_properties(gazetteer, load_flatfile(spark, data_dir))


def variant_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the flatfile by source and label, with subtotals and a grand total."""
    return reports.summarise_variant_mix(load_flatfile(spark, data_dir))


def property_variants(
    spark: SparkSession, data_dir: str, uprn: int | None = None
) -> DataFrame:
    """Return all variants of a property, defaulting to the one with the most occupier records."""
    if uprn is None:
        uprn = occupiers.find_property_with_most_occupiers(
            read_table(spark, data_dir, "organisation")
        )
    variants_df = load_flatfile(spark, data_dir, properties=[uprn])
    materialised_df, row_count = materialise_with_metrics(variants_df)
    if not row_count:
        log.warning("Property %s has no variants in the flatfile", uprn)
    return reports.format_for_display(materialised_df)


def sample_property(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Return all variants of one randomly sampled property. Deterministic for a given seed."""
    flatfile_df = load_flatfile(spark, data_dir, reused=True)
    return reports.format_for_display(
        reports.filter_by_uprn(flatfile_df, reports.draw_property(flatfile_df, seed))
    )


def largest_properties(
    spark: SparkSession,
    data_dir: str,
    size: int = 100,
    where: Column | str | None = None,
) -> DataFrame:
    """Return the top properties ranked by variant count."""
    return reports.top_properties_by_variant_count(
        load_flatfile(spark, data_dir), size, where
    )


def sample_large_property(
    spark: SparkSession,
    data_dir: str,
    where: Column | str = "variant_label != 'HISTORICAL'",
    size: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Sample one of the properties with the most variants matching ``where``, and return those variants."""
    filtered_df = load_flatfile(spark, data_dir, reused=True).filter(where)
    sampled_property = reports.draw_property(
        reports.top_properties_by_variant_count(filtered_df, size), seed
    )
    return reports.format_for_display(
        reports.filter_by_uprn(filtered_df, sampled_property)
    )


def stratified_review_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 42
) -> DataFrame:
    """Deterministically sample the same number of rows per variant type for manual review."""
    return reports.sample_per_label(load_flatfile(spark, data_dir), size, seed)


def approx_flatfile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of properties, postcodes and address strings, per source and overall."""
    return reports.estimate_distinct_counts(load_flatfile(spark, data_dir))


def approx_length_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Estimate address length percentiles for each variant type."""
    return reports.estimate_length_quantiles(
        load_flatfile(spark, data_dir), percentiles
    )


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token frequencies in the flatfile so a matcher can give rare tokens more weight."""
    return vocabulary.word_frequencies(load_flatfile(spark, data_dir))
