"""Statistics and spot checks over a flatfile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.text import seeded_hash
from doorplate.operators.joins import union_all
from doorplate.operators.ranking import top_n_overall, top_n_per_key
from doorplate.plans import addresses, properties
from doorplate.plans.gazetteer import Gazetteer
from doorplate.session import create_literal_df

TOTAL = "ALL"

_DISPLAY_COLUMNS = (
    "uprn",
    "address_concat",
    "postcode",
    "source",
    "variant_label",
    "is_primary",
    "classification_code",
    "udprn",
)

# 2^14 buckets give a standard error of 0.8%.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 1000


def count_variants_per_property(
    flatfile: DataFrame, condition: Column | str | None = None
) -> DataFrame:
    """Return each property's ``variant_count``, optionally counting only rows that match ``condition``."""
    return (
        _apply_optional_filter(flatfile, condition)
        .groupBy("uprn")
        .agg(F.expr("count(*) AS variant_count"))
    )


def compute_variant_statistics(flatfile: DataFrame) -> DataFrame:
    """Summarise variants per property in one row. The median buffers only one entry per distinct count."""
    return count_variants_per_property(flatfile).selectExpr(
        "count(*) AS total_uprns",
        "ifnull(sum(variant_count), 0) AS total_variants",
        "round(avg(variant_count), 2) AS mean_variants",
        "median(variant_count) AS median_variants",
        "min(variant_count) AS min_variants",
        "max(variant_count) AS max_variants",
    )


def compute_uplift(flatfile: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the percentage by which the address count exceeds the property count, overall or per group."""
    totals = (
        flatfile.groupBy(*group_cols, "uprn")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS total_uprns"),
            F.expr("ifnull(sum(count), 0) AS total_rows"),
        )
    )
    uplift_sql = "try_divide(total_rows - total_uprns, total_uprns) * 100"
    return totals.selectExpr("*", f"ifnull({uplift_sql}, 0) AS uplift_pct")


def reconcile_properties(gazetteer: Gazetteer, flatfile: DataFrame) -> DataFrame:
    """Reconcile the mailable properties that have a valid official address against those in the flatfile."""
    flagged_rows = union_all(
        [
            addresses.get_valid_addresses(gazetteer).selectExpr(
                "uprn", "true AS addressed"
            ),
            properties.get_mailable_records(gazetteer["blpu"]).selectExpr(
                "uprn", "true AS mailable"
            ),
            flatfile.selectExpr("uprn", "true AS published"),
        ]
    )
    presence_flags = flagged_rows.groupBy("uprn").agg(
        F.expr("count(addressed) > 0 AND count(mailable) > 0 AS went_in"),
        F.expr("count(published) > 0 AS came_out"),
    )
    return presence_flags.selectExpr(
        "count_if(went_in) AS input_uprns",
        "count_if(came_out) AS output_uprns",
        "count_if(went_in AND NOT came_out) AS lost",
        "count_if(came_out AND NOT went_in) AS gained",
        "count_if(went_in) = count_if(came_out) AS counts_equal",
    )


def filter_by_uprn(df: DataFrame, uprn: int | None) -> DataFrame:
    """Return the rows for one property, or no rows if ``uprn`` is None."""
    return df.filter(F.col("uprn") == uprn)


def format_for_display(df: DataFrame) -> DataFrame:
    """Select the display columns, sorted with primary rows first, then by source and label."""
    display_df = df.selectExpr(*_DISPLAY_COLUMNS)
    return display_df.orderBy(
        F.desc("is_primary"), "source", "variant_label", "address_concat"
    )


def draw_property(candidates: DataFrame, seed: int) -> int | None:
    """Sample one ``uprn`` uniformly, regardless of its row count. Deterministic for a given seed."""
    hashed = candidates.select(seeded_hash(seed, "uprn").alias("ticket"), "uprn")
    return hashed.selectExpr("min(struct(ticket, uprn)).uprn").first()[0]


def top_properties_by_variant_count(
    flatfile: DataFrame, n: int, condition: Column | str | None = None
) -> DataFrame:
    """Return the ``n`` properties with the most variants matching the optional ``condition``."""
    return top_n_overall(
        count_variants_per_property(flatfile, condition), ["-variant_count", "uprn"], n
    )


def summarise_variant_mix(flatfile: DataFrame) -> DataFrame:
    """Count variants, properties and primary rows by source and label, with subtotals and a grand total."""
    grouping_sets = [["uprn", "source", "variant_label"], ["uprn", "source"], ["uprn"]]
    per_property = (
        flatfile.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.expr("count(*) AS variants"), F.expr("count_if(is_primary) AS primaries")
        )
        .fillna(TOTAL, ["source", "variant_label"])
    )
    zero_total = create_literal_df(
        flatfile.sparkSession,
        [(TOTAL, TOTAL, 0, 0)],
        "source string, variant_label string, variants bigint, primaries bigint",
    )
    return (
        union_all([per_property, zero_total])
        .groupBy("source", "variant_label")
        .agg(
            F.expr("sum(variants) AS variants"),
            F.expr("count(uprn) AS properties"),
            F.expr("sum(primaries) AS primaries"),
        )
    )


def sample_per_label(flatfile: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Deterministically sample ``sample_size`` rows per label. A larger sample is a superset of a smaller one."""
    hashed = flatfile.withColumn("ticket", seeded_hash(seed, "uprn", "address_concat"))
    ranked = top_n_per_key(
        hashed, "variant_label", ["ticket", "uprn", "address_concat"], sample_size
    )
    return ranked.select(
        "variant_label", "rank", "uprn", "address_concat", "postcode", "is_primary"
    )


def estimate_distinct_counts(flatfile: DataFrame) -> DataFrame:
    """Estimate distinct properties, postcodes and addresses by source and overall. Only HLL sketches are shuffled."""
    metric_columns = {
        "properties": "uprn",
        "postcodes": "postcode",
        "addresses": "address_concat",
    }
    # Values are hashed first because the sketch ignores empty strings.
    sketches = flatfile.groupBy("source").agg(
        F.expr("count(*) AS variants"),
        *(
            F.expr(
                f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_SKETCH_BITS}) AS {metric}"
            )
            for metric, column in metric_columns.items()
        ),
    )
    exploded = sketches.selectExpr(
        f"explode(array(source, '{TOTAL}')) AS source", "variants", *metric_columns
    )
    zero_total = create_literal_df(
        flatfile.sparkSession, [(TOTAL, 0)], "source string, variants bigint"
    )
    estimates = [
        F.expr(f"hll_sketch_estimate(hll_union_agg({metric})) AS {metric}")
        for metric in metric_columns
    ]
    grouped = union_all([exploded, zero_total]).groupBy("source")
    return grouped.agg(F.expr("sum(variants) AS variants"), *estimates)


def estimate_length_quantiles(
    flatfile: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of address length per label, with a rank error of at most 0.1%."""
    fractions = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    quantiles_sql = f"percentile_approx(length(address_concat), array({fractions}), {_QUANTILE_ACCURACY})"
    return (
        flatfile.groupBy("variant_label")
        .agg(F.expr("count(*) AS variants"), F.expr(f"{quantiles_sql} AS lengths"))
        .selectExpr("*", "posexplode(lengths) AS (place, address_length)")
        .selectExpr(
            "variant_label",
            f"array({', '.join(map(str, percentiles))})[place] AS percentile",
            "variants",
            "address_length",
        )
    )


def _apply_optional_filter(
    flatfile: DataFrame, condition: Column | str | None
) -> DataFrame:
    return flatfile if condition is None else flatfile.filter(condition)
