"""Reconcile two tables using per-group checksums, without shuffling their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_rows(df: DataFrame, group_key: Column) -> DataFrame:
    """Return each row's ``group`` and a 64-bit ``digest`` of its values, in column order.

    Spark's hash skips nulls, so shifting a value into an adjacent null column would not change it.
    Each column's null indicator is therefore hashed as well.
    """
    hash_inputs = (
        expr for name in df.columns for expr in (df[name].isNull(), df[name])
    )
    return df.select(group_key.alias("group"), F.xxhash64(*hash_inputs).alias("digest"))


def compare_group_digests(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Compare two tables of digests, returning ``expected_rows``, ``found_rows`` and ``agrees`` per ``group``.

    Digests are summed exactly, so row order is ignored but duplicates count. Each task shuffles one row per
    group regardless of the group's size. The probability of missing a mismatch is about 1 in 2**64.
    """
    signed_df = expected_df.withColumn("sign", F.lit(1)).unionByName(
        actual_df.withColumn("sign", F.lit(-1))
    )
    return signed_df.groupBy("group").agg(
        F.expr("count_if(sign > 0) AS expected_rows"),
        F.expr("count_if(sign < 0) AS found_rows"),
        F.expr(
            "sum(sign) = 0 AND sum(sign * cast(digest AS decimal(19))) = 0 AS agrees"
        ),
    )
