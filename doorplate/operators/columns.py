"""Helpers for adding expensive columns so that each is evaluated only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters and joins reuse instead of recomputing.

    Spark pushes a filter through a projection by inlining the expression into it. That doubles the
    work and can grow the generated method past the JVM's compilation size limit. Filters on a
    generator's output are not pushed down.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_non_empty_text(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add a text column and drop rows where it is null or empty."""
    return with_pushdown_barrier(df, name, text).filter(f"{name} != ''")
