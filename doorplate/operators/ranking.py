"""Top-N selection per key and overall, with map-side reduction before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SALT_BUCKETS = 256


def ranking_struct_sql(order_by: Sequence[str], columns: Sequence[str]) -> str:
    """Return SQL for a struct that holds ``columns`` and sorts ascending by the ``order_by`` expressions.

    Columns not in ``order_by`` act as tie-breakers, so the minimum is deterministic.
    """
    sort_fields = [
        expr if expr in columns else f"{expr} AS _order{i}"
        for i, expr in enumerate(order_by)
    ]
    tie_breakers = [column for column in columns if column not in order_by]
    return f"struct({', '.join(sort_fields + tie_breakers)})"


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``keys`` and ``columns`` of the first row for each key.

    Uses an aggregate rather than a window, so a hot key shuffles only one row per task.
    """
    first_row = F.expr(f"min({ranking_struct_sql(order_by, columns)}) AS _best")
    return (
        df.groupBy(*keys)
        .agg(first_row)
        .selectExpr(*keys, *(f"_best.{c}" for c in columns))
    )


def top_n_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key with their ``rank``.

    Rows are first ranked within salt buckets, which bounds the rows per key in the final ranking.
    """

    def take_top_n(candidates: DataFrame, *partition_columns: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order_by)
        )
        return candidates.withColumn("rank", rank).filter(f"rank <= {n}")

    salted = df.withColumn("_lane", F.spark_partition_id() % _SALT_BUCKETS)
    return take_top_n(take_top_n(salted, key, "_lane"), key).drop("_lane")


def top_n_overall(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows with their ``rank``, sorted ascending by the ``order_by`` SQL expressions."""
    entries = df.selectExpr(f"{ranking_struct_sql(order_by, df.columns)} AS entry")
    top_entries = (
        entries.orderBy("entry")
        .limit(n)
        .selectExpr("sort_array(collect_list(entry)) AS top")
    )
    return top_entries.selectExpr("posexplode(top) AS (place, entry)").selectExpr(
        *(f"entry.{column}" for column in df.columns), "place + 1 AS rank"
    )
