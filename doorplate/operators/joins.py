"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 * 2**20
KEY_ROW_BYTES = 32


def lookup(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``keys``, to a lookup table with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come straight from a shuffle
    and no later step relies on the join's partitioning. Neither holds when ``table`` has just
    been aggregated by the same keys. Adding a hash of the keys as an extra join key restores both.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    hash_sql = f"hash({', '.join(keys)}) AS _route"
    joined = rows.selectExpr("*", hash_sql).join(
        table.selectExpr("*", hash_sql), [*keys, "_route"], how
    )
    return joined.drop("_route")


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so a DataFrame that grows with the input is not broadcast via the driver.

    Spark estimates size from compressed files and ignores data added by ``explode`` or a Python function.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, measured_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is within the threshold; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if measured_bytes <= BROADCAST_BYTES else df


def broadcast_keys_if_small(keys: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if ``count`` fixed-width keys fit within the threshold."""
    return broadcast_if_small(keys, count * KEY_ROW_BYTES)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
