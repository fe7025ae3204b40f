"""Skew-tolerant stream deduplication for rows with very large numbers of duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame

_NUM_BUCKETS = 1024


def deduplicate_stream(stream: DataFrame, *dependent_columns: str) -> DataFrame:
    """Deduplicate with no state expiry. ``dependent_columns``, determined by the others, are kept out of state.

    Spark shuffles every duplicate to the task that holds its state, with no map-side combine. To limit skew, rows
    are deduplicated first on a key salted by input partition, then on the key alone. This doubles the state.
    """
    key_columns = [
        column for column in stream.columns if column not in dependent_columns
    ]
    salted_df = stream.selectExpr(
        "*", f"spark_partition_id() % {_NUM_BUCKETS} AS _lane"
    )
    return (
        salted_df.dropDuplicates([*key_columns, "_lane"])
        .drop("_lane")
        .dropDuplicates(key_columns)
    )
