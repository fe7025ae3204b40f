"""Tables bucketed by property, so that Spark can join and group them on ``uprn`` without a shuffle.

The files are plain Parquet. Spark only uses their bucketing through a catalog entry, which is created
on demand as an external table, so dropping it never deletes data files.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable

from pyspark.sql import DataFrame

from doorplate.operators.joins import union_all
from doorplate.session import task_count
from doorplate.sources.outputs import (
    DATA_FILE_GLOB,
    Notes,
    Output,
    create_empty_table,
    with_metadata,
)
from doorplate.sources.storage import Location

BUCKET_KEY = "uprn"
ROWS_PER_BUCKET = 250_000
# Spark includes the bucket ID in each file name.
_BUCKET_FILE_GLOB = "part-*_[0-9][0-9][0-9][0-9][0-9]*"


def choose_bucket_count(tables: Iterable[DataFrame]) -> int:
    """Scale the bucket count with the total row count, since one task processes the same bucket of every table."""
    keys = union_all(
        table.select(BUCKET_KEY) for table in tables if BUCKET_KEY in table.columns
    )
    return max(task_count(keys.sparkSession), math.ceil(keys.count() / ROWS_PER_BUCKET))


def overwrite_bucketed(
    output: Output, df: DataFrame, buckets: int | None, notes: Notes = None
) -> None:
    """Overwrite ``output`` with ``df``. Skip bucketing if ``buckets`` is None or there is no ``uprn`` column."""
    if buckets is None or BUCKET_KEY not in df.columns:
        output.replace(df, notes=notes)
        return
    if buckets < 1:
        raise ValueError(f"The bucket count must be at least 1, not {buckets}")
    staging = output.staging_folder()
    notes = {**(notes or {}), "buckets": buckets}
    # Rebalancing produces one file per bucket, but splits a bucket with a skewed key across tasks.
    writer = output.writer(df.hint("rebalance", buckets, BUCKET_KEY), notes)
    writer.bucketBy(buckets, BUCKET_KEY).sortBy(BUCKET_KEY).saveAsTable(
        _table_name(staging, buckets), path=staging.uri
    )
    output.spark.sql(f"DROP TABLE {_table_name(staging, buckets)}")
    if not staging.holds(DATA_FILE_GLOB):
        create_empty_table(staging, with_metadata(df, notes).schema)
    output.publish(staging)


def bucket_count(output: Output) -> int | None:
    """Return the table's bucket count, or None if it has no bucket files (it is unbucketed or empty)."""
    return (
        output.notes().get("buckets") if output.root.holds(_BUCKET_FILE_GLOB) else None
    )


def read_bucketed(output: Output, schema: str, buckets: int) -> DataFrame:
    """Read the table through the catalog, using one task per bucket where that avoids a shuffle."""
    table_name = _table_name(output.root, buckets)
    location = output.root.uri.replace("\\", "\\\\").replace("'", "\\'")
    output.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema}) USING parquet OPTIONS (pathGlobFilter '{_BUCKET_FILE_GLOB}') "
        f"CLUSTERED BY ({BUCKET_KEY}) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    output.spark.catalog.refreshTable(table_name)
    # withMetadata drops the key's table qualifier, which would stop Spark from preserving bucketing across a union.
    return output.spark.table(table_name).withMetadata(BUCKET_KEY, {"buckets": buckets})


def _table_name(folder: Location, buckets: int) -> str:
    return f"doorplate_{hashlib.sha256(folder.uri.encode()).hexdigest()[:24]}_{buckets}"
