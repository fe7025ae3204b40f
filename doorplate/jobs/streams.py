"""Jobs that run a streaming query over all available data and return its output table.

Rerunning a job with the same ``output_dir`` processes only new data. For long-running
queries, call the ``start_`` functions of ``doorplate.streaming`` with a trigger interval.

Incrementally maintained tables are plain Parquet, range-partitioned by key and up to date for any reader after every
micro-batch. ``ranges`` sets the number of ranges on the first run; by default it is derived from each table's size.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from doorplate.inputs import load_flatfile
from doorplate.layouts import FLATFILE_TABLES
from doorplate.session import create_literal_df
from doorplate.sources.storage import resolve_location
from doorplate.sources.tables import read_tables, stream_table
from doorplate.sources.volumes import stream_volumes
from doorplate.steps.flatfile import resolve_options
from doorplate.steps.split import count_written_rows, get_split_outputs
from doorplate.streaming import monitoring, requests, supply, upkeep
from doorplate.streaming.sinks import read_appended_rows, drain_and_stop


def _read_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "change_lines")


def stream_split_supply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append newly landed volumes to the twelve typed tables and return each table's cumulative counts."""
    folder = resolve_location(spark, output_dir)
    drain_and_stop(
        supply.start_split(stream_volumes(spark, data_dir), folder, "0 seconds")
    )
    counts = count_written_rows(get_split_outputs(spark, folder))
    report = [
        (table, row_count, bad_line_count)
        for table, (row_count, bad_line_count) in counts.items()
    ]
    return create_literal_df(
        spark, report, "table_name string, rows_written bigint, bad_lines bigint"
    )


def stream_merge_properties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Merge changes into a replica of the property table, handling late and duplicate events."""
    folder = resolve_location(spark, output_dir)
    base_tables = read_tables(spark, data_dir, ["blpu"])
    upkeep.start_merge(
        _read_change_stream(spark, data_dir), base_tables, folder, ranges
    ).awaitTermination()
    return upkeep.get_replica_output(spark, folder, "blpu").read()


def stream_refresh_flatfile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranges: int | None = None,
    scheme: str | None = None,
    tidy_spaces: bool | None = None,
) -> DataFrame:
    """Incrementally update replicas of the six tables and the flatfile built from them."""
    folder = resolve_location(spark, output_dir)
    base_tables = read_tables(spark, data_dir, FLATFILE_TABLES)
    flatfile = upkeep.get_replica_output(spark, folder, "flatfile")
    options = resolve_options(flatfile, scheme, tidy_spaces)
    upkeep.start_refresh(
        _read_change_stream(spark, data_dir),
        base_tables,
        folder,
        ranges,
        options=options,
    ).awaitTermination()
    return flatfile.read()


def stream_dedupe_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the change stream so that consumers see each change once."""
    folder = resolve_location(spark, output_dir)
    monitoring.start_dedupe(
        _read_change_stream(spark, data_dir), folder
    ).awaitTermination()
    return read_appended_rows(spark, folder, monitoring.CHANGE_SCHEMA)


def stream_change_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count delivered events by day, table and change type, and how many arrived over a day late."""
    folder = resolve_location(spark, output_dir)
    monitoring.start_counts(
        _read_change_stream(spark, data_dir), folder
    ).awaitTermination()
    return monitoring.read_counts(spark, folder)


def stream_edit_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionise each property's changes into bursts, so that rematching runs once per burst."""
    folder = resolve_location(spark, output_dir)
    monitoring.start_bursts(
        _read_change_stream(spark, data_dir), folder
    ).awaitTermination()
    return monitoring.get_bursts_output(spark, folder).read()


def stream_postal_lag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join new properties to the delivery points that follow within 30 days."""
    folder = resolve_location(spark, output_dir)
    monitoring.start_postal_lag(
        _read_change_stream(spark, data_dir), folder
    ).awaitTermination()
    return read_appended_rows(spark, folder, monitoring.LAG_SCHEMA)


def stream_match_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match incoming free-text addresses and return each matched property's primary address."""
    folder = resolve_location(spark, output_dir)
    request_stream = stream_table(spark, data_dir, "address_requests")
    flatfile_loader = partial(load_flatfile, spark, data_dir, reused=True)
    requests.start_matching(request_stream, flatfile_loader, folder).awaitTermination()
    return requests.read_match_results(spark, folder)
