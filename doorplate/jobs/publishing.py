"""Jobs that write the flatfile and its extracts from the typed tables.

``scheme`` is the supplier's primary classification scheme, and ``tidy_spaces`` collapses all whitespace.
An omitted option falls back to the value the existing output was written with, or otherwise to its default.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.errors import MissingInputError, OutputConflictError
from doorplate.inputs import load_flatfile, load_gazetteer
from doorplate.layouts import FLATFILE_TABLES
from doorplate.plans import exports, flatfile, packages, reports
from doorplate.plans.flatfile import FlatfileOptions
from doorplate.session import map_concurrently, create_literal_df, run_concurrently
from doorplate.settings import DEFAULT_CHUNKS, Settings
from doorplate.sources.buckets import choose_bucket_count, overwrite_bucketed
from doorplate.sources.outputs import FileFormat, Output
from doorplate.sources.ranges import RangePartitionedOutput
from doorplate.sources.storage import resolve_location, materialise, scratch_scope
from doorplate.sources.tables import read_tables, get_table_versions
from doorplate.steps.flatfile import (
    get_flatfile_output,
    is_stale,
    log_uplift,
    resolve_options,
    read_sorted,
    write_chunks_from_folder,
    write_ranges_from_folder,
    write_sorted,
    find_existing_flatfile,
)
from doorplate.steps.packages import count_package_rows, write_packages
from doorplate.steps.repair import AUDIT_RESULT_COLUMNS, audit_parts

log = logging.getLogger(__name__)


def build_flatfile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
    scheme: str | None = None,
    tidy_spaces: bool | None = None,
    chunks: int | None = None,
) -> DataFrame:
    """Write every distinct address variant of each property and return the written rows."""
    target = get_flatfile_output(spark, output_dir)
    chunks = target.chunk_count(if_new=1) if chunks is None else chunks
    write_chunks_from_folder(
        data_dir, target, chunks, resolve_options(target, scheme, tidy_spaces), force
    )
    flatfile_df = target.read()
    log_uplift(flatfile_df)
    return flatfile_df


def flatfile_clean_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flatfile with normalised whitespace, deduplicating variants that differ only in spacing."""
    return flatfile.build(
        load_gazetteer(spark, data_dir), FlatfileOptions(tidy_spaces=True)
    )


def flatfile_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    chunks: int = DEFAULT_CHUNKS,
    force: bool = False,
    scheme: str | None = None,
    tidy_spaces: bool | None = None,
) -> DataFrame:
    """Write the flatfile in chunks of disjoint properties and read them back as one table."""
    target = get_flatfile_output(spark, output_dir)
    write_chunks_from_folder(
        data_dir, target, chunks, resolve_options(target, scheme, tidy_spaces), force
    )
    flatfile_df = target.read_numbered()
    log_uplift(flatfile_df, "chunk")
    return flatfile_df


def deliver_chunk_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    chunks: int = DEFAULT_CHUNKS,
    force: bool = False,
    scheme: str | None = None,
    tidy_spaces: bool | None = None,
) -> DataFrame:
    """Write the flatfile as a single file per chunk, for a non-Spark matcher that takes a glob pattern.

    Files are named like ``flatfile.chunk_001_of_020.parquet`` and are written even if empty. A rerun writes
    only the missing ones. Returns the rows of all files matching the glob, with a ``file_name`` column. Each
    file is written by a single task, so choose the chunk count based on the target file size.
    """
    target = get_flatfile_output(spark, output_dir, as_files=True)
    write_chunks_from_folder(
        data_dir, target, chunks, resolve_options(target, scheme, tidy_spaces), force
    )
    return target.read_by_pattern("file_name")


def ranged_flatfile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranges: int | None = None,
    force: bool = False,
    scheme: str | None = None,
    tidy_spaces: bool | None = None,
) -> DataFrame:
    """Write the flatfile range-partitioned and sorted by ``uprn``, for cheap per-property lookups and refreshes.

    By default, the number of ranges is derived from the size of the tables.
    """
    target = RangePartitionedOutput(Output(spark, output_dir), "uprn")
    write_ranges_from_folder(
        data_dir, target, ranges, resolve_options(target, scheme, tidy_spaces), force
    )
    return target.read()


def bucketed_flatfile(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    buckets: int | None = None,
    force: bool = False,
    scheme: str | None = None,
    tidy_spaces: bool | None = None,
) -> DataFrame:
    """Maintain a copy of the tables bucketed by property, and build the flatfile without shuffling them.

    The copy makes the work directory a standalone data directory. It is rewritten only if the tables or bucket
    count change, so it speeds up subsequent builds, such as one with another scheme. By default, the bucket
    count is derived from the size of the tables, with at least one bucket per task.
    """
    folder = resolve_location(spark, work_dir)
    tables = read_tables(spark, data_dir, FLATFILE_TABLES)
    if folder.uri == resolve_location(spark, data_dir).uri:
        raise OutputConflictError(
            f"The bucketed tables cannot replace their inputs in {folder}"
        )
    versions = dict(
        zip(FLATFILE_TABLES, get_table_versions(spark, data_dir, FLATFILE_TABLES))
    )
    buckets = choose_bucket_count(tables.values()) if buckets is None else buckets

    def refresh_bucketed_table(table: str) -> None:
        output = Output(spark, folder / table)
        metadata = {"source": versions[table], "buckets": buckets}
        if output.notes() != metadata:
            overwrite_bucketed(output, tables[table], buckets, metadata)

    map_concurrently(spark, refresh_bucketed_table, tables)
    return build_flatfile(
        spark, folder.uri, (folder / "flatfile").uri, force, scheme, tidy_spaces
    )


def audit_flatfile(
    spark: SparkSession, data_dir: str, flatfile_dir: str, repair: bool = False
) -> DataFrame:
    """Validate each written chunk or range against the source tables, optionally rebuilding those that fail.

    ``part`` is the chunk number or range start. ``status`` is ``sound``, ``differs`` or ``unfinished``, as
    found before any repair. A flatfile with changes applied must be validated against the merged tables.
    A flatfile known to come from different tables is not repaired; rebuild it instead.
    """
    target = find_existing_flatfile(Output(spark, flatfile_dir, read_only=not repair))
    if target is None:
        raise MissingInputError(f"No flatfile has been written in {flatfile_dir}")
    if repair and is_stale(
        target, get_table_versions(spark, data_dir, FLATFILE_TABLES)
    ):
        raise OutputConflictError(
            f"{flatfile_dir} was not built from the tables that are now in {data_dir}"
        )
    audit_results = audit_parts(load_gazetteer(spark, data_dir), target, repair)
    return create_literal_df(
        spark, audit_results, f"part bigint, {AUDIT_RESULT_COLUMNS}"
    )


def chunk_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    chunks: int = DEFAULT_CHUNKS,
) -> DataFrame:
    """Write the chunks and report the property count, row count and uplift of each, to check for skew."""
    return reports.compute_uplift(
        flatfile_chunks(spark, data_dir, output_dir, chunks), "chunk"
    )


def finish_flatfile(
    spark: SparkSession, data_dir: str, output_dir: str, chunks: int = DEFAULT_CHUNKS
) -> DataFrame:
    """Resume an interrupted chunked build. ``rebuilt`` flags the chunks written by this run."""
    target = get_flatfile_output(spark, output_dir)
    rebuilt_chunks = write_chunks_from_folder(
        data_dir, target, chunks, resolve_options(target)
    )
    return target.read_numbered().withColumn(
        "rebuilt", F.col("chunk").isin(rebuilt_chunks)
    )


def rechunk_flatfile(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    chunks: int,
    output_dir: str | None = None,
) -> DataFrame:
    """Force a rebuild with a new chunk count, overwriting a flatfile inside the work directory."""
    settings = Settings(work_dir, flatfile_dir=output_dir, chunks=chunks)
    folder = settings.target(spark, "flatfile", force=True)
    return flatfile_chunks(spark, data_dir, folder.uri, chunks, force=True)


def sorted_flatfile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
    scheme: str | None = None,
    tidy_spaces: bool | None = None,
) -> DataFrame:
    """Write the flatfile globally sorted by property, for consumers that read it sequentially."""
    gazetteer = load_gazetteer(spark, data_dir)
    output = Output(spark, output_dir)
    write_sorted(gazetteer, output, resolve_options(output, scheme, tidy_spaces), force)
    sorted_df, reconciliation, _ = run_concurrently(
        spark,
        lambda: read_sorted(output),
        lambda: reports.reconcile_properties(gazetteer, output.read()).first(),
        lambda: log_uplift(output.read()),
    )
    log.info("Key conservation: %s", reconciliation.asDict())
    return sorted_df


def residential_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    code_prefix: str = "R",
    districts: Sequence[str] = (),
) -> DataFrame:
    """Write the flatfile's residential properties, partitioned by postcode district.

    If ``districts`` is given, only those partitions are overwritten.
    """
    output = Output(spark, output_dir)
    residential_df = exports.build_district_export(
        load_flatfile(spark, data_dir), code_prefix
    )
    filtered_df = (
        residential_df.filter(F.col("district").isin(*districts))
        if districts
        else residential_df
    )
    # Rebalance so that a small district gets one file and a very large one is split across tasks.
    rebalanced_df = filtered_df.hint("rebalance", "district")
    if districts and output.exists():
        output.replace_parts(rebalanced_df, "district", districts)
    else:
        output.replace(rebalanced_df, "district")
    return output.read(residential_df.schema)


def property_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON line per property with all its variants, for loading into a search index."""
    output = Output(spark, output_dir, FileFormat("json", compression="none"))
    output.replace(documents_df := exports.documents(load_flatfile(spark, data_dir)))
    return output.read(documents_df.schema)


def authority_packages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each local authority's input tables and flatfile, then read them back and return row counts.

    Each package, ``authority=<code>/``, is a standalone data directory from which its flatfile can be rebuilt.
    """
    output = Output(spark, output_dir)
    with scratch_scope():
        gazetteer = load_gazetteer(spark, data_dir)
        mapping_df = materialise(packages.map_properties_to_authorities(gazetteer))
        tables = packages.split_by_authority(
            gazetteer, mapping_df, load_flatfile(spark, data_dir, owners=mapping_df)
        )
        write_packages(tables, output)
    return count_package_rows(output, tables)
