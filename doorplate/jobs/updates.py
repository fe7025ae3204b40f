"""Jobs that apply a change-only supply (the ``change_lines`` table) to the base tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from doorplate.errors import OutputConflictError
from doorplate.layouts import FLATFILE_TABLES
from doorplate.plans import changes, relinking
from doorplate.plans.changes import ChangeSet
from doorplate.session import run_concurrently
from doorplate.sources.chunks import ChunkedOutput
from doorplate.sources.outputs import Output
from doorplate.sources.ranges import RangePartitionedOutput
from doorplate.sources.storage import Location, resolve_location, materialise
from doorplate.sources.tables import read_table, read_tables
from doorplate.steps.flatfile import (
    resolve_options,
    write_chunks_from_folder,
    write_ranges_from_folder,
    find_existing_flatfile,
)
from doorplate.steps.merge import (
    build_property_rows,
    merge_and_find_affected,
    merge_tables,
    rebuild_properties,
)


def _load_change_set(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = FLATFILE_TABLES
) -> ChangeSet:
    feed_df = read_table(spark, data_dir, "change_lines")
    return ChangeSet(
        changes.get_latest_changes(changes.parse_valid_changes(feed_df, tables))
    )


def _require_separate_output_dir(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Location:
    """Resolve the output directory and reject it if it is the input, as restarts need unmodified base tables."""
    folder = resolve_location(spark, output_dir)
    if folder.uri == resolve_location(spark, data_dir).uri:
        raise OutputConflictError(
            f"The merged tables cannot replace their inputs in {folder}"
        )
    return folder


def latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid change for each record in the feed, including deletes."""
    latest_df = changes.get_latest_changes(
        changes.parse_valid_changes(read_table(spark, data_dir, "change_lines"))
    )
    return latest_df.select(
        "table_name", "record_key", "change_type", "issued_at", "pro_order", "change_id"
    )


def merge_change_supply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the six merged tables, quarantine invalid changes, and return a merge report."""
    folder = _require_separate_output_dir(spark, data_dir, output_dir)
    base_tables = read_tables(spark, data_dir, FLATFILE_TABLES)
    feed_df = read_table(spark, data_dir, "change_lines")
    change_set, _ = run_concurrently(
        spark,
        lambda: _load_change_set(spark, data_dir),
        lambda: Output(spark, folder / "quarantine").replace(
            changes.get_rejected_changes(feed_df)
        ),
    )
    return changes.build_merge_report(
        change_set, base_tables, merge_tables(change_set, base_tables, folder)
    )


def merge_lpi_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the official addresses with the feed's upserts and deletes applied."""
    base_tables = read_tables(spark, data_dir, ["lpi"])
    change_set = _load_change_set(spark, data_dir, ["lpi"])
    return merge_tables(
        change_set,
        base_tables,
        _require_separate_output_dir(spark, data_dir, output_dir),
    )["lpi"]


def refresh_flatfile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranges: int | None = None,
    scheme: str | None = None,
    tidy_spaces: bool | None = None,
) -> DataFrame:
    """Incrementally refresh a flatfile by rebuilding only the properties affected by the change feed.

    The flatfile is stored in ``<output_dir>/flatfile``, and only chunks or ranges with an affected property are
    rewritten. If it does not exist, it is first built from the base tables with range partitioning.
    """
    base_tables = read_tables(spark, data_dir, FLATFILE_TABLES)
    output = Output(
        spark, _require_separate_output_dir(spark, data_dir, output_dir) / "flatfile"
    )
    target = find_existing_flatfile(output) or RangePartitionedOutput(output, "uprn")
    options = resolve_options(target, scheme, tidy_spaces)

    def ensure_built() -> None:
        if isinstance(target, ChunkedOutput):
            write_chunks_from_folder(data_dir, target, target.chunk_count(), options)
        else:
            write_ranges_from_folder(data_dir, target, ranges, options)

    _, (merged_tables, affected_df) = run_concurrently(
        spark,
        ensure_built,
        lambda: merge_and_find_affected(_load_change_set(spark, data_dir), base_tables),
    )
    rebuild_properties(target, affected_df, merged_tables)
    return target.read()


def relink_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate manually confirmed links to the release produced by the change feed, following property successors.

    Each link is ``unchanged``, ``readdressed``, ``replaced``, ``split`` or ``lost``. For both releases,
    only the properties that the links resolve to are built.
    """
    base_tables = read_tables(spark, data_dir, FLATFILE_TABLES)
    links_df = (
        read_table(spark, data_dir, "address_requests")
        .select("request_id", "confirmed_uprn")
        .dropna()
    )
    change_set, targets_df = run_concurrently(
        spark,
        lambda: _load_change_set(spark, data_dir),
        lambda: materialise(
            relinking.resolve_targets(
                links_df, read_table(spark, data_dir, "successor")
            )
        ),
    )
    uprns_df = materialise(targets_df.select("uprn").distinct())
    merged_tables = {
        table: change_set.apply(table, df) for table, df in base_tables.items()
    }
    old_df, new_df = run_concurrently(
        spark,
        lambda: build_property_rows(uprns_df, base_tables),
        lambda: build_property_rows(uprns_df, merged_tables),
    )
    return relinking.relink(links_df, targets_df, old_df, new_df)


def flatfile_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the variants that the feed adds, removes or changes. Only affected properties are built."""
    base_tables = read_tables(spark, data_dir, FLATFILE_TABLES)
    merged_tables, affected_df = merge_and_find_affected(
        _load_change_set(spark, data_dir), base_tables
    )
    old_df, new_df = run_concurrently(
        spark,
        lambda: build_property_rows(affected_df, base_tables),
        lambda: build_property_rows(affected_df, merged_tables),
    )
    return changes.compare_flatfiles(old_df, new_df)


def property_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the version history of each property's state, postcode and parent, with validity intervals."""
    history_output = Output(spark, output_dir)
    history_output.replace(
        changes.build_property_history(read_table(spark, data_dir, "change_lines"))
    )
    return history_output.read()
