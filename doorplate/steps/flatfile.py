"""Write the flatfile either partitioned by property into chunks or ranges, or globally sorted."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from doorplate.errors import OutputConflictError
from doorplate.layouts import FLATFILE_TABLES
from doorplate.plans import flatfile, reports
from doorplate.plans.flatfile import FlatfileOptions
from doorplate.plans.gazetteer import Gazetteer
from doorplate.session import run_concurrently
from doorplate.sources.chunks import (
    ChunkedOutput,
    ChunkFiles,
    validate_chunks,
    filter_to_chunks,
)
from doorplate.sources.keyed import KeyedOutput
from doorplate.sources.outputs import Output
from doorplate.sources.ranges import RangePartitionedOutput, compute_range_bounds
from doorplate.sources.storage import Location, materialise, scratch_scope
from doorplate.sources.tables import (
    read_bucketed_tables,
    read_tables,
    get_table_versions,
)

log = logging.getLogger(__name__)

SORT_ORDER = ("uprn", "source", "variant_label", "address_concat")


def read_gazetteer(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = FLATFILE_TABLES
) -> Gazetteer:
    """Read the tables in a folder as a ``Gazetteer``, preserving any bucketing."""
    return Gazetteer(
        read_tables(spark, data_dir, tables),
        *read_bucketed_tables(spark, data_dir, tables),
    )


def get_flatfile_output(
    spark: SparkSession, folder: Location | str | None = None, as_files: bool = False
) -> ChunkedOutput:
    """Return a chunked flatfile output with one folder per chunk, or one file per chunk with ``as_files``."""
    return (ChunkFiles if as_files else ChunkedOutput)(Output(spark, folder), "uprn")


def find_existing_flatfile(output: Output) -> KeyedOutput | None:
    """Detect the layout of an existing flatfile and return its output, or ``None`` if there is none."""
    layouts = (
        layout(output, "uprn")
        for layout in (RangePartitionedOutput, ChunkedOutput, ChunkFiles)
    )
    return next((layout for layout in layouts if layout.exists()), None)


def resolve_options(
    output: Output | KeyedOutput,
    scheme: str | None = None,
    tidy_spaces: bool | None = None,
) -> FlatfileOptions:
    """Resolve each option from the arguments, falling back to the output's metadata and then the default."""
    requested = {"preferred_scheme": scheme, "tidy_spaces": tidy_spaces}
    overrides = {name: value for name, value in requested.items() if value is not None}
    return FlatfileOptions(**output.notes().get("options", {}) | overrides)


def write_chunks_from_folder(
    data_dir: str,
    target: ChunkedOutput,
    num_chunks: int,
    options: FlatfileOptions = FlatfileOptions(),
    force: bool = False,
    chunk_ids: Sequence[int] | None = None,
) -> list[int]:
    """Run ``write_chunks`` on the tables in a folder, forcing a full refresh if they have changed."""
    gazetteer, force, versions = _prepare_build_inputs(data_dir, target, force)
    return write_chunks(
        gazetteer, target, num_chunks, options, force, chunk_ids, versions
    )


def write_ranges_from_folder(
    data_dir: str,
    target: RangePartitionedOutput,
    num_ranges: int | None,
    options: FlatfileOptions,
    force: bool = False,
) -> None:
    """Run ``write_ranges`` on the tables in a folder, forcing a full refresh if they have changed."""
    gazetteer, force, versions = _prepare_build_inputs(data_dir, target, force)
    write_ranges(gazetteer, target, num_ranges, options, force, versions)


def _prepare_build_inputs(
    data_dir: str, target: KeyedOutput, force: bool
) -> tuple[Gazetteer, bool, list[str]]:
    gazetteer = read_gazetteer(target.output.spark, data_dir)
    versions = get_table_versions(target.output.spark, data_dir, FLATFILE_TABLES)
    if not force and is_stale(target, versions):
        log.warning(
            "The tables have changed since %s was written, so it is built again",
            target.output.root,
        )
        force = True
    return gazetteer, force, versions


def is_stale(output: KeyedOutput, versions: list[str] | None) -> bool:
    """Return whether the output is known to have been built from different table versions."""
    return versions is not None and output.notes().get("versions") not in (
        None,
        versions,
    )


def write_chunks(
    gazetteer: Gazetteer,
    target: ChunkedOutput,
    num_chunks: int,
    options: FlatfileOptions = FlatfileOptions(),
    force: bool = False,
    chunk_ids: Sequence[int] | None = None,
    versions: list[str] | None = None,
) -> list[int]:
    """Build the pending chunks in a single pass and return their IDs.

    ``chunk_ids`` restricts the build to those chunks. ``force`` triggers a full refresh, and is the only way
    to change the output's chunk count or options.
    """
    pending_chunks = (
        list(range(1, num_chunks + 1)) if chunk_ids is None else sorted(set(chunk_ids))
    )
    validate_chunks(num_chunks, pending_chunks)
    full_refresh = force or not target.exists()
    if not full_refresh:
        if target.chunk_count() != num_chunks:
            raise OutputConflictError(
                f"{target.output.root} has {target.chunk_count()} chunks; force a change to {num_chunks}"
            )
        _require_same_options(target, target.output.root, options)
        pending_chunks = sorted(set(pending_chunks) - set(target.finished()))
    if not pending_chunks:
        return []
    full_gazetteer = gazetteer
    if len(pending_chunks) < num_chunks:
        gazetteer = gazetteer.subset(
            lambda df: filter_to_chunks(df, "uprn", num_chunks, pending_chunks)
        )
    with scratch_scope():
        flatfile_df, _ = run_concurrently(
            target.output.spark,
            lambda: flatfile.build(gazetteer, options),
            lambda: _warn_if_scheme_unused(full_gazetteer, options),
        )
        if full_refresh:
            target.replace(
                flatfile_df,
                num_chunks,
                pending_chunks,
                {"options": asdict(options), "versions": versions},
            )
        else:
            target.rewrite(flatfile_df, pending_chunks)
    return pending_chunks


def write_ranges(
    gazetteer: Gazetteer,
    target: RangePartitionedOutput,
    num_ranges: int | None = None,
    options: FlatfileOptions = FlatfileOptions(),
    force: bool = False,
    versions: list[str] | None = None,
) -> None:
    """Write the flatfile in ranges roughly balanced by official address count. Skip if complete, unless forced."""
    if force or not target.exists():
        with scratch_scope():
            flatfile_df, lower_bounds = run_concurrently(
                target.output.spark,
                lambda: flatfile.build(gazetteer, options),
                lambda: compute_range_bounds(gazetteer["lpi"], "uprn", num_ranges),
            )
            target.replace(
                flatfile_df,
                lower_bounds,
                {"options": asdict(options), "versions": versions},
            )
    _require_same_options(target, target.output.root, options)


def _require_same_options(
    output: Output | KeyedOutput, folder: Location, options: FlatfileOptions
) -> None:
    if (stored_options := resolve_options(output)) != options:
        raise OutputConflictError(
            f"{folder} has {stored_options}; force a change to {options}"
        )


def _warn_if_scheme_unused(gazetteer: Gazetteer, options: FlatfileOptions) -> None:
    classifications = gazetteer["classification"]
    if classifications.filter(
        classifications["class_scheme"] == options.preferred_scheme
    ).isEmpty():
        log.warning(
            "No classification is in the preferred scheme %r", options.preferred_scheme
        )


def write_sorted(
    gazetteer: Gazetteer,
    output: Output,
    options: FlatfileOptions = FlatfileOptions(),
    force: bool = False,
) -> None:
    """Write files that are globally sorted by ``SORT_ORDER`` when read in file name order.

    The sort key defines a total order, so range partitioning spreads even a heavily skewed property across
    tasks. The rows are materialised first because sampling the range bounds reads them a second time.
    """
    if force or not output.exists():
        with scratch_scope():
            flatfile_df = materialise(flatfile.build(gazetteer, options))
            output.replace(
                flatfile_df.orderBy(*SORT_ORDER), notes={"options": asdict(options)}
            )
    else:
        _require_same_options(output, output.root, options)


def read_sorted(output: Output) -> DataFrame:
    """Read a sorted output, adding a global ``position`` derived from file name order and row index."""
    flatfile_df = output.read().selectExpr(
        "*", "_metadata.file_name AS file_name", "_metadata.row_index AS row_index"
    )
    first_positions = (
        flatfile_df.groupBy("file_name")
        .count()
        .selectExpr(
            "file_name",
            "1 - count + sum(count) OVER (ORDER BY file_name) AS first_position",
        )
    )
    return flatfile_df.join(first_positions, "file_name").selectExpr(
        *flatfile.COLUMNS, "first_position + row_index AS position"
    )


def log_uplift(flatfile_df: DataFrame, *group_columns: str) -> None:
    """Log the property count, row count and uplift of a written flatfile, using only its key column."""
    for stats in sorted(reports.compute_uplift(flatfile_df, *group_columns).collect()):
        log.info("Flatfile size: %s", stats.asDict())
