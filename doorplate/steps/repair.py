"""Audit outputs against results recomputed from their inputs, and rewrite only the parts that differ.

A rerun relies on completion markers and row counts. It cannot detect a file that was swapped, edited or restored
from an older release, or a missing row masked by a duplicate. An audit compares content using one digest per part,
and collects only that summary to the driver. An invalid Parquet file fails the audit with a Spark error naming it.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.errors import OutputConflictError
from doorplate.operators.digests import compare_group_digests, hash_rows
from doorplate.operators.joins import union_all
from doorplate.plans import flatfile
from doorplate.plans.gazetteer import Gazetteer
from doorplate.session import map_concurrently
from doorplate.sources.keyed import KeyedOutput
from doorplate.sources.outputs import Output
from doorplate.sources.storage import scratch_scope
from doorplate.steps.flatfile import resolve_options
from doorplate.steps.split import RoutedLines, write_tables

log = logging.getLogger(__name__)

SOUND = "sound"
DIFFERS = "differs"
UNFINISHED = "unfinished"
AUDIT_RESULT_COLUMNS = "expected_rows bigint, found_rows bigint, status string"


class AuditResult(NamedTuple):
    """The state of one table, chunk or range before any repair. Rows of incomplete parts are not read."""

    part: str | int
    expected_rows: int
    found_rows: int
    status: str


def audit_tables(
    lines: DataFrame,
    outputs: Mapping[str, Output],
    repair: bool = False,
    source_version: str | None = None,
) -> list[AuditResult]:
    """Compare a split's tables and quarantine with the results recomputed from the raw lines.

    A repaired table keeps the split's bucketing, and later splits treat it as complete. Tables that a stream
    appends to are never repaired, because the stream would ingest any newly landed volumes a second time.
    """
    spark = lines.sparkSession
    output_metadata = (
        map_concurrently(spark, lambda name: outputs[name].notes(), outputs).values()
        if repair
        else []
    )
    if repair and not any(output_metadata):
        raise OutputConflictError("Only the tables of a one-off split can be repaired")
    with scratch_scope():
        routed_lines = RoutedLines(lines)
        expected = {name: routed_lines.rows(name) for name in outputs}
        completed_tables = [name for name, output in outputs.items() if output.exists()]
        actual = {
            name: (
                outputs[name].read(df.schema)
                if name in completed_tables
                else df.limit(0)
            )
            for name, df in expected.items()
        }
        hashed_dfs = (
            union_all(hash_rows(df, F.lit(name)) for name, df in tables.items())
            for tables in (expected, actual)
        )
        results = _build_audit_results(
            compare_group_digests(*hashed_dfs), outputs, completed_tables
        )
        if repair:
            num_buckets = next(
                (
                    metadata["buckets"]
                    for metadata in output_metadata
                    if "buckets" in metadata
                ),
                None,
            )
            generation = max(
                metadata.get("generation", 1) for metadata in output_metadata
            )
            write_tables(
                routed_lines,
                {name: outputs[name] for name in _get_failed_parts(results)},
                num_buckets,
                generation,
                source_version,
            )
    return results


def audit_parts(
    gazetteer: Gazetteer, target: KeyedOutput, repair: bool = False
) -> list[AuditResult]:
    """Compare each flatfile chunk or range with a full rebuild that uses the stored options and is not written.

    Stored rows are attributed to the part they were read from, so a misplaced row fails both that part and
    its expected part. A repair rebuilds only the properties in failed parts and leaves other files unchanged.
    """
    options = resolve_options(target)
    completed_parts = target.finished()
    part_expr = F.expr(target.part_sql())
    with scratch_scope():
        expected = hash_rows(flatfile.build(gazetteer, options), part_expr)
        actual = hash_rows(
            target.read(completed_parts), F.expr(target.stored_part_sql())
        )
        results = _build_audit_results(
            compare_group_digests(expected, actual),
            target.parts(),
            set(completed_parts),
        )
        if repair and (failed_parts := _get_failed_parts(results)):
            subset = gazetteer.subset(
                lambda df: df.filter(part_expr.isin(failed_parts))
            )
            target.rewrite(flatfile.build(subset, options), failed_parts)
    return results


def _build_audit_results(
    comparison_df: DataFrame,
    parts: Iterable[str | int],
    completed_parts: Collection[str | int],
) -> list[AuditResult]:
    stats_by_part = {part: stats for part, *stats in comparison_df.collect()}
    results = []
    for part in parts:
        expected_count, actual_count, is_match = stats_by_part.get(part, (0, 0, True))
        status = (
            UNFINISHED
            if part not in completed_parts
            else SOUND if is_match else DIFFERS
        )
        results.append(AuditResult(part, expected_count, actual_count, status))
    if failed_parts := _get_failed_parts(results):
        log.warning(
            "%d of %d parts do not hold what their inputs give",
            len(failed_parts),
            len(results),
        )
    return results


def _get_failed_parts(results: Iterable[AuditResult]) -> list[str | int]:
    return [result.part for result in results if result.status != SOUND]
