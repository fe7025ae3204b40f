"""Split mixed record lines into twelve typed tables and a quarantine, and reconcile the counts.

A single scan of the supply counts the lines of each type, validates them, and routes them to their thirteen
destinations in one partitioned write. Because a write has a single schema, the partitions are then parsed
concurrently into their own tables. No line is shuffled or leaves the JVM.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession

from doorplate.errors import CorruptSupplyError, ReconciliationError
from doorplate.layouts import LAYOUTS
from doorplate.operators.joins import union_all
from doorplate.plans import records
from doorplate.plans.records import QUARANTINE, QUARANTINE_SCHEMA
from doorplate.session import map_concurrently, create_literal_df
from doorplate.settings import TABLE_FORMAT
from doorplate.sources.buckets import overwrite_bucketed
from doorplate.sources.outputs import FileFormat, Output
from doorplate.sources.storage import Location, create_scratch_folder, scratch_scope

log = logging.getLogger(__name__)


class RoutedLines:
    """Raw lines partitioned by destination in the shared scratch folder. ``counts`` holds the scan's line counts."""

    def __init__(self, lines: DataFrame, spark: SparkSession | None = None):
        self.spark = spark or lines.sparkSession
        self._folder = create_scratch_folder(self.spark, "lines")
        observation = Observation()
        routed_df = records.with_destination(
            lines.observe(observation, *records.line_count_aggregates())
        )
        routed_df.write.option("parquet.enable.dictionary#line", False).parquet(
            self._folder.uri, partitionBy="destination"
        )
        self.counts: dict[str, int] = observation.get
        self.filled = [
            name.partition("=")[2] for name in self._folder.names("destination=*")
        ]

    def rows(self, destination: str) -> DataFrame:
        """Return the parsed rows for a table, or the invalid lines for the quarantine."""
        folders = (
            [f"{self._folder}/destination={destination}"]
            if destination in self.filled
            else []
        )
        partition_df = self.spark.read.load(folders, "parquet", QUARANTINE_SCHEMA)
        return (
            partition_df
            if destination == QUARANTINE
            else records.parse_valid_lines(partition_df, LAYOUTS[destination])
        )


def get_split_outputs(
    spark: SparkSession,
    folder: Location,
    file_format: FileFormat = TABLE_FORMAT,
    folder_template: str = "{}",
) -> dict[str, Output]:
    folder_names = {table: folder_template.format(table) for table in LAYOUTS} | {
        QUARANTINE: QUARANTINE
    }
    return {
        table: Output(spark, folder / name, file_format)
        for table, name in folder_names.items()
    }


def split(
    lines: DataFrame,
    outputs: dict[str, Output],
    force: bool = False,
    strict: bool = False,
    source: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write incomplete or stale tables, or all of them with ``force``, and return per-table counts.

    A table is stale if it was built from a different ``source`` or, when the lines have to be rescanned, from
    different line counts. A missing record type produces an empty table with its full schema. With
    ``buckets``, property tables are bucketed by ``uprn``. The step fails unless each table's rows and
    quarantined lines, as read back, add up to the line count observed before routing.
    """
    spark = lines.sparkSession
    output_metadata = map_concurrently(
        spark, lambda name: outputs[name].notes(), outputs
    )
    # Each forced split increments the generation, so a rerun can complete it if it is interrupted.
    latest_generation = max(
        metadata.get("generation", 0) for metadata in output_metadata.values()
    )
    lineage = {
        "generation": latest_generation + 1 if force else max(latest_generation, 1),
        "source": source,
    }

    def find_stale_outputs(line_counts: Mapping[str, int] | None) -> dict[str, Output]:
        expected_metadata = (lineage | {"lines": line_counts}).items()
        return {
            name: output
            for name, output in outputs.items()
            if not expected_metadata <= output_metadata[name].items()
        }

    if find_stale_outputs(line_counts := output_metadata[QUARANTINE].get("lines")):
        with scratch_scope():
            routed_lines = RoutedLines(lines)
            if strict:
                _fail_on_bad_lines(routed_lines.rows(QUARANTINE))
            write_tables(
                routed_lines,
                find_stale_outputs(line_counts := routed_lines.counts),
                buckets,
                **lineage,
            )
    elif strict:
        _fail_on_bad_lines(outputs[QUARANTINE].read(QUARANTINE_SCHEMA))
    return reconcile_counts(spark, line_counts, outputs)


def write_tables(
    routed_lines: RoutedLines,
    outputs: Mapping[str, Output],
    buckets: int | None = None,
    generation: int = 1,
    source: str | None = None,
) -> None:
    """Write the given outputs, committing each independently with its lineage metadata."""
    metadata = {
        "lines": routed_lines.counts,
        "generation": generation,
        "source": source,
    }
    map_concurrently(
        routed_lines.spark,
        lambda name: overwrite_bucketed(
            outputs[name], routed_lines.rows(name), buckets, metadata
        ),
        outputs,
    )


def get_table_shapes(spark: SparkSession, folder: Location) -> DataFrame:
    """Read back each table in a folder and return its row and column counts."""
    outputs = get_split_outputs(spark, folder)
    column_counts = map_concurrently(
        spark, lambda table: len(outputs[table].read().columns), LAYOUTS
    )
    shapes = [
        (table, row_count, column_counts[table])
        for table, (row_count, _) in count_written_rows(outputs).items()
    ]
    return create_literal_df(
        spark, shapes, "table_name string, rows_written bigint, column_count int"
    )


def count_written_rows(
    outputs: dict[str, Output], batch_id: int | None = None
) -> dict[str, tuple[int, int]]:
    """Count the written rows and quarantined lines per table, optionally for a single micro-batch."""
    output_dfs = [
        outputs[table]
        .read("record_identifier int", batch_id)
        .selectExpr(f"'{table}' AS table_name", "true AS good")
        for table in LAYOUTS
    ]
    output_dfs.append(
        outputs[QUARANTINE]
        .read("table_name string", batch_id)
        .selectExpr("table_name", "false AS good")
    )
    totals = union_all(output_dfs).groupBy("table_name", "good").count().collect()
    counts = {(table, is_valid): count for table, is_valid, count in totals}
    return {
        table: (counts.get((table, True), 0), counts.get((table, False), 0))
        for table in LAYOUTS
    }


def reconcile_counts(
    spark: SparkSession,
    lines: Mapping[str, int],
    outputs: dict[str, Output],
    batch_id: int | None = None,
) -> DataFrame:
    """Return per-table counts. Raise unless written plus quarantined rows equal the input counts in ``lines``."""
    report = []
    for table, (written_count, quarantined_count) in count_written_rows(
        outputs, batch_id
    ).items():
        summary = f"{table}: {lines[table]} lines, {written_count} rows written, {quarantined_count} lines quarantined"
        if lines[table] != written_count + quarantined_count:
            raise ReconciliationError(summary)
        log.info(summary)
        report.append((table, lines[table], quarantined_count, written_count))
    recognised_count = sum(lines[table] for table in LAYOUTS)
    log.info(
        "%d lines are blank or of no known record type",
        lines[records.ALL_LINES] - recognised_count,
    )
    if not recognised_count:
        log.warning("The supply holds no line of any known record type")
    return create_literal_df(
        spark,
        report,
        "table_name string, input_lines bigint, bad_lines bigint, rows_written bigint",
    )


def _fail_on_bad_lines(bad_lines: DataFrame) -> None:
    if bad_line := bad_lines.first():
        raise CorruptSupplyError(
            f"Bad {bad_line.table_name} line in {bad_line.file_path} ({bad_line.reason})"
        )
