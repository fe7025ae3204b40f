"""Jobs that process a raw supply: landed archives, their manifests and the CSV volumes they contain."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from doorplate.layouts import FLATFILE_TABLES, LAYOUTS
from doorplate.plans import exports, flatfile, manifests, places, records
from doorplate.plans.gazetteer import Gazetteer
from doorplate.session import map_concurrently, create_literal_df
from doorplate.settings import DEFAULT_CHUNKS, TABLE_FORMAT, Settings
from doorplate.sources.landed import read_landed, read_manifests
from doorplate.sources.outputs import FileFormat, Output
from doorplate.sources.storage import resolve_location, materialise
from doorplate.sources.volumes import (
    get_extraction_version,
    read_numbered_lines,
    read_volumes,
)
from doorplate.steps.extract import extract, summarise_archives
from doorplate.steps.flatfile import get_flatfile_output, resolve_options
from doorplate.steps.repair import AUDIT_RESULT_COLUMNS, audit_tables
from doorplate.steps.run import run
from doorplate.steps.split import RoutedLines, split, get_split_outputs
from doorplate.steps.verify import verify_files, require_no_mismatch


def supply_to_flatfile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
    strict: bool = False,
    chunks: int = DEFAULT_CHUNKS,
    scheme: str | None = None,
    tidy_spaces: bool | None = None,
    buckets: int | None = None,
    chunk_files: bool = False,
) -> DataFrame:
    """Verify and extract the landed archives, split their records, and write the flatfile.

    With ``chunk_files``, the run produces the same files as ``deliver_chunk_files``.
    """
    work_dir = resolve_location(spark, output_dir).uri
    settings = Settings(
        work_dir,
        data_dir,
        chunks=chunks,
        strict=strict,
        chunk_files=chunk_files,
        buckets=buckets,
    )
    return _run_to_flatfile(spark, settings, ["all"], force, scheme, tidy_spaces)


def volumes_to_flatfile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
    strict: bool = False,
    chunks: int = DEFAULT_CHUNKS,
    scheme: str | None = None,
    tidy_spaces: bool | None = None,
) -> DataFrame:
    """Split volumes that are already extracted, and write the flatfile from the resulting tables."""
    settings = Settings(
        resolve_location(spark, output_dir).uri,
        extracted_dir=data_dir,
        chunks=chunks,
        strict=strict,
    )
    return _run_to_flatfile(
        spark, settings, ["split", "flatfile"], force, scheme, tidy_spaces
    )


def publish_release(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    chunks: int = 7,
    scheme: str = "Rating List Scheme",
    force: bool = False,
    tidy_spaces: bool | None = None,
) -> DataFrame:
    """Process a landed supply and publish its tables and flatfile at fixed paths for any Parquet reader.

    The paths are the directories ``parquet/raw/<table>.parquet`` and the files ``output/flatfile.chunk_*.parquet``.
    Returns the rows of all files matching that glob, with a ``chunk_name`` column.
    """
    settings = Settings(
        resolve_location(spark, work_dir).uri, downloads_dir=data_dir, chunks=chunks
    ).for_handover()
    _run_to_flatfile(spark, settings, ["all"], force, scheme, tidy_spaces)
    return get_flatfile_output(
        spark, settings.folder("flatfile"), as_files=True
    ).read_by_pattern("chunk_name")


def _run_to_flatfile(
    spark: SparkSession,
    settings: Settings,
    steps: list[str],
    force: bool,
    scheme: str | None,
    tidy_spaces: bool | None,
) -> DataFrame:
    target = get_flatfile_output(
        spark, settings.folder("flatfile"), settings.chunk_files
    )
    run(
        spark,
        replace(settings, options=resolve_options(target, scheme, tidy_spaces)),
        *steps,
        force=force,
    )
    return target.read()


def manifest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the file count and total bytes listed in each manifest, and flag unreadable manifests."""
    return manifests.summarise(read_manifests(spark, data_dir))


def checksum_audit(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report the checksum status of each listed file: missing, unverified, match or mismatch."""
    results_df = verify_files(
        read_landed(spark, data_dir), read_manifests(spark, data_dir)
    )
    return require_no_mismatch(materialise(results_df)) if strict else results_df


def extract_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Extract each landed archive into its own directory and return the numbered lines of its volumes."""
    folder = resolve_location(spark, output_dir)
    return read_numbered_lines(
        extract(read_landed(spark, data_dir), folder, force, strict), folder
    )


def archive_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the landed archives and report each one's contents or read error."""
    return summarise_archives(
        extract(read_landed(spark, data_dir), resolve_location(spark, output_dir))
    )


def split_supply(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
    strict: bool = False,
    file_format: FileFormat = TABLE_FORMAT,
    buckets: int | None = None,
) -> DataFrame:
    """Write the volumes as twelve typed tables and reconcile each against its input line count."""
    outputs = get_split_outputs(spark, resolve_location(spark, output_dir), file_format)
    return split(
        read_volumes(spark, data_dir),
        outputs,
        force,
        strict,
        get_extraction_version(spark, data_dir),
        buckets,
    )


def audit_split(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str,
    repair: bool = False,
    file_format: FileFormat = TABLE_FORMAT,
) -> DataFrame:
    """Check that each written table exactly matches the supply's records, optionally rewriting those that do not.

    ``status`` is ``sound``, ``differs`` or ``unfinished``, as found before any repair.
    """
    folder = resolve_location(spark, tables_dir)
    is_release_layout = not any((folder / table).exists() for table in LAYOUTS)
    outputs = get_split_outputs(
        spark, folder, file_format, "{}.parquet" if is_release_layout else "{}"
    )
    audit_results = audit_tables(
        read_volumes(spark, data_dir),
        outputs,
        repair,
        get_extraction_version(spark, data_dir),
    )
    return create_literal_df(
        spark, audit_results, f"table_name string, {AUDIT_RESULT_COLUMNS}"
    )


def route_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every line of a known record type with its id and table."""
    return records.route(read_volumes(spark, data_dir))


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each record type without parsing them, to size a supply."""
    return records.count_by_table(read_volumes(spark, data_dir))


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the lines that fail layout validation, with their source file and rejection reason."""
    quarantine = Output(spark, output_dir)
    quarantine.replace(
        records.bad_lines(records.validate_lines(route_records(spark, data_dir)))
    )
    return quarantine.read(records.QUARANTINE_SCHEMA)


def parse_records(
    spark: SparkSession, data_dir: str, table: str = "delivery_point"
) -> DataFrame:
    """Parse the valid records of the given type into its declared columns."""
    return records.parse(read_volumes(spark, data_dir), LAYOUTS[table])


def parse_lpi_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid official-address (LPI) records of a raw supply."""
    return parse_records(spark, data_dir, "lpi")


def parse_property_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid property (BLPU) records of a raw supply."""
    return parse_records(spark, data_dir, "blpu")


def infer_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column count and column types of each record type from its raw lines."""
    return records.infer_columns(route_records(spark, data_dir))


def parse_inferred(
    spark: SparkSession, data_dir: str, table: str = "street"
) -> DataFrame:
    """Parse one record type with an inferred layout instead of the declared one, to handle schema drift."""
    lines_df = read_volumes(spark, data_dir)
    return records.parse(lines_df, records.infer_layout(lines_df, table))


def volume_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find volumes with a missing header or trailer, or an incorrect trailer record count."""
    return records.audit_volumes(read_volumes(spark, data_dir))


def cross_reference_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map external dataset ids to properties and primary addresses, from a raw supply."""
    routed_lines = RoutedLines(read_volumes(spark, data_dir))
    table_names = (*FLATFILE_TABLES, "application_cross_reference")
    tables = map_concurrently(
        spark, lambda table: materialise(routed_lines.rows(table)), table_names
    )
    cross_references_df = tables.pop("application_cross_reference")
    return exports.build_external_id_lookup(
        cross_references_df, flatfile.build(Gazetteer(tables))
    )


def street_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each property in a raw supply to the streets in its addresses."""
    lines_df = read_volumes(spark, data_dir)
    lpi_df, blpu_df, streets_df = (
        records.parse(lines_df, LAYOUTS[name]) for name in ("lpi", "blpu", "street")
    )
    return places.compute_street_distances(lpi_df, blpu_df, streets_df)
