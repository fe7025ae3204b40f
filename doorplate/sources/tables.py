"""Read typed tables from a data folder: ``<name>.parquet``, or ``<name>/`` as written by a split or merge."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from doorplate.errors import MissingInputError
from doorplate.layouts import LAYOUTS
from doorplate.sources.buckets import bucket_count, read_bucketed
from doorplate.sources.outputs import Output
from doorplate.sources.storage import Location

SCHEMAS = {
    **{name: layout.schema for name, layout in LAYOUTS.items()},
    "supply_files": "file_name string, payload binary",
    "supply_manifests": "version_id bigint, manifest string",
    "supply_lines": "line_id bigint, file_path string, line string",
    "change_lines": (
        "change_id bigint, issued_at timestamp_ntz, received_at timestamp_ntz, line string"
    ),
    "address_requests": (
        "request_id bigint, requested_at timestamp_ntz, address_text string, postcode string, "
        "x_coordinate double, y_coordinate double, confirmed_uprn bigint"
    ),
}

# By default, a file stream ignores files more than a week older than the newest file it has seen.
NO_FILE_AGE_LIMIT = {"maxFileAge": "3650000d"}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return _find_table(spark, Location(spark, data_dir), name) is not None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema and column order."""
    return read_tables(spark, data_dir, [name])[name]


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read tables by name. If any are missing, raise a ``MissingInputError`` that lists them."""
    folder = Location(spark, data_dir)
    tables = {name: _load_table(spark, folder, name) for name in names}
    missing = [name for name, df in tables.items() if df is None]
    if missing:
        raise MissingInputError(f"Missing tables in {data_dir}: {', '.join(missing)}")
    return tables


def read_bucketed_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> tuple[int | None, dict[str, DataFrame]]:
    """Return the maximum bucket count and a bucketed read of each table, skipping unbucketed tables."""
    folder = Location(spark, data_dir)
    bucket_counts = []
    tables = {}
    for name in names:
        source = _find_table(spark, folder, name)
        if isinstance(source, Output) and (num_buckets := bucket_count(source)):
            bucket_counts.append(num_buckets)
            tables[name] = read_bucketed(source, SCHEMAS[name], num_buckets)
    return max(bucket_counts, default=None), tables


def get_table_versions(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> list[str] | None:
    """Return a version string per table for change detection, or ``None`` if any table is missing."""

    def get_version(source: Output | Location) -> str:
        if isinstance(source, Output):
            return source.version()
        return (
            str(source.size())
            if source.is_folder()
            else f"{source.size()} {source.modified()}"
        )

    folder = Location(spark, data_dir)
    sources = [_find_table(spark, folder, name) for name in names]
    return None if None in sources else list(map(get_version, sources))


def _find_table(
    spark: SparkSession, folder: Location, name: str
) -> Output | Location | None:
    """Locate a table: either a committed output, or an externally written file or folder without markers."""
    parquet_output = Output(spark, folder / f"{name}.parquet", read_only=True)
    if parquet_output.root.exists():
        if (
            name not in LAYOUTS
            or not parquet_output.root.is_folder()
            or not (parquet_output.exists() or parquet_output.is_unfinished())
        ):
            return parquet_output.root
    return next(
        filter(
            Output.exists,
            [parquet_output, Output(spark, folder / name, read_only=True)],
        ),
        None,
    )


def _load_table(spark: SparkSession, folder: Location, name: str) -> DataFrame | None:
    source = _find_table(spark, folder, name)
    if isinstance(source, Output) and source.root.name == name:
        return source.read(SCHEMAS[name])
    return source and spark.read.load(
        f"{folder}/{name}.parquet", "parquet", SCHEMAS[name]
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a feed table as a stream that processes each Parquet file once."""
    if not Location(spark, f"{data_dir}/{name}.parquet").exists():
        raise MissingInputError(f"Missing tables in {data_dir}: {name}")
    reader = spark.readStream.schema(SCHEMAS[name]).options(**NO_FILE_AGE_LIMIT)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # Use a glob so that the path can match either a single file or a folder.
    return reader.parquet(f"{data_dir}/{name}[.]parquet")
