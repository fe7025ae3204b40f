"""Paths and options for a pipeline run."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from doorplate.errors import OutputConflictError
from doorplate.plans.flatfile import FlatfileOptions
from doorplate.sources.chunks import validate_chunks
from doorplate.sources.outputs import FileFormat
from doorplate.sources.storage import Location

DEFAULT_CHUNKS = 20
TABLE_FORMAT = FileFormat(compression="zstd", level=9)
FOLDERS = ("downloads", "verified", "extracted", "tables", "flatfile")


@dataclass(frozen=True)
class Settings:
    """Configuration for a run. Each ``<name>_dir`` defaults to the ``<name>`` subfolder of ``work_dir``.

    With ``strict``, a checksum mismatch, an unreadable archive or an invalid line fails the run instead of
    being quarantined. ``table_folder`` is the template for a table's folder, with ``{}`` for the table name.
    ``chunk_files`` writes each chunk as a single file. With ``buckets``, the tables are bucketed by property,
    so that flatfile builds do not have to shuffle them.
    """

    work_dir: str
    downloads_dir: str | None = None
    verified_dir: str | None = None
    extracted_dir: str | None = None
    tables_dir: str | None = None
    flatfile_dir: str | None = None
    chunks: int = DEFAULT_CHUNKS
    table_format: FileFormat = TABLE_FORMAT
    options: FlatfileOptions = FlatfileOptions()
    strict: bool = False
    table_folder: str = "{}"
    chunk_files: bool = False
    buckets: int | None = None

    def __post_init__(self) -> None:
        validate_chunks(self.chunks)

    def for_handover(self) -> Settings:
        """Return a copy that writes tables and chunks to the fixed paths that downstream consumers expect."""
        return replace(
            self,
            tables_dir=self.tables_dir or f"{self.work_dir}/parquet/raw",
            flatfile_dir=self.flatfile_dir or f"{self.work_dir}/output",
            table_folder="{}.parquet",
            chunk_files=True,
        )

    def folder(self, name: str) -> str:
        return str(getattr(self, f"{name}_dir") or f"{self.work_dir}/{name}")

    def target(self, spark: SparkSession, name: str, force: bool) -> Location:
        """Return an output folder. With ``force`` its contents are overwritten, so it must be inside ``work_dir``."""
        folder = Location(spark, self.folder(name))
        if force and not folder.is_inside(Location(spark, self.work_dir)):
            raise OutputConflictError(
                f"Refusing to replace {folder}: not inside {self.work_dir}"
            )
        return folder
