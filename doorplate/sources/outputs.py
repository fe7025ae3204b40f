"""Output folders that any Parquet reader can open, with writes that are safe to interrupt, rerun and overwrite.

An output consists of plain files and is committed once it has Spark's ``_SUCCESS`` marker. Provenance
metadata is stored in the files' own schema and nowhere else.

Spark's overwrite mode would delete everything at the target path, so each write goes to a hidden staging
folder and is then moved into place, marker last. After an interruption the output is either unchanged, or has
no marker and is rewritten. Replaced files are deleted if this run wrote them, and are otherwise archived in
``_retired``, which the library never purges. Concurrent writers to one output are not supported.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from doorplate.errors import MissingInputError
from doorplate.sources.storage import RETIRED, Location, parallel_map, resolve_location

log = logging.getLogger(__name__)

Notes = Mapping[str, Any] | None

SUCCESS_MARKER = "_SUCCESS"
DATA_FILE_GLOB = "part-[0-9]*"

_STAGING, _UPDATE = "_staging-", "_update"
_VISIBLE_FILE_GLOB = "[!_.]*"
_BATCH_FILE_PREFIX = "part-{:08d}-of-stream-"
_METADATA_KEY = "doorplate"
_SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"


@dataclass(frozen=True)
class FileFormat:
    name: str = "parquet"
    compression: str = "zstd"
    level: int = 3

    @property
    def options(self) -> dict[str, str]:
        if self.name == "json":
            return {"compression": self.compression, "ignoreNullFields": "false"}
        codec_options = {"parquet.compression.codec.zstd.level": str(self.level)}
        return {"compression": self.compression, **codec_options}


class Output:
    """An output dataset, stored in the application's scratch folder if no path is given.

    A ``read_only`` output never completes another process's pending update.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location | str | None = None,
        file_format: FileFormat = FileFormat(),
        read_only: bool = False,
    ):
        self.spark = spark
        self.root = resolve_location(spark, path)
        self.file_format = file_format
        self.read_only = read_only

    def exists(self) -> bool:
        """Return whether the output has been committed."""
        self.settle()
        return (self.root / SUCCESS_MARKER).exists()

    def is_unfinished(self) -> bool:
        """Return whether a write has started but there is no committed output to read."""
        return not self.exists() and self.root.holds(f"{{{_STAGING}*,_temporary}}")

    def version(self) -> str:
        """Return a version string that changes whenever the data does."""
        hidden_bytes = sum((self.root / name).size() for name in self.root.names("_*"))
        return f"{(self.root / SUCCESS_MARKER).modified()} {self.root.size() - hidden_bytes}"

    def notes(self) -> dict[str, Any]:
        """Return the metadata stored with the data, or an empty dict if the output is not committed."""
        return (
            get_metadata(self.load([self.root]).schema)
            if self.exists() and self.root.holds(DATA_FILE_GLOB)
            else {}
        )

    def read(
        self, schema: StructType | str | None = None, batch_id: int | None = None
    ) -> DataFrame:
        """Read all rows, or only those appended by the micro-batch ``batch_id``.

        Passing ``schema`` skips schema inference, and is required for JSON and partitioned outputs.
        """
        if not self.exists():
            raise MissingInputError(f"No finished output in {self.root}")
        schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema or self.load([self.root]).schema
        )
        file_glob = (
            DATA_FILE_GLOB
            if batch_id is None
            else f"{_BATCH_FILE_PREFIX.format(batch_id)}*"
        )
        return self.load([self.root], strip_metadata(schema), file_glob).selectExpr(
            *schema.names
        )

    def load(
        self,
        folders: Iterable[Location],
        schema: StructType | None = None,
        file_glob: str = DATA_FILE_GLOB,
    ) -> DataFrame:
        """Load only the files matching ``file_glob`` from the given folders, whether committed or not."""
        reader = self.spark.read.option("pathGlobFilter", file_glob)
        return reader.load(
            [folder.uri for folder in folders], self.file_format.name, schema
        )

    def replace(
        self, df: DataFrame, partition_col: str | None = None, notes: Notes = None
    ) -> None:
        """Overwrite the entire output with ``df``, optionally partitioned into ``<partition_col>=<value>/`` folders."""
        self.publish(
            self.stage(df, partition_col, notes=notes),
            [DATA_FILE_GLOB, *([f"{partition_col}=*"] if partition_col else [])],
        )

    def replace_parts(
        self,
        df: DataFrame,
        partition_col: str,
        partition_values: Iterable[str],
        notes: Notes = None,
    ) -> None:
        """Overwrite the partitions in ``df`` and truncate any others in ``partition_values``. No other file is touched."""
        self.publish_parts(self.stage(df, partition_col, partition_values, notes))

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a streaming micro-batch. File names include the batch ID, so replays are idempotent."""
        staging_dir = self.stage(df)
        prefix = _BATCH_FILE_PREFIX.format(batch_id)
        self._withdraw(self._superseded(staging_dir, f"{prefix}*"))
        parallel_map(
            lambda name: (staging_dir / name).move_to(self.root / (prefix + name[5:])),
            staging_dir.names(DATA_FILE_GLOB),
        )
        self._move_in(staging_dir, marked=True)

    def staging_folder(self) -> Location:
        return self.root.new_folder(_STAGING)

    def writer(self, df: DataFrame, notes: Notes = None) -> DataFrameWriter:
        return (
            with_metadata(df, notes)
            .write.format(self.file_format.name)
            .options(**self.file_format.options)
        )

    def stage(
        self,
        df: DataFrame,
        partition_col: str | None = None,
        partition_values: Iterable[str] = (),
        notes: Notes = None,
    ) -> Location:
        """Write to a hidden staging folder. Partitions in ``partition_values`` are created even if empty."""
        staging_dir = self.staging_folder()
        self.writer(df, notes).save(staging_dir.uri, partitionBy=partition_col)
        if empty_partitions := {
            f"{partition_col}={value}" for value in partition_values
        } - set(staging_dir.names(f"{partition_col}=*")):
            schema = with_metadata(df.drop(partition_col), notes).schema
            parallel_map(
                lambda name: create_empty_table(staging_dir / name, schema),
                empty_partitions,
            )
        return staging_dir

    def publish(
        self,
        staging_dir: Location,
        patterns: Sequence[str] = (DATA_FILE_GLOB,),
        marked: bool = True,
    ) -> None:
        """Replace everything matching ``patterns`` with a staged write. The old marker is removed with the data files."""
        self._withdraw(
            self._superseded(staging_dir, _UPDATE, *patterns),
            mark_first=DATA_FILE_GLOB in patterns,
        )
        self._move_in(staging_dir, marked)

    def publish_parts(self, staging_dir: Location) -> None:
        """Replace partitions with their staged versions. If interrupted, ``settle`` completes the remaining moves.

        The staged partitions may be derived from the ones they replace, so they cannot be recomputed.
        """
        self.settle()
        self._withdraw(self._superseded(staging_dir))
        staging_dir.move_to(self.root / _UPDATE)
        self.settle()

    def settle(self) -> None:
        """Complete any pending update by moving its partitions into place."""
        if (update_dir := self.root / _UPDATE).exists():
            if self.read_only:
                raise MissingInputError(
                    f"{self.root} is being updated; wait for its writer or rerun it"
                )
            self._withdraw(update_dir.names(_VISIBLE_FILE_GLOB))
            self._move_in(update_dir, marked=False)

    def _superseded(self, staging_dir: Location, *patterns: str) -> list[str]:
        """List the names matching ``patterns``, plus staging folders left by interrupted writes."""
        candidates = self.root.names(f"{{{','.join([f'{_STAGING}*', *patterns])}}}")
        return [name for name in candidates if name != staging_dir.name]

    def _withdraw(self, names: list[str], mark_first: bool = False) -> None:
        archive_dir = self._retirement_folder()
        if mark_first:
            (self.root / SUCCESS_MARKER).withdraw(archive_dir)
        if any(
            parallel_map(lambda name: (self.root / name).withdraw(archive_dir), names)
        ):
            log.warning(
                "Replaced files of earlier runs are kept in %s until you delete them",
                archive_dir,
            )

    def _move_in(self, staging_dir: Location, marked: bool) -> None:
        def move_to_root(name: str) -> None:
            (staging_dir / name).move_to(self.root / name)
            (self.root / name).mark_as_own()

        parallel_map(move_to_root, staging_dir.names(_VISIBLE_FILE_GLOB))
        if marked and not (self.root / SUCCESS_MARKER).exists():
            (staging_dir / SUCCESS_MARKER).touch()
            move_to_root(SUCCESS_MARKER)
        staging_dir.withdraw(self._retirement_folder())

    def _retirement_folder(self) -> Location:
        return self.root / RETIRED / uuid.uuid4().hex[:12]


def with_metadata(df: DataFrame, notes: Notes) -> DataFrame:
    """Attach ``notes`` as metadata on the first column. Spark stores it in every Parquet file's footer."""
    return (
        df.withMetadata(df.columns[0], {_METADATA_KEY: json.dumps(notes)})
        if notes
        else df
    )


def get_metadata(schema: StructType) -> dict[str, Any]:
    return json.loads(schema[0].metadata.get(_METADATA_KEY, "{}"))


def strip_metadata(schema: StructType) -> StructType:
    return StructType([StructField(field.name, field.dataType) for field in schema])


def build_empty_parquet(schema: StructType) -> bytes:
    """Build an empty Parquet file so readers can infer the schema. Spark writes no file for an empty partition."""
    buffer = pa.BufferOutputStream()
    arrow_schema = to_arrow_schema(strip_metadata(schema).toNullable())
    pq.write_table(
        arrow_schema.with_metadata({_SPARK_SCHEMA_KEY: schema.json()}).empty_table(),
        buffer,
    )
    return buffer.getvalue().to_pybytes()


def create_empty_table(folder: Location, schema: StructType) -> None:
    (folder / "part-00000-empty.parquet").create(build_empty_parquet(schema))
