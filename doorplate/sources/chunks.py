"""Outputs hash-partitioned by key into numbered chunks. Each chunk is committed independently."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorplate.errors import MissingInputError, OutputConflictError
from doorplate.sources.keyed import ALL_LAYOUT_GLOBS, KeyedOutput
from doorplate.sources.outputs import (
    DATA_FILE_GLOB,
    SUCCESS_MARKER,
    Notes,
    build_empty_parquet,
    get_metadata,
    with_metadata,
    strip_metadata,
)
from doorplate.sources.storage import Location, parallel_map

# Above this chunk count, rebalance by chunk before writing to avoid small files.
_FILES_PER_TASK = 32
_CHUNK_LABEL_PATTERN = r"(\d+)_of_(\d+)"


def chunk_sql(key: str, num_chunks: int) -> str:
    """Return a SQL expression for a row's 1-based chunk ID, which depends only on the key and chunk count.

    Uses the same hash as Spark's shuffle. If the shuffle partition count is a multiple of the chunk
    count, each task holds a single chunk and writes one large file.
    """
    validate_chunks(num_chunks)
    return f"pmod(hash({key}), {num_chunks}) + 1" if num_chunks > 1 else "int(1)"


def validate_chunks(num_chunks: int, chunk_ids: Iterable[int] = ()) -> None:
    if num_chunks < 1:
        raise ValueError(f"The chunk count must be at least 1, not {num_chunks}")
    for chunk_id in chunk_ids:
        if not 1 <= chunk_id <= num_chunks:
            raise ValueError(f"Chunk {chunk_id} is not between 1 and {num_chunks}")


def filter_to_chunks(
    df: DataFrame, key: str, num_chunks: int, chunk_ids: Sequence[int]
) -> DataFrame:
    """Return the rows in the given chunks, excluding rows with a null key."""
    validate_chunks(num_chunks, chunk_ids)
    return df.filter(
        f"{key} IS NOT NULL AND {chunk_sql(key, num_chunks)} IN ({', '.join(map(str, chunk_ids))})"
    )


class ChunkedOutput(KeyedOutput):
    """An output with one folder per chunk, e.g. ``chunk=007_of_020``, each marked complete by ``_SUCCESS``."""

    NAME = "chunk={}"
    _REPLACES = ALL_LAYOUT_GLOBS

    def exists(self) -> bool:
        return self._first() is not None

    def notes(self) -> dict[str, Any]:
        return (
            get_metadata(self._load([first_chunk]).schema)
            if (first_chunk := self._first())
            else {}
        )

    def part_sql(self) -> str:
        return chunk_sql(self.key, self.chunk_count())

    def stored_part_sql(self) -> str:
        return f"int(regexp_extract(_metadata.file_path, r'.*/{self.NAME.format(_CHUNK_LABEL_PATTERN)}', 1))"

    def parts(self) -> list[int]:
        return list(range(1, self.chunk_count() + 1))

    def chunk_count(self, if_new: int | None = None) -> int:
        """Return the output's chunk count, or ``if_new`` if nothing has been written."""
        if first_chunk := self._first():
            return int(re.search(_CHUNK_LABEL_PATTERN, first_chunk)[2])
        if if_new is None:
            raise MissingInputError(f"No finished chunks in {self.output.root}")
        return if_new

    def finished(self) -> list[int]:
        names = self._names()
        matches = [
            re.search(_CHUNK_LABEL_PATTERN, name)
            for name, is_complete in zip(names, parallel_map(self._is_whole, names))
            if is_complete
        ]
        if len({match[2] for match in matches}) > 1:
            raise OutputConflictError(
                f"{self.output.root} mixes chunks of several counts; force a new build"
            )
        return [int(match[1]) for match in matches]

    def read(self, partition_ids: Sequence[int] | None = None) -> DataFrame:
        num_chunks = self.chunk_count()
        chunk_ids = range(1, num_chunks + 1) if partition_ids is None else partition_ids
        validate_chunks(num_chunks, chunk_ids)
        names = [
            self.NAME.format(label)
            for label in _format_chunk_labels(chunk_ids, num_chunks)
        ]
        if incomplete_ids := [
            chunk_id
            for chunk_id, is_complete in zip(
                chunk_ids, parallel_map(self._is_whole, names)
            )
            if not is_complete
        ]:
            raise MissingInputError(
                f"Unfinished chunks in {self.output.root}: {incomplete_ids}"
            )
        return self._load(names, strip_metadata(self._load([self._first()]).schema))

    def read_numbered(self) -> DataFrame:
        """Read all rows, adding a ``chunk`` column with each row's source chunk ID."""
        return self.read().selectExpr("*", f"{self.stored_part_sql()} AS chunk")

    def replace(
        self,
        df: DataFrame,
        num_chunks: int,
        chunk_ids: Sequence[int] | None = None,
        notes: Notes = None,
    ) -> None:
        """Overwrite the entire output, committing the given chunks (all by default)."""
        staging_dir = self._stage(
            df,
            num_chunks,
            range(1, num_chunks + 1) if chunk_ids is None else chunk_ids,
            notes,
        )
        self.output.publish(staging_dir, self._REPLACES, marked=False)

    def rewrite(self, df: DataFrame, partition_ids: Sequence[int]) -> None:
        if partition_ids:
            self.output.publish_parts(
                self._stage(df, self.chunk_count(), partition_ids, self.notes())
            )

    def _names(self) -> list[str]:
        self.output.settle()
        candidates = self.output.root.names(self.NAME.format("*"))
        return [
            name
            for name in candidates
            if re.fullmatch(self.NAME.format(_CHUNK_LABEL_PATTERN), name)
        ]

    def _first(self) -> str | None:
        return next(filter(self._is_whole, self._names()), None)

    def _is_whole(self, name: str) -> bool:
        """Check for a success marker and a data file. Even empty chunks have a file, so a marker alone means data loss."""
        return (self.output.root / name / SUCCESS_MARKER).exists() and (
            self.output.root / name
        ).holds(DATA_FILE_GLOB)

    def _load(self, names: list[str], schema: StructType | None = None) -> DataFrame:
        return self.output.load([self.output.root / name for name in names], schema)

    def _stage(
        self, df: DataFrame, num_chunks: int, chunk_ids: Sequence[int], notes: Notes
    ) -> Location:
        padded_count = f"{num_chunks:03d}"
        labels = _format_chunk_labels(chunk_ids, num_chunks)
        padded_id_sql = (
            f"lpad(string({chunk_sql(self.key, num_chunks)}), {len(padded_count)}, '0')"
        )
        labelled_df = df.selectExpr(
            "*", f"{padded_id_sql} || '_of_{padded_count}' AS chunk"
        )
        output_df = (
            labelled_df.hint("rebalance", "chunk")
            if num_chunks > _FILES_PER_TASK
            else labelled_df
        )
        staging_dir = self.output.stage(output_df, "chunk", labels, notes)
        parallel_map(
            lambda label: (
                staging_dir / self.NAME.format(label) / SUCCESS_MARKER
            ).touch(),
            labels,
        )
        return staging_dir


class ChunkFiles(ChunkedOutput):
    """One regular file per chunk, named like ``flatfile.chunk_007_of_020.parquet``, for tools that take a pattern.

    Each chunk is sent to a task of its own, which streams it into one file. That file gets its name only once
    Spark has committed it, so the pattern never matches a partly written one.
    """

    NAME = "flatfile.chunk_{}.parquet"
    _REPLACES = (NAME.format("*"),)

    def read_by_pattern(self, file_name_col: str) -> DataFrame:
        """Read all files matching the glob, as an external reader would, and add each row's source file name."""
        root = self.output.root
        pattern = self.NAME.format("*")
        if not (
            files := [
                name for name in root.names(pattern) if not (root / name).is_folder()
            ]
        ):
            raise MissingInputError(f"No file in {root} matches {pattern}")
        df = self._load(files, strip_metadata(self._load(files[:1]).schema))
        return df.selectExpr("*", f"_metadata.file_name AS {file_name_col}")

    def _is_whole(self, name: str) -> bool:
        return (self.output.root / name).is_parquet_file()

    def _load(self, names: list[str], schema: StructType | None = None) -> DataFrame:
        return self.output.spark.read.load(
            [(self.output.root / name).uri for name in names], "parquet", schema
        )

    def _stage(
        self, df: DataFrame, num_chunks: int, chunk_ids: Sequence[int], notes: Notes
    ) -> Location:
        staging_dir = self.output.staging_folder()
        partitioned_df = df.repartitionById(
            num_chunks, F.expr(f"{chunk_sql(self.key, num_chunks)} - 1")
        )
        self.output.writer(partitioned_df, notes).option("maxRecordsPerFile", 0).save(
            (task_dir := staging_dir / "_tasks").uri
        )
        files_by_chunk = {
            int(name.split("-")[1]) + 1: task_dir / name
            for name in task_dir.names(DATA_FILE_GLOB)
        }
        target_names = dict(
            zip(
                chunk_ids,
                map(self.NAME.format, _format_chunk_labels(chunk_ids, num_chunks)),
            )
        )
        empty_parquet = build_empty_parquet(with_metadata(df, notes).schema)

        def finalise_chunk_file(chunk_id: int) -> None:
            if chunk_id in files_by_chunk:
                files_by_chunk[chunk_id].move_to(staging_dir / target_names[chunk_id])
            else:
                (staging_dir / target_names[chunk_id]).create(empty_parquet)

        parallel_map(finalise_chunk_file, chunk_ids)
        return staging_dir


def _format_chunk_labels(chunk_ids: Iterable[int], num_chunks: int) -> list[str]:
    padded_count = f"{num_chunks:03d}"
    return [
        f"{chunk_id:0{len(padded_count)}d}_of_{padded_count}" for chunk_id in chunk_ids
    ]
