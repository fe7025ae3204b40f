"""Readers for CSV volumes whose paths Spark's file sources treat as hidden, such as ``_b.csv``."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from doorplate.session import register_module_by_value, task_count
from doorplate.sources.landed import BLOCK_BYTES, resolve_file_system

register_module_by_value(__name__)

# Matches paths that Spark's file sources skip because of either the file name or a folder name.
_HIDDEN_PATH_PATTERN = r"(^|/)(([.][^/]*|_[^/=]*)$|(?!_metadata|_common_metadata)([.]|_[^/=]*/|[^/]*[.]_COPYING_/))"
_LINES_SCHEMA = "file_path string, line string"
_BLOCKS_PER_TASK = 32
_LOOK_AHEAD_BYTES = 4096


def is_hidden_sql(path: str) -> str:
    """Return a SQL predicate for whether Spark would skip a file, given its path relative to the input folder."""
    return f"{path} RLIKE r'{_HIDDEN_PATH_PATTERN}'"


def read_file_lines(files_df: DataFrame) -> DataFrame:
    """Read the listed files as ``file_path`` and ``line`` rows, splitting large files across tasks."""
    blocks_df = files_df.selectExpr(
        "file_name",
        "uri",
        "size",
        f"explode(sequence(0L, size, {BLOCK_BYTES})) AS start",
    )
    return blocks_df.repartition(task_count(files_df.sparkSession)).mapInArrow(
        _read_blocks, _LINES_SCHEMA
    )


class HiddenVolumeDataSource(DataSource):
    """A streaming source that checks for new hidden volumes under ``path`` on every trigger.

    An offset maps every file seen so far to its size. A micro-batch is the difference between two offsets, so
    the checkpoint alone ensures each file is processed exactly once, regardless of name, age or arrival order.
    As with Spark's file source, files must land atomically and are not reprocessed if deleted and redelivered.
    """

    @classmethod
    def name(cls) -> str:
        return "doorplate_hidden_volumes"

    def schema(self) -> str:
        return _LINES_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _HiddenVolumeReader(self.options["path"])


@dataclass
class _BlockRangePartition(InputPartition):
    file_name: str
    size: int
    starts: range


class _HiddenVolumeReader(DataSourceStreamReader):
    def __init__(self, uri: str):
        self._uri = uri
        self._seen: dict[str, int] = {}

    def initialOffset(self) -> dict[str, int]:
        return {}

    def latestOffset(self) -> dict[str, int]:
        file_system, root = resolve_file_system(self._uri)
        for entry in file_system.get_file_info(fs.FileSelector(root, recursive=True)):
            relative_path = entry.path[len(root) + 1 :]
            if (
                entry.is_file
                and relative_path.endswith(".csv")
                and re.search(_HIDDEN_PATH_PATTERN, relative_path)
            ):
                self._seen.setdefault(relative_path, entry.size)
        return dict(sorted(self._seen.items()))

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> list[_BlockRangePartition]:
        # After a restart, deleted files are known only from these offsets. Carry them into the next offset with nothing to read.
        self._seen = dict.fromkeys(start, 0) | end | self._seen
        blocks_by_file = {
            name: range(0, size, BLOCK_BYTES)
            for name, size in end.items()
            if name not in start
        }
        return [
            _BlockRangePartition(
                name, end[name], block_starts[i : i + _BLOCKS_PER_TASK]
            )
            for name, block_starts in blocks_by_file.items()
            for i in range(0, len(block_starts), _BLOCKS_PER_TASK)
        ]

    def read(self, partition: _BlockRangePartition) -> Iterator[pa.RecordBatch]:
        for start in partition.starts:
            yield _read_block(
                partition.file_name,
                f"{self._uri}/{partition.file_name}",
                partition.size,
                start,
            )


def to_line_batch(file_path: str, content: bytes) -> pa.RecordBatch:
    lines = pa.array(content.splitlines(), pa.binary()).view(pa.string())
    return pa.record_batch(
        {"file_path": pa.repeat(file_path, len(lines)), "line": lines}
    )


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (_read_block(**block) for batch in batches for block in batch.to_pylist())


def _read_block(file_name: str, uri: str, size: int, start: int) -> pa.RecordBatch:
    """Read the lines that begin within the block at byte offset ``start``."""
    file_system, path = resolve_file_system(uri)
    with file_system.open_input_file(path) as stream:
        read_start, read_end = (
            _find_line_start(stream, start + delta, size) for delta in (0, BLOCK_BYTES)
        )
        return to_line_batch(
            file_name, stream.read_at(read_end - read_start, read_start)
        )


def _find_line_start(stream: pa.NativeFile, offset: int, size: int) -> int:
    """Return the byte offset of the first line that begins at or after ``offset``."""
    while 0 < offset < size:
        buffer = stream.read_at(
            min(_LOOK_AHEAD_BYTES + 1, size - offset + 1), offset - 1
        )
        first_line, *remaining_lines = buffer.splitlines(keepends=True)
        if remaining_lines or offset + len(buffer) > size:
            return offset - 1 + len(first_line)
        offset += _LOOK_AHEAD_BYTES - 1
    return min(offset, size)
