"""Distributed extraction of zip archives.

Spark has no zip data source. A large archive is split into byte ranges, and each task extracts the members
that start in its range. While streaming a CSV volume, the task records the offsets of its line-aligned
blocks, so that even a single very large volume can later be read in parallel.
"""

from __future__ import annotations

import hashlib
import io
import json
import lzma
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from typing import IO, Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from doorplate.session import create_literal_df, register_module_by_value, task_count
from doorplate.sources.landed import (
    BLOCK_BYTES,
    resolve_file_system,
    whole_or_not_at_all,
)
from doorplate.sources.storage import RETIRED_ENDING

register_module_by_value(__name__)

# Size of the archive byte range that one task extracts.
RANGE_BYTES = 16 * 2**20

_LONGEST_NAME = 240
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "size": pa.int64(),
        "actual_md5": pa.string(),
        "error": pa.string(),
        "file_path": pa.string(),
        "stored_path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "first_line": pa.int64(),
    }
)
BLOCK_SCHEMA = from_arrow_schema(_BLOCK_ARROW_SCHEMA)

# Errors raised by corrupt, encrypted or incorrectly encoded archives. Storage errors fail the task instead,
# so that Spark retries it.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    ValueError,
    RuntimeError,
)


def unpack(archives: DataFrame, staging: str) -> DataFrame:
    """Lazily extract each member to its ``stored_path`` under the archive's staging folder.

    The result has one row per block of each member, and one per byte range of each archive, which
    holds the ``error`` if that range could not be read. Each range checkpoints its rows in ``staging``
    and is not extracted again if its checkpoint exists. An archive supplied in a ``payload`` column is
    treated as a single range and extracted by the task that scans it.
    """
    if "payload" in archives.columns:
        ranges = archives.selectExpr("*", "0L AS start", "size AS stop")
    else:
        start_expr = (
            f"explode(sequence(0L, greatest(size - 1, 0L), {RANGE_BYTES})) AS start"
        )
        ranges = archives.selectExpr("*", start_expr).selectExpr(
            "*", f"start + {RANGE_BYTES} AS stop"
        )
        ranges = ranges.repartition(task_count(archives.sparkSession))
    return ranges.mapInArrow(partial(_unpack_ranges, staging), BLOCK_SCHEMA)


def commit_staged_archives(
    blocks: DataFrame, staging: str, folder: str, retired: str
) -> int:
    """Move staged archives to ``folder`` and return the number of previous versions moved to ``retired``."""
    archives = blocks.select("file_name", "actual_md5").distinct()
    return archives.mapInArrow(
        partial(_place, staging, folder, retired), archives.schema
    ).count()


def retire_unlisted(manifest: DataFrame, folder: str, retired: str) -> int:
    """Move folders with no readable archive in ``manifest`` to ``retired`` and return the number moved."""
    listed = (
        manifest.where("error IS NULL")
        .select("file_name")
        .distinct()
        .mapInArrow(_map_folder_names, "name string")
    )
    existing = create_literal_df(
        manifest.sparkSession, [(folder,)], "uri string"
    ).mapInArrow(_list_entry_names, "name string")
    unlisted = existing.join(listed, "name", "left_anti")
    return unlisted.mapInArrow(
        partial(_retire_folders, folder, retired), "name string"
    ).count()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Yield rows individually, so that only one payload is copied at a time."""
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


def _staging_folder_name(archive: dict[str, Any]) -> str:
    return _sha256_hex(f"{archive['actual_md5']} {archive['file_name']}")


def _folder_name(archive: dict[str, Any]) -> str:
    return _sanitise_path(archive["file_name"].removesuffix(".zip"))


def _map_folder_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"name": pa.array(map(_folder_name, batch.to_pylist()), pa.string())}
        )


def _place(
    staging: str, folder: str, retired: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Move staged archives to ``folder`` and yield those that replaced a previous version.

    An archive missing from staging was already committed by an interrupted attempt and is skipped.
    """
    (file_system, staging_root), (_, root) = resolve_file_system(
        staging
    ), resolve_file_system(folder)

    def commit_archive(archive: dict[str, Any]) -> bool:
        name = _folder_name(archive)
        staged_path = f"{staging_root}/{_staging_folder_name(archive)}/{name}"
        if file_system.get_file_info(staged_path).type != fs.FileType.Directory:
            return False
        replaced = _retire_folder(folder, retired, name)
        file_system.move(staged_path, f"{root}/{name}")
        return replaced

    for batch in batches:
        yield batch.filter(list(map(commit_archive, batch.to_pylist())))


def _list_entry_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        file_system, root = resolve_file_system(row["uri"])
        entries = file_system.get_file_info(fs.FileSelector(root, allow_not_found=True))
        yield pa.record_batch(
            {
                "name": pa.array(
                    [e.base_name for e in entries if not e.is_file], pa.string()
                )
            }
        )


def _retire_folders(
    folder: str, retired: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(
            [
                _retire_folder(folder, retired, name)
                for name in batch["name"].to_pylist()
            ]
        )


def _retire_folder(folder: str, retired: str, name: str) -> bool:
    """Move an archive's folder to ``retired`` if it exists, renaming its CSV files so that readers skip them."""
    (file_system, path), (_, retired_root) = resolve_file_system(
        f"{folder}/{name}"
    ), resolve_file_system(retired)
    if file_system.get_file_info(path).type != fs.FileType.Directory:
        return False
    for entry in file_system.get_file_info(fs.FileSelector(path, recursive=True)):
        if entry.is_file and entry.path.endswith(".csv"):
            file_system.move(entry.path, entry.path + RETIRED_ENDING)
    file_system.create_dir(target_dir := f"{retired_root}/{uuid.uuid4().hex[:12]}")
    file_system.move(path, f"{target_dir}/{name}")
    return True


def _unpack_ranges(
    staging: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_file_system(staging)
    for archive in _rows(batches):
        archive_dir = f"{root}/{_staging_folder_name(archive)}"
        checkpoint_path = f"{archive_dir}-{archive['start']}-{archive['stop']}.json"
        if file_system.get_file_info(checkpoint_path).is_file:
            with file_system.open_input_stream(checkpoint_path) as checkpoint_file:
                rows = json.loads(checkpoint_file.read())
        else:
            try:
                rows = [{}, *_unpack_range(archive, file_system, archive_dir)]
            except _CORRUPT_ARCHIVE_ERRORS as error:
                rows = [{"error": f"{type(error).__name__}: {error}"}]
            with whole_or_not_at_all(file_system, checkpoint_path) as checkpoint_file:
                checkpoint_file.write(json.dumps(rows).encode())
        archive_metadata = {
            name: archive[name] for name in ("file_name", "size", "actual_md5")
        }
        yield pa.RecordBatch.from_pylist(
            [archive_metadata | row for row in rows], _BLOCK_ARROW_SCHEMA
        )


def _unpack_range(
    archive: dict[str, Any], file_system: fs.FileSystem, root: str
) -> Iterator[dict[str, Any]]:
    stem = archive["file_name"].removesuffix(".zip")
    file_system.create_dir(f"{root}/{_sanitise_path(stem)}")
    with _open_archive(archive) as source, zipfile.ZipFile(source) as zip_file:
        folders = {
            name[: slash.start()]
            for name in zip_file.namelist()
            for slash in re.finditer("/", name)
        }
        for member in zip_file.infolist():
            if not 0 <= member.header_offset < archive["size"]:
                raise zipfile.BadZipFile(f"{member.filename} lies outside the archive")
            if not archive["start"] <= member.header_offset < archive["stop"]:
                continue
            file_path = f"{stem}/{member.filename}"
            if member.is_dir():
                file_system.create_dir(
                    f"{root}/{_sanitise_path(file_path.rstrip('/'))}"
                )
            elif member is zip_file.getinfo(member.filename):
                stored_path = _sanitise_path(file_path) + (
                    "%file" if member.filename in folders else ""
                )
                for block in _write_blocks(
                    _blocks(zip_file, member), file_system, f"{root}/{stored_path}"
                ):
                    yield block | {"file_path": file_path, "stored_path": stored_path}


def _open_archive(archive: dict[str, Any]) -> IO[bytes]:
    if "payload" in archive:
        return io.BytesIO(archive["payload"])
    file_system, path = resolve_file_system(archive["uri"])
    return file_system.open_input_file(path)


def _sanitise_path(file_path: str) -> str:
    """Return a path that is valid on any file system and prevents traversal outside the archive's folder."""

    def sanitise_segment(name: str) -> str:
        if len(name.encode()) > _LONGEST_NAME or ":" in name:
            return f"%{_sha256_hex(name)}{name[-4:].replace(':', '')}"
        return f"%{name}" if name.lstrip("%") in ("", ".", "..") else name

    return "/".join(map(sanitise_segment, file_path.split("/")))


def _sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _blocks(zip_file: zipfile.ZipFile, member: zipfile.ZipInfo) -> Iterator[bytes]:
    """Yield a member's content in blocks. CSV blocks are validated as UTF-8 and end on a line boundary."""
    is_csv = member.filename.endswith(".csv")
    with zip_file.open(member) as stream:
        buffer = stream.read(BLOCK_BYTES)
        while True:
            lookahead = stream.read(BLOCK_BYTES)
            split_index = len(buffer)
            if is_csv and lookahead:
                split_index = max(buffer.rfind(b"\n"), buffer.rfind(b"\r", 0, -1)) + 1
            block, buffer = buffer[:split_index], buffer[split_index:] + lookahead
            if is_csv and not block.isascii():
                block.decode()
            yield block
            if not lookahead:
                return


def _write_blocks(
    blocks: Iterator[bytes], file_system: fs.FileSystem, path: str
) -> Iterator[dict[str, int]]:
    offset, first_line = 0, 1
    with whole_or_not_at_all(file_system, path) as stream:
        for block in blocks:
            stream.write(block)
            yield {"offset": offset, "length": len(block), "first_line": first_line}
            offset += len(block)
            first_line += block.count(b"\n")
            if b"\r" in block:
                first_line += block.count(b"\r") - block.count(b"\r\n")
