"""Readers for raw files landed by the supplier and the manifests that describe them.

Each landed file is a row with ``file_name``, ``size`` and either ``payload`` (table input) or ``uri``
(folder input). For folder input, executor tasks list and open the files directly and read them
block by block, so there are no limits on file count, size or name.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from doorplate.errors import MissingInputError
from doorplate.operators.joins import union_all
from doorplate.session import create_literal_df, register_module_by_value, task_count
from doorplate.sources.storage import Location, materialise, materialise_with_metrics
from doorplate.sources.tables import has_table, read_table

register_module_by_value(__name__)

BLOCK_BYTES = 2 * 2**20
# Maximum folders a task lists per starting folder. The rest are deferred to the next pass.
FOLDERS_PER_PASS = 200

_ENTRY_SCHEMA = pa.schema({"file_name": pa.string(), "size": pa.int64()})


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, for use on executors."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, f"{root.rstrip('/')}/{path}"


@contextmanager
def whole_or_not_at_all(system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a unique temporary path, since a task retry may be running concurrently."""
    parent = path.rsplit("/", 1)[0]
    system.create_dir(parent)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    with system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    if system.get_file_info(path).is_file:
        system.delete_file(temp_path)
    else:
        system.move(temp_path, path)


def list_files_recursively(spark: SparkSession, folder: Location) -> DataFrame:
    """Return the ``file_name``, ``size`` and ``uri`` of every file under a folder.

    Spark's built-in listing would skip names that begin with a dot or an underscore.
    """
    if not folder.exists():
        raise MissingInputError(f"No folder at {folder}")
    file_dfs = []
    pending_df = create_literal_df(spark, [("",)], "file_name string")
    pending_count = 1
    while pending_count:
        partitioned_df = (
            pending_df.repartition(min(pending_count, task_count(spark)))
            if pending_count > 1
            else pending_df
        )
        listing_df = partitioned_df.mapInArrow(
            partial(_list_folders, folder.uri), from_arrow_schema(_ENTRY_SCHEMA)
        )
        entries_df, pending_count = materialise_with_metrics(
            listing_df, "count_if(size IS NULL)"
        )
        file_dfs.append(entries_df.dropna())
        pending_df = entries_df.where("size IS NULL")
    return union_all(file_dfs).withColumn(
        "uri", F.concat(F.lit(f"{folder}/"), "file_name")
    )


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``supply_files`` table in ``data_dir``, falling back to a recursive file listing."""
    if has_table(spark, data_dir, "supply_files"):
        files_df = read_table(spark, data_dir, "supply_files")
        return files_df.selectExpr(
            "file_name", "bigint(octet_length(payload)) AS size", "payload"
        )
    return list_files_recursively(spark, Location(spark, data_dir))


def read_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``supply_manifests`` table in ``data_dir``, falling back to the top-level ``*.json`` files."""
    if has_table(spark, data_dir, "supply_manifests"):
        return read_table(spark, data_dir, "supply_manifests")
    files_df = filter_top_level_files(
        list_files_recursively(spark, Location(spark, data_dir)), ".json"
    )
    return files_df.mapInArrow(_read_manifest_texts, "manifest string").selectExpr(
        "try_cast(get_json_object(manifest, '$.id') AS bigint) AS version_id",
        "manifest",
    )


def filter_top_level_files(files_df: DataFrame, suffix: str) -> DataFrame:
    return files_df.where(
        f"endswith(file_name, '{suffix}') AND NOT contains(file_name, '/')"
    )


def with_digests(files_df: DataFrame) -> DataFrame:
    """Add an ``actual_md5`` checksum column. For folder input, it is materialised eagerly so files are hashed once."""
    if "actual_md5" in files_df.columns:
        return files_df
    if "payload" in files_df.columns:
        return files_df.selectExpr("*", "md5(payload) AS actual_md5")
    partitioned_df = files_df.repartition(task_count(files_df.sparkSession))
    return materialise(
        partitioned_df.mapInArrow(
            _digest_files, f"{files_df.schema.toDDL()}, actual_md5 string"
        )
    )


def _list_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the files under the given folders, plus any folders still to be listed, which have a null size."""
    file_system, root = resolve_file_system(uri)
    for start_prefix in (
        name for batch in batches for name in batch["file_name"].to_pylist()
    ):
        queue, listed_count = deque([start_prefix]), 0
        while queue and listed_count < FOLDERS_PER_PASS:
            prefix, listed_count = queue.popleft(), listed_count + 1
            entries = file_system.get_file_info(fs.FileSelector(f"{root}/{prefix}"))
            queue += [
                f"{prefix}{entry.base_name}/"
                for entry in entries
                if entry.type == fs.FileType.Directory
            ]
            files = [
                {"file_name": prefix + entry.base_name, "size": entry.size}
                for entry in entries
                if entry.is_file
            ]
            yield pa.RecordBatch.from_pylist(files, _ENTRY_SCHEMA)
        yield pa.RecordBatch.from_pylist(
            [{"file_name": name} for name in queue], _ENTRY_SCHEMA
        )


def _iter_file_blocks(uri: str) -> Iterator[bytes]:
    file_system, path = resolve_file_system(uri)
    with file_system.open_input_stream(path, compression=None) as stream:
        while block := stream.read(BLOCK_BYTES):
            yield block


def _read_manifest_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        yield pa.record_batch(
            {
                "manifest": [
                    b"".join(_iter_file_blocks(uri)).decode("utf-8-sig", "replace")
                ]
            }
        )


def _digest_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "actual_md5", pa.array(map(_md5, batch["uri"].to_pylist()), pa.string())
        )


def _md5(uri: str) -> str:
    digest = hashlib.md5(usedforsecurity=False)
    for block in _iter_file_blocks(uri):
        digest.update(block)
    return digest.hexdigest()
