"""Utilities for Hadoop-compatible file systems and for scratch tables in the cluster's shared storage."""

from __future__ import annotations

import copy
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from doorplate.errors import MissingInputError

# Replaced files from earlier runs are archived in this folder, with a suffix that no reader matches.
RETIRED, RETIRED_ENDING = "_retired", ".retired"

_PARQUET_MAGIC = b"PAR1"
_FILES_PER_THREAD, _MOST_THREADS = 8, 64

_made_in_this_run: set[str] = set()
_published_in_this_run: dict[str, int] = {}
_scratch_roots: dict[tuple[str, str], Location] = {}
_scratch_tables: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
_scratch_lock = threading.Lock()
_scoped_scratch: ContextVar[list[Location]] = ContextVar("scoped_scratch")


class Location:
    """A path on any Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._as_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        hadoop_path = self._as_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child.uri = f"{self.uri}/{name}"
        return child

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rsplit("/", 1)[-1]

    @property
    def _path(self):
        return self._as_path(self.uri)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_inside(self, other: Location) -> bool:
        return self.uri.startswith(other.uri.rstrip("/") + "/")

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of direct children matching the glob, or an empty list if the folder is missing."""
        path = self._path
        if not self._fs.exists(path):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(path, self._as_filter(pattern))
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any direct child of this folder matches the glob."""
        path = self._path
        return (
            self._fs.isDirectory(path)
            and len(self._fs.listStatus(path, self._as_filter(pattern))) > 0
        )

    def is_parquet_file(self) -> bool:
        """Return whether this is a regular file ending in the magic bytes of a complete Parquet file."""
        path = self._path
        if not self._fs.isFile(path) or (size := self.size()) <= 3 * len(
            _PARQUET_MAGIC
        ):
            return False
        stream = self._fs.open(path)
        try:
            stream.seek(size - len(_PARQUET_MAGIC))
            return bytes(stream.readAllBytes()) == _PARQUET_MAGIC
        finally:
            stream.close()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create this file atomically by writing to a temporary path and renaming it."""
        temp_path = self._as_path(f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.uri)

    def touch(self) -> None:
        """Create an empty file at this path if it does not exist."""
        self._fs.createNewFile(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Move this file or folder to ``target`` without overwriting. The target's parent folder must exist."""
        path = target._path
        if self._fs.exists(path) or not self._fs.rename(self._path, path):
            raise OSError(f"Cannot move {self} to {target}")
        if self.uri in _made_in_this_run:
            _made_in_this_run.discard(self.uri)
            _made_in_this_run.add(target.uri)

    def new_folder(self, prefix: str) -> Location:
        """Reserve a unique subfolder name and register it as owned by this run."""
        folder = self / f"{prefix}{uuid.uuid4().hex[:12]}"
        _made_in_this_run.add(folder.uri)
        return folder

    def new_temporary_folder(self, prefix: str) -> Location:
        """Create a subfolder that is deleted when the application exits."""
        folder = self.new_folder(prefix)
        folder.make_folder()
        self._fs.deleteOnExit(folder._path)
        return folder

    def mark_as_own(self) -> None:
        """Register this newly published path as owned by this run. Any later modification invalidates ownership."""
        _published_in_this_run[self.uri] = self.modified()

    def discard(self) -> bool:
        """Delete this path only if this run owns it, through ``new_folder`` or ``mark_as_own``."""
        published_mtime = _published_in_this_run.pop(self.uri, None)
        is_owned = self.uri in _made_in_this_run or bool(
            published_mtime and self.exists() and published_mtime == self.modified()
        )
        _made_in_this_run.discard(self.uri)
        return is_owned and self._fs.delete(self._path, True)

    def withdraw(self, archive_dir: Location) -> bool:
        """Delete this path if this run owns it, or else move it to ``archive_dir``. Return whether it was archived."""
        if self.discard() or not self.exists():
            return False
        archive_dir.make_folder()
        self.move_to(archive_dir / self.name)
        (archive_dir / self.name)._add_ending(RETIRED_ENDING)
        return True

    def _add_ending(self, suffix: str) -> None:
        if self.is_folder():
            for name in self.names():
                (self / name)._add_ending(suffix)
        else:
            self._fs.rename(self._path, self._as_path(self.uri + suffix))


def parallel_map[Item, Result](
    action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item, using threads for larger inputs since file system calls are I/O-bound."""
    items = list(items)
    if (num_threads := min(len(items) // _FILES_PER_THREAD, _MOST_THREADS)) < 2:
        return list(map(action, items))
    with ThreadPoolExecutor(num_threads) as pool:
        return list(pool.map(action, items))


def resolve_location(spark: SparkSession, path: Location | str | None) -> Location:
    """Return ``path`` as a ``Location``, or a new scratch folder if no path is given."""
    if isinstance(path, Location):
        return path
    return Location(spark, path) if path else create_scratch_folder(spark, "output")


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Allocate a scratch folder that all executors can access and that is deleted when the application exits."""
    shared_dir = _get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    with _scratch_lock:
        if cache_key not in _scratch_roots:
            _scratch_roots[cache_key] = Location(
                spark, shared_dir
            ).new_temporary_folder("doorplate-")
    folder = _scratch_roots[cache_key].new_folder(f"{purpose}-")
    _scoped_scratch.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block when it exits."""
    scratch_folders: list[Location] = []
    token = _scoped_scratch.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for folder in scratch_folders:
            folder.discard()


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise MissingInputError(
        "Set spark.checkpoint.dir to a folder that all executors share"
    )


def materialise(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once by writing it to shared scratch storage and reading it back.

    The result has no lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = reader or frame.sparkSession
    folder = create_scratch_folder(spark, "table")
    frame.write.parquet(folder.uri)
    materialised_df = spark.read.schema(frame.schema).parquet(folder.uri)
    _scratch_tables[materialised_df] = folder
    return materialised_df


def release_materialised(*dfs: DataFrame | None) -> None:
    """Delete the scratch files backing DataFrames returned by ``materialise``. They must not be read again."""
    for df in dfs:
        if df is not None and df in _scratch_tables:
            _scratch_tables.pop(df).discard()


def materialise_with_metrics(
    frame: DataFrame, *metric_exprs: str, replacing: DataFrame | None = None
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Materialise a DataFrame and collect SQL aggregates (the row count by default) in the same pass.

    Null metrics are returned as 0. The scratch table ``replacing`` is released once the new one is fully written.
    """
    observation = Observation()
    metric_cols = [
        F.expr(f"{expr} AS m{i}") for i, expr in enumerate(metric_exprs or ["count(*)"])
    ]
    materialised_df = materialise(frame.observe(observation, *metric_cols))
    metrics = observation.get
    release_materialised(replacing)
    return materialised_df, *(metrics[f"m{i}"] or 0 for i in range(len(metric_cols)))
