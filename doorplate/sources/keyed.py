"""Outputs partitioned by key, so that reading or replacing a few keys touches only their partitions."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.operators.joins import broadcast_keys_if_small
from doorplate.operators.key_sets import KeySet
from doorplate.sources.outputs import DATA_FILE_GLOB, Output

# A full overwrite replaces any previous layout: unpartitioned, hash-partitioned or range-partitioned.
ALL_LAYOUT_GLOBS = (DATA_FILE_GLOB, "chunk=*", "*_from=*")


class KeyedOutput(ABC):
    """A plain Parquet dataset split into numbered partitions by one integer column. The files are its only state."""

    def __init__(self, output: Output, key: str):
        self.output = output
        self.key = key

    @abstractmethod
    def exists(self) -> bool:
        """Return whether any data has been committed."""

    @abstractmethod
    def notes(self) -> dict[str, Any]:
        """Return the metadata stored with the data, or an empty dict before the first write."""

    @abstractmethod
    def part_sql(self) -> str:
        """Return a SQL expression that computes a row's partition ID from its key."""

    @abstractmethod
    def stored_part_sql(self) -> str:
        """Return a SQL expression for the ID of the partition a row was read from."""

    @abstractmethod
    def parts(self) -> list[int]:
        """Return all partition IDs of the output."""

    def finished(self) -> list[int]:
        """Return the IDs of the partitions that are committed and readable."""
        return self.parts()

    @abstractmethod
    def read(self, partition_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing or opening any others."""

    @abstractmethod
    def rewrite(self, df: DataFrame, partition_ids: Sequence[int]) -> None:
        """Overwrite the given partitions with ``df``, leaving the others untouched."""

    def tally(self, keys: DataFrame) -> tuple[list[int], int]:
        """Return the sorted partition IDs that ``keys`` map to, and the row count of ``keys``."""
        counts_by_partition = dict(
            keys.groupBy(F.expr(f"{self.part_sql()} AS part")).count().collect()
        )
        return sorted(counts_by_partition), sum(counts_by_partition.values())

    def find(self, keys: DataFrame) -> tuple[list[int], DataFrame]:
        """Return the partition IDs for a narrow ``keys`` DataFrame, and ``keys`` with a broadcast hint if small."""
        partition_ids, key_count = self.tally(keys)
        return partition_ids, broadcast_keys_if_small(keys, key_count)

    def around(self, keys: DataFrame) -> DataFrame:
        """Read all rows in the partitions that ``keys`` map to."""
        return self.read(self.tally(keys)[0])

    def likely(self, keys: DataFrame) -> DataFrame:
        """Return all rows matching a row of ``keys`` on all its columns, possibly with a few false positives."""
        partition_ids, key_count = self.tally(keys)
        return KeySet(keys, key_count).likely(self.read(partition_ids))

    def replace_keys(self, keys: DataFrame, replacement_df: DataFrame) -> None:
        """Delete all rows matching ``keys`` and insert ``replacement_df``. This is idempotent."""
        partition_ids, key_count = self.tally(keys)
        unchanged_df = KeySet(keys.select(self.key), key_count).without(
            self.read(partition_ids)
        )
        self.rewrite(replacement_df.unionByName(unchanged_df), partition_ids)
