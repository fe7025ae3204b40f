"""Outputs range-partitioned by an integer key, for tables that are updated a few keys at a time.

Each range is a partition folder of sorted files, named after its inclusive lower bound::

    lpi/uprn_from=-9223372036854775808/part-....parquet
    lpi/uprn_from=500000120000/part-....parquet

The folder names alone determine a key's partition. An update rewrites only the affected ranges, and oversized
ranges are split, so the cost of an update does not grow with the table. Null keys go in the first range.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorplate.errors import MissingInputError
from doorplate.sources.keyed import ALL_LAYOUT_GLOBS, KeyedOutput
from doorplate.sources.outputs import (
    Notes,
    Output,
    get_metadata,
    with_metadata,
    strip_metadata,
)
from doorplate.sources.storage import Location, parallel_map

MIN_KEY = -(2**63)
# Target range size. A range is split once it exceeds twice this size.
RANGE_BYTES = 64 * 2**20
_MIN_RANGES = 4


def compute_range_bounds(
    df: DataFrame, key: str, num_ranges: int | None = None
) -> list[int]:
    """Return lower bounds for up to ``num_ranges`` ranges with similar row counts (by default one per scan task)."""
    if num_ranges is None:
        num_ranges = max(df.rdd.getNumPartitions(), _MIN_RANGES)
    if num_ranges < 1:
        raise ValueError(f"The range count must be at least 1, not {num_ranges}")
    if num_ranges == 1:
        return [MIN_KEY]
    partitioned_df = (
        df.select(key)
        .dropna()
        .repartitionByRange(num_ranges, key)
        .withColumn("part", F.spark_partition_id())
    )
    return [
        MIN_KEY,
        *sorted(
            lower_bound
            for _, lower_bound in partitioned_df.groupBy("part").min(key).collect()
        )[1:],
    ]


def compute_hash_bounds(num_ranges: int) -> list[int]:
    """Return lower bounds for equal-width ranges, which are balanced when the key is a 64-bit hash."""
    return [MIN_KEY + i * 2**64 // num_ranges for i in range(num_ranges)]


class RangePartitionedOutput(KeyedOutput):
    """A range-partitioned output whose partition IDs are the lower bounds of its ranges."""

    def __init__(self, output: Output, key: str):
        super().__init__(output, key)
        self._column = f"{key}_from"
        self._schema: StructType | None = None

    def exists(self) -> bool:
        return self.output.exists() and self._folder(MIN_KEY).exists()

    def notes(self, lower_bound: int | None = None) -> dict[str, Any]:
        """Return the output's metadata, or the metadata last written to the range at ``lower_bound``."""
        if lower_bound is not None:
            return get_metadata(self.output.load([self._folder(lower_bound)]).schema)
        return get_metadata(self._stored_schema()) if self.exists() else {}

    def starts(self) -> list[int]:
        if not self.exists():
            raise MissingInputError(f"No finished output in {self.output.root}")
        return sorted(
            int(name.partition("=")[2])
            for name in self.output.root.names(f"{self._column}=*")
        )

    def part_sql(self, lower_bounds: Sequence[int] | None = None) -> str:
        """Return a SQL expression that binary-searches for the greatest lower bound not exceeding the key."""
        lower_bounds = lower_bounds or self.starts()
        bounds_sql = (
            f"cast(split('{','.join(map(str, lower_bounds))}', ',') AS array<bigint>)"
        )
        steps_sql = ", ".join(
            str(2**power) for power in reversed(range(len(lower_bounds).bit_length()))
        )
        advance_sql = f"(at, step) -> IF(get({bounds_sql}, at + step) <= {self.key}, at + step, at)"
        return f"get({bounds_sql}, aggregate(array({steps_sql}), 0, {advance_sql}))"

    def stored_part_sql(self) -> str:
        return f"bigint(regexp_extract(_metadata.file_path, '.*/{self._column}=(-?[0-9]+)/', 1))"

    def parts(self) -> list[int]:
        return self.starts()

    def read(self, partition_ids: Sequence[int] | None = None) -> DataFrame:
        folders = list(
            map(self._folder, self.starts() if partition_ids is None else partition_ids)
        )
        return self.output.load(folders, strip_metadata(self._stored_schema()))

    def replace(
        self,
        df: DataFrame,
        lower_bounds: Sequence[int] = (MIN_KEY,),
        notes: Notes = None,
    ) -> None:
        """Overwrite the entire output, using ``lower_bounds`` as returned by ``compute_range_bounds``."""
        self.output.publish(self._stage(df, lower_bounds, notes), ALL_LAYOUT_GLOBS)
        self._schema = with_metadata(df, notes).schema

    def rewrite(
        self, df: DataFrame, partition_ids: Sequence[int], notes: Notes = None
    ) -> None:
        """Overwrite the given ranges and split oversized ones. Existing metadata is kept unless ``notes`` is given."""
        if not partition_ids:
            return
        notes = self.notes() if notes is None else notes
        self.output.publish_parts(self._stage(df, partition_ids, notes))
        for lower_bound, size in zip(
            partition_ids,
            parallel_map(lambda bound: self._folder(bound).size(), partition_ids),
        ):
            if size > 2 * RANGE_BYTES and (
                split_points := compute_range_bounds(
                    self.read([lower_bound]), self.key, size // RANGE_BYTES
                )[1:]
            ):
                self.output.publish_parts(
                    self._stage(
                        self.read([lower_bound]), [lower_bound, *split_points], notes
                    )
                )

    def _folder(self, lower_bound: int) -> Location:
        return self.output.root / f"{self._column}={lower_bound}"

    def _stored_schema(self) -> StructType:
        if self._schema is None:
            self._schema = self.output.load([self._folder(self.starts()[0])]).schema
        return self._schema

    def _stage(
        self, df: DataFrame, lower_bounds: Sequence[int], notes: Notes
    ) -> Location:
        """Stage sorted ranges. Rebalancing writes a small range as one file and splits a skewed range across tasks."""
        rebalanced_df = df.selectExpr(
            "*", f"{self.part_sql(lower_bounds)} AS {self._column}"
        ).hint("rebalance", self._column)
        sorted_df = rebalanced_df.sortWithinPartitions(self._column, self.key)
        return self.output.stage(sorted_df, self._column, map(str, lower_bounds), notes)
