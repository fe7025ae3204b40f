"""Incremental maintenance of table replicas and the flatfile from the change stream.

The state store holds the latest change for each record and emits it whenever that record receives a change.
A late or duplicate change therefore only re-emits the latest one, and reapplying it is a no-op.

Tables are plain Parquet, range-partitioned by ``uprn``, or by ``usrn`` for streets. A batch reads and rewrites
only the affected partitions, and the result is visible to any reader as soon as the batch ends. Links are added
before rows are overwritten and are never removed, so a replayed batch resolves to the same properties.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from doorplate.layouts import LAYOUTS
from doorplate.operators.joins import lookup, hint_shuffle_join
from doorplate.plans import changes, links
from doorplate.plans.changes import ChangeSet
from doorplate.plans.flatfile import FlatfileOptions
from doorplate.plans.gazetteer import Gazetteer
from doorplate.session import map_concurrently, run_concurrently
from doorplate.sources.outputs import Output
from doorplate.sources.ranges import (
    RangePartitionedOutput,
    compute_range_bounds,
    compute_hash_bounds,
)
from doorplate.sources.storage import Location, materialise, scratch_scope
from doorplate.steps.flatfile import write_ranges
from doorplate.steps.merge import rebuild_properties
from doorplate.streaming.sinks import start_foreach_batch

_STREET_TABLE = "street_descriptor"


def get_replica_output(
    spark: SparkSession, folder: Location, table: str
) -> RangePartitionedOutput:
    """Return the table replica, or the ``flatfile``, that a stream maintains under ``folder``."""
    return RangePartitionedOutput(
        Output(spark, folder / table), "usrn" if table == _STREET_TABLE else "uprn"
    )


class TableReplicas:
    """Replicas of the source tables under a folder, created on the first start.

    ``num_ranges`` sets the target number of range partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_tables: Mapping[str, DataFrame],
        folder: Location,
        num_ranges: int | None,
    ):
        self._spark = spark
        self.copies = {
            table: get_replica_output(spark, folder, table) for table in source_tables
        }
        self._links = RangePartitionedOutput(Output(spark, folder / "links"), "link")
        sources = {
            replica: source_tables[table] for table, replica in self.copies.items()
        }

        def create_if_missing(replica: RangePartitionedOutput) -> None:
            if replica.exists():
                return
            if replica in sources:
                replica.replace(
                    sources[replica],
                    compute_range_bounds(sources[replica], replica.key, num_ranges),
                )
            else:
                partition_counts = (
                    df.rdd.getNumPartitions() for df in source_tables.values()
                )
                replica.replace(
                    links.extract_links(source_tables),
                    compute_hash_bounds(num_ranges or max(1, *partition_counts)),
                )

        with scratch_scope():
            map_concurrently(spark, create_if_missing, [*sources, self._links])

    def merge(self, batch: ChangeSet) -> DataFrame:
        """Apply the changes and return every ``uprn`` whose flatfile rows may be affected."""
        change_links = materialise(links.get_change_links(batch.rows))
        self._add_links(
            materialise(
                links.extract_links(
                    {table: batch.upserts(table) for table in batch.tables}
                )
            )
        )
        affected = materialise(self._follow(change_links))

        def merge_table(table: str) -> None:
            replica = self.copies[table]
            is_partitioned_by_key = replica.key == LAYOUTS[table].key[0]
            partitions, _ = replica.tally(
                batch.keys(table)
                if is_partitioned_by_key
                else affected.filter(f"table_name = '{table}'")
            )
            replica.rewrite(batch.apply(table, replica.read(partitions)), partitions)

        map_concurrently(self._spark, merge_table, batch.tables)
        return affected.select("uprn").distinct()

    def around(self, properties: DataFrame) -> dict[str, DataFrame]:
        """Read the partitions of each of the six tables needed to build the addresses of ``properties``."""

        def read_required_partitions(table: str) -> DataFrame:
            keys = properties
            if table == "blpu":
                keys = properties.union(
                    self._follow(links.get_child_links(properties)).select("uprn")
                )
            elif table == _STREET_TABLE:
                keys = self.copies["lpi"].likely(properties).select("usrn")
            return self.copies[table].around(keys)

        return map_concurrently(self._spark, read_required_partitions, self.copies)

    def _follow(self, link_keys: DataFrame) -> DataFrame:
        return lookup(
            self._links.likely(link_keys.select("link")),
            hint_shuffle_join(link_keys),
            "link",
            "inner",
        )

    def _add_links(self, candidates: DataFrame) -> None:
        """Insert missing links. Most changes keep the record's owner, so they rewrite no link partition."""
        new_links = materialise(
            candidates.join(
                hint_shuffle_join(self._links.likely(candidates)),
                candidates.columns,
                "left_anti",
            )
        )
        partitions, _ = self._links.tally(new_links)
        self._links.rewrite(
            self._links.read(partitions).unionByName(new_links), partitions
        )


def start_merge(
    feed: DataFrame,
    source_tables: Mapping[str, DataFrame],
    folder: Location,
    num_ranges: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Replicate the source tables under ``folder`` on the first start, then merge the feed into the replicas."""
    replicas = TableReplicas(feed.sparkSession, source_tables, folder, num_ranges)
    return _start_change_stream(feed, replicas, replicas.merge, folder, interval)


def start_refresh(
    feed: DataFrame,
    source_tables: Mapping[str, DataFrame],
    folder: Location,
    num_ranges: int | None = None,
    interval: str | None = None,
    options: FlatfileOptions = FlatfileOptions(),
) -> StreamingQuery:
    """Merge the feed like ``start_merge``, and rebuild each batch's affected properties in ``<folder>/flatfile``."""
    spark = feed.sparkSession
    flatfile = get_replica_output(spark, folder, "flatfile")
    replicas, _ = run_concurrently(
        spark,
        lambda: TableReplicas(spark, source_tables, folder, num_ranges),
        lambda: write_ranges(Gazetteer(source_tables), flatfile, num_ranges, options),
    )

    def merge_and_rebuild(batch: ChangeSet) -> None:
        affected = materialise(replicas.merge(batch))
        rebuild_properties(flatfile, affected, replicas.around(affected))

    return _start_change_stream(feed, replicas, merge_and_rebuild, folder, interval)


def _start_change_stream(
    feed: DataFrame,
    replicas: TableReplicas,
    apply_changes: Callable[[ChangeSet], object],
    folder: Location,
    interval: str | None,
) -> StreamingQuery:
    def apply_if_nonempty(latest_changes: DataFrame, _: int) -> None:
        if (batch := ChangeSet(latest_changes)).tables:
            apply_changes(batch)

    latest_changes = changes.get_latest_changes(
        changes.parse_valid_changes(feed, list(replicas.copies))
    )
    return start_foreach_batch(
        latest_changes, apply_if_nonempty, folder, interval, "update"
    )
