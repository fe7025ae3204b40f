"""The typed source tables for addresses, with property filtering and skew handling."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.operators.joins import (
    broadcast_keys_if_small,
    broadcast_if_small,
    union_all,
)
from doorplate.plans import streets
from doorplate.session import run_concurrently
from doorplate.sources.storage import materialise_with_metrics

# A property is skewed if it exceeds this many official addresses, or this many variant source rows.
SKEW_ADDRESS_THRESHOLD = 256
SKEW_ROW_THRESHOLD = 20_000

_DERIVED_TABLES = {
    "parents": (
        "blpu",
        lambda blpu: blpu.selectExpr("parent_uprn AS uprn").filter("uprn IS NOT NULL"),
    ),
    "occupied": (
        "organisation",
        lambda organisations: organisations.select("uprn").distinct(),
    ),
    "street_texts": ("street_descriptor", streets.street_texts),
}
_SHARED_TABLES = ("street_descriptor", "street_texts", "occupied")

Filter = Callable[[DataFrame], DataFrame]


class Gazetteer:
    """Source tables and three derived tables, accessed by name.

    ``parents`` holds every ``uprn`` referenced as a parent, ``occupied`` every ``uprn`` with an occupier,
    and ``street_texts`` the street names. They are derived from the unfiltered tables, so a property
    is still a parent when a subset excludes its children.

    ``bucketed`` holds bucketed scans of some of the same tables, with ``buckets`` buckets on ``uprn``.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        buckets: int | None = None,
        bucketed: Mapping[str, DataFrame] | None = None,
        keep: Filter = lambda table: table,
    ):
        self._tables = dict(tables)
        self.buckets = buckets
        self._bucketed = dict(bucketed or {})
        self._keep = keep

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._tables:
            table = self._tables[name]
        else:
            source_name, derive = _DERIVED_TABLES[name]
            table = derive(self._tables[source_name])
        return table if name in _SHARED_TABLES else self._keep(table)

    def with_tables(self, **tables: DataFrame) -> Gazetteer:
        return Gazetteer(
            {**self._tables, **tables}, self.buckets, self._bucketed, self._keep
        )

    def colocated(self) -> Gazetteer:
        """Use bucketed scans where available, so each property's rows are read by one task."""
        return self.with_tables(**self._bucketed)

    def by_property(self, df: DataFrame) -> DataFrame:
        """Repartition by ``uprn``. Spark skips the shuffle if the rows retain their bucket partitioning."""
        return (
            df.repartition(self.buckets, "uprn")
            if self.buckets
            else df.repartition("uprn")
        )

    def subset(self, keep: Filter) -> Gazetteer:
        """Apply a filter on ``uprn`` to every property-level table."""
        return Gazetteer(
            self._tables,
            self.buckets,
            self._bucketed,
            lambda table: keep(self._keep(table)),
        )

    def only(self, properties: DataFrame) -> Gazetteer:
        return self.subset(lambda table: table.join(properties, "uprn", "left_semi"))

    def without(self, properties: DataFrame) -> Gazetteer:
        return self.subset(lambda table: table.join(properties, "uprn", "left_anti"))


def build_with_skew_split(
    gazetteer: Gazetteer, build: Callable[[Gazetteer, bool], DataFrame]
) -> DataFrame:
    """Call ``build(subset, skewed)`` separately for non-skewed and skewed properties, and union the results.

    Nearly every property has only a few rows and is cheapest to process in one task. A hot key,
    such as a registered office or placeholder id, can account for a third of a table and must be
    distributed across tasks, so its rows are not read by bucket.

    Two small jobs run eagerly: one counts keys to detect skew, and the other renders street text.
    Each measures the size of its result, which is broadcast only if it is small.
    """
    spark = gazetteer["lpi"].sparkSession
    (flagged, skewed_count, occupied_count), (street_texts, street_bytes) = (
        run_concurrently(
            spark,
            lambda: materialise_with_metrics(
                _find_skewed_or_occupied(gazetteer.colocated()),
                "count_if(crowded)",
                "count_if(occupied)",
            ),
            lambda: materialise_with_metrics(
                gazetteer["street_texts"], f"sum({streets.STREET_TEXT_BYTES})"
            ),
        )
    )
    gazetteer = gazetteer.with_tables(
        occupied=broadcast_keys_if_small(
            flagged.filter("occupied").select("uprn"), occupied_count
        ),
        street_texts=broadcast_if_small(street_texts, street_bytes),
    )
    if not skewed_count:
        return build(gazetteer.colocated(), False)
    skewed_keys = broadcast_keys_if_small(
        flagged.filter("crowded").select("uprn"), skewed_count
    )
    non_skewed = gazetteer.colocated().without(skewed_keys)
    skewed = gazetteer.only(skewed_keys)
    return union_all(
        run_concurrently(
            spark, lambda: build(non_skewed, False), lambda: build(skewed, True)
        )
    )


def _find_skewed_or_occupied(gazetteer: Gazetteer) -> DataFrame:
    """Return properties that are skewed (``crowded``) or have an occupier (``occupied``)."""
    keys = union_all(
        gazetteer[name].selectExpr(
            "uprn",
            f"{name == 'lpi'} AS is_address",
            f"{name == 'organisation'} AS is_occupier",
        )
        for name in ("lpi", "organisation", "delivery_point")
        if name in gazetteer
    )
    is_skewed_sql = f"count_if(is_address) > {SKEW_ADDRESS_THRESHOLD} OR count(*) > {SKEW_ROW_THRESHOLD}"
    property_flags = keys.groupBy("uprn").agg(
        F.expr(f"{is_skewed_sql} AS crowded"), F.expr("max(is_occupier) AS occupied")
    )
    return property_flags.filter("uprn IS NOT NULL AND (crowded OR occupied)")
