"""Migration of confirmed links from one flatfile release to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.operators import graphs
from doorplate.operators.joins import lookup
from doorplate.plans.exports import select_primary_addresses


def resolve_targets(links: DataFrame, successors: DataFrame) -> DataFrame:
    """Map each ``confirmed_uprn`` to every terminal successor ``uprn``, or to itself if it has none."""
    sinks = graphs.find_reachable_sinks(
        successors.selectExpr("uprn AS node", "successor AS target")
    )
    confirmed = links.selectExpr("confirmed_uprn AS node").distinct()
    replaced = lookup(sinks, confirmed, "node", "left_semi").select("node", "target")
    unchanged = confirmed.join(
        sinks.select("node").distinct(), "node", "left_anti"
    ).selectExpr("node", "node AS target")
    return replaced.union(unchanged).toDF("confirmed_uprn", "uprn")


def relink(
    links: DataFrame,
    targets: DataFrame,
    old_flatfile: DataFrame,
    new_flatfile: DataFrame,
) -> DataFrame:
    """Return each link's status, with its current property and address if it has exactly one target.

    Targets are aggregated per confirmed property before the join, which avoids fan-out when many links point to
    a property with many successors.
    """

    def select_address_struct(
        flatfile: DataFrame, join_key: str, alias: str
    ) -> DataFrame:
        return select_primary_addresses(flatfile).selectExpr(
            f"uprn AS {join_key}", f"struct(address_concat, postcode) AS {alias}"
        )

    outcomes = (
        lookup(
            targets, select_address_struct(new_flatfile, "uprn", "now"), "uprn", "inner"
        )
        .groupBy("confirmed_uprn")
        .agg(
            F.expr("count(*) AS targets"),
            F.expr("IF(count(*) = 1, min(uprn), NULL) AS uprn"),
            F.expr("IF(count(*) = 1, min(now), NULL) AS now"),
        )
        .join(
            select_address_struct(old_flatfile, "confirmed_uprn", "before"),
            "confirmed_uprn",
            "left",
        )
    )
    status = """CASE WHEN targets IS NULL THEN 'lost'
                     WHEN targets > 1 THEN 'split'
                     WHEN uprn != confirmed_uprn THEN 'replaced'
                     WHEN now <=> before THEN 'unchanged'
                     ELSE 'readdressed' END"""
    return lookup(links, outcomes, "confirmed_uprn").selectExpr(
        "request_id",
        "confirmed_uprn",
        f"{status} AS status",
        "ifnull(targets, 0) AS targets",
        "uprn",
        "now.address_concat AS primary_address",
        "now.postcode",
    )
