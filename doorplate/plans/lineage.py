"""Resolve parent-child hierarchies and successor relationships between properties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.operators import graphs
from doorplate.operators.joins import lookup
from doorplate.sources.storage import materialise


def _get_known_ids(blpu: DataFrame, alias: str) -> DataFrame:
    ids = blpu.filter("uprn IS NOT NULL").select("uprn").distinct()
    return ids.selectExpr(f"uprn AS {alias}", "true AS is_known")


def _get_parent_links(blpu: DataFrame) -> DataFrame:
    """Return one edge per child, using the smallest parent id if its records conflict."""
    children = blpu.selectExpr("uprn AS node", "parent_uprn").dropna()
    return materialise(
        children.groupBy("node").agg(F.expr("min(parent_uprn) AS target"))
    )


def find_roots(blpu: DataFrame) -> DataFrame:
    """Return each property's root id, depth and status (``rooted``, ``dangling`` or ``cycle``)."""
    terminal_nodes = lookup(
        graphs.resolve_terminal_nodes(_get_parent_links(blpu)),
        _get_known_ids(blpu, "target"),
        "target",
    )
    classified = terminal_nodes.selectExpr(
        "node AS uprn",
        "target",
        "hops",
        "CASE WHEN target IS NULL THEN 'cycle' WHEN is_known THEN 'rooted' ELSE 'dangling' END AS status",
    )
    return (
        _get_known_ids(blpu, "uprn")
        .join(classified, "uprn", "left")
        .selectExpr(
            "uprn",
            "nvl2(status, target, uprn) AS root_uprn",
            "nvl2(status, hops, 0) AS depth",
            "ifnull(status, 'rooted') AS status",
        )
    )


def descendants(blpu: DataFrame) -> DataFrame:
    """Count the direct children and total descendants of each block or site."""
    totals = graphs.compute_descendant_totals(_get_parent_links(blpu))
    known_totals = totals.join(_get_known_ids(blpu, "node"), "node", "left_semi")
    return known_totals.withColumnRenamed("node", "uprn")


def resolve_final_successors(successors: DataFrame, blpu: DataFrame) -> DataFrame:
    """Resolve each retired id to its final successors, following splits, merges and chains."""
    sinks = graphs.find_reachable_sinks(
        successors.selectExpr("uprn AS node", "successor AS target")
    )
    return lookup(sinks, _get_known_ids(blpu, "target"), "target").selectExpr(
        "node AS uprn",
        "target AS final_uprn",
        "hops",
        "is_known IS NOT NULL AS is_known",
    )


def find_property_groups(edges: DataFrame) -> DataFrame:
    """Label each property in the ``a``-``b`` edges with its connected component's minimum id and size."""
    components = graphs.connected_components(edges).toDF("uprn", "group_id")
    sizes = components.groupBy("group_id").agg(F.expr("count(*) AS group_size"))
    return lookup(components, sizes, "group_id", "inner").select(
        "uprn", "group_id", "group_size"
    )
