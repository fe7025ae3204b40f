"""Graph operators for chains, trees and components of any depth, in O(log n) iterations where possible.

Each iteration is materialised to shared storage, replacing the previous one, so query plans stay short
and a lost executor costs one task. No operator enumerates all node-ancestor pairs. Node ids are 64-bit
integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorplate.operators.joins import lookup, union_all
from doorplate.session import register_module_by_value
from doorplate.sources.storage import materialise, materialise_with_metrics

register_module_by_value(__name__)

# Each pointer-jumping iteration multiplies the distance covered by this factor.
_MAX_GROWTH_FACTOR = 4
_PASSES_BEFORE_DOUBLING = 6
_MAX_BUFFERED_BATCHES = 100
LOOP_STRETCH = 65_536


def resolve_terminal_nodes(links: DataFrame) -> DataFrame:
    """Return the terminal ``target`` of each ``node`` and the number of ``hops`` to it.

    Each node must have a single outgoing link. Both results are null for a node that is in or leads
    into a cycle. Nodes with no incoming links, usually the majority, skip the iterations and are
    joined at the end.
    """

    def jump_pointers(state: DataFrame, _: int) -> DataFrame:
        return reduce(_extend_paths, [state] * _MAX_GROWTH_FACTOR)

    paths = links.selectExpr("node", "target", "1L AS hops")
    internal_paths = paths.join(
        links.selectExpr("target AS node").distinct(), "node", "left_semi"
    )
    state, _ = _iterate_until_converged(internal_paths, jump_pointers)
    terminals = state.selectExpr("node", "IF(moved, NULL, target) AS target", "hops")
    return _extend_paths(paths, terminals).selectExpr(
        "node", "target", "int(nvl2(target, hops, NULL)) AS hops"
    )


def _iterate_until_converged(
    initial_state: DataFrame, step_fn: Callable[[DataFrame, int], DataFrame]
) -> tuple[DataFrame, int]:
    """Apply ``step_fn(state, reach)`` until the count of ``moved`` nodes is zero or stops changing.

    A chain has a node at every distance from its end, so each iteration resolves at least one node
    while any chain is unresolved. Returns the final state and the number of nodes still moving.
    """
    state, moved_count = materialise_with_metrics(
        initial_state.selectExpr("*", "true AS moved")
    )
    reach, previous_count = 1, None
    while moved_count and moved_count != previous_count:
        previous_count = moved_count
        state, moved_count = materialise_with_metrics(
            step_fn(state, reach), "count_if(moved)", replacing=state
        )
        reach *= _MAX_GROWTH_FACTOR
    return state, moved_count


def _extend_paths(paths: DataFrame, onward: DataFrame) -> DataFrame:
    """Extend each path with the ``onward`` path that starts at its target, if there is one."""
    next_paths = onward.selectExpr(
        "node AS target", "target AS beyond", "hops AS further", "true AS met"
    )
    return lookup(paths, next_paths, "target").selectExpr(
        "node",
        "IF(met, beyond, target) AS target",
        "hops + ifnull(further, 0) AS hops",
        "met IS NOT NULL AS moved",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum id in its ``component``, given edges between ``a`` and ``b``.

    Self-loops are ignored. Each task first reduces its own edges to star graphs. These are merged
    with the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014).
    """
    valid_edges = (
        edges.filter("a != b").selectExpr("bigint(a)", "bigint(b)").toDF("a", "b")
    )
    state, changed_count = materialise_with_metrics(
        valid_edges.mapInArrow(_build_local_stars, "high bigint, low bigint")
    )
    while changed_count:
        min_by_low = (
            state.groupBy("high")
            .agg(F.expr("min(low) AS lowest"))
            .toDF("low", "lowest")
        )
        large_star = lookup(state, min_by_low, "low").selectExpr(
            "high", "ifnull(lowest, low) AS low", "lowest IS NOT NULL AS changed"
        )
        min_by_high = large_star.groupBy("high").agg(F.expr("min(low) AS lowest"))
        small_star = lookup(large_star, min_by_high, "high").selectExpr(
            "IF(low = lowest, high, low) AS high",
            "lowest AS low",
            "changed OR low != lowest AS changed",
        )
        deduplicated = small_star.groupBy("high", "low").agg(
            F.expr("max(changed) AS changed")
        )
        state, changed_count = materialise_with_metrics(
            deduplicated, "count_if(changed)", replacing=state
        )
    roots = state.selectExpr("low AS node", "low AS component").distinct()
    return state.selectExpr("high AS node", "low AS component").union(roots)


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each bounded chunk of edges with one edge from each node to its minimum reachable node."""
    for chunk in batched(batches, _MAX_BUFFERED_BATCHES):
        edges = pa.Table.from_batches(chunk)
        ids, indices = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        root_ids = ids[find_min_reachable_nodes(len(ids), indices.reshape(2, -1))]
        yield pa.record_batch(
            {"high": ids[ids != root_ids], "low": root_ids[ids != root_ids]}
        )


def find_min_reachable_nodes(size: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the minimum reachable node for nodes 0 to ``size - 1``, given a 2 x N array of edge endpoints."""
    roots = np.arange(size)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots


def compute_descendant_totals(links: DataFrame) -> DataFrame:
    """Compute ``children``, ``descendants`` and ``height`` for each ``node`` that another node links to.

    Each ``node`` links to a single ``target``. Every iteration propagates a node's running totals to
    more distant ancestors. Only nodes in cycles never converge, so they are computed separately.
    """
    links = links.filter("node != target")
    parents = (
        links.groupBy("target")
        .count()
        .toDF("node", "children")
        .join(links, "node", "left")
    )
    initial_state = parents.selectExpr("*", "children AS descendants", "1L AS height")
    state, cycle_node_count = _iterate_until_converged(initial_state, _propagate_totals)
    totals = state.filter("NOT moved").select(
        "node", "children", "descendants", "height"
    )
    if cycle_node_count:
        cycle_nodes = state.filter("moved").select("node", "children")
        totals = totals.unionByName(_compute_cycle_totals(cycle_nodes, links, totals))
    return totals.selectExpr("node", "children", "descendants", "int(height) AS height")


def _propagate_totals(state: DataFrame, reach: int) -> DataFrame:
    """Run one iteration of propagating totals to ancestors.

    On input, a node's totals cover ``reach`` levels and its ``target`` is that many links above it.
    """
    with_ancestors = state.selectExpr("*", "array(node) AS owners")
    next_ancestors = state.selectExpr("node AS target", "target AS beyond")
    for _ in range(_MAX_GROWTH_FACTOR - 1):
        with_ancestors = lookup(with_ancestors, next_ancestors, "target").selectExpr(
            "* EXCEPT (target, beyond, owners)",
            "beyond AS target",
            "array_append(owners, target) AS owners",
        )
    return (
        with_ancestors.selectExpr(
            "* EXCEPT (node, owners)", "posexplode(owners) AS (step, node)"
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.expr("max(IF(step = 0, children, NULL)) AS children"),
            F.expr("max(IF(step = 0, target, NULL)) AS target"),
            F.expr("try_sum(descendants) AS descendants"),
            F.expr(f"max(height + step * {reach}L) AS height"),
            F.expr(f"max(step) = {_MAX_GROWTH_FACTOR - 1} AS moved"),
        )
    )


def _find_cycle_positions(links: DataFrame) -> DataFrame:
    """Return the minimum node of each node's cycle as ``loop`` and the hops to it as ``place``.

    Every link must be part of a cycle.
    """
    state = materialise(
        links.selectExpr("node", "target", "struct(node AS loop, 0L AS place) AS seen")
    )
    reach, mismatches = 1, True
    while mismatches:
        successors = state.selectExpr(
            "node AS target", "target AS beyond", "seen AS next"
        )
        next_state = state
        for step in range(1, _MAX_GROWTH_FACTOR):
            next_state = next_state.join(successors, "target").selectExpr(
                "node",
                "beyond AS target",
                f"least(seen, struct(next.loop AS loop, next.place + {step * reach} AS place)) AS seen",
                "seen.loop != next.loop AS disagrees",
            )
        state, mismatches = materialise_with_metrics(
            next_state, "count_if(disagrees)", replacing=state
        )
        reach *= _MAX_GROWTH_FACTOR
    return state.selectExpr("node", "seen.*")


def _compute_cycle_totals(
    cycle_nodes: DataFrame, links: DataFrame, tree_totals: DataFrame
) -> DataFrame:
    """Compute totals for nodes in cycles from the totals of their attached subtrees.

    Nodes that enter the cycle at a greater ``place`` reach a cycle node directly; the others wrap around.
    """
    incoming_links = lookup(
        links, cycle_nodes.selectExpr("node AS target"), "target", "left_semi"
    )
    subtree_totals = (
        incoming_links.join(cycle_nodes, "node", "left_anti")
        .join(tree_totals, "node", "left")
        .groupBy("target")
        .agg(
            F.expr("sum(1 + ifnull(descendants, 0))"),
            F.expr("max(1 + ifnull(height, 0))"),
        )
        .toDF("node", "tree_size", "tree_height")
    )
    positioned_nodes = materialise(
        cycle_nodes.join(_find_cycle_positions(links.join(cycle_nodes, "node")), "node")
        .join(subtree_totals, "node", "left")
        .selectExpr(
            "node",
            "children",
            "loop",
            "place",
            f"place DIV {LOOP_STRETCH} AS stretch",
            "1 + ifnull(tree_size, 0) AS size",
            "place + ifnull(tree_height, 0) AS depth",
        )
    )
    cycle_window = Window.partitionBy("loop")
    preceding_rows = (Window.unboundedPreceding, -1)
    segment_totals = (
        positioned_nodes.groupBy("loop", "stretch")
        .agg(
            F.expr("count(*) AS length"),
            F.expr("sum(size) AS size"),
            F.expr("max(depth) AS depth"),
        )
        .select(
            "loop",
            "stretch",
            F.sum("length").over(cycle_window).alias("length"),
            F.sum("size").over(cycle_window).alias("total"),
            F.max("depth").over(cycle_window).alias("deepest"),
            F.max("depth")
            .over(cycle_window.orderBy("stretch").rowsBetween(*preceding_rows))
            .alias("far_behind"),
        )
    )
    segment_window = (
        Window.partitionBy("loop", "stretch")
        .orderBy("place")
        .rowsBetween(*preceding_rows)
    )
    return (
        positioned_nodes.withColumn("behind", F.max("depth").over(segment_window))
        .join(segment_totals, ["loop", "stretch"])
        .selectExpr(
            "node",
            "children",
            "total - 1 AS descendants",
            "greatest(deepest, greatest(behind, far_behind) + length) - place AS height",
        )
    )


def find_reachable_sinks(edges: DataFrame) -> DataFrame:
    """Return every sink reachable from each ``node`` as ``target``, with the minimum ``hops`` to it.

    Edges go from ``node`` to ``target``. Non-branching chains are contracted first, which leaves a
    much smaller graph of forks (nodes with multiple targets).
    """
    edges = edges.filter("node != target").select("node", "target")
    successors = materialise(
        edges.groupBy("node").agg(
            F.expr("min(target) AS target"),
            F.expr("min(target) != max(target) AS is_fork"),
        )
    )
    forks = successors.filter("is_fork").select("node")
    chain_paths = materialise(resolve_terminal_nodes(successors.filter("NOT is_fork")))
    fork_edges = (
        lookup(edges, forks, "node", "left_semi")
        .distinct()
        .selectExpr("*", "1 AS hops")
    )
    contracted_edges = union_all(
        [
            chain_paths.selectExpr("*", "false AS from_fork"),
            _extend_paths(fork_edges, chain_paths).selectExpr(
                "node", "target", "hops", "true AS from_fork"
            ),
        ]
    ).filter("target != node")
    flagged_edges = lookup(
        contracted_edges,
        forks.selectExpr("node AS target", "true AS to_fork"),
        "target",
    )
    contracted_edges = materialise(flagged_edges.fillna({"to_fork": False}))

    def filter_edges(condition: str) -> DataFrame:
        return contracted_edges.filter(condition).select("node", "target", "hops")

    from_forks = _find_shortest_paths(
        filter_edges("from_fork AND to_fork"), filter_edges("from_fork AND NOT to_fork")
    )
    through_forks = _compose_paths(
        filter_edges("NOT from_fork AND to_fork"), from_forks
    )
    return union_all(
        [from_forks, through_forks, filter_edges("NOT from_fork AND NOT to_fork")]
    )


def _find_shortest_paths(edges: DataFrame, known: DataFrame) -> DataFrame:
    """Prepend edges to the ``known`` paths until no new or shorter path is found.

    If convergence is slow, edges are composed in pairs (path doubling), provided the self-join stays
    within the growth limit.
    """
    state = None
    for iteration in count(1):
        candidates = union_all(
            [known.selectExpr("*", "hops AS so_far"), _compose_paths(edges, known)]
        )
        shortest = candidates.groupBy("node", "target").agg(
            F.expr("min(hops) AS hops"),
            F.expr("NOT min(hops) <=> min(so_far) AS improved"),
        )
        state, improved_count = materialise_with_metrics(
            shortest, "count_if(improved)", replacing=state
        )
        known = state.drop("improved")
        if not improved_count:
            return known
        if iteration == _PASSES_BEFORE_DOUBLING:
            max_edges = _MAX_GROWTH_FACTOR * edges.count()
        if (
            iteration >= _PASSES_BEFORE_DOUBLING
            and _count_self_join_rows(edges) <= max_edges
        ):
            doubled_edges = _compose_paths(edges, edges).filter("node != target")
            edges = materialise(
                doubled_edges.groupBy("node", "target").agg(F.expr("min(hops) AS hops"))
            )


def _count_self_join_rows(paths: DataFrame) -> float:
    in_degrees = paths.groupBy("target").count().toDF("node", "arriving")
    degrees = in_degrees.join(paths.groupBy("node").count(), "node")
    return degrees.selectExpr("ifnull(sum(double(arriving) * count), 0)").first()[0]


def _compose_paths(paths: DataFrame, onward: DataFrame) -> DataFrame:
    return _extend_paths(paths, onward).filter("moved").drop("moved")
