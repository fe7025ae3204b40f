"""Compare generic operators with brute-force results on inputs that trigger their large-scale code paths."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import strategies as st

from doorplate.operators import graphs, intervals
from doorplate.session import create_literal_df
from tests.expected import assert_rows_equal


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.mark.parametrize("crowded", [False, True])
def test_join_best_overlap(spark, chance, crowded):
    def make_random_interval():
        start = date(2000, 1, 1) + timedelta(chance.randrange(300))
        bounds = (start, start + timedelta(chance.randrange(-9, 20)))
        return [
            chance.choice([day] * 60 + [None, date.min, date.max]) for day in bounds
        ]

    ranked_intervals = [
        (chance.randrange(6), *make_random_interval(), rank) for rank in range(150)
    ]
    query_intervals = [
        (chance.randrange(7), *make_random_interval()) for _ in range(400)
    ]

    def compute_expected_row(key, query_start, query_end):
        candidates = [row for row in ranked_intervals if row[0] == key]
        overlapping_ranks = [
            rank
            for _, start, end, rank in candidates
            if (not start or not query_end or start <= query_end)
            and (not end or query_start and end >= query_start)
        ]
        return (
            key,
            query_start,
            query_end,
            candidates[0][3],
            min(overlapping_ranks, default=None),
        )

    schema = "key int, start_date date, end_date date"
    ranked_df = create_literal_df(
        spark, ranked_intervals, f"{schema}, rank int"
    ).selectExpr("*", "struct(rank) AS choice")
    joined_df = intervals.join_best_overlap(
        create_literal_df(spark, query_intervals, schema), ranked_df, "key", crowded
    )
    ranks_df = joined_df.selectExpr(
        "key", "start_date", "end_date", "best.rank AS a", "best_overlapping.rank AS b"
    )
    assert_rows_equal(
        ranks_df, [compute_expected_row(*row) for row in query_intervals if row[0] < 6]
    )


def test_with_next_time_crosses_hour_boundaries(spark, chance):
    timestamps = sorted(
        {
            datetime(2025, 1, 1) + timedelta(minutes=chance.randrange(3000))
            for _ in range(200)
        }
    )
    events_df = create_literal_df(
        spark,
        [(key, timestamp) for key in (1, 2) for timestamp in timestamps],
        "key int, at timestamp_ntz",
    )
    expected = [
        (key, *pair)
        for key in (1, 2)
        for pair in zip(timestamps, [*timestamps[1:], None])
    ]
    assert_rows_equal(
        intervals.with_next_time(events_df, "key", "at", "next"), expected
    )


@pytest.fixture
def parents(chance):
    """Return a parent map with a long chain, cycles of several lengths, a hub and random trees, using shuffled IDs."""
    edges = {node: node - 1 for node in range(1, 150)}
    for start, length in [(150, 1), (151, 2), (153, 3), (156, 4), (160, 37)]:
        edges |= {
            start + offset: start + (offset + 1) % length for offset in range(length)
        }
    edges |= {
        node: chance.choice([170, chance.randrange(140, node), node - 1])
        for node in range(200, 500)
    }
    ids = chance.sample(range(-500, 500), 500)
    return {ids[node]: ids[parent] for node, parent in edges.items()}


def path_to_root(parents, node):
    path = [node]
    while path[-1] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_resolve_terminal_nodes(spark, parents):
    paths = [path_to_root(parents, node) for node in parents]
    expected = [
        (
            (path[0], None, None)
            if path[-1] in parents
            else (path[0], path[-1], len(path) - 1)
        )
        for path in paths
    ]
    assert_rows_equal(
        graphs.resolve_terminal_nodes(
            create_literal_df(spark, parents.items(), "node long, target long")
        ),
        expected,
    )


def test_compute_descendant_totals(spark, parents, monkeypatch):
    monkeypatch.setattr(graphs, "LOOP_STRETCH", 8)
    descendant_depths = defaultdict(list)
    for node in parents:
        for depth, ancestor in enumerate(path_to_root(parents, node)[1:], 1):
            descendant_depths[ancestor].append(depth)
    expected = [
        (node, depths.count(1), len(depths), max(depths))
        for node, depths in descendant_depths.items()
    ]
    assert_rows_equal(
        graphs.compute_descendant_totals(
            create_literal_df(spark, parents.items(), "node long, target long")
        ),
        expected,
    )


def bfs_distances(neighbours, start):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def build_adjacency_list(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            neighbours[src].add(dst)
    return dict(neighbours)


def test_connected_components_across_partitions(spark, chance, parents):
    edges = chance.sample(list(parents.items()), len(parents))
    neighbours = build_adjacency_list(edges + [edge[::-1] for edge in edges])
    edges_df = create_literal_df(
        spark, [*edges, (None, 1)], "a long, b long"
    ).repartition(16)
    expected = [(node, min(bfs_distances(neighbours, node))) for node in neighbours]
    assert_rows_equal(graphs.connected_components(edges_df), expected)


def test_find_reachable_sinks(spark, chance, parents):
    nodes = list(parents)
    random_edges = [
        (chance.choice(nodes), chance.choice([*nodes, *range(600, 800)]))
        for _ in range(25)
    ]
    multipath_edges = [
        (node, node + step) for node in range(1000, 1200) for step in (1, 2)
    ]
    edges = [*parents.items(), *random_edges, *multipath_edges, (1100, 1090)]
    neighbours = build_adjacency_list(edges)
    expected = [
        (node, target, hops)
        for node in neighbours
        for target, hops in bfs_distances(neighbours, node).items()
        if target not in neighbours
    ]
    assert_rows_equal(
        graphs.find_reachable_sinks(
            create_literal_df(spark, edges * 2, "node long, target long")
        ),
        expected,
    )


long_strings = st.builds(
    str.__mul__,
    st.text("ABŁ\U0001d538 ", min_size=1, max_size=40),
    st.sampled_from([1, 2, 9]),
)
