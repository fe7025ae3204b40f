"""Link near-duplicate embeddings using a pivot-permutation index.

A vector's signature is the ordered list of its nearest pivots, and the vector is added to the inverted lists of
the first few. Within a list, two vectors are a candidate pair if their signatures share enough pivots, and are
linked if their double-precision cosine similarity meets the threshold. Each pair is evaluated only in the first
list that contains both vectors. Pivots are random Gaussian points, ranked by inner product.

Embeddings often share a dominant direction, which would skew them into a few lists, so vectors are mean-centred
before indexing. Centring lowers the similarity of close pairs, and the index is sized to maintain recall despite it.
Lists that are still oversized are split by the next pivot that a pair shares, without losing any candidates.

Lists store compact postings instead of vectors and are searched in tiles of bounded size. A tile fetches full vectors
only for candidates that the postings cannot prune, and returns link counts and a spanning forest rather than pairs.
Identical vectors are deduplicated first. Large, dense clusters skip pairwise comparison: by the triangle inequality,
all vectors within half the threshold angle of a centroid (the cluster's core) are linked to each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import isqrt, sqrt
from statistics import NormalDist, fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from doorplate.llm.postings import PostingFormat
from doorplate.llm.texts import prefix_sums
from doorplate.llm.vectors import normalize_rows
from doorplate.operators.graphs import connected_components, find_min_reachable_nodes
from doorplate.operators.joins import broadcast_keys_if_small, lookup
from doorplate.session import short_lived_shuffles, task_count
from doorplate.sources.storage import (
    materialise,
    materialise_with_metrics,
    release_materialised,
)

_IS_VALID_EMBEDDING = "exists(embedding, x -> x != 0) AND forall(embedding, x -> ifnull(abs(x) < double('inf'), false))"
_DIGEST = "struct(xxhash64(embedding) AS high, xxhash64(1, embedding) AS low) AS digest"
_TILE_KEY = ("list", "sublist", "left", "right")
_ASSIGNMENT_KEY = (*_TILE_KEY, "cell", "node")
_NO_CORE = _WHOLE_LIST = -1
_FEWEST_PIVOTS, _MOST_PIVOTS = 256, 32_768
_MAX_BATCH_ELEMENTS = 2**22
_CLUSTER_WITNESSES, _MEAN_WITNESSES = 4, 100


@dataclass(frozen=True)
class PivotIndex:
    """Index settings. ``recall`` is the target recall for pairs exactly at the threshold; it is higher for closer pairs.

    The target holds for any number of ``pivots``, which only affects cost and by default scales with the square root
    of the vector count. ``exact`` puts all vectors in one list, so every pair is compared, tile by tile.
    """

    recall: float = 0.995
    pivots: int | None = None
    exact: bool = False
    tile_rows: int = 1024
    # Number of vectors sampled to estimate the mean and the cluster centroids.
    sample_rows: int = 2048
    seed: int = 0

    def shape(self, num_vectors: int, correlation: float) -> IndexParams:
        """Return the smallest index that meets the recall target for pairs with this cosine after centring."""
        if self.exact:
            return IndexParams(1, 1, 1, 1)
        pivots = self.pivots or min(
            max(3 * isqrt(num_vectors), _FEWEST_PIVOTS), _MOST_PIVOTS
        )
        # A pair is missed if it shares no list or too few pivots. Each case gets half of the false-negative budget.
        miss_budget = (1 - self.recall) / 2
        max_posted = max(pivots // 3, 1)
        num_posted = next(
            (
                n
                for n in range(1, max_posted)
                if _shared_pivot_probabilities(n, pivots, correlation)[0] <= miss_budget
            ),
            max_posted,
        )
        signature_size = min(3 * num_posted, pivots)
        min_shared = sum(
            miss_rate <= miss_budget
            for miss_rate in accumulate(
                _shared_pivot_probabilities(signature_size, pivots, correlation)
            )
        )
        return IndexParams(pivots, signature_size, num_posted, max(min_shared, 1))


class IndexParams(NamedTuple):
    pivots: int
    described_by: int
    posted_to: int
    least_shared: int


def link_near_duplicates(
    vectors: DataFrame, threshold: float = 0.9, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    ``n_links`` counts the other directly linked rows, including exact duplicates. ``component_id`` is the
    minimum id in the connected component, and ``kept`` flags that id. Vectors that are null, empty or zero, or contain
    a null or non-finite value, have no links; others link only to vectors of the same dimension. A row with a null id
    is linked as usual but never kept. Empty input gives empty output, and other columns are ignored.
    """
    input_df = vectors.selectExpr(
        "vec_id", f"IF({_IS_VALID_EMBEDDING}, embedding, NULL) AS embedding"
    )
    with short_lived_shuffles(vectors.sparkSession):
        indexed_df, shape = _index_vectors(input_df, threshold, index)
        tile_links = _verified(
            *_retrieve_candidates(indexed_df, shape, threshold, index.tile_rows),
            indexed_df,
            shape,
            threshold,
        )
    links = tile_links.unionByName(_link_within_cores(indexed_df))
    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    nodes = materialise(
        indexed_df.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components, "node", "left")
        .selectExpr(
            "digest",
            "least_id",
            "copies - 1 + ifnull(links, 0) AS n_links",
            "ifnull(component, node) AS group",
        )
    )
    labelled_nodes = lookup(
        nodes,
        nodes.groupBy("group").agg(F.min("least_id").alias("component_id")),
        "group",
    )
    return (
        lookup(input_df.selectExpr("vec_id", _DIGEST), labelled_nodes, "digest")
        .selectExpr(
            "vec_id",
            "ifnull(n_links, 0) AS n_links",
            "ifnull(component_id, vec_id) AS component_id",
        )
        .selectExpr("*", "ifnull(vec_id = component_id, false) AS kept")
    )


def _index_vectors(
    df: DataFrame, threshold: float, index: PivotIndex
) -> tuple[DataFrame, IndexParams]:
    """Return each distinct valid vector with its ``node`` id and signature, along with the index parameters."""
    distinct_df, count = materialise_with_metrics(
        df.dropna(subset="embedding")
        .groupBy("embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
        .selectExpr("monotonically_increasing_id() AS node", _DIGEST, "*")
    )
    landmarks = _find_dense_clusters(distinct_df, count, threshold, index)
    min_variance = min((1 - mean @ mean for _, mean in landmarks.values()), default=1)
    shape = index.shape(count, 1 - (1 - threshold) / min_variance)
    indexed_df = materialise(
        distinct_df.repartition(task_count(df.sparkSession), "node").mapInArrow(
            partial(
                _index_batches,
                shape,
                index.seed,
                df.sparkSession.sparkContext.broadcast(landmarks),
                threshold,
            ),
            f"{distinct_df.schema.toDDL()}, pivots array<bigint>, core int, posting binary",
        )
    )
    release_materialised(distinct_df)
    return indexed_df, shape


def _retrieve_candidates(
    described: DataFrame, shape: IndexParams, threshold: float, tile_rows: int
) -> tuple[DataFrame, int]:
    """Return the distinct tile assignments of vectors that have a candidate in that tile, and their count."""

    def select_candidate_assignments(tile: pa.Table) -> pa.Table:
        return tile.select(_ASSIGNMENT_KEY).take(
            np.unique(_candidates(tile, shape, threshold))
        )

    tiles = _group_by_tile(_assign_tiles(described, shape, tile_rows))
    return materialise_with_metrics(
        tiles.applyInArrow(
            select_candidate_assignments,
            ", ".join(f"{name} bigint" for name in _ASSIGNMENT_KEY),
        )
    )


def _verified(
    seats: DataFrame,
    count: int,
    described: DataFrame,
    shape: IndexParams,
    threshold: float,
) -> DataFrame:
    """Join the vectors to their tile assignments and verify each tile's candidates by exact cosine similarity."""
    vectors = described.select("node", "copies", "embedding", "posting")
    tiles = _group_by_tile(
        vectors.join(
            broadcast_keys_if_small(seats, count * len(_ASSIGNMENT_KEY)), "node"
        )
    )
    schema = "node bigint, links bigint, root bigint"
    tile_links = materialise(
        tiles.applyInArrow(
            lambda tile: _link_within_tile(tile, shape, threshold), schema
        )
    )
    release_materialised(seats)
    return tile_links


def _group_by_tile(assignments: DataFrame) -> GroupedData:
    return assignments.repartition(
        task_count(assignments.sparkSession), *_TILE_KEY
    ).groupBy(*_TILE_KEY)


def _unit_vectors(embeddings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group the vectors by dimension and yield each group's row indices and matrix of unit vectors."""
    lengths = embeddings.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = (
            embeddings.take(rows)
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(len(rows), length)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _shared_pivot_probabilities(
    num_nearest: int, pivots: int, correlation: float
) -> np.ndarray:
    """Return the distribution of how many of their ``num_nearest`` pivots two vectors share, modelled as binomial."""
    normal = NormalDist()
    fraction = min(num_nearest / pivots, 0.999)
    cutoff = -normal.inv_cdf(fraction)
    noise_std = sqrt(max(1 - correlation**2, 1e-12))
    products = (-normal.inv_cdf(fraction * (step + 0.5) / 64) for step in range(64))
    p_shared = fmean(
        normal.cdf((correlation * product - cutoff) / noise_std) for product in products
    )
    return np.polynomial.polynomial.polypow([1 - p_shared, p_shared], num_nearest)


def _find_dense_clusters(
    distinct_df: DataFrame, count: int, threshold: float, index: PivotIndex
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each dimension to the dense-cluster centroids of a bounded sample and the mean of its unclustered vectors."""
    fraction = min(2 * index.sample_rows / max(count, 1), 1.0)
    sampled_df = distinct_df.filter(
        F.pmod("digest.high", 2**40) < fraction * 2**40
    ).orderBy("digest.low")
    sample = sampled_df.limit(index.sample_rows).select("embedding").toArrow()
    landmarks = {}
    for _, unit_vectors in _unit_vectors(sample["embedding"].combine_chunks()):
        is_similar = unit_vectors @ unit_vectors.T >= threshold
        cluster_means = []
        unassigned = np.ones(len(unit_vectors), bool)
        for leader in np.argsort(-is_similar.sum(axis=1), kind="stable"):
            members = is_similar[leader] & unassigned
            if members.sum() >= _CLUSTER_WITNESSES:
                cluster_means.append(unit_vectors[members].mean(axis=0))
                unassigned &= ~members
        mean = (
            unit_vectors[unassigned].mean(axis=0)
            if unassigned.sum() >= _MEAN_WITNESSES
            else np.zeros(unit_vectors.shape[1])
        )
        landmarks[len(mean)] = (
            normalize_rows(np.reshape(cluster_means, (-1, len(mean)))),
            mean,
        )
    return landmarks


def _index_batches(
    shape: IndexParams,
    seed: int,
    landmarks: Broadcast,
    threshold: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each vector's nearest ``pivots`` in order, its cluster ``core`` (if any) and its encoded ``posting``."""
    half_angle_cosine = sqrt((1 + threshold) / 2) + 1e-9
    pivot_matrix = np.empty((0, 0))
    num_pivots = shape.pivots
    for batch in batches:
        for all_rows, all_unit_vectors in _unit_vectors(batch["embedding"]):
            length = all_unit_vectors.shape[1]
            centroids, mean = landmarks.value.get(length, ((), 0))
            if len(pivot_matrix) != length:
                pivot_matrix = np.random.default_rng(seed).standard_normal(
                    (length, num_pivots), np.float32
                )
            chunk_size = max(_MAX_BATCH_ELEMENTS // num_pivots, 1)
            for start in range(0, len(all_rows), chunk_size):
                rows = all_rows[start : start + chunk_size]
                unit_vectors = all_unit_vectors[start : start + chunk_size]
                negated_scores = -(
                    (unit_vectors - mean).astype(np.float32) @ pivot_matrix
                )
                nearest = np.argpartition(negated_scores, shape.described_by - 1)[
                    :, : shape.described_by
                ]
                nearest = np.take_along_axis(
                    nearest, np.take_along_axis(negated_scores, nearest, 1).argsort(), 1
                )
                core = np.full(len(rows), _NO_CORE)
                if len(centroids):
                    similarities = unit_vectors @ centroids.T
                    core = np.where(
                        similarities.max(axis=1) >= half_angle_cosine,
                        similarities.argmax(axis=1),
                        core,
                    )
                offsets = prefix_sums(np.full(len(rows), shape.described_by))
                signatures = pa.ListArray.from_arrays(
                    offsets, nearest.ravel() + length * num_pivots
                )
                postings = PostingFormat(length, num_pivots, shape.described_by).encode(
                    unit_vectors - mean, nearest
                )
                columns = [
                    *batch.take(rows).columns,
                    signatures,
                    pa.array(core, pa.int32()),
                    postings,
                ]
                yield pa.record_batch(
                    columns, [*batch.column_names, "pivots", "core", "posting"]
                )


def _build_postings(
    described: DataFrame, shape: IndexParams, tile_rows: int
) -> DataFrame:
    """Explode each vector into its inverted lists, splitting oversized lists into one ``sublist`` per additional pivot.

    The lowest additional pivot that a candidate pair shares is among the lowest few of both, so only those are used.
    A list is split only when that replicates each vector fewer times than tiling it would.
    """
    postings = described.selectExpr(
        "*", f"explode(slice(pivots, 1, {shape.posted_to})) AS list"
    )
    num_split_pivots = shape.described_by - shape.least_shared + 1
    list_sizes = (
        postings.filter(f"core = {_NO_CORE} AND {shape.least_shared} > 1")
        .groupBy("list")
        .count()
    )
    oversized_lists, count = materialise_with_metrics(
        list_sizes.filter(F.col("count") > num_split_pivots * tile_rows)
    )
    sublists_sql = f"nvl2(count, slice(sort_array(array_remove(pivots, list)), 1, {num_split_pivots}), array({_WHOLE_LIST}L))"
    return postings.join(
        broadcast_keys_if_small(oversized_lists, count), "list", "left"
    ).selectExpr("*", f"explode({sublists_sql}) sublist")


def _assign_tiles(
    described: DataFrame, shape: IndexParams, tile_rows: int
) -> DataFrame:
    """Partition each list into cells by core and shard, and assign each posting to its cell's tiles (cell pairs)."""
    postings = _build_postings(described, shape, tile_rows)
    list_key = ["list", "sublist"]
    shard_counts = postings.groupBy(*list_key, "core").agg(
        F.expr(f"int(ceil(count(*) / {tile_rows})) AS shards")
    )
    layout, layout_size = materialise_with_metrics(
        shard_counts.groupBy(*list_key).agg(
            F.expr("map_from_entries(collect_list(struct(core, shards))) AS shards")
        ),
        "sum(1 + size(shards))",
    )
    return (
        postings.join(broadcast_keys_if_small(layout, layout_size), list_key)
        .selectExpr(
            "* EXCEPT (shards)",
            "shiftleft(bigint(core), 32) + pmod(xxhash64(node), shards[core]) AS cell",
            "explode(shards) AS (other_core, other_shards)",
        )
        .filter(f"core = {_NO_CORE} OR core != other_core")
        .selectExpr("*", "explode(sequence(0, other_shards - 1)) AS other_shard")
        .withColumn("other", F.expr("shiftleft(bigint(other_core), 32) + other_shard"))
        .selectExpr(
            *list_key,
            "least(cell, other) AS left",
            "greatest(cell, other) AS right",
            "cell",
            "node",
            "posting",
        )
    )


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, pivot_mask: np.ndarray
) -> np.ndarray:
    """Count the pivots in ``pivot_mask`` that each left signature shares with each right signature."""
    membership = np.zeros((len(pivot_mask), len(right)), np.uint8)
    membership[right, np.arange(len(right))[:, None]] = pivot_mask[right]
    return sum(membership[pivots] for pivots in left.T)


def _candidates(tile: pa.Table, shape: IndexParams, threshold: float) -> np.ndarray:
    """Return the row pairs that belong to this tile, share enough pivots and pass the distance lower-bound check."""
    list_id, sublist, left_cell, right_cell = (
        tile[name][0].as_py() for name in _TILE_KEY
    )
    length, list_pivot = divmod(list_id, shape.pivots)
    postings = PostingFormat(length, shape.pivots, shape.described_by).decode(
        tile["posting"]
    )
    left, right = (
        np.flatnonzero(tile["cell"].to_numpy() == cell)
        for cell in (left_cell, right_cell)
    )
    pivots, signatures = np.unique(postings.pivots, return_inverse=True)
    signatures = signatures.reshape(len(tile), -1)
    prefixes = signatures[:, : shape.posted_to]
    is_candidate = (
        _count_shared_pivots(signatures[left], signatures[right], np.ones(len(pivots)))
        >= shape.least_shared
    )
    is_candidate &= (
        _count_shared_pivots(prefixes[left], prefixes[right], pivots < list_pivot) == 0
    )
    if sublist != _WHOLE_LIST:
        is_earlier_pivot = (pivots < sublist % shape.pivots) & (pivots != list_pivot)
        is_candidate &= (
            _count_shared_pivots(signatures[left], signatures[right], is_earlier_pivot)
            == 0
        )
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if left_cell == right_cell else is_candidate
    )
    max_distance = sqrt(max(2 - 2 * threshold, 0))
    return _filter_pairs(
        np.stack([left[rows], right[columns]]),
        length,
        lambda batch: postings.least_distances(batch) <= max_distance,
    )


def _filter_pairs(
    pairs: np.ndarray, length: int, predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the pairs that satisfy ``predicate``, evaluated in bounded batches sized for vectors of this length."""
    batches = np.array_split(
        pairs, 1 + pairs.size * length // _MAX_BATCH_ELEMENTS, axis=1
    )
    return pairs[:, np.concatenate([predicate(batch) for batch in batches])]


def _link_within_tile(tile: pa.Table, shape: IndexParams, threshold: float) -> pa.Table:
    """Return the linked row count and spanning-tree ``root`` of each vector that has links in the tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    ((_, unit_vectors),) = _unit_vectors(tile["embedding"].combine_chunks())
    pairs = _candidates(tile, shape, threshold)
    pairs = _filter_pairs(
        pairs,
        unit_vectors.shape[1],
        lambda batch: np.einsum("ij,ij->i", *unit_vectors[batch]) >= threshold,
    )
    link_counts = np.bincount(
        pairs.ravel(), copies[pairs[::-1].ravel()], len(nodes)
    ).astype(np.int64)
    roots = nodes[find_min_reachable_nodes(len(nodes), pairs)]
    return pa.table({"node": nodes, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _link_within_cores(described: DataFrame) -> DataFrame:
    """Return the links within each cluster core, with the same schema as the tile results."""
    members = described.filter(f"core != {_NO_CORE}").selectExpr(
        "node", "copies", "core", "size(embedding) AS size"
    )
    cores = members.groupBy("core", "size").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return lookup(members, cores, ["core", "size"]).selectExpr(
        "node", "total - copies AS links", "root"
    )
