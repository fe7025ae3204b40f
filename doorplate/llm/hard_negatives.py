"""Mine hard negatives by exact search over candidate lists shared by clusters of anchors (Abuzaid et al. 2019).

Anchors are clustered by direction. If all members lie within an angle b of their centroid, and a candidate x lies
at an angle a from it, a member's score with x is at most its own norm times ``|x| cos(max(a - b, 0))``.
Candidates are sorted by this upper bound once per cluster. Each member scans the list and stops early once the
bound falls below its minimum acceptable score. Clustering therefore affects cost, but never the result.

Candidates are partitioned into shards and anchors into blocks of neighbouring clusters; a task processes one of each.
Both are partitioned by row, so a very common label or a large group of duplicates causes no skew. Shards are processed
in waves that grow eightfold until a wave shuffles a few times the table's row count; only one wave is on disk at a
time. Each wave uses earlier scores as lower bounds, so its scans stop sooner and it returns only improvements.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.llm.texts import prefix_sums
from doorplate.llm.vectors import (
    as_matrix,
    normalize_rows,
    is_valid_vector,
    infer_dimension,
)
from doorplate.session import create_literal_df, short_lived_shuffles, task_count
from doorplate.sources.storage import (
    materialise,
    materialise_with_metrics,
    release_materialised,
)

_MATCH_SCHEMA = (
    "node bigint, band bigint, other_node bigint, other_id bigint, score bigint"
)
_INTEGER_TYPES = {"tinyint": 2**7, "smallint": 2**15, "int": 2**31}
_MAX_NORM = 2**31 - 1
_MAX_SCORE = _MAX_NORM**2
_WAVE_GROWTH = 8
_WALKERS = 256
_FIRST_STEP = 128
_LONGEST_STEP = 4096
# Added to a cluster's angle and to every cosine, so that rounding cannot make a bound too low.
_EPSILON = 1e-6


@dataclass(frozen=True)
class SearchPlan:
    """Settings that control how the search is partitioned. None of them affects the result."""

    # Approximate number of candidate vector elements per task. The same limit applies to anchors.
    tile_numbers: int = 2**23
    anchors_per_cluster: int = 32
    # Waves stop growing once they shuffle this many rows per input row.
    copies_per_wave: int = 4
    # Number of anchors sampled to fit the centroids. Every anchor is then assigned to its nearest centroid.
    sample_rows: int = 8192
    most_clusters: int = 1024
    iterations: int = 5


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    scale: int = 256,
    plan: SearchPlan = SearchPlan(),
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    The input needs ``vec_id``, ``embedding`` and an integer ``label``; other columns are used only by ``is_anchor``.
    Elements are quantised to ``floor(scale * x)`` and scores are exact inner products. Rows rank by descending score,
    then ascending id. An anchor's positives are the top other rows with its label. Each positive is paired with the top
    rows of other labels that score within ``band`` percent of its score, so a positive that scores below 0 gets none.

    A row is excluded if its id, label or vector is null, or if the vector contains a null or non-finite value,
    differs from the most common dimension, or is large enough for its scores to overflow. Duplicate rows count
    separately and may be each other's positives. The result is empty with no rows, no anchors or a single label.
    """
    search = _NeighbourSearch(vectors, is_anchor, scale, plan)
    anchors = search.anchors()
    unbounded_anchors = anchors.selectExpr(
        "*", f"array(-{_MAX_SCORE}L) AS lows", f"array({_MAX_SCORE}L) AS highs"
    )
    positives = search.first_rows(
        unbounded_anchors, num_positives, same_label=True
    ).filter("score >= 0")
    positives = positives.selectExpr(
        "node", "rank - 1 AS band", "other_id AS positive_id", "score AS positive_score"
    )

    def build_bounds_sql(percent: int, rounding_offset: int, default: int) -> str:
        bound_sql = f"(cast(get(scores, band) AS decimal(25)) * {percent} + {rounding_offset}) DIV 100"
        return f"transform(sequence(0, {num_positives - 1}), band -> ifnull({bound_sql}, {default}))"

    bands = (
        positives.groupBy("node")
        .agg(F.expr("sort_array(collect_list(positive_score), false) AS scores"))
        .selectExpr(
            "node",
            f"{build_bounds_sql(band[0], 99, 1)} AS lows",
            f"{build_bounds_sql(band[1], 0, 0)} AS highs",
        )
    )
    negatives = search.first_rows(
        anchors.join(bands, "node"), num_negatives, same_label=False
    )
    positive_pairs = positives.join(
        anchors.selectExpr("node", "id AS anchor_id"), "node"
    )
    return negatives.join(positive_pairs, ["node", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "other_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class _NeighbourSearch:
    """Top-k search over the valid rows, each given a unique ``node`` id and a quantised integer ``vector``."""

    def __init__(
        self, vectors: DataFrame, is_anchor: Column, scale: int, plan: SearchPlan
    ):
        labelled_df = vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL")
        dimension = infer_dimension(labelled_df)
        squared_norm_bound = f"aggregate(embedding, 0D, (sum, x) -> sum + pow(abs({scale} * double(x)) + 1, 2))"
        quantised_df, count, self._anchor_count, max_magnitude = (
            materialise_with_metrics(
                labelled_df.filter(
                    is_valid_vector(dimension)
                    & F.expr(f"{squared_norm_bound} < {_MAX_SCORE}")
                ).select(
                    F.monotonically_increasing_id().alias("node"),
                    F.expr("bigint(vec_id) AS id"),
                    F.expr("bigint(label) AS label"),
                    F.expr(
                        f"transform(embedding, x -> int(floor({scale} * double(x)))) AS vector"
                    ),
                    is_anchor.alias("is_anchor"),
                ),
                "count(*)",
                "count_if(is_anchor)",
                "max(greatest(array_max(vector), ~array_min(vector)))",
            )
        )
        narrowest_type = next(
            name for name, limit in _INTEGER_TYPES.items() if max_magnitude < limit
        )
        self._rows = quantised_df.withColumn(
            "vector", F.col("vector").cast(f"array<{narrowest_type}>")
        )
        self._plan = plan
        self._tile_rows = max(plan.tile_numbers // dimension, 1)
        self._shards = max(ceil(count / self._tile_rows), _WAVE_GROWTH)
        self._blocks = max(ceil(self._anchor_count / self._tile_rows), 1)
        rows_per_shard = max(
            self._anchor_count + self._blocks * count // self._shards, 1
        )
        self._widest_wave = max(
            plan.copies_per_wave * count // rows_per_shard, _WAVE_GROWTH
        )

    def anchors(self) -> DataFrame:
        """Return the anchors with their ``cluster`` and ``block``. A cluster larger than a block spans several."""
        spark, plan = self._rows.sparkSession, self._plan
        anchors = self._rows.filter("is_anchor").drop("is_anchor")
        sampled_df = anchors.sample(
            min(2 * plan.sample_rows / max(self._anchor_count, 1), 1.0), seed=0
        )
        sample = (
            sampled_df.orderBy(F.xxhash64("node"))
            .limit(plan.sample_rows)
            .select("vector")
            .toArrow()["vector"]
        )
        num_clusters = min(
            ceil(self._anchor_count / plan.anchors_per_cluster), plan.most_clusters
        )
        centroids = (
            _fit_centroids(as_matrix(sample), num_clusters, plan.iterations)
            if len(sample)
            else None
        )

        def find_nearest_centroid(vectors: pa.Array) -> pa.Array:
            return pa.array(
                (as_matrix(vectors).astype(np.float32) @ centroids.T).argmax(axis=1)
            )

        cluster = (
            F.lit(0)
            if centroids is None
            else F.arrow_udf(find_nearest_centroid, "bigint")("vector")
        )
        clustered_df = materialise(
            anchors.withColumn("cluster", cluster.cast("bigint"))
        )
        cluster_sizes = sorted(clustered_df.groupBy("cluster").count().collect())
        layout_rows = [
            (*size, offset)
            for size, offset in zip(
                cluster_sizes, prefix_sums([n for _, n in cluster_sizes]).tolist()
            )
        ]
        layout = create_literal_df(
            spark, layout_rows, "cluster bigint, members bigint, before bigint"
        )
        return clustered_df.join(F.broadcast(layout), "cluster").selectExpr(
            *clustered_df.columns,
            f"int((before + pmod(xxhash64(node), members)) DIV {self._tile_rows}) AS block",
        )

    def first_rows(self, anchors: DataFrame, keep: int, same_label: bool) -> DataFrame:
        """Return the top ``keep`` matches, with ``rank``, per anchor and score ``band`` (``lows`` to ``highs``)."""
        rank = F.expr(
            "row_number() OVER (PARTITION BY node, band ORDER BY score DESC, other_id, other_node)"
        )
        top_matches = None
        for wave in _iter_shard_waves(self._shards, self._widest_wave):
            wave_matches = self._walk_shards(
                (
                    anchors
                    if top_matches is None
                    else _tighten_lower_bounds(anchors, top_matches, keep)
                ),
                wave,
                keep,
                same_label,
            )
            merged_matches = (
                wave_matches
                if top_matches is None
                else wave_matches.unionByName(top_matches.drop("rank"))
            )
            with short_lived_shuffles(anchors.sparkSession):
                top_matches, previous_matches = (
                    materialise(
                        merged_matches.withColumn("rank", rank).filter(
                            f"rank <= {keep}"
                        )
                    ),
                    top_matches,
                )
            release_materialised(previous_matches)
        return top_matches

    def _walk_shards(
        self, anchors: DataFrame, wave: range, keep: int, same_label: bool
    ) -> DataFrame:
        replicated_anchors = anchors.selectExpr(
            "*", f"explode(sequence({wave[0]}, {wave[-1]})) AS shard"
        )
        candidates = (
            self._rows.selectExpr(
                "node",
                "id",
                "label",
                "vector",
                f"pmod(hash(node), {self._shards}) AS shard",
            )
            .filter(F.col("shard").between(wave[0], wave[-1]))
            .selectExpr("*", f"explode(sequence(0, {self._blocks - 1})) AS block")
        )
        num_partitions = task_count(anchors.sparkSession)
        left, right = (
            df.select([F.col(name).alias(name) for name in df.columns])
            .repartition(num_partitions, "block", "shard")
            .groupBy("block", "shard")
            for df in (replicated_anchors, candidates)
        )
        return left.cogroup(right).applyInArrow(
            lambda block, shard: _search_tile(block, shard, keep, same_label),
            _MATCH_SCHEMA,
        )


def _iter_shard_waves(num_shards: int, widest: int) -> Iterator[range]:
    start = 0
    while start < num_shards:
        yield (
            wave := range(
                start, min(max(start, 1) * _WAVE_GROWTH, start + widest, num_shards)
            )
        )
        start = wave.stop


def _tighten_lower_bounds(
    anchors: DataFrame, top_matches: DataFrame, keep: int
) -> DataFrame:
    """Raise the lower bound of each band that already has ``keep`` matches to the score of its last match."""
    lower_bounds = (
        top_matches.filter(f"rank = {keep}")
        .groupBy("node")
        .agg(
            F.expr("map_from_entries(collect_list(struct(int(band), score))) AS floors")
        )
    )
    lows = F.expr(
        "transform(lows, (low, band) -> ifnull(try_element_at(floors, band), low))"
    )
    return (
        anchors.join(lower_bounds, "node", "left")
        .withColumn("lows", lows)
        .drop("floors")
    )


def _fit_centroids(
    sample: np.ndarray, num_clusters: int, iterations: int
) -> np.ndarray:
    """Fit centroids using spherical k-means with farthest-point initialisation."""
    unit_vectors = normalize_rows(sample.astype(np.float32))
    seed_rows = []
    max_similarity = np.where(unit_vectors.any(axis=1), -np.inf, np.inf)
    for _ in range(min(num_clusters, len(unit_vectors))):
        seed_rows.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[seed_rows[-1]]
        )
    centroids = unit_vectors[seed_rows]
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (unit_vectors @ centroids.T).argmax(axis=1), unit_vectors)
        centroids = normalize_rows(sums)
    return centroids


class Points(NamedTuple):
    """The rows of a tile in columnar form."""

    nodes: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Points:
        vectors = vectors.astype(float)
        return cls(
            nodes, labels, vectors, np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        )

    def take(self, rows: np.ndarray) -> Points:
        return Points(*(column[rows] for column in self))

    def scores(self, others: Points) -> np.ndarray:
        """Return all pairwise inner products. Doubles are faster, and exact while every sum stays below 2**53."""
        if self.lengths.max() * others.lengths.max() < 2**52:
            return (self.vectors @ others.vectors.T).astype(np.int64)
        return self.vectors.astype(np.int64) @ others.vectors.astype(np.int64).T


def rank_candidates_by_bound(
    members: Points, candidates: Points
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate indices and their upper bounds on a unit-norm member's score, sorted by descending bound."""
    unit_vectors = normalize_rows(members.vectors[members.lengths > 0])
    centroid = normalize_rows(unit_vectors.sum(axis=0))
    angular_radius = (
        np.arccos(np.clip(unit_vectors @ centroid, -1, 1)).max(initial=0) + _EPSILON
    )
    angles = np.arccos(
        np.clip(
            candidates.vectors @ centroid / np.maximum(candidates.lengths, 1), -1, 1
        )
    )
    bounds = candidates.lengths * (
        np.cos(np.maximum(angles - angular_radius, 0)) + _EPSILON
    )
    order = np.argsort(-bounds)
    return order, bounds[order]


def search_top_k(
    members: Points,
    lows: np.ndarray,
    highs: np.ndarray,
    candidates: Points,
    keep: int,
    same_label: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the member, band, candidate and score of each band's top ``keep`` matches. Earlier candidates win ties."""
    order, bounds = rank_candidates_by_bound(members, candidates)
    cutoff_scores = np.where(lows <= highs, lows, np.iinfo(np.int64).max)
    cutoff_rows = np.full(lows.size, len(order))
    list_ids = rows = scores = np.empty(0, np.int64)
    active = np.arange(len(lows))
    start = 0
    batch_size = _FIRST_STEP
    while start < len(order):
        active = active[
            cutoff_scores[active].min(axis=1) <= members.lengths[active] * bounds[start]
        ]
        if not len(active):
            break
        batch_rows = order[start : start + batch_size]
        active_members = members.take(active)
        batch = candidates.take(batch_rows)
        batch_scores = active_members.scores(batch)
        is_eligible = (
            (active_members.labels[:, None] == batch.labels) == same_label
        ) & (active_members.nodes[:, None] != batch.nodes)
        in_band = (batch_scores[:, None] >= cutoff_scores[active, :, None]) & (
            batch_scores[:, None] <= highs[active, :, None]
        )
        member_idx, band, candidate_idx = np.nonzero(in_band & is_eligible[:, None])
        new_matches = np.stack(
            [
                active[member_idx] * lows.shape[1] + band,
                batch_rows[candidate_idx],
                batch_scores[member_idx, candidate_idx],
            ]
        )
        new_matches = new_matches[
            :,
            (new_matches[2] > cutoff_scores.flat[new_matches[0]])
            | (new_matches[1] < cutoff_rows[new_matches[0]]),
        ]

        merged = np.hstack([np.stack([list_ids, rows, scores]), new_matches])
        merged = merged[:, np.lexsort([merged[1], -merged[2], merged[0]])]
        ranks = np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0]) + 1
        list_ids, rows, scores = merged[:, ranks <= keep]
        full_lists, worst_row, worst_score = merged[:, ranks == keep]
        cutoff_rows[full_lists], cutoff_scores.flat[full_lists] = worst_row, worst_score
        start = start + batch_size
        batch_size = min(2 * batch_size, _LONGEST_STEP)
    return *np.divmod(list_ids, lows.shape[1]), rows, scores


def _search_tile(
    block: pa.Table, shard: pa.Table, keep: int, same_label: bool
) -> pa.Table:
    matches = [np.empty((5, 0), np.int64)]
    if len(block) and len(shard):
        block, shard = block.sort_by("cluster"), shard.sort_by(
            [("id", "ascending"), ("node", "ascending")]
        )
        anchors, candidates = (
            Points.of(
                table["node"].to_numpy(),
                table["label"].to_numpy(),
                as_matrix(table["vector"]),
            )
            for table in (block, shard)
        )
        lows = as_matrix(block["lows"])
        highs = as_matrix(block["highs"])
        ids = shard["id"].to_numpy()
        for cluster_rows in np.split(
            np.arange(len(block)),
            np.flatnonzero(np.diff(block["cluster"].to_numpy())) + 1,
        ):
            for member_rows in np.array_split(
                cluster_rows, ceil(len(cluster_rows) / _WALKERS)
            ):
                members = anchors.take(member_rows)
                member, band, row, score = search_top_k(
                    members,
                    lows[member_rows],
                    highs[member_rows],
                    candidates,
                    keep,
                    same_label,
                )
                matches.append(
                    np.stack(
                        [
                            members.nodes[member],
                            band,
                            candidates.nodes[row],
                            ids[row],
                            score,
                        ]
                    )
                )
    return pa.table(
        list(np.hstack(matches)), ["node", "band", "other_node", "other_id", "score"]
    )
