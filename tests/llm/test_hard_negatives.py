from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from doorplate.llm import hard_negatives, jobs
from doorplate.llm.hard_negatives import (
    Points,
    SearchPlan,
    mine_hard_negatives,
    rank_candidates_by_bound,
    search_top_k,
)
from doorplate.session import create_literal_df
from tests.expected import assert_rows_equal, assert_tables_equal, connect


def table(spark, rows):
    return create_literal_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )


def brute_force_negatives(rows, is_anchor):
    points = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    for i, (anchor_id, anchor_vector, anchor_label) in enumerate(points):
        if is_anchor(anchor_id):
            candidates = points[:i] + points[i + 1 :]
            ranked = sorted(
                (-math.sumprod(anchor_vector, vector), vec_id, label == anchor_label)
                for vec_id, vector, label in candidates
            )
            for positive_score, positive_id in [
                (-score, vec_id) for score, vec_id, same_label in ranked if same_label
            ][:5]:
                negatives = [
                    (n, -s)
                    for s, n, same_label in ranked
                    if not same_label
                    and 30 * positive_score <= -100 * s <= 90 * positive_score
                ]
                yield from (
                    (anchor_id, positive_id, rank, n, positive_score, s)
                    for rank, (n, s) in enumerate(negatives[:10], 1)
                )


def test_job_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    expected = pa.table(connect(data_dir).sql(jobs.HARD_NEGATIVES_SQL))
    assert len(expected) == 1000
    assert_tables_equal(jobs.training_triples(spark, data_dir), expected)


def test_ties_duplicates_and_label_skew_across_blocks_and_waves_match_brute_force(
    spark,
):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-4, 5, (1500, 4)) * rng.choice([1, 3], (1500, 1)) / 256
    vectors[rng.random(1500) < 1 / 3] = [3 / 256, 1 / 256, 0, 0]
    labels = np.maximum(rng.integers(-3, 6, 1500), 0)
    rows = list(zip(rng.permutation(1500).tolist(), vectors.tolist(), labels.tolist()))
    plan = SearchPlan(tile_numbers=80, anchors_per_cluster=8, sample_rows=40)
    triples = mine_hard_negatives(
        table(spark, rows), F.expr("vec_id % 15 = 0"), plan=plan
    )
    assert_rows_equal(
        triples, brute_force_negatives(rows, lambda vec_id: vec_id % 15 == 0)
    )


def test_wave_size_is_capped_and_each_shard_is_visited_once():
    waves = list(hard_negatives._iter_shard_waves(600, widest=200))
    assert list(map(len, waves)) == [8, 56, 200, 200, 136]
    assert [shard for wave in waves for shard in wave] == list(range(600))


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1.0, 0.5], 0)] * 2 + [
        (2, [0.0, 0.0], 0),
        (3, [-1.0, 0.0], 0),
        (-4, [0.7, 0.1], 1),
    ]
    valid_rows += [
        (5, [0.0, 0.0], 2),
        (6, [4e6 + 0.01, 0.3], 3),
        (7, [4e6 + 0.02, 0.1], 3),
        (8, [2e6 + 0.01, 0.7], 4),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 0.0],
        [math.inf, 0.0],
        [1e300, 0.0],
        [0.5] * 50_000,
    ]
    invalid_rows = [
        (None, [0.7, 0.0], 1),
        (9, [0.7, 0.0], None),
        *((10, vector, 1) for vector in invalid_vectors),
    ]
    df = table(spark, valid_rows + invalid_rows).selectExpr(
        "*", *(f"'theirs' AS {n}" for n in ("node", "id", "x", "rank"))
    )
    expected = list(brute_force_negatives(valid_rows, lambda _: True))
    assert max(row[-1] for row in expected) > 2**53
    assert_rows_equal(mine_hard_negatives(df, F.expr("node = 'theirs'")), expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0), (3, [0.5], 1)], [(0, [1.0], 0), (1, [0.5], 0)]]
)
def test_returns_no_triples_for_empty_input_no_anchors_or_single_label(spark, rows):
    assert mine_hard_negatives(table(spark, rows), F.expr("vec_id = 0")).collect() == []


def test_upper_bound_holds_and_stops_search_early_on_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(50, 32))[np.arange(20_000) % 50]
    vectors = np.floor(
        256
        * (centroids + 0.1 * rng.normal(size=centroids.shape))
        * rng.uniform(0.5, 1, (20_000, 1))
    )
    candidates = Points.of(np.arange(20_000), rng.integers(0, 3, 20_000), vectors)
    anchors = candidates.take(np.arange(0, 1000, 50))
    order, bounds = rank_candidates_by_bound(anchors, candidates)
    exact_scores = anchors.scores(candidates)
    assert (exact_scores[:, order] <= anchors.lengths[:, None] * bounds).all() and (
        np.diff(bounds) <= 0
    ).all()

    original_scores, score_blocks = Points.scores, []
    monkeypatch.setattr(
        Points,
        "scores",
        lambda *args: score_blocks.append(original_scores(*args)) or score_blocks[-1],
    )
    *_, top_scores = search_top_k(
        anchors,
        np.zeros((20, 1), int),
        np.full((20, 1), 2**60),
        candidates,
        10,
        same_label=False,
    )
    negative_scores = np.where(
        anchors.labels[:, None] != candidates.labels, exact_scores, 0
    )
    assert np.array_equal(
        top_scores.reshape(20, 10), -np.sort(-negative_scores)[:, :10]
    )
    assert sum(block.size for block in score_blocks) < exact_scores.size / 20
