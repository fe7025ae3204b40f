from __future__ import annotations

import numpy as np
import pytest

from doorplate.llm import embeddings, jobs
from doorplate.llm.embeddings import PivotIndex, link_near_duplicates
from doorplate.llm.postings import PostingFormat
from doorplate.session import create_literal_df
from tests.llm.corpora import components, sort_rows


def table(spark, rows):
    return create_literal_df(spark, rows, "vec_id bigint, embedding array<double>")


def l2_normalise(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def sample_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        noise - vectors * np.sum(noise * vectors, axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalise(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            sample_at_cosine(rng, base_vectors[:1000], 0.900001),
            sample_at_cosine(rng, base_vectors[1000:], 0.899999),
        ]
    )
    result = (
        link_near_duplicates(table(spark, enumerate(vectors.tolist())))
        .toArrow()
        .sort_by("vec_id")
    )
    link_counts = result["n_links"].to_numpy().reshape(4, 1000)
    assert (
        link_counts[0].mean() > 0.98
        and (link_counts[0] == link_counts[2]).all()
        and link_counts.max() == 1
    )
    assert not link_counts[1].any() and not link_counts[3].any()


def sample_cone_vectors(rng, count):
    """Sample vectors with mean cosine 0.7, plus an in-cone neighbour at just over 0.9 for each of the first quarter."""
    residuals = l2_normalise(rng.normal(size=(count, 63)))
    residuals = np.vstack(
        [residuals, sample_at_cosine(rng, residuals[: count // 4], 0.667)]
    )
    return np.column_stack(
        [np.full(len(residuals), np.sqrt(0.7)), np.sqrt(0.3) * residuals]
    )


def test_high_recall_on_anisotropic_vectors(spark, tmp_path):
    vectors = sample_cone_vectors(np.random.default_rng(2), 3000)
    table(spark, enumerate(vectors.tolist())).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    link_counts = (
        jobs.embedding_groups(spark, str(tmp_path))
        .toArrow()
        .sort_by("vec_id")["n_links"]
        .to_numpy()
    )
    expected = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (
        link_counts <= expected
    ).all() and link_counts.sum() > 0.98 * expected.sum() > 1400


def test_splitting_posting_lists_preserves_links_and_exact_mode_finds_all(spark):
    vectors = l2_normalise(np.random.default_rng(3).normal(size=(500, 7)))
    approx_options = {"recall": 0.5, "pivots": 16}
    unsplit, split, exact = (
        link_near_duplicates(table(spark, enumerate(vectors.tolist())), index=index)
        .toArrow()
        .sort_by("vec_id")
        for index in (
            PivotIndex(**approx_options),
            PivotIndex(**approx_options, tile_rows=16),
            PivotIndex(exact=True, tile_rows=200),
        )
    )
    assert unsplit == split != exact
    assert (
        exact["n_links"].to_pylist()
        == ((vectors @ vectors.T >= 0.9).sum(axis=1) - 1).tolist()
    )


@pytest.mark.parametrize(
    "index",
    [
        PivotIndex(recall=0.999999, tile_rows=64, sample_rows=200),
        PivotIndex(exact=True),
    ],
)
def test_skewed_clusters_across_many_tiles_match_brute_force(spark, index):
    rng = np.random.default_rng(1)
    hot_centroid, other_centroid = l2_normalise(rng.normal(size=(2, 1, 32)))
    cluster_specs = [
        (hot_centroid, 600, 0.995),
        (hot_centroid, 100, 0.96),
        (other_centroid, 50, 0.97),
    ]
    clusters = [
        sample_at_cosine(rng, centroid.repeat(size, 0), cosine)
        for centroid, size, cosine in cluster_specs
    ]
    vectors = np.vstack(
        [
            *clusters,
            clusters[1][:30],
            other_centroid.repeat(200, 0),
            l2_normalise(rng.normal(size=(300, 32))),
        ]
    )
    adjacency = vectors @ vectors.T >= 0.9
    groups = components(len(vectors), zip(*np.nonzero(np.triu(adjacency))))
    expected = [
        (n, int(adjacency[n].sum()) - 1, min(group), n == min(group))
        for n, group in enumerate(groups)
    ]
    result = link_near_duplicates(
        table(spark, enumerate(vectors.tolist())), index=index
    )
    assert sort_rows(result.collect()) == sort_rows(expected)


@pytest.mark.parametrize(
    ("length", "pivots"), [(1, 1), (7, 16), (64, 257), (769, 100_000)]
)
def test_postings_preserve_pivots_and_give_distance_lower_bounds(length, pivots):
    rng = np.random.default_rng(4)
    vectors = (
        l2_normalise(rng.standard_cauchy((60, length)))
        * np.repeat([2, 1, 0.1, 1e-5, 1e-12, 0], 10)[:, None]
    )
    nearest_pivots = rng.integers(pivots, size=(60, 5))
    pairs = np.stack(np.triu_indices(60))
    posting_format = PostingFormat(length, pivots, 5)
    postings = posting_format.decode(posting_format.encode(vectors, nearest_pivots))
    assert (postings.pivots == nearest_pivots).all()
    assert (
        postings.least_distances(pairs)
        < np.linalg.norm(vectors[pairs[0]] - vectors[pairs[1]], axis=1)
    ).all()


def test_fetches_only_vectors_in_candidate_pairs(spark, monkeypatch):
    fetch_counts = []
    original_verify = embeddings._verified

    def verify_spy(candidates, count, *args):
        fetch_counts.append(count)
        return original_verify(candidates, count, *args)

    monkeypatch.setattr(embeddings, "_verified", verify_spy)
    vectors = sample_cone_vectors(np.random.default_rng(5), 1000)
    linked_count = (
        link_near_duplicates(table(spark, enumerate(vectors.tolist())))
        .filter("n_links > 0")
        .count()
    )
    assert 490 <= linked_count <= fetch_counts[0] < 1.3 * linked_count


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    duplicate_rows = [
        (10, [1.0, 2.0]),
        (10, [1.0, 2.0]),
        (11, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
    ]
    other_rows = [
        (11, [2.0, -1.0]),
        (12, [1.0, 2.0, 0.0]),
        (13, [1.0, 2.0, -0.0]),
        (None, [-1.0, -2.0]),
    ]
    vectors = table(
        spark, [*enumerate(invalid_vectors), *duplicate_rows, *other_rows]
    ).selectExpr("*", "1 AS node", "2 AS kept")
    expected = [(n, 0, n, True) for n in range(len(invalid_vectors))]
    expected += [
        (10, 3, 10, True),
        (10, 3, 10, True),
        (11, 3, 10, False),
        (None, 3, 10, False),
    ]
    expected += [
        (11, 0, 11, True),
        (12, 1, 12, True),
        (13, 1, 12, False),
        (None, 0, None, False),
    ]
    assert sort_rows(link_near_duplicates(vectors).collect()) == sort_rows(expected)


def test_job_matches_brute_force_and_empty_input_returns_no_rows(spark, corpus_dir):
    source_table = (
        spark.read.parquet(f"{corpus_dir}/embeddings.parquet")
        .toArrow()
        .sort_by("vec_id")
    )
    vectors = l2_normalise(np.array(source_table["embedding"].to_pylist()))
    link_counts = (
        jobs.embedding_groups(spark, corpus_dir).toArrow().sort_by("vec_id")["n_links"]
    )
    assert (
        link_counts.to_pylist()
        == ((vectors @ vectors.T >= 0.9).sum(axis=1) - 1).tolist()
    )
    assert link_near_duplicates(table(spark, [])).collect() == []
