from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from doorplate.llm import jobs
from doorplate.llm.whitening import bidiagonalise, fit_whitening, whiten
from doorplate.session import create_literal_df


def table(spark, vectors):
    return create_literal_df(
        spark, enumerate(vectors), "vec_id bigint, embedding array<double>"
    )


def eigenpairs(matrix):
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(matrix.T, bias=True))
    return eigenvalues[::-1], eigenvectors[:, ::-1]


def test_job_matches_covariance_eigendecomposition(spark, corpus_dir):
    embeddings = pq.read_table(f"{corpus_dir}/embeddings.parquet").sort_by("vec_id")
    quantised = np.floor(64 * np.array(embeddings["embedding"].to_pylist())).astype(
        np.int64
    )
    eigenvalues, eigenvectors = eigenpairs(quantised)
    expected = (
        (quantised - quantised.mean(axis=0))
        @ eigenvectors[:, :32]
        / np.sqrt(eigenvalues[:32])
    )

    result = jobs.whitened_embeddings(spark, corpus_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    rows = result.orderBy("vec_id", "component").toArrow()
    actual = {
        name: rows[name].to_numpy().reshape(len(quantised), 32)
        for name in rows.column_names
    }
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(quantised)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(quantised) * quantised - quantised.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.abs(actual["whitened"] * signs - expected).max() < 1e-10
    assert (
        np.abs(actual["explained"] / (eigenvalues[:32] / eigenvalues.sum()) - 1).max()
        < 1e-12
    )
    assert 0 < actual["identity_error"].max() < 1e-12


@pytest.mark.parametrize(
    "spectrum", [0.8 ** np.arange(200) + 1e-3, np.repeat([3.0, 2, 0.1], [3, 4, 193])]
)
def test_bidiagonalise_gives_orthonormal_bases_and_stops_when_top_singular_values_converge(
    spectrum,
):
    rng = np.random.default_rng(0)
    matrix = (
        np.linalg.qr(rng.normal(size=(300, 200)))[0]
        * spectrum
        @ np.linalg.qr(rng.normal(size=(200, 200)))[0]
    )

    def compute_products(coefficients):
        u = matrix @ coefficients
        return u @ u, u @ matrix

    bidiagonal, right_basis = bidiagonalise(
        compute_products, 200, 6, np.sum(matrix**2), rng
    )
    left_basis = matrix @ right_basis.T @ np.linalg.inv(bidiagonal)
    assert len(bidiagonal) < 50 and np.array_equal(
        bidiagonal, np.triu(np.tril(bidiagonal, 1))
    )
    assert np.allclose(
        right_basis @ right_basis.T, np.eye(len(bidiagonal))
    ) and np.allclose(left_basis.T @ left_basis, np.eye(len(bidiagonal)))
    assert np.allclose(
        np.linalg.svd(bidiagonal)[1][:6], spectrum[:6], rtol=1e-12, atol=0
    )


def test_rank_deficient_input_with_large_mean_and_invalid_vectors(spark):
    rng = np.random.default_rng(1)
    valid_vectors = rng.integers(-9, 9, (40, 3)) @ rng.integers(-3, 3, (3, 8)) + 1e12
    valid_vectors = np.vstack([valid_vectors, valid_vectors[:1].repeat(20, 0)])
    invalid_vectors = [
        None,
        [],
        [1.0],
        [None] * 8,
        [float("nan")] * 8,
        [float("inf")] * 8,
        [0.0] * 100_000,
    ]
    vectors = table(spark, [*valid_vectors.tolist(), *invalid_vectors]).selectExpr(
        "*", "'theirs' AS numbers", "1 AS whitened"
    )
    fitted = fit_whitening(vectors, components=5)
    assert fitted.rows == 60 and fitted.deviations**2 == pytest.approx(
        eigenpairs(valid_vectors - 1e12)[0][:3], rel=1e-11
    )
    assert fitted.explained.sum() == pytest.approx(1) and fitted.identity_error < 1e-11

    rows = whiten(vectors, fitted).orderBy("vec_id").collect()
    assert [row.whitened for row in rows[60:]] == [None] * len(invalid_vectors) and {
        row.numbers for row in rows
    } == {"theirs"}
    whitened = np.array([row.whitened for row in rows[:60]])
    assert np.allclose(whitened.T @ whitened / 60, np.eye(3), rtol=0, atol=1e-11)


def test_equal_variances_give_all_requested_components(spark):
    fitted = fit_whitening(
        table(spark, np.vstack([np.eye(5), -np.eye(5)]).tolist()), components=4
    )
    assert (
        fitted.explained == pytest.approx([0.2] * 4) and fitted.identity_error < 1e-12
    )


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[0.1, 0.7]] * 7])
def test_zero_variance_gives_no_components(spark, tmp_path, vectors):
    df = table(spark, vectors)
    assert [row.whitened for row in whiten(df, fit_whitening(df)).collect()] == [
        v and [] for v in vectors
    ]
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_job_drops_invalid_vectors_and_returns_null_deviation_on_overflow(
    spark, tmp_path
):
    vectors = [
        [0.0, 1 / 64],
        [1e9, 0.0],
        [-1e9, -1 / 64],
        None,
        [1.0, None],
        [float("nan"), 0.0],
        [1e300, 0.0],
    ]
    table(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    result = (
        jobs.whitened_embeddings(spark, str(tmp_path))
        .select("vec_id", "n", "deviation")
        .distinct()
    )
    assert sorted(result.collect()) == [(0, 3, 9), (1, 3, None), (2, 3, None)]
