"""PCA whitening of embeddings, with the leading components found by Golub-Kahan-Lanczos bidiagonalisation.

Let X be the centred data matrix. Alternating the products ``X v`` and ``Xᵀ u`` builds orthonormal bases U and V in
which X is bidiagonal. The SVD of that small matrix gives the components and their standard deviations. No
covariance matrix is formed, and no rows are shuffled or collected.

A vector ``u`` has one entry per row, so it exists only inside the tasks. It is represented as ``X c`` for a small
coefficient vector ``c``. One pass computes ``u`` from ``c``, its norm and its product with Xᵀ, so each iteration
is one read-only scan. Each new ``u`` and ``v`` is reorthogonalised against all earlier ones.

As in damped least squares, a small multiple of the identity is stacked below X. This keeps the norm of ``c`` small
when X is rank-deficient. It does not change the components, and the standard deviations are corrected for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.llm.texts import prefix_sums
from doorplate.llm.vectors import (
    as_matrix,
    normalize_rows,
    is_valid_vector,
    infer_dimension,
)
from doorplate.sources.storage import materialise, release_materialised

_VALUES_PER_BLOCK = 2**16
_CONVERGENCE_TOLERANCE = 1e-14
_ZERO_TOLERANCE = 1e-13

ProductsFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class Centre:
    """A mean stored as an estimate plus a correction, so centring preserves precision far from the origin."""

    rough: np.ndarray
    rest: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return rows - self.rough - self.rest


@dataclass(frozen=True)
class WhiteningModel:
    """Unit-norm ``components`` as rows, by descending population variance, fitted to ``rows`` vectors.

    ``identity_error`` is the maximum absolute difference between the whitened training covariance and the identity.
    """

    rows: int
    centre: Centre
    components: np.ndarray
    deviations: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.deviations**2 / self.total_variance


def fit_whitening(
    vectors: DataFrame, components: int = 32, seed: int = 0
) -> WhiteningModel:
    """Fit up to ``components`` principal components to all valid rows of ``embedding``, including duplicates.

    A vector is skipped if it is null, contains a null or non-finite value, or is not of the most common length.
    Zero-variance directions are dropped, so empty or constant input has no components. Components with equal
    variance form an arbitrary orthonormal basis of their subspace. A component's largest-magnitude entry is positive.
    """
    length = infer_dimension(vectors)
    valid_df = vectors.filter(is_valid_vector(length)).select(
        F.col("embedding").cast("array<double>")
    )
    materialised_df = materialise(
        valid_df.mapInArrow(_pack_blocks, "origin double, type string, numbers binary")
    )
    blocks = materialised_df.coalesce(
        vectors.sparkSession.sparkContext.defaultParallelism
    )
    try:
        return _fit(
            partial(_sum_over_blocks, blocks, length),
            length,
            components,
            np.random.default_rng(seed),
        )
    finally:
        release_materialised(materialised_df)


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add or overwrite ``whitened`` with one value per component, or null for an invalid vector.

    All rows and other columns are preserved. Empty input returns an empty DataFrame.
    """
    centre = model.centre
    projection = model.components.T / model.deviations

    def project(embeddings: pa.Array) -> pa.Array:
        is_valid = embeddings.is_valid().to_numpy(zero_copy_only=False)
        projected = (
            centre(embeddings.flatten().to_numpy().reshape(-1, len(projection)))
            @ projection
        )
        offsets = prefix_sums(is_valid * projection.shape[1])
        return pa.ListArray.from_arrays(
            offsets, projected.ravel(), mask=embeddings.is_null()
        )

    valid_embedding = F.when(
        is_valid_vector(len(projection)), F.col("embedding").cast("array<double>")
    )
    return vectors.withColumn(
        "whitened", F.arrow_udf(project, "array<double>")(valid_embedding)
    )


def bidiagonalise(
    compute_products: ProductsFunction,
    length: int,
    num_components: int,
    energy: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return upper bidiagonal B and row basis V, where ``X Vᵀ = U B`` holds the top ``num_components`` singular values.

    ``compute_products(c)`` returns the squared norm of ``X c`` and its product with Xᵀ. ``energy`` is the squared
    Frobenius norm of X, which must have full column rank.
    """
    right_basis, left_coeffs, images = (np.empty((0, length)) for _ in range(3))
    alphas, betas, restarted = [], [], False
    v = coeffs = normalize_rows(rng.standard_normal(length))
    while True:
        squared_norm, image = compute_products(coeffs)
        inner_products = left_coeffs @ image
        alphas.append(np.sqrt(squared_norm - inner_products @ inner_products))
        coeffs = (coeffs - inner_products @ left_coeffs) / alphas[-1]
        image = (image - inner_products @ images) / alphas[-1]
        right_basis = np.vstack([right_basis, v])
        left_coeffs = np.vstack([left_coeffs, coeffs])
        images = np.vstack([images, image])
        bidiagonal = np.diag(alphas) + np.diag(betas, 1)
        v = _orthogonalise(image - alphas[-1] * v, right_basis)
        beta = np.linalg.norm(v)
        if beta <= _ZERO_TOLERANCE * np.sqrt(energy):
            # Restart after reaching an invariant subspace, which happens when singular values repeat.
            v = _orthogonalise(rng.standard_normal(length), right_basis)
            beta = 0.0
            restarted = True
        remaining_energy = energy - np.sum(bidiagonal**2) if restarted else 0.0
        if len(right_basis) == length or _has_converged(
            bidiagonal, beta, num_components, remaining_energy
        ):
            return bidiagonal, right_basis
        v = normalize_rows(v)
        coeffs = v - beta * coeffs
        betas.append(beta)


def _orthogonalise(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector


def _has_converged(
    bidiagonal: np.ndarray, beta: float, num_components: int, remaining_energy: float
) -> bool:
    if len(bidiagonal) < num_components:
        return False
    left_vectors, singular_values, _ = np.linalg.svd(bidiagonal)
    residual = beta * np.abs(left_vectors[-1, :num_components]).max()
    return (
        residual <= _CONVERGENCE_TOLERANCE * singular_values[0]
        and remaining_energy <= singular_values[num_components - 1] ** 2
    )


def _fit(
    sum_blocks: Callable[..., np.ndarray],
    length: int,
    num_components: int,
    rng: np.random.Generator,
) -> WhiteningModel:
    zero = np.zeros(length)
    count_and_sums = sum_blocks(
        Centre(zero, zero), lambda rows: np.append(len(rows), rows.sum(axis=0))
    ) + np.zeros(1 + length)
    count = max(count_and_sums[0], 1)
    approx_mean = count_and_sums[1:] / count
    centre = Centre(
        approx_mean,
        sum_blocks(Centre(approx_mean, zero), lambda rows: rows.sum(axis=0)) / count,
    )
    variance = float(sum_blocks(centre, lambda rows: np.sum(rows**2))[0]) / count
    if not 0 < variance < np.inf:
        return WhiteningModel(
            int(count_and_sums[0]),
            centre,
            np.empty((0, length)),
            np.empty(0),
            variance,
            0.0,
        )

    # Scale X to unit Frobenius norm so that squared singular values are explained variance ratios.
    scale = np.sqrt(count * variance)
    damping = 0.01 / length

    def compute_products(recipe: np.ndarray) -> tuple[float, np.ndarray]:
        totals = sum_blocks(centre, partial(_compute_block_products, recipe / scale))
        return (
            totals[0] + damping * recipe @ recipe,
            totals[1:] / scale + damping * recipe,
        )

    bidiagonal, basis = bidiagonalise(
        compute_products, length, num_components, 1 + damping * length, rng
    )
    _, singular_values, rotation = np.linalg.svd(bidiagonal)
    variance_ratios = singular_values[:num_components] ** 2 - damping
    deviations = np.sqrt(variance * variance_ratios[variance_ratios > _ZERO_TOLERANCE])
    components = rotation[: len(deviations)] @ basis
    components *= np.sign(
        np.take_along_axis(components, np.abs(components).argmax(axis=1)[:, None], 1)
    )
    moments = (
        sum_blocks(
            centre, partial(_compute_moments, components.T / deviations)
        ).reshape(-1, len(deviations))
        / count
    )
    identity_error = np.abs(
        moments[1:] - np.outer(moments[0], moments[0]) - np.eye(len(deviations))
    ).max()
    return WhiteningModel(
        int(count), centre, components, deviations, variance, float(identity_error)
    )


def _compute_block_products(recipe: np.ndarray, centred: np.ndarray) -> np.ndarray:
    u = centred @ recipe
    return np.append(u @ u, u @ centred)


def _compute_moments(projection: np.ndarray, centred: np.ndarray) -> np.ndarray:
    whitened = centred @ projection
    return np.vstack([whitened.sum(axis=0), whitened.T @ whitened])


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows into binary blocks, which are much cheaper to scan than array columns."""
    for batch in filter(len, batches):
        matrix = as_matrix(batch["embedding"])
        for block in np.array_split(
            matrix, min(1 + matrix.size // _VALUES_PER_BLOCK, len(matrix))
        ):
            origin, values = _downcast_block(block)
            yield pa.record_batch(
                {
                    "origin": [origin],
                    "type": [values.dtype.str],
                    "numbers": [values.tobytes()],
                }
            )


def _downcast_block(block: np.ndarray) -> tuple[float, np.ndarray]:
    """Return an origin and the values relative to it, in the smallest lossless dtype."""
    min_value = float(block.min())
    with np.errstate(over="ignore", invalid="ignore"):
        for origin, dtype in [
            (min_value, np.uint8),
            (min_value, np.uint16),
            (0.0, np.float32),
        ]:
            if np.array_equal(
                (values := (block - origin).astype(dtype)).astype(float) + origin, block
            ):
                return origin, values
    return 0.0, block


def _iter_centred_blocks(
    centre: Centre, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield the centred rows of each block. One buffer is reused, so each block overwrites the previous one."""
    buffer = np.empty((_VALUES_PER_BLOCK // length + 1, length))
    for block in (block for batch in batches for block in batch.to_pylist()):
        values = np.frombuffer(block["numbers"], block["type"]).reshape(-1, length)
        rows = np.subtract(
            values, centre.rough - block["origin"], out=buffer[: len(values)]
        )
        yield np.subtract(rows, centre.rest, out=rows)


def _sum_over_blocks(
    blocks: DataFrame,
    length: int,
    centre: Centre,
    term: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Apply ``term`` to each centred block and sum the flattened results. Each task returns one partial sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (
                np.ravel(term(rows))
                for rows in _iter_centred_blocks(centre, length, batches)
            ),
            np.zeros(1),
        )
        yield pa.record_batch({"sum": [partial_sum.tobytes()]})

    partial_sums = blocks.mapInArrow(sum_partition, "sum binary").collect()
    return sum((np.frombuffer(row.sum) for row in partial_sums), np.zeros(1))
