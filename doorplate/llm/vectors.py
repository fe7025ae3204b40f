"""Validate the vectors in an ``embedding`` column and convert them to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EMBEDDING_SQL = "cast(embedding AS array<double>)"
# Unlike higher-order functions, these support codegen. A null element makes array_contains null, failing the check.
_IS_FINITE_SQL = (
    f"NOT array_contains({_EMBEDDING_SQL}, double('nan'))"
    f" AND greatest(array_max({_EMBEDDING_SQL}), -array_min({_EMBEDDING_SQL})) < double('inf')"
)


def is_valid_vector(dimension: int) -> Column:
    """Return whether a row's vector has the given dimension and only finite values. Never null."""
    return F.expr(f"ifnull(size(embedding) = {dimension} AND {_IS_FINITE_SQL}, false)")


def infer_dimension(vectors: DataFrame) -> int:
    """Return the most common length of the finite, non-empty vectors (the largest on a tie), or 1 if there are none."""
    length_counts_df = (
        vectors.filter(f"size(embedding) > 0 AND {_IS_FINITE_SQL}")
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    return length_counts_df.selectExpr(
        "ifnull(max(struct(count, length)).length, 1)"
    ).first()[0]


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
