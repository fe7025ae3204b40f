"""Postings for an inverted pivot index. Each stores a vector's pivots and a 4-bit scalar-quantized approximation.

A posting also stores its quantization error. By the triangle inequality, the distance between two vectors is at
least their quantized distance minus both errors, so postings can prune candidate pairs without false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_CODE_BITS = 4
_MIDDLE_CODE = (2**_CODE_BITS - 1) / 2
# Added to every error bound so that rounding cannot cause an underestimate.
_EPSILON = 1e-6


class Postings(NamedTuple):
    """Decoded postings, one row per vector: ordered ``pivots``, dequantized vector (``rough``) and error bound."""

    pivots: np.ndarray
    rough: np.ndarray
    errors: np.ndarray

    def least_distances(self, pair_indices: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance between the original vectors for each pair of rows."""
        return np.linalg.norm(
            self.rough[pair_indices[0]] - self.rough[pair_indices[1]], axis=1
        ) - self.errors[pair_indices].sum(axis=0)


@dataclass(frozen=True)
class PostingFormat:
    """Binary format for a ``length``-dimensional vector with norm at most 2 and its ``described_by`` nearest pivots."""

    length: int
    pivots: int
    described_by: int

    def encode(self, vectors: np.ndarray, nearest_pivots: np.ndarray) -> pa.Array:
        records = np.empty(len(vectors), self._record)
        records["step"] = np.maximum(
            np.abs(vectors).max(axis=1) / _MIDDLE_CODE, _EPSILON
        )
        scales = records["step"].astype(float)[:, None]
        codes = np.clip(
            np.rint(vectors / scales + _MIDDLE_CODE), 0, 2 * _MIDDLE_CODE
        ).astype(np.uint8)
        records["error"] = (
            np.linalg.norm(vectors - (codes - _MIDDLE_CODE) * scales, axis=1) + _EPSILON
        )
        records["pivots"], records["codes"] = _pack_bits(
            nearest_pivots, self._pivot_bits
        ), _pack_bits(codes, _CODE_BITS)
        buffers = [None, pa.py_buffer(records.tobytes())]
        return pa.Array.from_buffers(
            pa.binary(records.itemsize), len(records), buffers
        ).cast(pa.binary())

    def decode(self, postings: pa.Array | pa.ChunkedArray) -> Postings:
        records = np.frombuffer(b"".join(postings.to_pylist()), self._record)
        codes = _unpack_bits(records["codes"], self.length, _CODE_BITS)
        return Postings(
            _unpack_bits(records["pivots"], self.described_by, self._pivot_bits),
            (codes - _MIDDLE_CODE) * records["step"].astype(float)[:, None],
            records["error"].astype(float),
        )

    @property
    def _pivot_bits(self) -> int:
        return max(self.pivots - 1, 1).bit_length()

    @property
    def _record(self) -> np.dtype:
        field_bits = {
            "pivots": self.described_by * self._pivot_bits,
            "codes": self.length * _CODE_BITS,
        }
        packed_fields = [
            (name, "u1", (ceil(num_bits / 8),)) for name, num_bits in field_bits.items()
        ]
        return np.dtype([("step", "<f2"), ("error", "<f4"), *packed_fields])


def _pack_bits(values: np.ndarray, bit_width: int) -> np.ndarray:
    bit_planes = [(values >> bit & 1).astype(np.uint8) for bit in range(bit_width)]
    return np.packbits(np.hstack(bit_planes), axis=1)


def _unpack_bits(packed: np.ndarray, num_values: int, bit_width: int) -> np.ndarray:
    bit_planes = np.hsplit(
        np.unpackbits(packed, axis=1, count=num_values * bit_width), bit_width
    )
    return sum(plane.astype(np.int32) << bit for bit, plane in enumerate(bit_planes))
