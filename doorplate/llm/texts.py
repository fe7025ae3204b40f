"""Helpers for processing a Spark task's texts in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2**21
WORD_CACHE_SIZE = 500_000

SliceFunction = Callable[..., pa.Array | np.ndarray | Sequence]


def iter_text_slices(
    texts: pa.Array, slice_bytes: int | None = None
) -> Iterator[slice]:
    """Yield row slices of about ``slice_bytes`` of text each (default ``SLICE_BYTES``), never splitting a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = prefix_sums(sizes)[:-1] // (slice_bytes or SLICE_BYTES)
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    return (slice(start, end) for start, end in pairwise(bounds))


def map_text_slices(
    func_factory: Callable[[], SliceFunction],
    return_type: str,
    text: Column,
    *extra_cols: Column,
) -> Column:
    """Compute a column of ``return_type`` by applying a function to slices of ``text`` and ``extra_cols``.

    Each task calls ``func_factory`` once to create the function. Null texts are passed to it as empty strings.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            texts, *extra_arrays = batch.flatten()
            texts = texts.cast(pa.string()).fill_null("")
            for row_slice in iter_text_slices(texts):
                yield pa.array(
                    func(
                        texts[row_slice],
                        *(column[row_slice] for column in extra_arrays),
                    ),
                    arrow_type,
                )
            pa.default_memory_pool().release_unused()

    fields = [
        column.alias(f"input_{index}")
        for index, column in enumerate([text.cast("string"), *extra_cols])
    ]
    return F.arrow_udf(compute, spark_type)(F.struct(*fields))


def to_string_list(values: pa.Array) -> list:
    """Convert an Arrow string or binary array to a list, many times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts as one dictionary-encoded word sequence, so per-word operations run once per distinct word."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts by splitting on runs of ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        return cls.encode(
            tokens.filter(non_empty),
            prefix_sums(non_empty)[token_lists.offsets.to_numpy()],
        )

    @classmethod
    def encode(cls, words: pa.Array, bounds: np.ndarray) -> TokenizedTexts:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def each(self, func: Callable[[str], Any], dtype: type = np.int64) -> np.ndarray:
        """Map every word to a number, calling ``func`` once per distinct word."""
        return np.fromiter(
            map(func, to_string_list(self.vocabulary)), dtype, len(self.vocabulary)
        )[self.codes]

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values by text."""
        return np.diff(prefix_sums(word_values)[self.bounds])

    def joined(self, replacements: pa.Array, separator: str | bytes) -> pa.Array:
        """Rebuild the texts with each distinct word replaced. Words with an empty replacement are dropped."""
        non_empty = (pc.binary_length(replacements).to_numpy() > 0)[self.codes]
        bounds = prefix_sums(non_empty)[self.bounds]
        token_lists = pa.LargeListArray.from_arrays(
            bounds, replacements.take(self.codes[non_empty])
        )
        return pc.binary_join(token_lists, separator)


class BoundedCache(dict):
    """Cache of a function's results by argument, cleared when full to bound memory use."""

    def __init__(self, func: Callable):
        self._function = func

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        result = self[key] = self._function(key)
        return result

    __call__ = dict.__getitem__
