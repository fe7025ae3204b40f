"""Semi-joins and anti-joins against a key set, without shuffling a whole table or collecting many keys.

A broadcast passes through the driver again for every job that uses it, so only small key sets are broadcast directly.
Larger sets use a Bloom filter of bounded size, and only the rows that pass it are shuffled for the exact join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.operators.joins import lookup, hint_shuffle_join
from doorplate.sources.storage import materialise

FEW_KEYS = 50_000

_BITS_PER_KEY = 10
_PAGE_WORDS = 1024
_MOST_PAGES = 6144


class KeySet:
    """A set of keys to filter rows by.

    All columns of ``keys`` form the composite key. ``count`` is the number of keys, or an upper bound.
    """

    def __init__(self, keys: DataFrame, count: int | None = None):
        self.keys = keys
        self.count = keys.count() if count is None else count
        self.is_small = self.count <= FEW_KEYS
        self._words = _PAGE_WORDS * min(
            self.count * _BITS_PER_KEY // (64 * _PAGE_WORDS) + 1, _MOST_PAGES
        )
        self._sent = F.broadcast(keys if self.is_small else materialise(self._pages()))

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set. A key containing a null never matches."""
        return self.likely(df) if self.is_small else self._checked(df, "left_semi")

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        unmatched = self._sifted(df, "left_anti")
        return (
            unmatched
            if self.is_small
            else unmatched.union(self._checked(df, "left_anti"))
        )

    def likely(self, df: DataFrame) -> DataFrame:
        """Return all matching rows without a shuffle. Large sets may also return false positives."""
        return self._sifted(df, "left_semi")

    def _checked(self, df: DataFrame, how: str) -> DataFrame:
        return lookup(
            self.likely(df), hint_shuffle_join(self.keys), self.keys.columns, how
        ).select(*df.columns)

    def _sifted(self, df: DataFrame, how: str) -> DataFrame:
        if self.is_small:
            return df.join(self._sent, self.keys.columns, how).select(*df.columns)
        index, mask = self._place()
        might_contain = f"_page = {index} DIV {_PAGE_WORDS} AND ({mask}) & ~_words[int({index} % {_PAGE_WORDS})] = 0"
        return df.join(self._sent, F.expr(might_contain), how)

    def _place(self) -> tuple[str, str]:
        """Return SQL for a key's word index in the Bloom filter and the mask of its three bits in that word."""
        hash_sql = f"xxhash64({', '.join(self.keys.columns)})"
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        return f"pmod(shiftright({hash_sql}, 18), {self._words})", mask

    def _pages(self) -> DataFrame:
        index, mask = self._place()
        zeros = self.keys.sparkSession.range(self._words).selectExpr(
            "id AS word", "0L AS bits"
        )
        words = (
            zeros.union(self.keys.selectExpr(index, mask))
            .groupBy("word")
            .agg(F.expr("bit_or(bits) AS bits"))
        )
        return words.groupBy(F.expr(f"word DIV {_PAGE_WORDS} AS _page")).agg(
            F.expr("sort_array(collect_list(struct(word, bits))).bits AS _words")
        )
