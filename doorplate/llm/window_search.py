"""SimHash fingerprints of word windows, and the search for those within a radius, with built-in functions alone.

The search is multi-index hashing (Norouzi et al. 2012). Fingerprints are cut into four blocks. Two that differ
in at most r bits differ in at most r / 4 of some block, so looking up each block with those few flips finds all.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations, count
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.sources.storage import materialise_with_metrics

# The wanted fingerprints are broadcast up to this size, which holds about ten million of them.
INDEX_BYTES = 2**29

_BLOCKS, _BLOCK_BITS = 4, 16
_ENTRY_BYTES, _LIST_BYTES = 8, 80
# A short word is hashed with the next, or a few stop words would give many windows alike fingerprints.
_WORD_HASHES_SQL = "transform(words, (word, at) -> xxhash64(word, IF(length(word) < 4, get(words, at + 1), NULL)))"


def window_fingerprints(rows: DataFrame, strides: Mapping[int, int]) -> DataFrame:
    """Replace ``words`` by the ``start``, ``size`` and ``fingerprint`` of windows, of each size at its stride.

    The 64 bit counts of a window are kept bit-sliced: ``planes[k]`` holds bit k of each. Full adders
    update them all with a few 64-bit operations per word, and a longer window continues a shorter one.
    A window of one word has the hash of that word alone.
    """
    carried = [*(name for name in rows.columns if name != "words"), "start"]
    sizes = sorted(strides.keys() - {1})
    state = rows.selectExpr("*", f"{_WORD_HASHES_SQL} AS hashes").selectExpr(
        "*",
        f"explode(sequence(0, greatest(size(hashes) - {min(strides)}, 0), {gcd(*strides.values())})) AS start",
    )
    state = state.selectExpr("*", "xxhash64(get(words, start)) AS fingerprint_1")
    kept = [*carried, "hashes", "fingerprint_1"]
    planes = []
    for counted, size in zip([0, *sizes], sizes):
        added = {
            f"word_{at}": f"coalesce(get(hashes, start + {at}), 0L)"
            for at in range(counted, size)
        }
        state = state.selectExpr(
            *kept, *planes, *(f"{value} AS {name}" for name, value in added.items())
        )
        state, planes = _accumulate_bit_counts(state, kept, planes, list(added))
        # A generator starts a new method in the generated code, which keeps each small enough to compile.
        majority = f"explode(array({_exceeds_limit_sql(planes, size // 2)})) AS fingerprint_{size}"
        state = state.selectExpr(*kept, *planes, majority)
        kept.append(f"fingerprint_{size}")
    due = ", ".join(
        f"IF(start % {stride} = 0, fingerprint_{size}, NULL)"
        for size, stride in strides.items()
    )
    return (
        state.selectExpr(*carried, f"posexplode(array({due})) AS (place, fingerprint)")
        .filter("fingerprint IS NOT NULL")
        .selectExpr(
            *carried,
            f"array({', '.join(map(str, strides))})[place] AS size",
            "fingerprint",
        )
    )


def hamming_matches(windows: DataFrame, sought: DataFrame, radius: int) -> DataFrame:
    """The windows with each ``wanted`` fingerprint of their ``size`` that is within the radius, once or oftener.

    The windows are read once. They are shuffled only if the sought fingerprints exceed ``INDEX_BYTES``.
    """
    flips = [
        bits
        for size in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), size)
    ]
    masks = ", ".join(f"{sum(1 << bit for bit in bits)}L" for bits in flips)
    distinct, fingerprints, sizes = materialise_with_metrics(
        sought.select("size", "fingerprint").distinct(),
        "count(*)",
        "size(collect_set(size))",
    )

    def fits(copies: int) -> bool:
        entries = fingerprints * _BLOCKS * copies
        return (
            _ENTRY_BYTES * entries
            + _LIST_BYTES * min(entries, sizes * _BLOCKS << _BLOCK_BITS)
            <= INDEX_BYTES
        )

    def with_neighbours(blocks: DataFrame) -> DataFrame:
        flipped = blocks.selectExpr("*", f"explode(array({masks})) AS mask")
        return flipped.selectExpr("* EXCEPT (key, mask)", "key ^ mask AS key")

    # Flips are cheapest on the sought side, but not at the price of a shuffle.
    probes = _explode_block_keys(windows)
    filed = _explode_block_keys(distinct)
    if fits(1) and not fits(len(flips)):
        probes = with_neighbours(probes)
    else:
        filed = with_neighbours(filed)
    lists = filed.groupBy("key").agg(F.collect_list("fingerprint").alias("listed"))
    return (
        probes.join(F.broadcast(lists) if fits(1) else lists, "key")
        .select(*windows.columns, F.explode("listed").alias("wanted"))
        .filter(f"bit_count(fingerprint ^ wanted) <= {radius}")
    )


def _accumulate_bit_counts(
    state: DataFrame, kept: list[str], planes: list[str], words: list[str]
) -> tuple[DataFrame, list[str]]:
    """Add the bits of the ``words`` columns to the counts. Gives the names of the new planes."""
    names = (f"{words[0]}_{number}" for number in count())
    columns = [[*planes[:1], *words], *([plane] for plane in planes[1:])]
    while any(len(column) > 1 for column in columns):
        outputs, reduced = [], [[] for _ in range(len(columns) + 1)]
        for weight, column in enumerate(columns):
            while len(column) > 2 or len(column) == 2 and not outputs:
                (a, b, c), column = [*column, "0L"][:3], column[3:]
                total, carry = next(names), next(names)
                outputs += [
                    f"{a} ^ {b} ^ {c} AS {total}",
                    f"({a} & {b}) | ({c} & ({a} | {b})) AS {carry}",
                ]
                reduced[weight].append(total)
                reduced[weight + 1].append(carry)
            reduced[weight] += column
        waiting = [
            name
            for column in reduced
            for name in column
            if any(name in old for old in columns)
        ]
        state, columns = state.selectExpr(*kept, *waiting, *outputs), [
            column for column in reduced if column
        ]
    return state, [column[0] for column in columns]


def _exceeds_limit_sql(planes: list[str], limit: int) -> str:
    """The bits whose count is above the limit."""
    above = "0L"
    for weight, plane in enumerate(planes):
        above = f"({plane} {'&' if limit >> weight & 1 else '|'} {above})"
    return above


def _explode_block_keys(windows: DataFrame) -> DataFrame:
    """Each window once per block, under a ``key`` of its size, the block's number and the block's bits."""
    keys = (
        f"shiftleft(bigint(size) * {_BLOCKS} + {block}, {_BLOCK_BITS})"
        f" | shiftrightunsigned(fingerprint, {block * _BLOCK_BITS}) & {2**_BLOCK_BITS - 1}"
        for block in range(_BLOCKS)
    )
    return windows.selectExpr("*", f"explode(array({', '.join(keys)})) AS key")
