"""Detect benchmark contamination in documents using only built-in Spark functions.

The similarity of a document to a benchmark item is the largest fraction of the item's shingle weight found in any
span of the item's length. A shingle's weight is the inverse of the number of items that contain it, which
down-weights boilerplate shared across the benchmark.

1. For each item, choose the largest window size that fits, at any offset, in the shortest match that could meet the
   threshold. Compute a SimHash for every window of that size, and for smaller ones at the ends that fit beside an edit.
2. Fingerprint all document windows in one scan and keep those within a small Hamming distance of an item's. A full
   or truncated copy always contains an identical window, and an edited copy almost always contains a similar one.
3. Compute the exact similarity of every span around a hit with a sliding sum, in time linear in its length.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import lcm

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.llm.corpus import (
    ROW_KEY,
    join_as_struct,
    select_with_row_key,
    row_key_columns,
)
from doorplate.llm.window_search import hamming_matches, window_fingerprints
from doorplate.operators.joins import (
    broadcast_keys_if_small,
    broadcast_if_small,
    lookup,
)
from doorplate.sources.storage import (
    materialise,
    materialise_with_metrics,
    release_materialised,
)

# Maps each window size to its stride over a document, in words. Sizes are odd to avoid ties in SimHash bits.
WINDOW_STRIDES = {1: 1, 3: 1, 5: 1, 7: 4, 11: 4, 19: 4, 31: 4, 47: 4, 63: 4}

_NEXT_SMALLER_WINDOW = dict(
    pairwise(size for size in reversed(WINDOW_STRIDES) if WINDOW_STRIDES[size] > 1)
)
_PAGE_WORDS = 256
# Weight of a shingle that is unique to one item. Integer weights keep sums exact regardless of order.
_FULL_WEIGHT = lcm(*range(1, 25))
_EPSILON = 1e-9
_WORDS_SQL = r"array_remove(split(upper(string(text)), r'[^\p{L}\p{M}\p{N}]+'), '')"
_MATCH_KEY = ", ".join([*ROW_KEY, "item"])


@dataclass(frozen=True)
class ContaminationConfig:
    """Match criteria and candidate generation settings.

    Windows within Hamming distance ``radius`` are candidates. ``exact`` looks up each item's highest-weighted
    shingles instead (prefix filtering), which has no false negatives on edited copies.

    An item shorter than a shingle, such as "No.", may be ordinary text, so it counts as contamination only if rare:
    found in one distinct text, in up to ``rare_texts`` (capped at a fifth of the corpus), or in up to a ``rare_share`` of it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 7
    exact: bool = False
    rare_texts: int = 5
    rare_share: float = 1e-5


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add or overwrite ``contaminated``, ``n_items``, ``item_id``, ``similarity`` and ``n_short_items``.

    ``benchmark_df`` must have ``item_id`` and ``text``. The most similar item is reported; clean rows get a null
    ``item_id`` and similarity 0. Items with identical words are deduplicated to the lowest id, and the lowest id also
    breaks ties. Items shorter than a shingle must match in full. ``n_short_items`` counts them whether or not they
    are rare enough to count as contamination. Items with null text or no words never match.

    Texts and items are never truncated. Null and empty documents are clean, as are all documents if the
    benchmark is empty. Empty input produces empty output. Each row is matched on its own text, so null and
    duplicate ids are safe.
    """
    joined_df, struct_col = join_as_struct(
        docs_df, _find_contamination(docs_df, benchmark_df, config), row_key_columns()
    )
    result = F.col(struct_col)
    output_cols = {
        "contaminated": F.coalesce(result["n_items"] > 0, F.lit(False)),
        "n_items": F.coalesce(result["n_items"], F.lit(0)),
        "item_id": result["item_id"],
        "similarity": F.coalesce(result["similarity"], F.lit(0.0)),
        "n_short_items": F.coalesce(result["n_short_items"], F.lit(0)),
    }
    return joined_df.withColumns(output_cols).drop(struct_col)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, leaving the columns unchanged."""
    return join_as_struct(
        docs_df,
        _find_contamination(docs_df, benchmark_df, config).filter("n_items > 0"),
        row_key_columns(),
        "left_anti",
    )[0]


def _find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return the row key and the metrics used by ``flag_contaminated`` for each row that matches any item."""
    index = _BenchmarkIndex(benchmark_df, config)
    texts_df = select_with_row_key(docs_df, "text")
    words_df = texts_df.selectExpr(*ROW_KEY, f"{_WORDS_SQL} AS words")
    hits_df = (
        index.hits_by_shingle(words_df)
        if config.exact
        else index.hits_by_window(words_df)
    )
    matches_df, num_short_matches = materialise_with_metrics(
        index.measure_around(hits_df, texts_df), "count_if(is_short)"
    )
    max_doc_frequency = 0
    if num_short_matches:
        num_docs = docs_df.count()
        max_doc_frequency = max(
            1, min(config.rare_texts, num_docs // 5), int(config.rare_share * num_docs)
        )
    doc_frequencies_df = (
        matches_df.filter("is_short")
        .groupBy("item")
        .agg(F.count_distinct("text_hash").alias("texts"))
    )
    results_df, num_results = materialise_with_metrics(
        lookup(matches_df, doc_frequencies_df, "item")
        .selectExpr("*", f"ifnull(texts <= {max_doc_frequency}, true) AS counts")
        .groupBy(*ROW_KEY)
        .agg(
            F.expr("count_if(counts) AS n_items"),
            F.expr(
                "min_by(item_id, struct(-similarity, item_id)) FILTER (WHERE counts) AS item_id"
            ),
            F.expr("max(similarity) FILTER (WHERE counts) AS similarity"),
            F.expr("count_if(is_short) AS n_short_items"),
        ),
        replacing=matches_df,
    )
    return broadcast_keys_if_small(results_df, 3 * num_results)


class _BenchmarkIndex:
    """Index of benchmark items, deduplicated by word sequence, and their shingle weights."""

    def __init__(self, benchmark_df: DataFrame, config: ContaminationConfig):
        self._search = config
        self._items = materialise(
            benchmark_df.selectExpr("item_id", f"{_WORDS_SQL} AS words")
            .filter("size(words) > 0")
            .groupBy("words")
            .agg(F.min("item_id").alias("item_id"))
            .selectExpr(
                "xxhash64(words) AS item", "item_id", "words", "size(words) AS length"
            )
            .selectExpr("*", f"least(length, {config.shingle_words}) AS width")
        )
        shingles_sql = "transform(sequence(1, length - width + 1), at -> array_join(slice(words, at, width), ' '))"
        self._places = self._items.selectExpr(
            "item", "length", f"posexplode({shingles_sql}) AS (at, shingle)"
        )
        item_shingles_df = self._places.drop("at").distinct()
        weights_df = item_shingles_df.groupBy("shingle").agg(
            F.expr(f"{_FULL_WEIGHT} DIV count(*) AS weight")
        )
        # Break weight ties in favour of longer shingles, which are rarer.
        window_spec = (
            "PARTITION BY item ORDER BY weight DESC, length(shingle) DESC, shingle"
        )
        self._shingles, self._shingle_bytes = materialise_with_metrics(
            lookup(item_shingles_df, weights_df, "shingle").selectExpr(
                "*",
                f"sum(weight) OVER ({window_spec}) - weight AS heavier",
                "sum(weight) OVER (PARTITION BY item) AS total",
            ),
            "sum(96 + octet_length(shingle))",
        )
        self._needed = f"total * {config.threshold - _EPSILON}D"

    def hits_by_window(self, words_df: DataFrame) -> DataFrame:
        """Return the midpoint ``at`` of each document window within the Hamming radius of an ``item`` window."""
        item_windows_df, strides = self._windows()
        matches_df = hamming_matches(
            window_fingerprints(words_df, strides), item_windows_df, self._search.radius
        )
        item_lookup_df = item_windows_df.withColumnRenamed("fingerprint", "wanted")
        hits_df = lookup(
            matches_df.drop("fingerprint").distinct(),
            item_lookup_df,
            ["size", "wanted"],
            "inner",
        )
        return hits_df.selectExpr(
            *ROW_KEY, "item", "length", "start + size DIV 2 AS at"
        )

    def hits_by_shingle(self, words_df: DataFrame) -> DataFrame:
        """Return hits on each item's highest-weighted shingles, using enough that the rest cannot meet the threshold."""
        prefix_shingles_df = self._shingles.filter(f"total - heavier >= {self._needed}")
        index_df, num_entries = materialise_with_metrics(
            prefix_shingles_df.selectExpr(
                "xxhash64(split(shingle, ' ')) key", "item", "length"
            )
        )
        # xxhash64 returns the same hash for separate arguments as for an array, so skip building the array.
        keys_sql = ", ".join(
            f"xxhash64({', '.join(f'get(words, at + {offset})' for offset in range(width))})"
            for width in _collect_distinct_values(self._items, "width") or [1]
        )
        positions_df = words_df.selectExpr(
            "*", "explode(sequence(0, greatest(size(words) - 1, 0))) AS at"
        )
        probes_df = positions_df.selectExpr(
            *ROW_KEY, "at", f"explode(array({keys_sql})) AS key"
        )
        return probes_df.join(broadcast_keys_if_small(index_df, num_entries), "key")

    def measure_around(self, hits_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        """Return ``similarity`` and the item's ``is_short`` flag for each row-item pair that meets the threshold.

        Each shingle occurrence adds its weight only to spans that contain it but not the previous occurrence.
        """
        prev_position_sql = (
            f"lag(at) OVER (PARTITION BY {_MATCH_KEY}, shingle ORDER BY at)"
        )
        matches_df = (
            self._occurrences(hits_df, texts_df)
            .repartition(*ROW_KEY, "item")
            .selectExpr(
                "*", f"greatest({prev_position_sql} + 1, at - length + width) AS first"
            )
            .selectExpr(
                *ROW_KEY,
                "item",
                "total",
                "stack(2, first, weight, at + 1, -weight) AS (start, change)",
            )
            .selectExpr(
                "*",
                f"sum(change) OVER (PARTITION BY {_MATCH_KEY} ORDER BY start) / total AS share",
            )
            .groupBy(*ROW_KEY, "item")
            .agg(F.max("share").alias("similarity"))
            .filter(F.col("similarity") >= self._search.threshold)
        )
        item_metadata_df = self._items.selectExpr(
            "item", "item_id", f"length < {self._search.shingle_words} AS is_short"
        )
        return lookup(matches_df, item_metadata_df, "item", "inner")

    def _windows(self) -> tuple[DataFrame, dict[int, int]]:
        """Return the ``size`` and ``fingerprint`` of each item's indexed windows, and the stride for each size."""
        # The last word of a match may be hashed together with the following word, so windows must not rely on it.
        when_clauses = " ".join(
            f"WHEN fewest + width > {size + stride} THEN array({size}, {_NEXT_SMALLER_WINDOW.get(size, size)})"
            for size, stride in reversed(WINDOW_STRIDES.items())
        )
        item_weights_df = (
            self._places.join(self._shingles, ["item", "shingle"])
            .groupBy("item", "total")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(at, weight))).weight AS weights"
                ),
                F.expr(
                    f"size(collect_set(IF(heavier < {self._needed}, heavier, NULL))) AS fewest"
                ),
            )
        )
        sizes_sql = f"CASE {when_clauses} ELSE array(1) END AS sizes"
        item_sizes_df = materialise(
            self._items.join(item_weights_df, "item").selectExpr("*", sizes_sql)
        )
        sizes = _collect_distinct_values(item_sizes_df, "explode(sizes)") or [
            max(WINDOW_STRIDES)
        ]
        longest_word_sql = "array_max(transform(words, (word, at) -> struct(length(word), at))).at AS longest"
        # Every match that meets the threshold contains a shingle of this weight. Windows without one are boilerplate.
        scaled_max_weight_sql = "array_max(slice(weights, greatest(start - width + 2, 1), size + width - 1)) * double(size(weights))"
        windows_df = (
            window_fingerprints(
                item_sizes_df.selectExpr("*", longest_word_sql), dict.fromkeys(sizes, 1)
            )
            .filter("array_contains(sizes, size) AND start + size <= length")
            .filter(
                f"size = sizes[0] OR least(start, length - size - start) <= {max(WINDOW_STRIDES.values())}"
            )
            .filter("size > 1 OR start = longest OR length > width")
            .filter(f"{scaled_max_weight_sql} >= {self._needed}")
        )
        item_windows_df = materialise(
            windows_df.select("item", "length", "size", "fingerprint").distinct()
        )
        release_materialised(item_sizes_df)
        return item_windows_df, {size: WINDOW_STRIDES[size] for size in sizes}

    def _occurrences(self, hits_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        """Locate an item's shingles within one item length of each hit. Texts are joined to hits in fixed-size pages."""
        buckets_df = hits_df.selectExpr(
            *ROW_KEY, "item", "length", "at DIV length AS cell"
        ).distinct()
        nearby_buckets_df = buckets_df.selectExpr(
            "* EXCEPT (cell)",
            "explode(sequence(greatest(cell - 1, 0), cell + 1)) AS cell",
        )
        ranges_df, num_ranges = materialise_with_metrics(
            nearby_buckets_df.distinct()
            .selectExpr(
                "* EXCEPT (cell)",
                "cell * length AS first",
                "(cell + 1) * length - 1 AS last",
            )
            .selectExpr(
                "*",
                f"explode(sequence(first DIV {_PAGE_WORDS}, last DIV {_PAGE_WORDS})) AS page",
            )
        )
        width = self._search.shingle_words
        page_start_sql = f"page * {_PAGE_WORDS}"
        slice_page_sql = (
            f"page -> slice(words, {page_start_sql} + 1, {_PAGE_WORDS + width - 1})"
        )
        pages_sql = f"posexplode(transform(sequence(0, int(size(words) DIV {_PAGE_WORDS})), {slice_page_sql})) AS (page, part)"
        positions_sql = f"sequence(greatest(first, {page_start_sql}), least(last, {page_start_sql} + {_PAGE_WORDS - 1}))"
        return (
            texts_df.join(
                broadcast_keys_if_small(ranges_df.select(*ROW_KEY), num_ranges),
                list(ROW_KEY),
                "left_semi",
            )
            .selectExpr(*ROW_KEY, f"{_WORDS_SQL} AS words")
            .selectExpr(*ROW_KEY, pages_sql)
            .join(
                broadcast_keys_if_small(ranges_df, 3 * num_ranges), [*ROW_KEY, "page"]
            )
            .selectExpr(
                "*",
                f"least(length, {width}) AS width",
                f"explode({positions_sql}) AS at",
            )
            .selectExpr(
                "*",
                f"array_join(slice(part, int(at - {page_start_sql}) + 1, width), ' ') AS shingle",
            )
            .join(
                broadcast_if_small(self._shingles.drop("length"), self._shingle_bytes),
                ["item", "shingle"],
            )
            .select(
                *ROW_KEY, "item", "length", "width", "total", "at", "shingle", "weight"
            )
            .distinct()
        )


def _collect_distinct_values(df: DataFrame, expr: str) -> list[int]:
    return sorted(row[0] for row in df.selectExpr(expr).distinct().collect())
