"""Remove passages that also occur in an earlier document, pruning candidates with n-grams of doubling length.

A window can occur in two documents only if all its n-grams do, so each window is first represented by a
short n-gram, its witness. Witnesses found in only one document are pruned along with their windows; the
rest are extended to twice the length and counted again. This ends when no candidates remain or the
witness covers the whole window. A window of 50 words is checked at lengths 13, 26 and 50.

The first witness is the window's minimiser, the n-gram with the smallest hash. It depends only on the window's
words, so duplicates select the same one and none are missed. Neighbouring windows share it, so the first shuffle
has about one row per twenty words. Later passes read only the remaining candidate spans (``stretches``).
Every count uses map-side aggregation, so a passage shared by all documents does not become a hot key. Full
windows are compared by 128-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from doorplate.llm.corpus import (
    ROW_KEY,
    join_as_struct,
    select_with_row_key,
    row_key_columns,
    with_struct_fields,
)
from doorplate.llm.texts import (
    TokenizedTexts,
    map_text_slices,
    find_true_runs,
    iter_text_slices,
    to_string_list,
)
from doorplate.operators.joins import broadcast_keys_if_small, lookup
from doorplate.sources.storage import (
    materialise,
    materialise_with_metrics,
    release_materialised,
)

_SPAN_KEY = [*ROW_KEY, "start"]
_RANGES_TYPE = "array<struct<first: int, end: int>>"
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, initial_length: int = 13
) -> DataFrame:
    """Remove from ``text`` every word in a run of ``window`` words that also occurs under a smaller ``doc_id``.

    Adds or overwrites ``n_words`` and ``n_removed``; other columns are preserved. Long texts are not truncated.
    Windows are matched against the original input, ignoring repeats within a document or between rows with the same
    id. Null ids sort last. Remaining words keep their spacing, and texts with nothing to remove, including null and
    empty ones, are unchanged. Empty input gives empty output. ``initial_length`` affects only performance.
    """
    spans = select_with_row_key(
        docs, F.lit(0).alias("start"), F.col("text").cast("string")
    ).dropna(subset="text")
    lengths, has_candidates = [initial_length], True
    while has_candidates and lengths[-1] < window:
        spans, has_candidates = _narrow_candidate_spans(spans, lengths, window)
        lengths = [*lengths, 2 * lengths[-1]]
    cuts, size_estimate = materialise_with_metrics(
        _cuts(spans, window), "sum(1 + size(cuts))", replacing=spans
    )
    joined, struct_column = join_as_struct(
        docs, broadcast_keys_if_small(cuts, size_estimate), row_key_columns()
    )
    result = map_text_slices(
        lambda: _apply_cuts,
        "struct<text: string, n_words: bigint, n_removed: bigint>",
        F.col("text"),
        F.col("text").isNull(),
        F.col(struct_column)["cuts"],
    )
    return with_struct_fields(joined, result, ["text", "n_words", "n_removed"]).drop(
        struct_column
    )


def _narrow_candidate_spans(
    stretches: DataFrame, lengths: Sequence[int], window: int
) -> tuple[DataFrame, int]:
    """Run one pruning pass. Return the sub-spans whose witnesses occur in multiple documents, and a size estimate."""
    witnesses = materialise(
        stretches.mapInArrow(
            partial(_emit_witnesses, lengths, window),
            "doc bigint, text_hash bigint, start int, fingerprint bigint, first int, end int",
        )
    )
    shared_hashes = (
        witnesses.groupBy("fingerprint")
        .agg(F.expr("min(doc) < max(doc) AS repeated"))
        .filter("repeated")
    )
    # Merge adjacent ranges by dropping their shared boundaries.
    candidate_ranges, size_estimate = materialise_with_metrics(
        lookup(witnesses, shared_hashes, "fingerprint", "left_semi")
        .groupBy(*_SPAN_KEY)
        .agg(F.collect_set("first").alias("firsts"), F.collect_set("end").alias("ends"))
        .selectExpr(
            *_SPAN_KEY,
            "sort_array(array_except(firsts, ends)) AS first",
            "sort_array(array_except(ends, firsts)) AS end",
        ),
        "sum(2 + size(first))",
        replacing=witnesses,
    )
    narrowed_spans = materialise(
        stretches.join(
            broadcast_keys_if_small(candidate_ranges, size_estimate), _SPAN_KEY
        )
        .withColumn("words", split_words(F.col("text")))
        .selectExpr(*_SPAN_KEY, "words", "inline(arrays_zip(first, end))")
        .selectExpr(
            *ROW_KEY,
            "start + first AS start",
            f"array_join(slice(words, first + 1, end - first + {window - 1}), ' ') AS text",
        )
    )
    release_materialised(stretches, candidate_ranges)
    return narrowed_spans, size_estimate


def _cuts(stretches: DataFrame, window: int) -> DataFrame:
    """Return the word ranges to remove. Each window is owned by the smallest id with it and removed from the others.

    An id with a single text gets its windows directly from that aggregation. Texts that share an id, including null
    ids, look up each of their windows instead, so no row ever collects more windows than its own text contains.
    """
    owners = (
        _windows(stretches, window, ["doc"])
        .groupBy("high", "low")
        .agg(F.min("doc").alias("doc"))
    )
    texts_by_id = stretches.groupBy("doc").agg(
        F.expr("min(text_hash) < max(text_hash) AS several")
    )
    shared_ids, shared_id_count = materialise_with_metrics(
        texts_by_id.filter("several").select("doc")
    )
    if shared_id_count:
        join_shared_ids = partial(
            lookup,
            table=broadcast_keys_if_small(shared_ids, shared_id_count),
            keys="doc",
        )
        shared_id_spans = join_shared_ids(stretches, how="left_semi").distinct()
        owned_windows = lookup(
            _windows(shared_id_spans, window, ROW_KEY),
            owners,
            ["high", "low", "doc"],
            "left_semi",
        )
        texts_df = _with_owned(
            join_shared_ids(stretches, how="left_anti"),
            join_shared_ids(owners, how="left_anti"),
            ["doc"],
        )
        texts_df = texts_df.unionByName(
            _with_owned(shared_id_spans, owned_windows, ROW_KEY)
        )
    else:
        texts_df = _with_owned(stretches, owners, ["doc"])
    return texts_df.mapInArrow(
        partial(_find_duplicate_ranges, window),
        f"doc bigint, text_hash bigint, cuts {_RANGES_TYPE}",
    )


def _windows(stretches: DataFrame, window: int, key: Sequence[str]) -> DataFrame:
    schema = ", ".join(f"{name} bigint" for name in [*key, "high", "low"])
    return stretches.mapInArrow(partial(_hash_full_windows, window, key), schema)


def _with_owned(
    stretches: DataFrame, windows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per text, with its spans in ``stretches`` and the window hashes joined on ``key`` in ``owned``."""
    texts = stretches.groupBy(*ROW_KEY).agg(
        F.expr("collect_set(struct(start, text)) AS stretches")
    )
    return texts.join(
        windows.groupBy(*key).agg(F.collect_list("high").alias("owned")),
        list(key),
        "left",
    )


def _hash_words(words: TokenizedTexts) -> np.ndarray:
    """Return two independent 64-bit hashes per word, as an array of shape ``(2, n_words)``."""
    digests = b"".join(
        map(xxh3_128_digest, to_string_list(words.vocabulary.cast(pa.binary())))
    )
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T.take(words.codes, axis=1)


def _rolling_reduce(values: np.ndarray, length: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``length`` values to one value, in a logarithmic number of steps."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = combine(values[..., :-step], values[..., step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 32
    mixed += right
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> 29


def _window_starts(words: TokenizedTexts, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and text index of every window that fits within a single text."""
    text_ids = words.owners
    starts = np.flatnonzero(
        np.arange(len(text_ids)) + window <= words.bounds[text_ids + 1]
    )
    return starts, text_ids[starts]


def _iter_tokenized_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield batch[row_slice], TokenizedTexts.of(batch["text"][row_slice])


def _emit_witnesses(
    lengths: Sequence[int], window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the fingerprint of each witness of ``lengths[-1]`` words, with the range of windows it represents."""
    for batch, words in _iter_tokenized_slices(batches):
        starts, text_ids = _window_starts(words, window)
        if not len(starts):
            continue
        hashes = _rolling_reduce(_hash_words(words)[0], lengths[0], _combine_hashes)
        sort_keys = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
        positions = (
            _rolling_reduce(sort_keys, window - lengths[0] + 1, np.minimum)[starts]
            & 2**32 - 1
        ).astype(np.int64)
        for length in lengths[:-1]:
            # Extend the witness to the right if it still fits in the window, otherwise to the left.
            hashes = _combine_hashes(hashes[:-length], hashes[length:])
            fits = positions + 2 * length <= starts + window
            positions = np.where(
                fits, positions, np.maximum(positions - length, starts)
            )
        run_starts = np.flatnonzero(np.diff(positions, prepend=-1))
        first_window = starts[run_starts] - words.bounds[text_ids[run_starts]]
        yield pa.record_batch(
            {
                **{name: batch[name].take(text_ids[run_starts]) for name in _SPAN_KEY},
                "fingerprint": hashes[positions[run_starts]].view(np.int64),
                "first": first_window.astype(np.int32),
                "end": (first_window + np.diff(run_starts, append=len(starts))).astype(
                    np.int32
                ),
            }
        )


def _hash_full_windows(
    window: int, key: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, words in _iter_tokenized_slices(batches):
        starts, text_ids = _window_starts(words, window)
        high, low = _rolling_reduce(_hash_words(words), window, _combine_hashes).view(
            np.int64
        )
        key_columns = {name: batch[name].take(text_ids) for name in key}
        yield pa.record_batch({**key_columns, "high": high[starts], "low": low[starts]})


def _find_duplicate_ranges(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the word ranges of the windows in each row's spans that the row does not own."""
    range_type = pa.list_(pa.struct({"first": pa.int32(), "end": pa.int32()}))
    for batch in batches:
        offsets, texts = batch["stretches"].flatten().flatten()
        rows = batch["stretches"].value_parent_indices().to_numpy()
        offsets = offsets.to_numpy()
        owned = [
            np.sort(hashes) if hashes is not None else ()
            for hashes in to_string_list(batch["owned"])
        ]
        cuts = [[] for _ in range(len(batch))]
        for text_slice in iter_text_slices(texts):
            words = TokenizedTexts.of(texts[text_slice])
            hashes = _rolling_reduce(
                _hash_words(words)[0], window, _combine_hashes
            ).view(np.int64)
            for row, offset, start, end in zip(
                rows[text_slice], offsets[text_slice], words.bounds, words.bounds[1:]
            ):
                span_hashes = hashes[start : end - window + 1]
                run_starts, run_ends = find_true_runs(
                    np.searchsorted(owned[row], span_hashes)
                    == np.searchsorted(owned[row], span_hashes, "right")
                )
                cuts[row] += zip(
                    (run_starts + offset).tolist(),
                    (run_ends + offset + window - 1).tolist(),
                )
        result = batch.select(ROW_KEY).append_column("cuts", pa.array(cuts, range_type))
        yield result.filter(pa.array(map(bool, cuts), pa.bool_()))


def _apply_cuts(texts: pa.Array, missing: pa.Array, cuts: pa.Array) -> list[tuple]:
    results = []
    for text, is_null, ranges in zip(
        to_string_list(texts.cast(pa.binary())),
        to_string_list(missing),
        cuts.to_pylist(),
    ):
        word_starts, _ = find_true_runs(_IS_WORD_BYTE[np.frombuffer(text, np.uint8)])
        keep_mask = np.ones(len(word_starts), bool)
        if ranges:
            for word_range in ranges:
                keep_mask[word_range["first"] : word_range["end"]] = False
            bounds = [0, *word_starts[1:].tolist(), len(text)]
            text = b"".join(
                text[bounds[start] : bounds[end]]
                for start, end in zip(*find_true_runs(keep_mask))
            )
        results.append(
            (
                None if is_null else text,
                len(keep_mask),
                len(keep_mask) - int(keep_mask.sum()),
            )
        )
    return results
