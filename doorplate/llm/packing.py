"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

Each bin is seeded with the longest remaining piece. A subset-sum table over the available lengths, stored as
an integer bitset, finds the combination with the least slack, and those pieces are removed (Gupta and Ho
1999, in the seeded form of Fleszar and Hindi 2002). Packing uses only the lengths. They are hash-partitioned
into shards of bounded size, so each shard has the corpus's length distribution and leaves about one partial bin.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.llm.corpus import join_as_struct, unused_column_name, with_struct_fields
from doorplate.llm.texts import map_text_slices
from doorplate.llm.token_ids import ID_BYTES, Encoder, broadcast_encoder
from doorplate.operators.joins import broadcast_if_small
from doorplate.session import task_count
from doorplate.sources.storage import materialise, materialise_with_metrics

# Estimated size of one placement row in a broadcast hash table.
_BYTES_PER_PLACEMENT = 128


def tokenise_and_split(
    docs: DataFrame, tokenizer_file: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split into pieces of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` as little-endian uint32
    values. A null or empty text produces one piece containing only ``end_id``. Each row is treated as a
    separate document, even if its ID is null or duplicated. Other columns are dropped.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    pieces_col = map_text_slices(
        lambda: partial(_encode_and_split, get_encoder(), capacity, end_id),
        "array<binary>",
        F.col("text"),
    )
    return docs.select(
        "doc_id", F.posexplode(pieces_col).alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int, pieces_per_shard: int = 50_000
) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and a contiguous ``offset`` within that sequence.

    Lengths must be between 1 and ``capacity``. Every row, including duplicates, is assigned exactly once, and
    an empty input produces no sequences. Sequence IDs are unique but not consecutive.
    """
    key_name = unused_column_name(pieces_df)
    keyed_df, row_count, invalid_count = materialise_with_metrics(
        pieces_df.withColumn(key_name, F.monotonically_increasing_id()),
        "count(*)",
        f"count_if(length IS NULL OR length NOT BETWEEN 1 AND {capacity})",
    )
    if invalid_count:
        raise ValueError(f"{invalid_count} pieces have no length from 1 to {capacity}")
    num_shards = max(ceil(row_count / pieces_per_shard), 1)
    placements_df = materialise(
        keyed_df.selectExpr(
            f"{key_name} AS key",
            "length",
            f"pmod(xxhash64({key_name}), {num_shards}) AS shard",
        )
        .repartition(task_count(pieces_df.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _place(shard, capacity),
            "key bigint, sequence_id bigint, offset bigint",
        )
    )
    placements_df = broadcast_if_small(placements_df, row_count * _BYTES_PER_PLACEMENT)
    joined_df, struct_name = join_as_struct(
        keyed_df, placements_df, {"key": F.col(key_name)}, "inner"
    )
    return with_struct_fields(
        joined_df, F.col(struct_name), ["sequence_id", "offset"]
    ).drop(key_name, struct_name)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and its pieces' ordered ``doc_ids`` and ``offsets``."""
    parts_col = F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts_col)
        .selectExpr(
            "sequence_id",
            "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def minimum_slack_bins(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the lengths packed into each bin, longest first."""
    remaining_counts = Counter(lengths)
    available_lengths = sorted(remaining_counts)
    while available_lengths:
        longest = available_lengths[-1]
        remaining_counts[longest] -= 1
        bin_lengths = [
            longest,
            *find_best_subset_sum(
                available_lengths, remaining_counts, capacity - longest
            ),
        ]
        remaining_counts[longest] += 1
        used_counts = Counter(bin_lengths)
        # Reuse this combination, since it stays optimal until one of its lengths runs out.
        num_bins = min(
            remaining_counts[length] // count for length, count in used_counts.items()
        )
        for length, count in used_counts.items():
            remaining_counts[length] -= count * num_bins
            if not remaining_counts[length]:
                del available_lengths[bisect_right(available_lengths, length) - 1]
        yield from [bin_lengths] * num_bins


def find_best_subset_sum(
    available_lengths: Sequence[int], remaining_counts: Mapping[int, int], max_sum: int
) -> list[int]:
    """Return the subset of remaining lengths with the largest sum up to ``max_sum``. Ties favor longer lengths."""
    mask = (2 << max_sum) - 1
    reachable_sums = 1
    steps = []
    for index in reversed(range(bisect_right(available_lengths, max_sum))):
        length = available_lengths[index]
        for _ in range(remaining_counts[length]):
            next_sums = (reachable_sums | reachable_sums << length) & mask
            if next_sums == reachable_sums:
                break
            steps.append((length, reachable_sums))
            reachable_sums = next_sums
        if reachable_sums >> max_sum:
            break
    total = reachable_sums.bit_length() - 1
    subset = []
    for length, prev_sums in reversed(steps):
        if not prev_sums >> total & 1:
            subset.append(length)
            total -= length
    return subset[::-1]


def _place(shard: pa.Table, capacity: int) -> pa.Table:
    """Pack one shard, using the key of each sequence's first piece as its sequence ID."""
    shard = shard.sort_by("key")
    lengths = shard["length"].to_numpy().tolist()
    keys_by_length = defaultdict(list)
    for key, length in zip(shard["key"].to_numpy().tolist(), lengths):
        keys_by_length[length].append(key)
    placements = []
    for bin_lengths in minimum_slack_bins(lengths, capacity):
        sequence_id = keys_by_length[bin_lengths[0]][-1]
        offset = 0
        for length in bin_lengths:
            placements.append((keys_by_length[length].pop(), sequence_id, offset))
            offset += length
    return pa.table(
        list(np.array(placements, np.int64).T), ["key", "sequence_id", "offset"]
    )


def _encode_and_split(
    encoder: Encoder, capacity: int, end_id: int, texts: pa.Array
) -> list[list[bytes]]:
    piece_bytes = capacity * ID_BYTES
    end_token = end_id.to_bytes(ID_BYTES, "little")
    encoded_docs = (ids + end_token for ids in encoder.encode(texts))
    return [
        [ids[start : start + piece_bytes] for start in range(0, len(ids), piece_bytes)]
        for ids in encoded_docs
    ]
