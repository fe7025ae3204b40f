"""Group near-duplicate documents by SimHash, using a meet-in-the-middle search over fingerprints.

Two fingerprints within the Hamming radius share a variant that is about half the radius from each.
Each distinct fingerprint therefore emits its Hamming ball of half the radius, and the variants are shuffled.
Fingerprints that collide on a variant are linked only to the smallest of them, which gives the same connected
components without enumerating pairs. No variant can be a hot key: its collisions are bounded by the ball size.

An odd radius leaves one extra bit. Fingerprints that far apart differ in parity, so those of even parity
flip one more bit. More than half of the differing bits lie in one 32-bit half, so these larger masks only need
to lie within a half. At radius 3 this gives 561 variants on average instead of 2,081, without losing any links.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from doorplate.llm.corpus import (
    ROW_KEY,
    join_as_struct,
    select_with_row_key,
    row_key_columns,
)
from doorplate.llm.texts import map_text_slices, to_string_list
from doorplate.operators.graphs import connected_components
from doorplate.operators.joins import broadcast_keys_if_small, lookup
from doorplate.session import task_count
from doorplate.sources.storage import materialise, materialise_with_metrics

SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return a 64-bit fingerprint of the bits set in over half of the XXH64 hashes of a text's word shingles.

    Only A to Z are lower-cased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is a single shingle. Null and blank texts have the fingerprint 0.
    """
    return map_text_slices(
        lambda: partial(_compute_fingerprints, shingle_words), "bigint", text
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked if at most ``radius`` bits differ. Duplicate rows are all returned. Rows with a null id are
    linked as usual but never supply the ``component_id``. Other columns are ignored. Empty input gives empty output.
    """
    members = _assign_groups(docs, shingle_words, radius)
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup(members, component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text, then
    arbitrarily. Null and empty texts form one group.
    """
    representatives, group_count, duplicate_key_count = materialise_with_metrics(
        _assign_groups(docs, shingle_words, radius)
        .groupBy("group", *ROW_KEY)
        .count()
        .groupBy("group")
        .agg(F.min(F.struct(*ROW_KEY, "count")).alias("keeper"))
        .select("keeper.*"),
        "count(*)",
        "count_if(count > 1)",
    )
    unique_df, _ = join_as_struct(
        docs,
        broadcast_keys_if_small(representatives.filter("count = 1"), group_count),
        row_key_columns(),
        "left_semi",
    )
    if not duplicate_key_count:
        return unique_df
    duplicates_df, key = join_as_struct(
        docs,
        broadcast_keys_if_small(
            representatives.filter("count > 1"), duplicate_key_count
        ),
        row_key_columns(),
        "inner",
    )
    return unique_df.union(duplicates_df.dropDuplicates([key]).drop(key))


def build_fingerprint_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges ``a``, ``b`` that give distinct fingerprints the same components as all pairs within ``radius``."""
    half_radius = radius // 2
    ball_masks = _bit_flip_masks(
        bits
        for size in range(half_radius + 1)
        for bits in combinations(range(64), size)
    )
    probe_masks = ball_masks
    if radius % 2:
        extra_masks = _bit_flip_masks(
            bits
            for low in (0, 32)
            for bits in combinations(range(low, low + 32), half_radius + 1)
        )
        probe_masks = F.when(
            F.bit_count("fingerprint") % 2 == 0, F.concat(ball_masks, extra_masks)
        ).otherwise(ball_masks)
    repartitioned = fingerprints.repartition(
        task_count(fingerprints.sparkSession), "fingerprint"
    )

    def generate_variants(masks: Column) -> DataFrame:
        exploded = repartitioned.select("fingerprint", F.explode(masks).alias("mask"))
        return exploded.selectExpr("fingerprint ^ mask AS variant", "fingerprint AS a")

    min_by_variant = (
        generate_variants(ball_masks).groupBy("variant").agg(F.min("a").alias("b"))
    )
    collisions = generate_variants(probe_masks).join(
        min_by_variant.hint("shuffle_hash"), "variant"
    )
    return (
        collisions.filter(f"a != b AND bit_count(a ^ b) <= {radius}")
        .select("a", "b")
        .distinct()
    )


def _assign_groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's key, id and fingerprint, with the smallest fingerprint in its component as ``group``."""
    hashed_docs = materialise(
        select_with_row_key(
            docs, "doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    edges = build_fingerprint_edges(
        materialise(hashed_docs.select("fingerprint").distinct()), radius
    )
    groups = connected_components(edges).toDF("fingerprint", "group")
    return lookup(hashed_docs, groups, "fingerprint").withColumn(
        "group", F.coalesce("group", "fingerprint")
    )


def _bit_flip_masks(bit_combinations: Iterable[tuple[int, ...]]) -> Column:
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)
    return F.expr(f"array({', '.join(f'{mask}L' for mask in masks)})")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> np.ndarray:
    fingerprints = np.zeros((len(texts), 8), np.uint8)
    for row, text in enumerate(to_string_list(texts.cast(pa.binary()))):
        words = text.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        bit_votes = np.zeros(64, np.int64)
        for hashes in batched(
            map(xxh64_intdigest, shingles, repeat(SEED)), _SHINGLE_BATCH_SIZE
        ):
            bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8)).reshape(
                -1, 64
            )
            bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                hashes
            )
        fingerprints[row] = np.packbits(bit_votes > 0)
    return fingerprints.view(np.int64).ravel()
