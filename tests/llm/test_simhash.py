from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from doorplate.llm import jobs, simhash
from doorplate.session import create_literal_df
from tests.llm.corpora import (
    with_conflicting_columns,
    components,
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def reference_fingerprint(text) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        int(2 * (hashes >> bit & 1).sum() > len(hashes)) << bit for bit in range(64)
    )


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def brute_force_clusters(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    for (doc_id, _), fingerprint, component in zip(
        rows,
        fingerprints,
        components(len(rows), find_pairs_within_radius(fingerprints, 3)),
    ):
        yield doc_id, fingerprint, min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )


def test_job_matches_brute_force(spark, corpus_dir, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in brute_force_clusters(list(texts.items()))
    ]
    assert sort_rows(jobs.simhash_groups(spark, corpus_dir).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_edges_give_same_connected_components_as_all_pairs(spark, radius):
    rng, fingerprints = random.Random(radius), {0, 2**63, 2**64 - 1}
    for _ in range(40):
        variants = [rng.getrandbits(64)]
        for _ in range(12):
            variants.append(
                rng.choice(variants)
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
        fingerprints.update(variants)
    fingerprints = sorted(fingerprints)
    signed_rows = [
        ((fingerprint + 2**63) % 2**64 - 2**63,) for fingerprint in fingerprints
    ]
    edges = simhash.build_fingerprint_edges(
        create_literal_df(spark, signed_rows, "fingerprint bigint"), radius
    ).collect()
    actual_pairs = [
        (fingerprints.index(a % 2**64), fingerprints.index(b % 2**64)) for a, b in edges
    ]
    assert components(len(fingerprints), actual_pairs) == components(
        len(fingerprints), find_pairs_within_radius(fingerprints, radius)
    )


def test_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "One Two"),
        (21, "one\x0btwo"),
        (22, "É"),
        (23, "é"),
        (None, "alone here"),
    ]
    groups = simhash.find_near_duplicate_groups(
        with_conflicting_columns(make_corpus(spark, rows))
    ).collect()
    assert sort_rows(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups
    ) == sort_rows(brute_force_clusters(rows))


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    docs = with_conflicting_columns(
        make_corpus(
            spark,
            [
                *make_edge_case_rows(),
                (None, "alone here"),
                (9, generate_text(4, 120_000) + " more"),
            ],
        )
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sort_rows(deduplicated.select("doc_id").collect()) == sort_rows(
        [(doc_id,) for doc_id in (1, 4, 5, 5, 6, -7, 8, None)]
    )


def test_empty_input(spark):
    assert simhash.find_near_duplicate_groups(make_corpus(spark, [])).collect() == []
    assert simhash.drop_near_duplicates(make_corpus(spark, [])).collect() == []
