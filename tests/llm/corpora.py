"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from doorplate.session import create_literal_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "_spare",
    "_route",
    "doc",
    "text_hash",
    "start",
    "words",
    "count",
    "group",
    "fingerprint",
    "score",
    "label",
    "item",
    "length",
    "key",
    "features",
    "spans",
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = ["ba", "do", "ki", "mu", "ne", "ro", "sa", "te", "vi", "zo"]
    words = [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocab_size)))
        for _ in range(num_words)
    ]
    return " ".join(f"{word}." if rng.random() < 0.1 else word for word in words)


def make_corpus(spark, rows: Iterable[tuple]):
    return create_literal_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(docs):
    """Add columns whose names collide with those the operators use."""
    return docs.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null and duplicate IDs, and with null, blank, duplicate and very long texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "one"),
        (None, None),
        (None, generate_text(1, 80)),
        (5, generate_text(2, 80)),
        (5, generate_text(2, 80)),
        (5, generate_text(3, 80)),
        (6, generate_text(1, 80)),
        (-7, generate_text(4, 120_000)),
        (8, "x" * 20_000),
    ]


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order."""
    return sorted((tuple(row) for row in rows), key=repr)


def components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node."""
    component_by_node = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            smaller, larger = sorted(
                (component_by_node[a], component_by_node[b]), key=len
            )
            larger |= smaller
            for node in smaller:
                component_by_node[node] = larger
    return component_by_node
