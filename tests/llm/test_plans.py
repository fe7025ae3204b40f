"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from doorplate.llm import (
    decontamination,
    licenses,
    pii,
    quality,
    token_counts,
    toxicity,
    window_search,
)
from doorplate.sources import storage
from tests.llm.corpora import make_corpus
from tests.test_query_plans import HUGE_METHOD_LIMIT, explained


@pytest.fixture
def docs(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")


def test_row_operators_use_single_udf_pass_without_shuffle(
    spark, docs, tokenizer_dir, capsys
):
    ranker = quality.QualityRanker((1.0,) * len(quality.FEATURES), 0.0, 0.0)
    results = [
        token_counts.count_tokens(docs, tokenizer_dir / "byte_bpe_50k.json"),
        quality.score_quality(docs, ranker),
        quality.filter_by_quality(docs, ranker),
        pii.mask_personal_data(docs, pii.fit_span_model(make_corpus(spark, []))),
        toxicity.score_toxicity(docs),
        licenses.scan_licenses(docs),
    ]
    for result in results:
        plan = explained(capsys, result)
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_decontamination_avoids_python_udfs_and_cross_joins(
    spark, docs, small_dir, capsys, monkeypatch
):
    plans = []
    original_materialise = storage.materialise

    def materialise_spy(df):
        plans.append(explained(capsys, df))
        return original_materialise(df)

    monkeypatch.setattr(storage, "materialise", materialise_spy)
    materialise_spy(
        decontamination.drop_contaminated(
            docs, spark.read.parquet(f"{small_dir}/benchmark.parquet")
        )
    )
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_codegen_for_all_window_sizes_stays_below_huge_method_limit(docs, capsys):
    words = docs.selectExpr("split(text, ' ') AS words")
    windows = window_search.window_fingerprints(words, decontamination.WINDOW_STRIDES)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explained(capsys, windows, "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < HUGE_METHOD_LIMIT
