from __future__ import annotations

import corpus_pipeline
from doorplate.llm import jobs
from doorplate.sources.storage import materialise
from tests.llm.corpora import (
    with_conflicting_columns,
    make_corpus,
    sort_rows,
    make_edge_case_rows,
)


def run_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result = materialise(stage(spark, docs, data_dir))
        assert name == "packing" or result.dtypes == docs.dtypes
        docs, results[name] = result, result.collect()
    return results


def test_every_stage_takes_effect_on_corpus_with_edge_cases(spark, corpus_dir):
    edge_case_docs = make_corpus(spark, make_edge_case_rows()).selectExpr(
        "doc_id + 1000000 AS doc_id", "text"
    )
    docs = with_conflicting_columns(
        jobs.read_documents(spark, corpus_dir).unionByName(
            edge_case_docs, allowMissingColumns=True
        )
    )
    results = run_stages(spark, docs, corpus_dir)
    quality_ids, deduplicated_ids, decontaminated_ids, masked_ids, packed_ids = (
        {row.doc_id for row in rows} for rows in results.values()
    )
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet").collect()
    assert sum(
        (row.doc_id in quality_ids) != row.quality for row in labels
    ) <= 0.01 * len(labels)
    assert (
        quality_ids > deduplicated_ids > decontaminated_ids
        and decontaminated_ids == masked_ids == packed_ids
    )
    assert len({row.text for row in results["near_dedup"]}) == len(
        results["near_dedup"]
    )
    benchmark_texts = [
        row.text
        for row in spark.read.parquet(f"{corpus_dir}/benchmark.parquet").collect()
    ]
    contaminated_ids = {
        row.doc_id
        for row in results["near_dedup"]
        if any(text in row.text for text in benchmark_texts)
    }
    assert deduplicated_ids - decontaminated_ids == contaminated_ids
    assert any("@" in row.text for row in results["decontamination"])
    assert all(
        "@" not in row.text and row.n_chars == len(row.text) for row in results["pii"]
    )


def test_each_stage_handles_edge_case_rows_in_isolation(spark, small_dir):
    docs = with_conflicting_columns(
        make_corpus(spark, make_edge_case_rows())
    ).selectExpr("*", "string(NULL) AS lang", "bigint(NULL) AS n_chars")
    results = {
        name: stage(spark, docs, small_dir).collect()
        for name, stage in corpus_pipeline.STAGES
    }
    assert not any(row.doc_id in (1, 2, 3) for row in results["quality"])
    assert sort_rows([row.doc_id] for row in results["near_dedup"]) == sort_rows(
        zip([1, 4, 5, 5, 6, -7, 8])
    )
    for name in ("decontamination", "pii"):
        assert sort_rows(row[:2] for row in results[name]) == sort_rows(
            make_edge_case_rows()
        )
    assert sort_rows(
        [row.doc_id] for row in results["packing"] if not row.piece
    ) == sort_rows(r[:1] for r in make_edge_case_rows())


def test_empty_input(spark, small_dir):
    results = run_stages(
        spark, jobs.read_documents(spark, small_dir).limit(0), small_dir
    )
    assert not any(results.values())


def test_pipeline_end_to_end(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir)
    assert pieces.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert 100 < pieces.select("doc_id").distinct().count() < 200
