"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the
last preserve their input columns. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.llm import decontamination, jobs, pii, quality, simhash
from doorplate.sources.storage import materialise, release_materialised


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranker, including those with null or empty text.

    Identical texts get the same result, and long texts are scored without truncation. Columns are unchanged.
    """
    return quality.filter_by_quality(docs, jobs.quality_ranker(spark, docs, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the lowest ID (nulls last) in each group.

    Exact duplicate rows are also removed. Long texts are fingerprinted without truncation. Columns are unchanged.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item, unless the item is short and common.

    Null and empty texts are kept. Long texts are searched without truncation. Columns are unchanged.
    """
    return decontamination.drop_contaminated(
        docs, jobs.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in ``text`` and recompute ``n_chars`` if that column is present.

    Null texts stay null, and long texts are masked in full. All other columns are unchanged.
    """
    masked_df = pii.mask_personal_data(docs, pii.fit_span_model(docs))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split long documents into chunks and assign every chunk to a training sequence.

    A null or empty text becomes a single one-token chunk. ``doc_id`` is the only input column retained.
    """
    return jobs.packing_plan(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", drop_near_copies),
    ("decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result to shared storage."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs, previous_df = materialise(stage(spark, docs, sf_dir)), docs
        release_materialised(previous_df)
    return docs
