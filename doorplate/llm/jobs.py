"""Predefined corpus jobs that read from a data directory.

The directory contains ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``, ``toxic``),
``benchmark`` (``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``, ``label``) as Parquet. The
jobs return digests instead of texts and token ids; the underlying operators return the full values.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.errors import MissingInputError
from doorplate.llm import (
    class_model,
    decontamination,
    embeddings,
    hard_negatives,
    licenses,
    packing,
    pii,
    quality,
    simhash,
    substrings,
    token_counts,
    toxicity,
    whitening,
)
from doorplate.llm.pii_rules import CERTAIN_KINDS
from doorplate.llm.vectors import as_matrix, is_valid_vector, infer_dimension
from doorplate.sources.storage import Location, materialise

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
_SINGLE_TASK_MAX_BYTES = 32 * 2**20

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
        unnest([md5(array_to_string(words[place : place + 49], ' ')) FOR place IN range(1, len(words) - 48)]) AS run
    FROM split
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeated
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

HARD_NEGATIVES_SQL = """
WITH points AS (
    SELECT vec_id, if(vec_id % 7 = 0, (label::BIGINT + 1) % 10, label) AS label,
        [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS same,
        list_inner_product(a.vector, b.vector)::BIGINT AS score
    FROM points a JOIN points b ON a.vec_id <> b.vec_id
    WHERE a.vec_id % 100 = 0
), positives AS (
    SELECT * FROM scored WHERE same QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INTEGER AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.same AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
"""

# DuckDB has no CRC-32, so this also reads a table "folds" of doc_id and held_out.
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, (SELECT sum(n)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (SELECT sum(n) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, with all its columns."""
    location = Location(spark, data_dir) / f"{name}.parquet"
    if not location.exists():
        raise MissingInputError(f"Missing tables in {data_dir}: {name}")
    return spark.read.parquet(location.uri)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents. A single small file would run as one task, so it is repartitioned across all cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    if (
        Location(spark, f"{data_dir}/documents.parquet").size()
        <= _SINGLE_TASK_MAX_BYTES
        and len(docs.inputFiles()) == 1
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as text, modulo ``num_folds``, is ``fold``. A null id is in no fold."""
    return F.expr(f"crc32(string(doc_id)) % {num_folds} <=> {fold}")


def quality_ranker(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityRanker:
    """Train a document ranker on the quality labels in ``data_dir``, excluding the held-out quarter."""
    return quality.fit_ranker(
        docs, _read_training_labels(spark, data_dir, "quality", in_fold(4, 2))
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence placement of each document piece, with a checksum of its token ids."""
    tokenizer_path = _tokenizer_file(tokenizer_dir, "word_bpe_49k.json")
    pieces = packing.tokenise_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few training sequences of 4,096 tokens as possible."""
    return packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those over a context limit."""
    tokenizer_path = _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json")
    counts_df = token_counts.count_tokens(
        read_documents(spark, data_dir), tokenizer_path
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. Labels of held-out documents are excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    scored_df = quality.fit_and_score(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document, with counts and a digest of the high-confidence spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return pii.fit_and_find_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in CERTAIN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*CERTAIN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-word sequence that also appears in an earlier document, and hash the remaining text."""
    deduplicated_df = substrings.remove_repeated_passages(
        read_documents(spark, data_dir)
    )
    remaining_text = F.concat_ws(" ", substrings.split_words(F.col("text")))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and identify the matching item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    flagged_df = decontamination.flag_contaminated(
        read_documents(spark, data_dir), benchmark
    )
    return flagged_df.select(
        "doc_id", "contaminated", "n_items", "item_id", "similarity", "n_short_items"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings linked by a cosine similarity of at least 0.9, and flag one per group to keep."""
    return embeddings.link_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels of held-out documents are excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    lexicon = toxicity.fit_lexicon(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    scored_df = toxicity.score_toxicity(docs, lexicon)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary licence, if any, and all licences it mentions."""
    return licenses.scan_licenses(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "get(licenses, 0).license AS license",
        "get(licenses, 0).similarity AS similarity",
        "bigint(size(licenses)) AS n_notices",
        "array_join(array_sort(array_distinct(licenses.license)), ',') AS licenses",
    )


def training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the top five positives for every hundredth embedding, and ten hard negatives per positive.

    Every seventh row is reassigned to the next label, so that labels are not perfectly correlated with the vectors.
    """
    label = F.expr("IF(vec_id % 7 = 0, (bigint(label) + 1) % 10, label)")
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "label", label
    )
    return hard_negatives.mine_hard_negatives(
        vectors, is_anchor=F.expr("vec_id % 100 = 0")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class-based trigram model trained on all but a held-out seventh of them."""
    held_out = in_fold(7, 2)
    model, scores = class_model.fit_and_score(
        read_documents(spark, data_dir), is_training=~held_out
    )
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 32
) -> DataFrame:
    """Quantise valid embeddings with a large offset and whiten them, returning one row per vector and component.

    ``deviation`` is a vector's squared distance from the mean, multiplied by ``n`` squared to make it an integer.
    It is exact, or null on 64-bit overflow, which takes tens of millions of unit vectors.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    dimension = infer_dimension(vectors)
    codes = F.expr("transform(embedding, c -> try_add(floor(64 * double(c)), 1000000))")
    quantised_df = materialise(
        vectors.filter(is_valid_vector(dimension)).select(
            "vec_id", codes.alias("embedding")
        )
    )
    model = whitening.fit_whitening(quantised_df, components)
    elements = quantised_df.filter(is_valid_vector(dimension)).selectExpr(
        "posexplode(embedding) AS (place, x)"
    )
    sums = sorted(elements.groupBy("place").agg(F.try_sum("x")).collect())
    deviation_udf = _exact_deviation(model.rows, [total for _, total in sums])
    return (
        whitening.whiten(quantised_df, model)
        .select(
            "vec_id",
            "whitened",
            deviation_udf(F.when(is_valid_vector(dimension), F.col("embedding"))).alias(
                "deviation"
            ),
        )
        .selectExpr("vec_id", "deviation", "posexplode(whitened) AS (place, value)")
        .select(
            "vec_id",
            F.expr("place + 1 AS component"),
            F.expr(f"{model.rows}L AS n"),
            "deviation",
            F.expr("value AS whitened"),
            F.lit(model.explained.tolist())
            .cast("array<double>")[F.col("place")]
            .alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def _exact_deviation(n: int, sums: list[int | None]) -> Callable[[Column], Column]:
    """Build a UDF that sums the squares of ``n * x - sums`` for integer vectors, or returns null on 64-bit overflow."""

    def compute_deviation(vectors: pa.Array) -> pa.Array:
        non_null_vectors = vectors.drop_null()
        if None in sums or not len(non_null_vectors):
            return pa.nulls(len(vectors), pa.int64())
        means, remainders = np.divmod(sums, n)
        offsets = as_matrix(non_null_vectors) - means
        exact, approximate = (
            ((factor * offsets - remainders) ** 2).sum(axis=1)
            for factor in (n, float(n))
        )
        values = pa.array(exact, mask=(approximate > 1.5 * 2**63) | (exact < 0))
        return pc.replace_with_mask(
            pa.nulls(len(vectors), pa.int64()), vectors.is_valid(), values
        )

    return F.arrow_udf(compute_deviation, "bigint")


def _read_training_labels(
    spark: SparkSession, data_dir: str, column: str, held_out: Column
) -> DataFrame:
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", f"{column} AS label")
    )


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> Path:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingInputError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return Path(tokenizer_dir, filename)
