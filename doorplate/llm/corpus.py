"""Helpers for keying corpus rows and joining back results computed on narrow DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ("doc", "text_hash")
_MAX_ID = 2**63 - 1
_SAMPLE_RANGE = 2**40


def row_key_columns() -> dict[str, Column]:
    """Return the composite key that identifies a row even with duplicate ids. Null ids map to the maximum id."""
    return {
        "doc": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)),
        "text_hash": F.xxhash64(F.col("text").cast("string")),
    }


def select_with_row_key(docs_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the row key and the given columns."""
    return docs_df.select(
        *(key.alias(name) for name, key in row_key_columns().items()), *columns
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    name = "_spare"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns, evaluating the struct only once."""
    temp_col = unused_column_name(df)
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def join_as_struct(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Mapping[str, Column],
    how: str = "left",
) -> tuple[DataFrame, str]:
    """Join ``right_df`` as one struct column to avoid name collisions. Return the result and that column's name."""
    struct_col = unused_column_name(left_df)
    join_conditions = [key == F.col(struct_col)[name] for name, key in keys.items()]
    return (
        left_df.join(
            right_df.select(F.struct("*").alias(struct_col)), join_conditions, how
        ),
        struct_col,
    )


def get_valid_labels(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return one ``label`` (0 or 1) per labelled ``doc_id`` in the corpus, dropping null and conflicting labels."""
    return (
        labels_df.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            F.expr("int(min(label)) AS label"),
            F.expr("min(label) = max(label) AS agreed"),
        )
        .filter("agreed")
        .join(docs_df.select("doc_id").distinct(), "doc_id")
        .select("doc_id", "label")
    )


def sample_labels(
    labels_df: DataFrame, max_rows: int, key_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return a deterministic sample of up to ``max_rows`` rows with a broadcast hint. Keys must be unique."""
    sample_hash = F.pmod(F.xxhash64(*key_cols), _SAMPLE_RANGE)
    candidates_df = labels_df.filter(
        sample_hash < _SAMPLE_RANGE * 2 * max_rows / max(labels_df.count(), 1)
    )
    return F.broadcast(candidates_df.orderBy(sample_hash, *key_cols).limit(max_rows))
