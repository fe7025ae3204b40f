"""Tests that a reloaded model gives exactly the same results on unseen data. The texts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from doorplate.errors import MissingInputError
from doorplate.llm import saved_models
from doorplate.llm.class_model import fit_and_score, score_texts
from doorplate.llm.whitening import fit_whitening, whiten
from doorplate.llm.word_classes import ClusteringOptions
from doorplate.session import create_literal_df
from doorplate.sources.storage import release_materialised


def test_saved_class_model_loads_after_temp_tables_are_released(spark, tmp_path):
    train_docs, test_docs = (
        create_literal_df(spark, enumerate(texts), "doc_id bigint, text string")
        for texts in (
            ["the cat sat", "a dog sat", "the dog ran"],
            ["a cat ran", "unheard words", None],
        )
    )
    model, _ = fit_and_score(
        train_docs, F.lit(True), clustering=ClusteringOptions(classes=5)
    )
    expected = sorted(score_texts(test_docs, model).collect())
    saved_models.save_class_model(spark, model, str(tmp_path))
    release_materialised(model.vocabulary)
    loaded = saved_models.load_class_model(spark, str(tmp_path))
    assert (
        loaded.tokens == 12
        and sorted(score_texts(test_docs, loaded).collect()) == expected
    )


@pytest.mark.parametrize("fitted_rows", [20, 0])
def test_whitening_model_round_trips_exactly_and_is_not_overwritten(
    spark, tmp_path, fitted_rows
):
    embeddings = 1e6 + np.random.default_rng(0).normal(size=(30, 3))
    vectors = create_literal_df(
        spark, enumerate(embeddings.tolist()), "vec_id bigint, embedding array<double>"
    )
    fitted = fit_whitening(vectors.filter(F.col("vec_id") < fitted_rows), components=2)
    saved_models.save_whitening(spark, fitted, str(tmp_path))
    with pytest.raises(AnalysisException):
        saved_models.save_whitening(spark, fitted, str(tmp_path))
    with pytest.raises(MissingInputError):
        saved_models.load_class_model(spark, str(tmp_path))
    loaded = saved_models.load_whitening(spark, str(tmp_path))
    assert loaded.rows == fitted_rows and np.array_equal(
        loaded.explained, fitted.explained
    )
    assert whiten(vectors, loaded).collect() == whiten(vectors, fitted).collect()
