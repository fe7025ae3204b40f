"""Save fitted language and whitening models as plain Parquet, so a later application can apply them to other data.

Saving never overwrites: it fails if the folder already contains a model. The small ``parameters`` table is
written last, so an interrupted save cannot be loaded.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession

from doorplate.errors import MissingInputError
from doorplate.llm.class_model import ClassModel
from doorplate.llm.whitening import Centre, WhiteningModel
from doorplate.session import create_literal_df
from doorplate.sources.outputs import Output

_PARAMETERS_SCHEMA = (
    "model string, name string, shape array<bigint>, numbers array<double>"
)
_VOCABULARY_SCHEMA = "word string, count bigint, word_class int"


def save_class_model(spark: SparkSession, model: ClassModel, folder: str) -> None:
    """Save a class model. The vocabulary grows with the corpus, so it is written by the executors."""
    model.vocabulary.write.parquet(f"{folder}/vocabulary")
    _save_parameters(
        spark,
        folder,
        "class model",
        tokens=model.tokens,
        masses=model.masses,
        transitions=model.transitions,
    )


def load_class_model(spark: SparkSession, folder: str) -> ClassModel:
    """Load a model for ``score_texts``. Its vocabulary is read from the folder on every use."""
    parameters = _load(spark, folder, "class model")
    vocabulary = Output(spark, f"{folder}/vocabulary", read_only=True).read(
        _VOCABULARY_SCHEMA
    )
    return ClassModel(
        vocabulary,
        int(parameters["tokens"]),
        parameters["masses"],
        parameters["transitions"],
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, folder: str) -> None:
    """Save a whitening model at full precision, so vectors whitened before and after reloading are consistent."""
    other_fields = {
        name: value for name, value in vars(model).items() if name != "centre"
    }
    _save_parameters(spark, folder, "whitening", **vars(model.centre), **other_fields)


def load_whitening(spark: SparkSession, folder: str) -> WhiteningModel:
    """Load a fitted model for ``whiten``."""
    parameters = _load(spark, folder, "whitening")
    return WhiteningModel(
        int(parameters["rows"]),
        Centre(parameters["rough"], parameters["rest"]),
        parameters["components"],
        parameters["deviations"],
        float(parameters["total_variance"]),
        float(parameters["identity_error"]),
    )


def _save_parameters(
    spark: SparkSession, folder: str, model_type: str, **parameters: np.ndarray | float
) -> None:
    rows = [
        (model_type, name, np.shape(value), np.ravel(value).astype(float))
        for name, value in parameters.items()
    ]
    create_literal_df(spark, rows, _PARAMETERS_SCHEMA).write.parquet(
        f"{folder}/parameters"
    )


def _load(spark: SparkSession, folder: str, model_type: str) -> dict[str, np.ndarray]:
    parameters_df = Output(spark, f"{folder}/parameters", read_only=True).read(
        _PARAMETERS_SCHEMA
    )
    if not (
        rows := parameters_df.filter(parameters_df["model"] == model_type).collect()
    ):
        raise MissingInputError(f"{folder} holds no {model_type}")
    return {row.name: np.reshape(row.numbers, row.shape) for row in rows}
