"""Predict a property's top-level use class from its addresses, occupiers and position in the hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.functions.text import tokens
from doorplate.learning.holdout import held_out_sql
from doorplate.learning.logistic import with_probabilities
from doorplate.operators.joins import union_all
from doorplate.plans.gazetteer import Gazetteer
from doorplate.plans.properties import (
    PREFERRED_SCHEME,
    select_preferred_classifications,
)
from doorplate.sources.storage import materialise

# Number of feature hashing buckets, which bounds the size of the set collected for each property.
_NUM_FEATURES = 2**18


def predict_use(gazetteer: Gazetteer, scheme: str = PREFERRED_SCHEME) -> DataFrame:
    """Return each property's ``known_use``, ``predicted_use`` and prediction ``confidence``.

    The use class is the first letter of a classification code in the preferred scheme. The model is a
    logistic regression over all features. Identical training examples are aggregated into one row.
    """
    properties_df = materialise(
        _build_hashed_features(gazetteer).join(
            _get_known_uses(gazetteer, scheme), "uprn", "left"
        )
    )
    is_training = f"known_use IS NOT NULL AND NOT {held_out_sql('uprn')}"
    training_df = properties_df.filter(is_training)
    use_classes = sorted(
        row.known_use for row in training_df.select("known_use").distinct().collect()
    )
    if len(use_classes) < 2:
        return properties_df.select(
            "uprn",
            "known_use",
            F.lit(use_classes[0] if use_classes else None)
            .cast("string")
            .alias("predicted_use"),
            F.lit(1.0 if use_classes else None).cast("double").alias("confidence"),
        )
    features_df = properties_df.withColumn("evidence", F.sort_array("traits"))
    label = (F.array_position(F.lit(use_classes), F.col("known_use")) - 1).alias(
        "label"
    )
    examples_df = materialise(
        features_df.filter(is_training).groupBy("evidence", label).count()
    )
    predicted_index = F.expr(
        "int(array_position(probabilities, array_max(probabilities)))"
    )
    return with_probabilities(features_df, examples_df, _NUM_FEATURES).select(
        "uprn",
        "known_use",
        F.element_at(F.lit(use_classes), predicted_index).alias("predicted_use"),
        F.array_max("probabilities").alias("confidence"),
    )


def _get_known_uses(gazetteer: Gazetteer, scheme: str) -> DataFrame:
    preferred_df = select_preferred_classifications(gazetteer["classification"], scheme)
    classified_df = preferred_df.filter(F.col("class_scheme") == scheme).filter(
        "classification_code != ''"
    )
    return classified_df.selectExpr("uprn", "left(classification_code, 1) AS known_use")


def _build_hashed_features(gazetteer: Gazetteer) -> DataFrame:
    """Return the set of hashed feature indices for each property in ``blpu``."""

    def hash_categorical_features(table: str, **feature_exprs: str) -> DataFrame:
        hashes_sql = ", ".join(
            f"hash('{name}', string({expr}))" for name, expr in feature_exprs.items()
        )
        return gazetteer[table].selectExpr(
            "uprn", f"explode(array({hashes_sql})) AS trait"
        )

    def hash_token_features(table: str, column: str) -> DataFrame:
        word = F.explode(tokens(F.regexp_replace(column, "[0-9]+", "9"))).alias("word")
        tokens_df = gazetteer[table].select("uprn", word)
        return tokens_df.selectExpr("uprn", f"hash('{column}', word) AS trait")

    blpu_features_df = hash_categorical_features(
        "blpu",
        mail="postal_address_code",
        state="blpu_state",
        status="logical_status",
        is_child="parent_uprn IS NOT NULL",
        claims_children="multi_occ_count > 0",
    )
    features_df = union_all(
        [
            blpu_features_df.selectExpr("*", "true AS is_property"),
            hash_categorical_features("parents", is_parent="true"),
            hash_categorical_features(
                "lpi",
                form="array(isnull(sao_text), isnull(sao_start_number), "
                "isnull(pao_text), isnull(pao_start_number))",
                has_level="level IS NOT NULL",
            ),
            hash_categorical_features(
                "organisation", is_occupied_now="end_date IS NULL"
            ),
            hash_token_features("lpi", "sao_text"),
            hash_token_features("lpi", "pao_text"),
            hash_token_features("organisation", "organisation"),
        ]
    )
    return (
        features_df.filter("uprn IS NOT NULL")
        .groupBy("uprn")
        .agg(
            F.expr(f"collect_set(pmod(trait, {_NUM_FEATURES})) AS traits"),
            F.expr("max(is_property) AS is_property"),
        )
        .filter("is_property")
        .drop("is_property")
    )
