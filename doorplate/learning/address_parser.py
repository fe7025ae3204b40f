"""Parse free-text addresses into fields with a hidden Markov model (HMM) trained on the gazetteer.

The gazetteer's structured fields label every token, so training reduces to counting. Each field has
two states, one for its final token and one for the preceding tokens. This lets the model tag an
out-of-vocabulary token such as ``RD`` as the end of the preceding street name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.functions.addresses import address_component
from doorplate.functions.text import match_text, tokens
from doorplate.operators.columns import with_pushdown_barrier
from doorplate.operators.joins import lookup, hint_shuffle_join
from doorplate.plans.gazetteer import Gazetteer
from doorplate.plans.streets import with_street_fields
from doorplate.session import register_module_by_value
from doorplate.sources.storage import materialise

register_module_by_value(__name__)

# Listed in address order. The last field appears in user input but not in gazetteer addresses.
FIELDS = ("organisation", "flat", "building", "street", "locality", "town", "area")

_NUM_STATES = 2 * len(FIELDS)

# How often user input omits or adds a field, relative to gazetteer addresses.
_TRANSITION_SMOOTHING = 0.1


def _normalise_digits_sql(text_col: str) -> str:
    return f"regexp_replace({text_col}, '[0-9]+', '9')"


def structured_addresses(gazetteer: Gazetteer) -> DataFrame:
    """Union official and postal addresses as ``uprn`` plus one column per field. Only postal rows have a postcode."""
    official_df = with_street_fields(
        gazetteer["lpi"], gazetteer["street_descriptor"]
    ).select(
        "uprn",
        address_component("sao").alias("flat"),
        address_component("pao").alias("building"),
        F.expr("street_description AS street"),
        "locality",
        F.expr("town_name AS town"),
    )
    postal_df = gazetteer["delivery_point"].selectExpr(
        "uprn",
        "postcode",
        "concat_ws(' ', department_name, organisation_name) AS organisation",
        "sub_building_name AS flat",
        "concat_ws(' ', building_name, building_number) AS building",
        "concat_ws(' ', dependent_thoroughfare, thoroughfare) AS street",
        "concat_ws(' ', double_dependent_locality, dependent_locality) AS locality",
        "post_town AS town",
    )
    return postal_df.unionByName(official_df, allowMissingColumns=True)


@dataclass(frozen=True)
class AddressParser:
    """HMM parameters as log probabilities. Emissions stay in a DataFrame because the vocabulary grows with the data."""

    emissions: DataFrame
    unknown: np.ndarray
    start: np.ndarray
    moves: np.ndarray
    stop: np.ndarray

    def parse(self, df: DataFrame, key_col: str, text_col: str) -> DataFrame:
        """Parse ``text_col`` into one upper-cased column per field, keyed by ``key_col``, which must be unique."""
        tokens_df = df.select(
            key_col, F.posexplode(tokens(text_col)).alias("place", "word")
        )
        scored_df = lookup(
            tokens_df.selectExpr("*", f"{_normalise_digits_sql('word')} AS symbol"),
            self.emissions,
            "symbol",
        )
        sequences_df = (
            scored_df.withColumn(
                "scores", F.ifnull("scores", F.lit(self.unknown.tolist()))
            )
            .groupBy(key_col)
            .agg(
                F.expr("sort_array(collect_list(struct(place, word, scores))) AS words")
            )
            .selectExpr(
                key_col, "words.word AS words", "flatten(words.scores) AS scores"
            )
        )
        schema = sequences_df.selectExpr(
            key_col, "words", "cast(NULL AS array<int>) AS fields"
        ).schema
        tagged_df = sequences_df.mapInArrow(
            partial(_viterbi_decode, self.start, self.moves, self.stop), schema
        )
        field_exprs = [
            f"nullif(array_join(filter(words, (word, i) -> fields[i] = {index}), ' '), '') AS {field}"
            for index, field in enumerate(FIELDS)
        ]
        return df.select(key_col).join(
            hint_shuffle_join(tagged_df.selectExpr(key_col, *field_exprs)),
            key_col,
            "left",
        )


def train_parser(gazetteer: Gazetteer) -> AddressParser:
    """Train the HMM from emission and field transition counts over all structured addresses."""
    phrases_df = materialise(_extract_field_phrases(gazetteer))
    emission_counts_df = materialise(
        phrases_df.selectExpr("*", "posexplode(words) AS (place, symbol)")
        .groupBy("symbol", F.expr("2 * field + int(place = size(words) - 1) AS state"))
        .agg(F.expr("sum(count) AS count"))
    )
    token_counts = np.ones(_NUM_STATES)
    vocab_sizes = np.ones(_NUM_STATES)
    for state, token_count, vocab_size in (
        emission_counts_df.groupBy("state").agg(F.sum("count"), F.count("*")).collect()
    ):
        token_counts[state], vocab_sizes[state] = token_count, vocab_size
    transition_counts = np.zeros((len(FIELDS) + 1, len(FIELDS) + 1))
    for previous, field, count in (
        phrases_df.groupBy("previous", "field").sum("count").collect()
    ):
        if previous is not None:
            transition_counts[previous, field] = count

    # Witten-Bell smoothing: states with more distinct tokens reserve more probability for unseen ones.
    unknown_probs = vocab_sizes / (token_counts + vocab_sizes) / vocab_sizes.sum()
    scores_sql = ", ".join(
        f"ln(sum(IF(state = {s}, count, 0)) / {token_counts[s] + vocab_sizes[s]}D + {unknown_probs[s]}D)"
        for s in range(_NUM_STATES)
    )
    emissions_df = emission_counts_df.groupBy("symbol").agg(
        F.expr(f"array({scores_sql}) AS scores")
    )
    with np.errstate(divide="ignore"):
        return AddressParser(
            emissions_df,
            np.log(unknown_probs),
            *map(np.log, _estimate_transitions(transition_counts, token_counts)),
        )


def _extract_field_phrases(gazetteer: Gazetteer) -> DataFrame:
    """Count distinct field values by preceding field (-1 at the start) and tokenise them into ``words``."""
    address_fields = FIELDS[:-1]
    stack_args = []
    for index, field in enumerate(address_fields):
        when_clauses = " ".join(
            f"WHEN {address_fields[i]} != '' THEN {i}" for i in reversed(range(index))
        )
        stack_args.append(
            f"{index}, {f'CASE {when_clauses} ELSE -1 END' if when_clauses else -1}, {field}"
        )
    values_df = structured_addresses(gazetteer).selectExpr(
        f"stack({len(address_fields)}, {', '.join(stack_args)}) AS (field, previous, text)"
    )
    areas_df = gazetteer["street_descriptor"].selectExpr(
        f"{len(address_fields)} AS field",
        "int(NULL) AS previous",
        "administrative_area AS text",
    )
    counts_df = (
        values_df.union(areas_df)
        .filter("text != ''")
        .groupBy("field", "previous", "text")
        .count()
    )
    return with_pushdown_barrier(
        counts_df, "words", tokens(F.expr(_normalise_digits_sql("text")))
    ).drop("text")


def _estimate_transitions(
    transition_counts: np.ndarray, token_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Estimate the start, transition and stop probabilities of each state.

    ``transition_counts`` holds field-to-field counts. Its last row represents the start of an address
    and its last column, which is filled in place here, represents the end.
    """
    num_fields = len(FIELDS)
    transition_counts[:num_fields, num_fields] = np.maximum(
        transition_counts.sum(axis=0) - transition_counts.sum(axis=1), 0
    )[:num_fields]
    allowed = np.triu(np.ones_like(transition_counts), 1)
    allowed[num_fields, :num_fields] = 1
    smoothed_counts = transition_counts + allowed
    field_probs = (
        (1 - _TRANSITION_SMOOTHING)
        * smoothed_counts
        / smoothed_counts.sum(axis=1, keepdims=True)
    )
    field_probs += _TRANSITION_SMOOTHING * allowed / allowed.sum(axis=1, keepdims=True)

    state_probs = token_counts.reshape(num_fields, 2) / token_counts.reshape(
        num_fields, 2
    ).sum(axis=1, keepdims=True)
    entry_probs = (field_probs[:, :num_fields, None] * state_probs).reshape(
        num_fields + 1, _NUM_STATES
    )
    transition_probs = np.zeros((_NUM_STATES, _NUM_STATES))
    stop_probs = np.zeros(_NUM_STATES)
    transition_probs[0::2] = (np.eye(num_fields)[:, :, None] * state_probs).reshape(
        num_fields, _NUM_STATES
    )
    transition_probs[1::2], stop_probs[1::2] = (
        entry_probs[:num_fields],
        field_probs[:num_fields, num_fields],
    )
    return entry_probs[num_fields], transition_probs, stop_probs


def _viterbi_decode(
    start: np.ndarray,
    moves: np.ndarray,
    stop: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tag each token with its field using Viterbi decoding, vectorised over sequences of equal length."""
    for batch in batches:
        lengths = batch["words"].value_lengths().to_numpy()
        offsets = np.concatenate([[0], lengths.cumsum()])
        emission_scores = batch["scores"].flatten().to_numpy().reshape(-1, len(start))
        states = np.zeros(len(emission_scores), np.int32)
        for length in np.unique(lengths):
            token_indices = offsets[:-1][lengths == length] + np.arange(length)[:, None]
            best_scores = start + emission_scores[token_indices[0]]
            backpointers = []
            for step_indices in token_indices[1:]:
                candidate_scores = best_scores[:, :, None] + moves
                backpointers.append(candidate_scores.argmax(axis=1))
                best_scores = (
                    candidate_scores.max(axis=1) + emission_scores[step_indices]
                )
            states[token_indices[-1]] = (best_scores + stop).argmax(axis=1)
            for step_indices, prev_states in zip(
                token_indices[-2::-1], reversed(backpointers)
            ):
                states[step_indices] = prev_states[
                    np.arange(len(step_indices)), states[step_indices + 1]
                ]
        fields = pa.ListArray.from_arrays(offsets.astype(np.int32), states // 2)
        yield batch.drop_columns("scores").append_column("fields", fields)


def normalise_fields(addresses_df: DataFrame) -> DataFrame:
    """Normalise structured address fields to match the parser's output format."""
    return addresses_df.withColumns(
        {name: match_text(name) for name in FIELDS if name in addresses_df.columns}
    )
