"""Streaming matching of free-text address requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from doorplate.operators.joins import lookup
from doorplate.plans import exports, matching
from doorplate.session import create_literal_df
from doorplate.sources.chunks import ChunkedOutput
from doorplate.sources.outputs import Output
from doorplate.sources.storage import Location, scratch_scope
from doorplate.streaming.sinks import start_foreach_batch

_MATCH_RESULT_SCHEMA = (
    "request_id bigint, status string, candidates bigint, uprn bigint, primary_address string, "
    "classification_code string"
)
_KEY_HASH = f"xxhash64({', '.join(matching.MATCH_KEY)}) AS key_hash"


def read_match_results(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the table that ``start_matching`` appends to, which is empty before the first batch."""
    results = Output(spark, folder / "answers")
    return (
        results.read(_MATCH_RESULT_SCHEMA)
        if results.exists()
        else create_literal_df(spark, [], _MATCH_RESULT_SCHEMA)
    )


def start_matching(
    requests: DataFrame,
    load_flatfile: Callable[[], DataFrame],
    folder: Location,
    interval: str | None = None,
    chunks: int | None = None,
) -> StreamingQuery:
    """Append one result per request, with the primary address and classification of any matched property.

    The first start builds an index of all possible matches from ``load_flatfile()``, chunked by key.
    Each batch joins against only the chunks that its keys fall in, without shuffling those chunks.
    """
    spark = requests.sparkSession
    index = ChunkedOutput(Output(spark, folder / "index"), "key_hash")
    results = Output(spark, folder / "answers")
    if len(index.finished()) < index.chunk_count(if_new=1):
        with scratch_scope():
            flatfile = load_flatfile()
            index.replace(
                _build_match_lookup(flatfile),
                chunks or max(flatfile.rdd.getNumPartitions(), 1),
            )

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        batch_chunks, keys = index.find(
            matching.with_match_key(batch, "address_text")
            .selectExpr(_KEY_HASH)
            .distinct()
        )
        entries = index.read(batch_chunks).join(keys, "key_hash", "left_semi")
        results.append(
            matching.match_exactly(
                batch, entries, "primary_address", "classification_code"
            ),
            batch_id,
        )

    return start_foreach_batch(requests, match_batch, folder, interval)


def _build_match_lookup(flatfile: DataFrame) -> DataFrame:
    primary_addresses = exports.select_primary_addresses(flatfile).selectExpr(
        "uprn AS first_uprn", "address_concat AS primary_address", "classification_code"
    )
    return lookup(
        matching.exact_index(flatfile), primary_addresses, "first_uprn"
    ).selectExpr("*", _KEY_HASH)
