"""Change stream monitoring: deduplication, daily counts, edit bursts and postal lag."""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorplate.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    from_micros_sql,
    to_micros_sql,
)
from doorplate.operators.intervals import merge_intervals
from doorplate.operators.joins import lookup
from doorplate.plans import changes
from doorplate.session import create_literal_df, task_count
from doorplate.sources.outputs import Output
from doorplate.sources.ranges import RangePartitionedOutput
from doorplate.sources.storage import Location
from doorplate.streaming.distinct import deduplicate_stream
from doorplate.streaming.sinks import start_append_sink, start_foreach_batch

CHANGE_SCHEMA = "issued_at timestamp_ntz, line string"
LAG_SCHEMA = (
    "uprn bigint, udprn bigint, registered_at timestamp_ntz, postal_at timestamp_ntz, "
    "lag_minutes bigint"
)
_COUNT_SCHEMA = (
    "issue_date date, table_name string, change_type string, deliveries bigint, "
    "late_deliveries bigint"
)
_BURST_SCHEMA = (
    "uprn bigint, first_at timestamp_ntz, last_at timestamp_ntz, changes bigint"
)


def _digest_sql(line_col: str) -> str:
    """Return SQL for a line's SHA-256 digest, which the state store holds instead of the full text."""
    return f"unhex(sha2({line_col}, 256)) AS digest"


def start_dedupe(
    feed: DataFrame, folder: Location, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate the feed by ``(issued_at, line)`` and append the result, with no limit on lateness."""
    deduplicated = deduplicate_stream(
        feed.selectExpr("issued_at", "line", _digest_sql("line")), "line"
    )
    return start_append_sink(deduplicated.drop("digest"), folder, interval)


def read_counts(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the table maintained by ``start_counts``, which is empty before the first batch."""
    output = Output(spark, folder / "counts")
    return (
        output.read(_COUNT_SCHEMA)
        if output.exists()
        else create_literal_df(spark, [], _COUNT_SCHEMA)
    )


def start_counts(
    feed: DataFrame, folder: Location, interval: str | None = None, late_hours: int = 24
) -> StreamingQuery:
    """Maintain total and late delivery counts by issue date, table and change type."""
    output = Output(feed.sparkSession, folder / "counts")
    is_late = f"received_at - issued_at > INTERVAL {late_hours} HOURS"
    counts = (
        changes.parse_valid_changes(feed)
        .groupBy(F.expr("date(issued_at) AS issue_date"), "table_name", "change_type")
        .agg(
            F.expr("count(*) AS deliveries"),
            F.expr(f"count_if({is_late}) AS late_deliveries"),
        )
    )
    return start_foreach_batch(
        counts,
        lambda batch, _: output.replace(batch),
        folder,
        interval,
        "complete",
        read_once=True,
    )


def get_bursts_output(spark: SparkSession, folder: Location) -> RangePartitionedOutput:
    """Return the output table maintained by ``start_bursts``."""
    return RangePartitionedOutput(Output(spark, folder / "bursts"), "uprn")


def start_bursts(
    feed: DataFrame,
    folder: Location,
    interval: str | None = None,
    gap_minutes: int = 30,
) -> StreamingQuery:
    """Maintain a table of bursts per property: sessions of changes at most ``gap_minutes`` apart.

    Each batch is merged with the stored bursts of only the properties it contains, so a late change can
    still extend a burst or merge two. The affected range partitions are replaced together and tagged
    with the batch ID, so a replayed batch is never counted twice.
    """
    spark = feed.sparkSession
    bursts = get_bursts_output(spark, folder)
    if not bursts.exists():
        bursts.replace(create_literal_df(spark, [], _BURST_SCHEMA))
    delivered = changes.parse_valid_changes(feed).filter("uprn IS NOT NULL")
    edits = deduplicate_stream(
        delivered.selectExpr("uprn", "issued_at", _digest_sql("delivered_line"))
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        partitions, uprns = bursts.find(batch.select("uprn").distinct())
        if partitions and bursts.notes(partitions[0]).get("batch") != batch_id:
            affected, unchanged = (
                lookup(bursts.read(partitions), uprns, "uprn", how)
                for how in ("left_semi", "left_anti")
            )
            merged = _merge_bursts(affected.unionByName(batch), gap_minutes)
            bursts.rewrite(
                merged.unionByName(unchanged), partitions, {"batch": batch_id}
            )

    new_bursts = edits.selectExpr(
        "uprn", "issued_at AS first_at", "issued_at AS last_at", "1L AS changes"
    )
    return start_foreach_batch(new_bursts, merge_batch, folder, interval)


def _merge_bursts(bursts: DataFrame, gap_minutes: int) -> DataFrame:
    intervals = bursts.selectExpr(
        "uprn",
        f"{to_micros_sql('first_at')} AS first",
        f"{to_micros_sql('last_at')} AS last",
        "changes AS weight",
    )
    return merge_intervals(
        intervals, "uprn", gap_minutes * MICROS_PER_MINUTE
    ).selectExpr(
        "uprn",
        f"{from_micros_sql('first')} AS first_at",
        f"{from_micros_sql('last')} AS last_at",
        "weight AS changes",
    )


def _lanes(spark: SparkSession, folder: Location) -> int:
    """Return the side length of a square salting grid with a cell for each task.

    The join state depends on this value, so it is persisted on the first start and reused.
    """
    grid_size_file = folder / "_lanes"
    if not grid_size_file.exists():
        grid_size_file.create(str(ceil(sqrt(task_count(spark)))).encode())
    return int(grid_size_file.read_text())


def start_postal_lag(
    feed: DataFrame,
    folder: Location,
    interval: str | None = None,
    within_days: int = 30,
) -> StreamingQuery:
    """Append each new property paired with every delivery point that follows it within ``within_days``.

    Either side may arrive first. The join key includes the property and a time bucket, so a delivery
    point is not compared with registrations from distant periods. The join is salted to handle skew:
    a registration is replicated across a grid row and a delivery point across a grid column, which
    spreads the pairs of a hot key over all tasks.
    """
    max_lag_micros = within_days * MICROS_PER_DAY
    grid_size = _lanes(feed.sparkSession, folder)
    period = f"floor(micros / {max_lag_micros + MICROS_PER_DAY})"
    salt = f"pmod(hash(record_key, micros), {grid_size})"
    all_salts = f"explode(sequence(0, {grid_size - 1}))"

    def get_inserts(table: str) -> DataFrame:
        inserts = changes.parse_valid_changes(feed, [table]).filter(
            "change_type = 'I' AND uprn IS NOT NULL"
        )
        deduplicated = deduplicate_stream(
            inserts.select("uprn", "record_key", "issued_at")
        )
        return deduplicated.selectExpr("*", f"{to_micros_sql('issued_at')} AS micros")

    registrations = (
        get_inserts("blpu")
        .selectExpr("*", f"explode(array({period}, {period} + 1)) AS period")
        .selectExpr(
            "uprn",
            "period",
            f"{salt} AS grid_row",
            f"{all_salts} AS grid_column",
            "issued_at AS registered_at",
            "micros AS since",
        )
    )
    delivery_points = get_inserts("delivery_point").selectExpr(
        "uprn",
        f"{period} AS period",
        f"{all_salts} AS grid_row",
        f"{salt} AS grid_column",
        "bigint(record_key) AS udprn",
        "issued_at AS postal_at",
        "micros",
    )
    pairs = (
        registrations.join(
            delivery_points, ["uprn", "period", "grid_row", "grid_column"]
        )
        .filter(f"micros - since BETWEEN 0 AND {max_lag_micros}")
        .selectExpr(
            "uprn",
            "udprn",
            "registered_at",
            "postal_at",
            f"(micros - since) DIV {MICROS_PER_MINUTE} AS lag_minutes",
        )
    )
    return start_append_sink(pairs, folder, interval)
