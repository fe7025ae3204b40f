"""Interval operators: best-overlap joins, interval merging, and end-dating of versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorplate.operators.joins import lookup, hint_shuffle_join, union_all
from doorplate.session import task_count
from doorplate.sources.storage import materialise

# Days of the years 1 to 9999 are numbered from 1, which leaves room for two sentinels in 22 bits.
_DAY_BITS = 22
_BEFORE_ALL, _AFTER_ALL = 0, 2**_DAY_BITS - 2


def _day_number_sql(date_column: str, if_null: int) -> str:
    return f"ifnull(datediff({date_column}, DATE '0001-01-01') + 1, {if_null})"


def join_best_overlap(
    stays: DataFrame, periods: DataFrame, key: str, skewed: bool
) -> DataFrame:
    """Join each stay to the best period for its key, and to the best period that overlaps it.

    Both sides have inclusive ``start_date`` and ``end_date``; periods also have a struct
    ``choice``, where smaller is better. The result adds ``best`` and ``best_overlapping`` to the
    stays whose key has a period. A period's null date is unbounded. A stay without a start
    overlaps only periods without an end.

    Avoids a per-key cross join of stays and periods. Pass ``skewed=False`` only for keys known to
    have few periods, which are then collected into an array and scanned.
    """
    periods = periods.selectExpr(
        key,
        "choice",
        f"{_day_number_sql('start_date', _BEFORE_ALL)} AS opens",
        f"{_day_number_sql('end_date', _AFTER_ALL)} AS closes",
    )
    stays_with_bounds = stays.selectExpr(
        "*",
        f"{_day_number_sql('start_date', _AFTER_ALL)} AS arrives",
        f"{_day_number_sql('end_date', _AFTER_ALL)} AS leaves",
    )
    match_fn = _match_by_prefix_index if skewed else _match_by_array_scan
    return match_fn(stays_with_bounds, periods, key).drop(
        "arrives", "leaves", "periods"
    )


def _match_by_array_scan(stays: DataFrame, periods: DataFrame, key: str) -> DataFrame:
    sorted_periods = F.expr(
        "sort_array(collect_list(struct(choice, opens, closes))) AS periods"
    )
    overlapping_sql = "filter(periods, p -> p.opens <= leaves AND p.closes >= arrives)"
    return stays.join(
        hint_shuffle_join(periods.groupBy(key).agg(sorted_periods)), key
    ).selectExpr(
        "*",
        "periods[0].choice AS best",
        f"get({overlapping_sql}, 0).choice AS best_overlapping",
    )


def _match_by_prefix_index(stays: DataFrame, periods: DataFrame, key: str) -> DataFrame:
    """Match on ``opens <= leaves AND closes >= arrives`` using about eleven rows per input row.

    ``opens < leaves + 1`` holds if and only if ``opens`` has a 0 at the highest bit where the two
    differ. Periods are therefore indexed by the prefix at each 0 bit and stays by the prefix at
    each 1 bit, so they share one prefix node exactly when the first condition holds. A running
    minimum over each node's days, latest first, applies the second. The window has one row per day.
    """
    periods = materialise(
        periods.groupBy(key, "opens", "closes").agg(F.min("choice").alias("choice"))
    )

    def explode_bits(df: DataFrame, day_column: str) -> DataFrame:
        repartitioned = df.repartition(task_count(df.sparkSession), key, day_column)
        return repartitioned.selectExpr(
            "*", f"explode(sequence(0, {_DAY_BITS - 1})) AS bit"
        )

    period_prefixes = (
        explode_bits(periods, "closes")
        .filter("getbit(opens, bit) = 0")
        .selectExpr(key, "(opens >> bit | 1) << bit AS node", "closes AS day", "choice")
    )
    stay_prefixes = (
        explode_bits(stays.select(key, "arrives", "leaves").distinct(), "arrives")
        .filter("getbit(leaves + 1, bit) = 1")
        .selectExpr(
            key, "((leaves + 1) >> bit) << bit AS node", "arrives AS day", "leaves"
        )
    )
    latest_first_window = Window.partitionBy(key, "node").orderBy(F.desc("day"))
    best_overlaps = (
        union_all([period_prefixes, stay_prefixes])
        .groupBy(key, "node", "day")
        .agg(F.min("choice").alias("choice"), F.collect_set("leaves").alias("asked"))
        .withColumn("choice", F.min("choice").over(latest_first_window))
        .selectExpr(key, "day AS arrives", "explode(asked) AS leaves", "choice")
        .groupBy(key, "arrives", "leaves")
        .agg(F.min("choice").alias("best_overlapping"))
    )
    best_per_key = periods.groupBy(key).agg(F.min("choice").alias("best"))
    return lookup(
        lookup(stays, best_per_key, key, "inner"),
        best_overlaps,
        [key, "arrives", "leaves"],
    )


def merge_intervals(intervals: DataFrame, key: str, gap: int) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart.

    Intervals have integer bounds ``first`` and ``last`` and a ``weight``. A merged interval has the
    same columns, with weights summed, plus ``previous_last``, the end of the preceding one.

    Intervals that start in the same bucket of width ``gap`` always merge, so they are aggregated
    before the shuffle. The window then has one row per time bucket, even for a hot key.
    """
    buckets = intervals.groupBy(key, F.expr(f"first - pmod(first, {gap}) AS slot")).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("weight").alias("weight"),
    )
    key_window = Window.partitionBy(key).orderBy("slot")
    max_previous_end = F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("reach", max_previous_end)
        .withColumn(
            "run", F.count_if(F.expr(f"first - reach > {gap}")).over(key_window)
        )
        .groupBy(key, "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("weight").alias("weight"),
            F.expr("min(IF(run > 0, reach, NULL)) AS previous_last"),
        )
        .drop("run")
    )


def with_next_time(
    events: DataFrame, key: str, time_column: str, into: str
) -> DataFrame:
    """Add the timestamp of the key's next event as ``into``. Timestamps must be unique within a key.

    Events are first sorted within hourly buckets. Only the first and last event of each hour are
    then sorted across hours, so no task sorts all events of a hot key.
    """
    hourly_window = Window.partitionBy(key, "_hour").orderBy(time_column)
    cross_hour_window = Window.partitionBy(key, "_inner_hour").orderBy(time_column)
    hourly = events.selectExpr(
        "*", f"unix_date(date({time_column})) * 24 + hour({time_column}) AS _hour"
    ).select(
        "*",
        F.lag(time_column).over(hourly_window).alias("_previous"),
        F.lead(time_column).over(hourly_window).alias("_next"),
    )
    return hourly.selectExpr(
        "*", "IF(_previous IS NULL OR _next IS NULL, NULL, _hour) AS _inner_hour"
    ).select(
        *events.columns,
        F.coalesce("_next", F.lead(time_column).over(cross_hour_window)).alias(into),
    )
