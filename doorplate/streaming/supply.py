"""Split supply volumes into typed tables as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from doorplate.session import map_concurrently
from doorplate.sources.storage import Location
from doorplate.steps.split import RoutedLines, reconcile_counts, get_split_outputs
from doorplate.streaming.sinks import start_foreach_batch


def start_split(
    lines: DataFrame, folder: Location, interval: str = "1 minute"
) -> StreamingQuery:
    """Append each batch of raw lines to the twelve tables and the quarantine under ``folder``, until stopped.

    Each batch is read back to reconcile its row counts with the input line counts. On a mismatch the
    stream fails without committing the batch. A batch replayed after a restart overwrites its earlier output.
    """
    spark = lines.sparkSession
    outputs = get_split_outputs(spark, folder)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        routed = RoutedLines(batch, spark)
        tables_to_write = [
            name
            for name, output in outputs.items()
            if name in routed.filled or not output.exists()
        ]
        map_concurrently(
            spark,
            lambda name: outputs[name].append(routed.rows(name), batch_id),
            tables_to_write,
        )
        reconcile_counts(spark, routed.counts, outputs, batch_id)

    return start_foreach_batch(lines, append_batch, folder, interval, read_once=True)
