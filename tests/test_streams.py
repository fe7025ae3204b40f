"""Test that streaming queries produce the same tables regardless of batching, arrival order and restarts."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from doorplate.jobs import streams
from doorplate.sources.chunks import ChunkedOutput
from doorplate.sources.storage import Location
from doorplate.sources.tables import stream_table
from doorplate.sources.volumes import stream_volumes
from doorplate.streaming import monitoring, requests, supply
from tests.builders import (
    make_arrow_table,
    read_rows,
    make_record_line,
    write_files,
    write_tables,
)
from tests.expected import (
    assert_rows_equal,
    assert_tables_equal,
    connect,
    read_all_parquet,
    run_named_query,
)
from tests.test_changes import make_change_feed

EIGHT_DAYS_SECONDS = 8 * 24 * 3600


class FileArrivalSimulator:
    """Mirror a data directory, delivering one table in shuffled batches with progressively older modification times."""

    def __init__(self, source: str, table: str, base_dir: Path, instalments: int = 2):
        self.data_dir = str(base_dir / "in")
        self.output_dir = str(base_dir / "out")
        self._landing = base_dir / "in" / f"{table}.parquet"
        self._landing.mkdir(parents=True)
        for entry in Path(source).iterdir():
            if entry.name != self._landing.name:
                (base_dir / "in" / entry.name).symlink_to(entry)
        rows = read_rows(source, table)
        random.Random(3).shuffle(rows)
        self._waiting = [
            make_arrow_table(table, rows[start::instalments])
            for start in range(instalments)
        ]

    def land_next(self) -> None:
        staging_path = self._landing / "_landing"
        pq.write_table(self._waiting.pop(), staging_path)
        os.utime(
            staging_path,
            (0, time.time() - (10 - len(self._waiting)) * EIGHT_DAYS_SECONDS),
        )
        staging_path.rename(self._landing / f"{len(self._waiting)}.parquet")

    def run(self, spark, job, **options):
        return job(spark, self.data_dir, self.output_dir, **options)


@pytest.fixture
def stop_after_publishing(monkeypatch):
    """Return a function that makes the named output's next write fail after publishing its first file or partition."""
    original_move = Location.move_to
    outputs_to_fail = set()

    def move_then_fail(source, target):
        original_move(source, target)
        if target.uri.split("/")[-2] in outputs_to_fail and not target.name.startswith(
            "_"
        ):
            outputs_to_fail.clear()
            raise OSError("stopped for the test")

    monkeypatch.setattr(Location, "move_to", move_then_fail)
    return outputs_to_fail.add


def test_running_query_ingests_new_files_and_removes_stale_output(
    spark, awkward_dir, tmp_path
):
    simulator = FileArrivalSimulator(
        awkward_dir, "change_lines", tmp_path, instalments=4
    )
    output_dir = Location(spark, simulator.output_dir)
    changes_df = stream_table(
        spark, simulator.data_dir, "change_lines", max_files_per_batch=1
    )
    query = monitoring.start_counts(changes_df, output_dir, interval="100 milliseconds")
    try:
        for _ in range(4):
            simulator.land_next()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_tables_equal(
        monitoring.read_counts(spark, output_dir),
        run_named_query(connect(awkward_dir), "stream_change_counts"),
    )
    assert [path.name for path in tmp_path.glob("out/counts/_*")] == ["_SUCCESS"]
    assert_tables_equal(
        monitoring.read_counts(spark, output_dir),
        read_all_parquet(tmp_path / "out/counts"),
    )


def test_single_request_reads_only_one_index_chunk(spark, tmp_path, monkeypatch):
    def build_flatfile():
        columns = [
            "id AS uprn",
            "'B1' AS postcode",
            "id || ' MILL' AS address_concat",
            "'LPI' AS source",
        ]
        return spark.range(500).selectExpr(
            *columns, "true AS is_primary", "'R' AS classification_code"
        )

    def spy_on_read(index, chunk_numbers):
        chunks_read.extend(chunk_numbers)
        return original_read(index, chunk_numbers)

    original_read = ChunkedOutput.read
    chunks_read = []
    monkeypatch.setattr(ChunkedOutput, "read", spy_on_read)
    data_dir = write_tables(
        tmp_path, address_requests=[{"address_text": "7 Mill", "postcode": "b1"}]
    )
    requests_df = stream_table(spark, data_dir, "address_requests")
    output_dir = Location(spark, tmp_path / "out")
    requests.start_matching(
        requests_df, build_flatfile, output_dir, chunks=16
    ).awaitTermination()
    assert (
        requests.read_match_results(spark, output_dir).first().uprn == 7
        and len(chunks_read) == 1
    )


def test_hot_key_grid_size_is_fixed_by_shuffle_partitions_at_first_start(
    spark, tmp_path, session_settings
):
    grid_sizes = []
    for num_partitions, name in [(400, "small"), (1600, "large"), (1600, "small")]:
        session_settings({"spark.sql.shuffle.partitions": str(num_partitions)})
        grid_sizes.append(monitoring._lanes(spark, Location(spark, tmp_path / name)))
    assert grid_sizes == [20, 40, 20]


def test_arriving_volumes_are_split_exactly_once(
    spark, tmp_path, stop_after_publishing
):
    for file_count, name in enumerate(["a/1.csv", "b/2.csv", "_c/3.csv", ".4.csv"], 1):
        landing_dir = write_files(
            tmp_path / "in",
            {name: make_record_line("blpu", uprn=1) + "\n21,cut off for the test"},
        )
        os.utime(
            f"{landing_dir}/{name}", (0, time.time() - file_count * EIGHT_DAYS_SECONDS)
        )
        if file_count == 3:
            stop_after_publishing("blpu")
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                streams.stream_split_supply(spark, landing_dir, str(tmp_path / "out"))
        counts_df = streams.stream_split_supply(
            spark, landing_dir, str(tmp_path / "out")
        )
        assert_rows_equal(
            counts_df.filter("rows_written > 0"), [("blpu", file_count, file_count)]
        )


def test_hidden_volume_missing_at_restart_is_not_reprocessed(spark, tmp_path):
    landing_dir, processed_lines = tmp_path / "in", []
    landing_dir.mkdir()
    for names in (["_b.csv"], ["_a.csv", "_b.csv", "_c.csv"]):
        writer = stream_volumes(spark, str(landing_dir)).writeStream.trigger(
            processingTime="100 milliseconds"
        )
        writer = writer.foreachBatch(
            lambda batch_df, _: processed_lines.extend(
                row.line for row in batch_df.collect()
            )
        )
        query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
        try:
            for name in names:
                write_files(landing_dir, {"landing": name})
                (landing_dir / "landing").rename(landing_dir / name)
                for _ in range(2):
                    query.processAllAvailable()
        finally:
            query.stop()
        (landing_dir / "_b.csv").unlink()
    assert processed_lines == ["_b.csv", "_a.csv", "_c.csv"]


def test_streaming_split_processes_hidden_files_exactly_once_across_restart(
    spark, tmp_path, new_run
):
    landing_dir = write_files(tmp_path / "in", {"notes.txt": ""})
    delivered_files = []
    for names in (["_b.csv", "a.csv"], ["_a.csv"]):
        new_run()
        query = supply.start_split(
            stream_volumes(spark, landing_dir),
            Location(spark, tmp_path),
            "100 milliseconds",
        )
        try:
            for name in names:
                query.processAllAvailable()
                write_files(
                    tmp_path / "in",
                    {"landing": make_record_line("organisation", org_key=name)},
                )
                Path(landing_dir, "landing").rename(Path(landing_dir, name))
                delivered_files.append(name)
                # Wait twice: an in-flight trigger may have listed the directory just before the file arrived.
                for _ in range(2):
                    query.processAllAvailable()
                assert sorted(
                    read_all_parquet(tmp_path / "organisation")["org_key"].to_pylist()
                ) == sorted(delivered_files)
        finally:
            query.stop()
