"""Tests for published outputs, chunking and scratch storage."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from doorplate.errors import MissingInputError
from doorplate.operators.graphs import resolve_terminal_nodes
from doorplate.sources.chunks import filter_to_chunks
from doorplate.sources.outputs import Output
from doorplate.sources.storage import (
    Location,
    materialise,
    create_scratch_folder,
    scratch_scope,
)
from tests.builders import write_files
from tests.expected import read_all_parquet


def ids(df):
    return sorted(row.id for row in df.collect())


def local(uri) -> Path:
    return Path(str(uri).removeprefix("file:"))


def test_failed_write_preserves_last_committed_output(spark, tmp_path):
    output = Output(spark, tmp_path)
    with pytest.raises(MissingInputError):
        output.read()
    output.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        output.replace(
            spark.range(0, 9, 1, 1).selectExpr(
                "IF(id < 8, id, raise_error('stopped')) AS id"
            )
        )
    assert ids(output.read()) == ids(spark.read.parquet(str(tmp_path))) == [0, 1, 2]


def numbers(spark, start):
    return spark.range(start, start + 4, 1, 2).selectExpr(
        "id", "string(id % 2) AS side"
    )


@contextmanager
def stopped_after(monkeypatch, moves):
    def move_or_fail(*args):
        if next(remaining_moves, None) is None:
            raise OSError("stopped for the test")
        original_move(*args)

    original_move = Location.move_to
    remaining_moves = iter(range(moves))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "move_to", move_or_fail)
        yield


@pytest.mark.parametrize("by", [None, "side"])
@pytest.mark.parametrize("moves", [0, 1, 2])
def test_interrupted_commit_leaves_output_unfinished(
    spark, tmp_path, monkeypatch, new_run, by, moves
):
    Output(spark, tmp_path).replace(numbers(spark, 0), by)
    with stopped_after(monkeypatch, moves):
        Output(spark, tmp_path).replace(numbers(spark, 10), by)
    new_run()
    assert Output(spark, tmp_path).is_unfinished()
    with pytest.raises(MissingInputError, match="No finished"):
        Output(spark, tmp_path).read()
    Output(spark, tmp_path).replace(numbers(spark, 20), by)
    assert (
        ids(Output(spark, tmp_path).read())
        == sorted(read_all_parquet(tmp_path)["id"].to_pylist())
        == [20, 21, 22, 23]
    )


@pytest.mark.parametrize("moves", [1, 2])
def test_in_place_partition_update_recovers_from_interrupted_commit(
    spark, tmp_path, monkeypatch, new_run, moves
):
    output = Output(spark, tmp_path)
    output.replace(numbers(spark, 0), "side")
    with stopped_after(monkeypatch, moves):
        output.replace_parts(
            output.read().selectExpr("id + 10 AS id", "side"), "side", []
        )
    new_run()
    with pytest.raises(MissingInputError, match="being updated"):
        Output(spark, tmp_path, read_only=True).read()
    assert (
        ids(Output(spark, tmp_path).read())
        == sorted(read_all_parquet(tmp_path)["id"].to_pylist())
        == [10, 11, 12, 13]
    )


def test_batch_append_is_idempotent(spark, tmp_path):
    output = Output(spark, tmp_path)
    for batch_id in (0, 1, 1, 2):
        output.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert ids(output.read()) == ids(spark.read.parquet(str(tmp_path))) == [0, 1, 2]
    assert len(read_all_parquet(tmp_path)) == 3


def test_output_contains_only_data_files_and_success_marker(spark, tmp_path):
    Output(spark, tmp_path).replace(spark.range(3), notes={"made from": [1, None]})
    assert [
        path.name for path in tmp_path.glob("[!.]*") if path.suffix != ".parquet"
    ] == ["_SUCCESS"]
    assert Output(spark, tmp_path).notes() == {"made from": [1, None]}
    assert not Output(spark, tmp_path).read().schema["id"].metadata


def test_replace_deletes_only_files_from_current_run(spark, tmp_path, new_run, caplog):
    write_files(tmp_path, {"notes.txt": "keep"})
    Output(spark, tmp_path).replace(spark.range(1))
    previous_contents = {path.read_bytes() for path in tmp_path.glob("*.parquet")}
    new_run()
    for row_count in (2, 3):
        Output(spark, tmp_path).replace(spark.range(row_count))
    assert {
        path.read_bytes() for path in tmp_path.glob("_retired/*/*.parquet.retired")
    } == previous_contents
    assert caplog.text.count("_retired") == 1
    assert not Location(spark, tmp_path).discard() and (tmp_path / "notes.txt").exists()
    assert sorted(read_all_parquet(tmp_path)["id"].to_pylist()) == [0, 1, 2]


def test_scratch_uses_checkpoint_dir_and_is_cleaned_up_on_scope_exit(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_folder(spark, "test").is_inside(
        Location(spark, checkpoint_dir)
    )
    unscoped_df = materialise(spark.range(1))
    with scratch_scope():
        scoped_file = materialise(spark.range(1)).inputFiles()[0]
    assert (
        local(unscoped_df.inputFiles()[0]).exists() and not local(scoped_file).exists()
    )


def test_graph_traversal_keeps_only_final_iteration_on_disk(spark):
    scratch_dir = local(create_scratch_folder(spark, "test")).parent
    paths_before = set(scratch_dir.iterdir())
    assert (
        resolve_terminal_nodes(
            spark.range(40).selectExpr("id AS node", "id + 1 AS target")
        ).count()
        == 40
    )
    assert len(set(scratch_dir.iterdir()) - paths_before) == 1


@pytest.mark.parametrize("chunks, number", [(0, 1), (-1, 1), (5, 0), (5, 6)])
def test_invalid_chunk_arguments_are_rejected(spark, chunks, number):
    with pytest.raises(ValueError):
        filter_to_chunks(spark.range(1), "id", chunks, [number])


@pytest.mark.parametrize("chunks", [1, 3])
def test_chunks_are_disjoint_and_cover_all_non_null_keys(spark, chunks):
    df = spark.range(51).selectExpr("nullif(id, 50) AS id")
    actual_ids = [
        key
        for chunk in range(1, chunks + 1)
        for key in ids(filter_to_chunks(df, "id", chunks, [chunk]))
    ]
    assert sorted(actual_ids) == list(range(50))
