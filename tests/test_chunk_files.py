"""Tests for writing the flatfile as one file per chunk and reading it with only a glob pattern."""

import shutil

import pyarrow.parquet as pq
import pytest

from doorplate.errors import MissingInputError
from doorplate.jobs import publishing
from doorplate.plans.flatfile import COLUMNS
from doorplate.steps.flatfile import get_flatfile_output
from tests.builders import snapshot_file_stats, write_tables
from tests.expected import connect


def names(num_chunks):
    return [
        f"flatfile.chunk_{number:03d}_of_{num_chunks:03d}.parquet"
        for number in range(1, num_chunks + 1)
    ]


def test_empty_chunk_files_have_full_schema_and_rerun_is_noop(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    output_dir = tmp_path / "out"
    with pytest.raises(ValueError, match="at least 1"):
        publishing.deliver_chunk_files(spark, data_dir, str(output_dir), chunks=0)
    with pytest.raises(MissingInputError, match="No file"):
        get_flatfile_output(spark, output_dir, as_files=True).read_by_pattern(
            "file_name"
        )
    assert (
        publishing.deliver_chunk_files(spark, data_dir, str(output_dir)).collect() == []
    )
    assert [pq.read_schema(output_dir / name).names for name in names(20)] == [
        list(COLUMNS)
    ] * 20
    stats_before = snapshot_file_stats(output_dir)
    publishing.deliver_chunk_files(spark, data_dir, str(output_dir))
    assert snapshot_file_stats(output_dir) == stats_before
