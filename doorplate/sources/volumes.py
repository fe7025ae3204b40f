"""Read the lines of a supply's CSV volumes from any supported input layout.

Spark's text reader loads the volumes in a directory tree but skips paths that it treats as hidden.
Any such volumes are read with ``doorplate.sources.hidden`` and unioned in.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.errors import MissingInputError
from doorplate.session import register_module_by_value, task_count
from doorplate.sources.archives import BLOCK_SCHEMA
from doorplate.sources.hidden import (
    HiddenVolumeDataSource,
    to_line_batch,
    is_hidden_sql,
    read_file_lines,
)
from doorplate.sources.landed import (
    BLOCK_BYTES,
    resolve_file_system,
    list_files_recursively,
)
from doorplate.sources.outputs import Output
from doorplate.sources.storage import Location
from doorplate.sources.tables import (
    NO_FILE_AGE_LIMIT,
    has_table,
    read_table,
    stream_table,
)

register_module_by_value(__name__)

# Subfolders where the extract step stores the extracted files and the ledger that lists them.
FILES, LEDGER = "files", "ledger"

_RECURSIVE_CSV_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}


def read_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every ``*.csv`` volume as ``file_path`` and ``line`` columns.

    The folder may contain the ``supply_lines`` table, the output of the extract step, or any directory
    tree of CSV files. A tree with no volumes raises ``MissingInputError``.
    """
    if has_table(spark, data_dir, "supply_lines"):
        return _lines_from_table(read_table(spark, data_dir, "supply_lines"))
    folder = Location(spark, data_dir)
    ledger = Output(spark, folder / LEDGER, read_only=True)
    if is_extraction := ledger.notes().get("finished"):
        folder, volumes = folder / FILES, _list_extracted_volumes(
            ledger.read(BLOCK_SCHEMA), folder / FILES
        )
    elif ledger.exists() or ledger.is_unfinished():
        raise MissingInputError(f"The extraction into {folder} did not finish")
    else:
        csv_files = list_files_recursively(spark, folder).filter(
            "endswith(file_name, '.csv')"
        )
        volumes = csv_files.selectExpr("*", f"{is_hidden_sql('file_name')} AS hidden")
    volume_count, hidden_count = volumes.selectExpr(
        "count(*)", "count_if(hidden)"
    ).first()
    if not volume_count and not is_extraction:
        raise MissingInputError(f"No CSV volumes below {folder}")
    lines = _lines_from_files(
        spark.read.text(folder.uri, **_RECURSIVE_CSV_OPTIONS), folder
    )
    return (
        lines.union(read_file_lines(volumes.filter("hidden")))
        if hidden_count
        else lines
    )


def get_extraction_version(spark: SparkSession, data_dir: str) -> str | None:
    """Return a version that changes whenever the extract step modifies the folder, or ``None`` without a ledger."""
    ledger = Output(spark, Location(spark, data_dir) / LEDGER, read_only=True)
    return ledger.version() if ledger.exists() else None


def stream_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines as a stream that processes each new volume once, including hidden ones."""
    if has_table(spark, data_dir, "supply_lines"):
        return _lines_from_table(stream_table(spark, data_dir, "supply_lines"))
    folder = Location(spark, data_dir)
    spark.dataSource.register(HiddenVolumeDataSource)
    visible_lines = _lines_from_files(
        spark.readStream.options(**NO_FILE_AGE_LIMIT).text(
            folder.uri, **_RECURSIVE_CSV_OPTIONS
        ),
        folder,
    )
    return visible_lines.union(
        spark.readStream.load(folder.uri, HiddenVolumeDataSource.name())
    )


def read_numbered_lines(ledger: DataFrame, folder: Location) -> DataFrame:
    """Read the CSV volumes listed in an extraction ledger as ``file_path``, ``line_no`` and ``line``."""
    volumes = ledger.filter("endswith(file_path, '.csv') AND length > 0")
    total_bytes = volumes.selectExpr("ifnull(sum(length), 0)").first()[0]
    num_partitions = max(
        total_bytes // (64 * BLOCK_BYTES),
        min(total_bytes // 2**20 + 1, task_count(ledger.sparkSession)),
    )
    blocks = volumes.withColumn(
        "uri", F.concat(F.lit(f"{folder / FILES}/"), "stored_path")
    ).repartition(num_partitions)
    return blocks.mapInArrow(
        _read_aligned_blocks, "file_path string, line_no bigint, line string"
    )


def _list_extracted_volumes(ledger: DataFrame, files_dir: Location) -> DataFrame:
    volumes = ledger.filter("endswith(file_path, '.csv')").groupBy(
        "file_path", "stored_path"
    )
    return volumes.agg(F.sum("length").alias("size")).select(
        F.col("file_path").alias("file_name"),
        "size",
        F.concat(F.lit(f"{files_dir}/"), "stored_path").alias("uri"),
        F.expr(
            f"{is_hidden_sql('stored_path')} OR NOT endswith(stored_path, '.csv') AS hidden"
        ),
    )


def _lines_from_table(lines: DataFrame) -> DataFrame:
    return lines.filter("endswith(file_path, '.csv')").selectExpr("file_path", "line")


def _lines_from_files(text_df: DataFrame, folder: Location) -> DataFrame:
    root = folder.uri.partition(":")[2].lstrip("/")
    path_sql = "url_decode(replace(regexp_replace(_metadata.file_path, '^[^/]*/+', ''), '+', '%2B'))"
    return text_df.selectExpr(
        f"substr({path_sql}, {len(root) + 2}) AS file_path", "value AS line"
    )


def _read_aligned_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (row for batch in batches for row in batch.to_pylist()):
        file_system, path = resolve_file_system(block["uri"])
        with file_system.open_input_file(path) as volume:
            lines = to_line_batch(
                block["file_path"], volume.read_at(block["length"], block["offset"])
            )
        yield lines.add_column(
            1,
            "line_no",
            pa.arange(block["first_line"], block["first_line"] + len(lines)),
        )
