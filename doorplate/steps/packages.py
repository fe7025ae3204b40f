"""Write sets of tables as one data folder per authority: ``authority=<code>/<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.operators.joins import union_all
from doorplate.session import map_concurrently, create_literal_df
from doorplate.sources.outputs import DATA_FILE_GLOB, Output, create_empty_table
from doorplate.sources.storage import parallel_map

_AUTHORITY_SCHEMA = "authority string"


def write_packages(tables: Mapping[str, DataFrame], output: Output) -> None:
    """Overwrite all packages in one commit. Each package contains every table, even if it is empty."""
    staging_dir = output.staging_folder()

    def write_partitioned_table(table: str) -> set[str]:
        writer = (
            tables[table]
            .hint("rebalance", "authority")
            .write.options(**output.file_format.options)
        )
        writer.parquet(f"{staging_dir}/_{table}", partitionBy="authority")
        return set((staging_dir / f"_{table}").names("authority=*"))

    def assemble_package(package: str) -> None:
        (staging_dir / package).make_folder()
        for table, df in tables.items():
            table_dir = staging_dir / package / f"{table}.parquet"
            if package in partitions_by_table[table]:
                (staging_dir / f"_{table}" / package).move_to(table_dir)
            else:
                create_empty_table(table_dir, df.drop("authority").schema)

    partitions_by_table = map_concurrently(
        output.spark, write_partitioned_table, tables
    )
    parallel_map(assemble_package, set().union(*partitions_by_table.values()))
    output.publish(staging_dir, [DATA_FILE_GLOB, "authority=*"])


def count_package_rows(output: Output, tables: Iterable[str]) -> DataFrame:
    """Read the packages back and return ``rows_written`` per ``authority`` and ``table_name``."""
    spark = output.spark
    authorities = [name.partition("=")[2] for name in output.root.names("authority=*")]
    authority_table_pairs = [
        (authority, table) for authority in authorities for table in tables
    ]
    table_dfs = [
        spark.read.schema(_AUTHORITY_SCHEMA)
        .option("basePath", output.root.uri)
        .parquet(f"{output.root}/authority=*/{table}.parquet")
        .selectExpr("authority", f"'{table}' AS table_name", "true AS is_row")
        for table in (tables if authorities else ())
    ]
    placeholder_df = create_literal_df(
        spark,
        authority_table_pairs,
        f"{_AUTHORITY_SCHEMA}, table_name string, is_row boolean",
    )
    return (
        union_all([placeholder_df, *table_dfs])
        .groupBy("authority", "table_name")
        .agg(F.count("is_row").alias("rows_written"))
    )
