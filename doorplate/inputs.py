"""Load job inputs from a data directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from doorplate.errors import MissingInputError
from doorplate.layouts import FLATFILE_TABLES
from doorplate.operators.joins import lookup, hint_shuffle_join
from doorplate.plans import flatfile
from doorplate.plans.gazetteer import Gazetteer
from doorplate.session import create_literal_df
from doorplate.sources.outputs import Output
from doorplate.sources.storage import materialise
from doorplate.sources.tables import get_table_versions
from doorplate.steps.flatfile import (
    is_stale,
    resolve_options,
    read_gazetteer,
    find_existing_flatfile,
)

log = logging.getLogger(__name__)

ADDRESS_TABLES = ("lpi", "blpu", "street_descriptor")


def load_gazetteer(spark: SparkSession, data_dir: str, *tables: str) -> Gazetteer:
    """Load the given tables, defaulting to the flatfile's six source tables."""
    return read_gazetteer(spark, data_dir, tables or FLATFILE_TABLES)


def load_flatfile(
    spark: SparkSession,
    data_dir: str,
    reused: bool = False,
    properties: Sequence[int | None] | None = None,
    owners: DataFrame | None = None,
) -> DataFrame:
    """Read the flatfile from ``data_dir`` or ``data_dir/flatfile``, or build it from the source tables.

    An existing flatfile is skipped if the source tables have changed since it was written. Set ``reused``
    if the result will be read more than once, to avoid recomputing it. Pass a short list of UPRNs as
    ``properties`` to read only the chunks or ranges containing them, or to build only those properties.
    If given, ``owners`` is inner-joined on ``uprn``.
    """

    def filter_properties(df: DataFrame) -> DataFrame:
        return (
            df if properties is None else df.filter(df["uprn"].isin(list(properties)))
        )

    options = flatfile.FlatfileOptions()
    for folder in (data_dir, f"{data_dir}/flatfile"):
        if existing := find_existing_flatfile(Output(spark, folder, read_only=True)):
            if not is_stale(
                existing, get_table_versions(spark, data_dir, FLATFILE_TABLES)
            ):
                if properties is None:
                    df = existing.read()
                else:
                    df = filter_properties(
                        existing.around(
                            create_literal_df(spark, zip(properties), "uprn bigint")
                        )
                    )
                return (
                    df
                    if owners is None
                    else lookup(df, hint_shuffle_join(owners), "uprn", "inner")
                )
            log.warning(
                "The flatfile in %s is older than the tables, and is not used", folder
            )
            options = resolve_options(existing)
    try:
        gazetteer = load_gazetteer(spark, data_dir)
    except MissingInputError as error:
        raise MissingInputError(f"No flatfile has been written. {error}") from None
    flatfile_df = flatfile.build(gazetteer.subset(filter_properties), options, owners)
    return materialise(flatfile_df) if reused else flatfile_df
