"""Extract each landed archive into ``files/<archive>/``.

Archives are extracted to a staging folder and moved into place once complete, so ``files/`` contains
exactly what the ledger lists. After an interruption, the next run redoes only the incomplete work.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.errors import CorruptSupplyError
from doorplate.session import create_literal_df
from doorplate.sources.archives import (
    BLOCK_SCHEMA,
    commit_staged_archives,
    retire_unlisted,
    unpack,
)
from doorplate.sources.landed import filter_top_level_files, with_digests
from doorplate.sources.outputs import Output
from doorplate.sources.storage import RETIRED, Location, materialise, scratch_scope
from doorplate.sources.volumes import FILES, LEDGER

log = logging.getLogger(__name__)

_STAGING_PREFIX = "_unpacking-"


def extract(
    landed_files: DataFrame,
    folder: Location,
    force: bool = False,
    strict: bool = False,
    rejected_files: DataFrame | None = None,
) -> DataFrame:
    """Extract new or changed archives, or all of them with ``force``, and return the ledger.

    Archives whose ``file_name`` is in ``rejected_files`` are skipped, and removed if previously extracted.
    Unreadable archives are recorded in the ledger with their error and no members; ``strict`` raises on them.
    """
    ledger = Output(landed_files.sparkSession, folder / LEDGER)
    archives = with_digests(filter_top_level_files(landed_files, ".zip"))
    if rejected_files is None:
        rejected_files = archives.select("file_name").limit(0)
    archives = archives.join(rejected_files, "file_name", "left_anti")
    full_refresh = force or not ledger.exists()
    # Reuse an interrupted run's staging folder to keep the archives that it already extracted.
    previous_staging = None if full_refresh else ledger.notes().get("staging")
    staging_dir = (
        folder / previous_staging
        if previous_staging
        else folder.new_folder(_STAGING_PREFIX)
    )
    # Mark the ledger as in progress and drop its stale entries before modifying any folder.
    in_progress_metadata = {"finished": False, "staging": staging_dir.name}
    needs_extraction = full_refresh or previous_staging is not None
    if full_refresh:
        ledger.replace(
            create_literal_df(ledger.spark, [], BLOCK_SCHEMA.toDDL()),
            notes=in_progress_metadata,
        )
    else:
        existing_entries = ledger.read(BLOCK_SCHEMA)
        new_archives = archives.join(
            existing_entries, ["file_name", "actual_md5"], "left_anti"
        )
        changed_files = new_archives.select("file_name").union(
            rejected_files.join(existing_entries, "file_name", "left_semi")
        )
        if not changed_files.isEmpty():
            ledger.replace(
                existing_entries.join(changed_files, "file_name", "left_anti"),
                notes=in_progress_metadata,
            )
            needs_extraction = True
        archives = archives.join(ledger.read(BLOCK_SCHEMA), "file_name", "left_anti")
    if needs_extraction:
        files_dir = folder / FILES
        owns_files_dir = full_refresh and (
            files_dir.discard() or not files_dir.exists()
        )
        files_dir.make_folder()
        with scratch_scope():
            _extract_and_record(
                archives, ledger, staging_dir, folder, is_empty=owns_files_dir
            )
        staging_dir.discard()
        if owns_files_dir:
            files_dir.mark_as_own()
    entries = ledger.read(BLOCK_SCHEMA)
    _report_unreadable(entries, strict)
    return entries


def summarise_archives(ledger: DataFrame) -> DataFrame:
    """Return one row per archive with its member count, volume count, extracted bytes and any read error."""
    return ledger.groupBy("file_name", "size").agg(
        F.expr("count(DISTINCT file_path) AS members"),
        F.expr(
            "count(DISTINCT IF(endswith(file_path, '.csv'), file_path, NULL)) AS volumes"
        ),
        F.expr("ifnull(sum(length), 0) AS unpacked_bytes"),
        F.expr("min(error) AS error"),
    )


def _extract_and_record(
    archives: DataFrame,
    ledger: Output,
    staging_dir: Location,
    folder: Location,
    is_empty: bool,
) -> None:
    """Extract each archive and add its blocks to the ledger, or only its errors if any part is unreadable."""
    files_dir = folder / FILES
    retired_dir = folder / RETIRED
    blocks = materialise(unpack(archives, staging_dir.uri))
    errors = blocks.filter("error IS NOT NULL")
    readable_blocks = blocks.join(errors, "file_name", "left_anti")
    retired_count = commit_staged_archives(
        readable_blocks, staging_dir.uri, files_dir.uri, retired_dir.uri
    )
    entries = ledger.read(BLOCK_SCHEMA).unionByName(readable_blocks).unionByName(errors)
    if not is_empty and retired_count + retire_unlisted(
        entries, files_dir.uri, retired_dir.uri
    ):
        log.warning(
            "Replaced files of earlier runs are kept in %s until you delete them",
            retired_dir,
        )
    ledger.replace(entries, notes={"finished": True})


def _report_unreadable(ledger: DataFrame, strict: bool) -> None:
    errors = (
        ledger.filter("error IS NOT NULL")
        .groupBy("file_name")
        .agg(F.expr("min(error) AS error"))
    )
    count, first_error = errors.selectExpr(
        "count(*)", "min(file_name || ' (' || error || ')')"
    ).first()
    if count:
        message = f"{count} archives cannot be read, starting with {first_error}"
        if strict:
            raise CorruptSupplyError(message)
        log.warning(message)
