"""Verify the checksums of landed files against the supplier's manifests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from doorplate.errors import CorruptSupplyError
from doorplate.plans import manifests as listings
from doorplate.sources.landed import with_digests
from doorplate.sources.outputs import Output

log = logging.getLogger(__name__)


def verify_files(landed_files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the verification result for each listed file, logging a warning for unreadable manifests."""
    unreadable_manifests = listings.summarise(manifests).filter("NOT readable")
    count, first_version = unreadable_manifests.selectExpr(
        "count(*)", "min(version_id)"
    ).first()
    if count:
        log.warning(
            "%d manifests are not valid JSON, starting with version %s",
            count,
            first_version,
        )
    return listings.compare_checksums(
        manifests, with_digests(landed_files).select("file_name", "actual_md5")
    )


def verify(
    landed_files: DataFrame, manifests: DataFrame, output: Output, force: bool = False
) -> DataFrame:
    """Verify the current files and return the results. Unchanged results are not rewritten unless forced."""
    results = verify_files(landed_files, manifests)
    if (
        force
        or not output.exists()
        or _rows_differ(results, output.read(results.schema))
    ):
        output.replace(results)
    return output.read(results.schema)


def require_no_mismatch(results: DataFrame) -> DataFrame:
    """Return the verification results, raising ``CorruptSupplyError`` on any checksum mismatch."""
    if mismatch := find_mismatches(results).first():
        raise CorruptSupplyError(
            f"{mismatch.file_name} does not have its listed checksum"
        )
    return results


def find_mismatches(results: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each file whose checksum differs from a manifest entry."""
    return results.filter("status = 'mismatch'").select("file_name")


def _rows_differ(left: DataFrame, right: DataFrame) -> bool:
    return not left.exceptAll(right).union(right.exceptAll(left)).isEmpty()
