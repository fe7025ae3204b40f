"""Parse supplier manifests and validate landed files against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.operators.columns import with_pushdown_barrier
from doorplate.operators.joins import lookup

# Read sizes and entries as strings first, so one malformed value does not invalidate the whole listing.
_MANIFEST_SCHEMA = """id string, createdOn string, supplyType string, format string, dataPackage string,
    downloads array<string>"""
_ENTRY_SCHEMA = "fileName string, url string, size string, md5 string"

# Spark's strict parser rejects duplicate keys, which JSON allows. Text that the lenient parser accepts
# is therefore retried with its objects converted to arrays.
_IS_JSON_SQL = """try_parse_json(manifest) IS NOT NULL
    OR json_object_keys(manifest) IS NOT NULL AND try_parse_json(translate(manifest, '{}:', '[],')) IS NOT NULL"""


def _parse_manifests(manifests: DataFrame) -> DataFrame:
    """Add ``listing``, which is null unless the whole manifest is valid JSON. Duplicate keys use the last value."""
    listing = F.when(F.expr(_IS_JSON_SQL), F.from_json("manifest", _MANIFEST_SCHEMA))
    entries = F.transform(
        "listing.downloads", lambda entry: F.from_json(entry, _ENTRY_SCHEMA)
    )
    parsed = with_pushdown_barrier(manifests, "listing", listing)
    return parsed.withColumn(
        "listing", F.col("listing").withField("downloads", entries)
    )


def explode_file_entries(manifests: DataFrame) -> DataFrame:
    """Return one row per manifest entry, with defaults for missing fields."""
    entries = _parse_manifests(manifests).selectExpr(
        "version_id", "posexplode(listing.downloads) AS (position, entry)"
    )
    return entries.selectExpr(
        "version_id",
        "position",
        "ifnull(entry.fileName, 'unknown') AS file_name",
        "ifnull(entry.url, '') AS url",
        "ifnull(try_cast(entry.size AS bigint), 0) AS listed_size",
        "entry.md5 AS listed_md5",
    )


def summarise(manifests: DataFrame) -> DataFrame:
    """Return one row per manifest with its parse status, metadata, file count and total listed size."""
    size_sql = "ifnull(try_cast(entry.size AS bigint), 0)"
    return _parse_manifests(manifests).selectExpr(
        "version_id",
        "listing IS NOT NULL AS readable",
        "get_json_object(listing.dataPackage, '$.name') AS package_name",
        "listing.createdOn AS created_on",
        "listing.supplyType AS supply_type",
        "listing.format AS format",
        "ifnull(array_size(listing.downloads), 0) AS files",
        f"aggregate(ifnull(listing.downloads, array()), 0L, (sum, entry) -> try_add(sum, {size_sql})) "
        "AS listed_bytes",
    )


def compare_checksums(manifests: DataFrame, digests: DataFrame) -> DataFrame:
    """Compare each file's listed checksum with ``actual_md5`` from ``digests`` and add a ``status``."""
    status_sql = """CASE WHEN actual_md5 IS NULL THEN 'missing'
                     WHEN ifnull(listed_md5, '') = '' THEN 'unverified'
                     WHEN listed_md5 = actual_md5 THEN 'match'
                     ELSE 'mismatch' END"""
    entries = explode_file_entries(manifests)
    joined = lookup(entries, digests, "file_name")
    return joined.selectExpr(*entries.columns, "actual_md5", f"{status_sql} AS status")
