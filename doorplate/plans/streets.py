"""Street names: selecting the latest street descriptors and joining them to addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from doorplate.functions.addresses import STREET_FIELDS, street_text_sql
from doorplate.functions.ordering import MOST_RECENT_FIRST, nulls_last
from doorplate.operators.joins import lookup
from doorplate.operators.ranking import first_row_per_key

# SQL expression that estimates the size in bytes of a ``street_texts`` row.
STREET_TEXT_BYTES = (
    f"octet_length(concat_ws('', street.language, {', '.join(STREET_FIELDS)})) + 128"
)

_DESCRIPTOR_ORDER = (*MOST_RECENT_FIRST, *nulls_last(*STREET_FIELDS))
_RESOLVED_FIELDS_SQL = [f"ifnull(_own_{name}, _any_{name})" for name in STREET_FIELDS]


def get_latest_by_language(descriptors: DataFrame) -> DataFrame:
    """Return the latest descriptor for each street and language."""
    valid_descriptors = descriptors.filter("usrn IS NOT NULL AND language IS NOT NULL")
    return first_row_per_key(
        valid_descriptors, ["usrn", "language"], _DESCRIPTOR_ORDER, STREET_FIELDS
    )


def get_latest_in_any_language(descriptors: DataFrame) -> DataFrame:
    """Return the latest descriptor for each street, regardless of language."""
    valid_descriptors = descriptors.filter("usrn IS NOT NULL")
    order = (*_DESCRIPTOR_ORDER, *nulls_last("language"))
    return first_row_per_key(
        valid_descriptors, ["usrn"], order, ("language", *STREET_FIELDS)
    )


def get_referenced_descriptors(descriptors: DataFrame, lpi: DataFrame) -> DataFrame:
    """Return the descriptors of streets referenced by ``lpi``. ``language_used`` flags a match on language too."""
    lpi_keys = lpi.select("usrn", "language").distinct()
    referenced = lookup(descriptors, lpi_keys.select("usrn"), "usrn", "left_semi")
    flagged = lookup(
        referenced, lpi_keys.selectExpr("*", "true AS used"), ["usrn", "language"]
    )
    return flagged.selectExpr(*descriptors.columns, "used IS NOT NULL AS language_used")


def with_street_fields(addresses: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Add street, locality and town in each address's language, falling back to any language per field."""
    fields = (
        f"{expr} AS {name}" for expr, name in zip(_RESOLVED_FIELDS_SQL, STREET_FIELDS)
    )
    return _join_streets(addresses, street_texts(descriptors)).selectExpr(
        *addresses.columns, *fields
    )


def street_texts(descriptors: DataFrame) -> DataFrame:
    """Return the latest descriptor per ``street`` key (``usrn``, language). A null language means any language."""
    exploded = descriptors.filter("usrn IS NOT NULL").selectExpr(
        "*", "explode(array(language, NULL)) AS wanted"
    )
    keyed = exploded.selectExpr("*", "struct(usrn, wanted AS language) AS street")
    return first_row_per_key(keyed, ["street"], _DESCRIPTOR_ORDER, STREET_FIELDS)


def with_street_text(addresses: DataFrame, streets: DataFrame) -> DataFrame:
    """Add street, locality and town from the output of ``street_texts`` as a single ``street_text`` column."""
    text_expr = f"{street_text_sql(*_RESOLVED_FIELDS_SQL)} AS street_text"
    return _join_streets(addresses, streets).selectExpr(*addresses.columns, text_expr)


def _join_streets(addresses: DataFrame, streets: DataFrame) -> DataFrame:
    """Join streets in each address's language, then in any. Both joins reuse one broadcast or shuffle of them."""
    for prefix, language in [("_own_", "language"), ("_any_", "string(NULL)")]:
        prefixed_streets = streets.toDF(
            "_street", *(prefix + name for name in STREET_FIELDS)
        )
        keyed = addresses.selectExpr(
            "*", f"struct(usrn, {language} AS language) AS _street"
        )
        addresses = lookup(keyed, prefixed_streets, "_street").drop("_street")
    return addresses
