"""Format addresses from their structured fields.

The rules are defined once in SQL and shared by the Column expressions and the session's SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from doorplate.functions.text import SPACE_SEPARATORS

# Floor names in level order, starting at -1.
FLOOR_WORDS = (
    "BASEMENT",
    "GROUND",
    "FIRST",
    "SECOND",
    "THIRD",
    "FOURTH",
    "FIFTH",
    "SIXTH",
)

STREET_FIELDS = ("street_description", "locality", "town_name")

# Postal address fields, in mailing address order.
PREMISES_FIELDS = (
    "department_name",
    "organisation_name",
    "sub_building_name",
    "building_name",
    "building_number",
)
PLACE_FIELDS = (
    "dependent_thoroughfare",
    "thoroughfare",
    "double_dependent_locality",
    "dependent_locality",
    "post_town",
)

_COMPONENT_FIELDS = {
    "text": "STRING",
    "start_number": "INT",
    "start_suffix": "STRING",
    "end_number": "INT",
    "end_suffix": "STRING",
}


def _trim_sql(text: str) -> str:
    return f"btrim({text}, '{SPACE_SEPARATORS}')"


def _concat_sql(*parts: str) -> str:
    return f"concat_ws(' ', {', '.join(parts)})"


def _null_if_empty_sql(piece: str) -> str:
    return f"nullif({piece}, '')"


def _concat_non_empty_sql(first: str, *rest: str) -> str:
    """Build SQL that concatenates the non-empty parts. The final trim handles an empty first or last part."""
    return _trim_sql(_concat_sql(first, *map(_null_if_empty_sql, rest[:-1]), rest[-1]))


def _component_sql(prefix: str) -> str:
    def number_sql(bound: str) -> str:
        return f"string({prefix}_{bound}_number) || ifnull({prefix}_{bound}_suffix, '')"

    return _concat_non_empty_sql(
        f"{prefix}_text",
        f"{number_sql('start')} || ifnull('-' || {number_sql('end')}, '')",
    )


def _full_address_sql(street_text: str) -> str:
    return _concat_non_empty_sql(
        _component_sql("sao"), _component_sql("pao"), street_text
    )


def street_text_sql(street: str, locality: str, town: str) -> str:
    """Build SQL for the street, locality and town suffix shared by all addresses on a street."""
    return _concat_sql(
        _null_if_empty_sql(street),
        _null_if_empty_sql(locality),
        _null_if_empty_sql(town),
    )


def address_component(prefix: str) -> Column:
    """Format the flat (``sao``) or building (``pao``) component of an official address, e.g. ``MILL 12A-14B``."""
    return F.expr(_component_sql(prefix))


def base_address() -> Column:
    """Concatenate the flat, building and ``street_text`` column, returning ``''`` if all are empty."""
    return F.expr(_full_address_sql("street_text"))


def postal_address(welsh: bool = False) -> Column:
    """Format a delivery point as a postal address, optionally using Welsh place names where available."""
    place_exprs = PLACE_FIELDS
    if welsh:
        place_exprs = [
            f"ifnull({_null_if_empty_sql('welsh_' + name)}, {name})"
            for name in PLACE_FIELDS
        ]
    return F.expr(
        _concat_non_empty_sql(_trim_sql(_concat_sql(*PREMISES_FIELDS)), *place_exprs)
    )


def floor_word(level: Column | str) -> Column:
    """Map the first level in a list like ``2,3`` to a floor name; null unless it is a plain integer from -1 to 6."""
    floor_number = F.regexp_substr(level, F.lit(r"\A-?0*[0-9](?=,|\z)")).cast("int")
    return F.get(F.expr(f"array{FLOOR_WORDS}"), floor_number + 1)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``address_component`` and ``base_address`` as temporary SQL functions.

    ``address_component(text, start_number, start_suffix, end_number, end_suffix)`` formats one
    component. ``base_address`` takes those five arguments for the flat, then for the building,
    followed by street, locality and town. Both are inlined into the calling query.
    """

    def build_component_params(prefix: str) -> list[str]:
        return [
            f"{prefix}_{name} {sql_type}"
            for name, sql_type in _COMPONENT_FIELDS.items()
        ]

    street_params = [f"{name} STRING" for name in STREET_FIELDS]
    definitions = {
        "address_component": (build_component_params("part"), _component_sql("part")),
        "base_address": (
            build_component_params("sao")
            + build_component_params("pao")
            + street_params,
            _full_address_sql(street_text_sql(*STREET_FIELDS)),
        ),
    }
    for name, (params, body) in definitions.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({', '.join(params)}) "
            f"RETURNS STRING RETURN {body}"
        )
