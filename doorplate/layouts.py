"""The twelve record types of a supply: their ids, keys and fields in line order."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple


class Field(NamedTuple):
    name: str
    kind: str

    @property
    def sql_type(self) -> str:
        """Times of day are checked as ``HH:mm:ss`` and stored as text."""
        return "string" if self.kind == "time" else self.kind


@dataclass(frozen=True)
class Layout:
    """One record type. The key is declared by the supplier but never enforced."""

    record_id: str
    table: str
    key: tuple[str, ...]
    declaration: str

    @cached_property
    def fields(self) -> tuple[Field, ...]:
        return tuple(Field(*field.split()) for field in self.declaration.split(","))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.sql_type}" for field in self.fields)


_COMMON_FIELDS = "record_identifier int, change_type string, pro_order bigint"
_DATE_FIELDS = "start_date date, end_date date, last_update_date date, entry_date date"

# The supply's record format: field names and types by position.
_RECORD_TYPES = (
    Layout(
        "10",
        "header",
        (),
        """record_identifier int, custodian_name string, local_custodian_code int,
        process_date date, volume_number int, entry_date date, time_stamp time, version string,
        file_type string""",
    ),
    Layout(
        "11",
        "street",
        ("usrn",),
        f"""{_COMMON_FIELDS}, usrn bigint, record_type int, swa_org_ref_naming int, state string,
        state_date date, street_surface string, street_classification string, version int,
        street_start_date date, street_end_date date, last_update_date date,
        record_entry_date date, street_start_x double, street_start_y double,
        street_start_lat double, street_start_long double, street_end_x double,
        street_end_y double, street_end_lat double, street_end_long double,
        street_tolerance int""",
    ),
    Layout(
        "15",
        "street_descriptor",
        ("usrn", "language"),
        f"""{_COMMON_FIELDS}, usrn bigint, street_description string, locality string, town_name string,
        administrative_area string, language string, {_DATE_FIELDS}""",
    ),
    Layout(
        "21",
        "blpu",
        ("uprn",),
        f"""{_COMMON_FIELDS}, uprn bigint, logical_status int, blpu_state string, blpu_state_date date,
        parent_uprn bigint, x_coordinate double, y_coordinate double, latitude double,
        longitude double, rpc smallint, local_custodian_code int, country string, {_DATE_FIELDS},
        postal_address_code string, postcode_locator string, multi_occ_count smallint""",
    ),
    Layout(
        "23",
        "application_cross_reference",
        ("xref_key",),
        f"""{_COMMON_FIELDS}, uprn bigint, xref_key string, cross_reference string, version string,
        source string, {_DATE_FIELDS}""",
    ),
    Layout(
        "24",
        "lpi",
        ("lpi_key",),
        f"""{_COMMON_FIELDS}, uprn bigint, lpi_key string, language string, logical_status int, {_DATE_FIELDS},
        sao_start_number int, sao_start_suffix string, sao_end_number int, sao_end_suffix string,
        sao_text string, pao_start_number int, pao_start_suffix string, pao_end_number int,
        pao_end_suffix string, pao_text string, usrn bigint, usrn_match_indicator int,
        area_name string, level string, official_flag string""",
    ),
    Layout(
        "28",
        "delivery_point",
        ("udprn",),
        f"""{_COMMON_FIELDS}, uprn bigint, udprn bigint, organisation_name string, department_name string,
        sub_building_name string, building_name string, building_number int,
        dependent_thoroughfare string, thoroughfare string, double_dependent_locality string,
        dependent_locality string, post_town string, postcode string, postcode_type string,
        delivery_point_suffix string, welsh_dependent_thoroughfare string,
        welsh_thoroughfare string, welsh_double_dependent_locality string,
        welsh_dependent_locality string, welsh_post_town string, po_box_number string,
        process_date date, {_DATE_FIELDS}""",
    ),
    Layout(
        "29",
        "metadata",
        (),
        """record_identifier int, gaz_name string, gaz_scope string, ter_of_use string,
        linked_data string, gaz_owner string, ngaz_freq string, custodian_name string,
        custodian_uprn bigint, local_custodian_code int, co_ord_system string, co_ord_unit string,
        meta_date date, class_scheme string, gaz_date date, language string,
        character_set string""",
    ),
    Layout(
        "30",
        "successor",
        ("succ_key",),
        f"{_COMMON_FIELDS}, uprn bigint, succ_key string, {_DATE_FIELDS}, successor bigint",
    ),
    Layout(
        "31",
        "organisation",
        ("org_key",),
        f"{_COMMON_FIELDS}, uprn bigint, org_key string, organisation string, legal_name string, {_DATE_FIELDS}",
    ),
    Layout(
        "32",
        "classification",
        ("class_key",),
        f"""{_COMMON_FIELDS}, uprn bigint, class_key string, classification_code string,
        class_scheme string, scheme_version double, {_DATE_FIELDS}""",
    ),
    Layout(
        "99",
        "trailer",
        (),
        """record_identifier int, next_volume_number int, record_count bigint, entry_date date,
        time_stamp time""",
    ),
)

LAYOUTS = {layout.table: layout for layout in _RECORD_TYPES}

FLATFILE_TABLES = (
    "blpu",
    "lpi",
    "street_descriptor",
    "organisation",
    "delivery_point",
    "classification",
)
