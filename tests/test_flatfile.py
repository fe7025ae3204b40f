"""Tests for the flatfile's business rules (one synthetic property each) and its behaviour under data skew."""

from datetime import date

import pytest

from doorplate.inputs import load_gazetteer
from doorplate.plans import flatfile
from doorplate.plans.addresses import ADDRESS_COLUMNS
from tests.builders import write_tables
from tests.expected import connect

PREFERRED_SCHEME = "Premium Classification Scheme"


def make_address(uprn, number, status=1, **overrides):
    return {
        "uprn": uprn,
        "pao_start_number": number,
        "logical_status": status,
        "usrn": 1,
        "language": "ENG",
        **overrides,
    }


def make_date_range(start_year, end_year):
    return {
        "start_date": start_year and date(start_year, 1, 1),
        "end_date": end_year and date(end_year, 1, 1),
    }


def make_renumbered_addresses(uprn):
    return [
        make_address(uprn, 8, 8, **make_date_range(2000, 2005)),
        make_address(uprn, 1, 1, **make_date_range(2006, None)),
    ]


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    blpu_overrides = {
        2: {"parent_uprn": 1},
        3: {"parent_uprn": 2},
        6: {"postal_address_code": "N"},
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("rules"),
        blpu=[
            {
                "uprn": uprn,
                "postcode_locator": "AB1 2CD",
                **blpu_overrides.get(uprn, {}),
            }
            for uprn in range(1, 17)
        ],
        street_descriptor=[
            {"usrn": 1, "language": "ENG", "street_description": "HIGH ST"},
            {
                "usrn": 2,
                "language": "ENG",
                "street_description": "MILL RD",
                "locality": "OAKS",
                "town_name": "NEWTON",
            },
            {
                "usrn": 2,
                "language": "CYM",
                "street_description": "FFORDD",
                "town_name": "DRE",
                **make_date_range(1990, 2020),
            },
        ],
        lpi=[
            make_address(1, 66, usrn=2),
            make_address(2, 2, level="2,3"),
            make_address(3, 3, usrn=99),
            make_address(4, 4, usrn=2),
            make_address(4, 4, usrn=2, language="CYM"),
            make_address(5, 1, 6),
            make_address(5, 2, 8),
            make_address(6, 6),
            make_address(7, 7, 2),
            *(
                row
                for uprn in (8, 9, 10, 11)
                for row in make_renumbered_addresses(uprn)
            ),
            make_address(12, 12, 8),
            make_address(13, 13, 8),
        ],
        organisation=[
            {"uprn": 1, "organisation": " ACME ", "legal_name": "ACME"},
            {"uprn": 6, "organisation": "ACME"},
            {"uprn": 8, "organisation": "PAST", **make_date_range(2001, 2003)},
            {"uprn": 9, "organisation": "PAST", **make_date_range(1990, 1991)},
            {"uprn": 10, "organisation": "PAST", **make_date_range(None, 2003)},
            {"uprn": 11, "legal_name": "PAST", **make_date_range(1999, 2000)},
            {"uprn": 12, "organisation": "ACME"},
        ],
        delivery_point=[
            {
                "uprn": 1,
                "udprn": 41,
                "building_number": 66,
                "thoroughfare": "MILL RD",
                "postcode": "AB1 2XX",
            },
            {"uprn": 6, "building_name": "SHED", "postcode": "AB1 2XX"},
            {
                "uprn": 13,
                "building_number": 13,
                "thoroughfare": "HIGH ST",
                "postcode": "AB1 2XX",
            },
            {
                "uprn": 14,
                "udprn": 1,
                "building_name": "OLD",
                "postcode": "",
                **make_date_range(2000, 2010),
            },
            {"uprn": 14, "udprn": 2, "building_name": "NEW", "postcode": ""},
            {"uprn": 15, "udprn": 3, "building_name": "NO POSTCODE"},
        ],
        classification=[
            {
                "uprn": 1,
                "classification_code": "R",
                "class_scheme": PREFERRED_SCHEME,
                **make_date_range(2000, 2001),
            },
            {"uprn": 1, "classification_code": "9", "class_scheme": "Other"},
        ],
    )
    return flatfile.build(load_gazetteer(spark, data_dir)).collect()


def of(rows, uprn, *columns):
    return {
        row.address_concat: tuple(row[name] for name in columns)
        for row in rows
        if row.uprn == uprn
    }


def test_all_variants_and_columns_for_one_property(rows):
    inherited = ("R", 1, None, None, 41, None, "P")
    assert {tuple(row) for row in rows if row.uprn == 1} == {
        (1, "AB1 2CD", "66 MILL RD OAKS NEWTON", *inherited, "LPI", "APPROVED", True),
        (
            1,
            "AB1 2CD",
            "ACME 66 MILL RD OAKS NEWTON",
            *inherited,
            "ORGANISATION",
            "BUSINESS_CURRENT",
            False,
        ),
        (
            1,
            "AB1 2XX",
            "66 MILL RD",
            "R",
            None,
            None,
            None,
            41,
            None,
            None,
            "DELIVERY_POINT",
            "DELIVERY",
            False,
        ),
    }


def test_mid_hierarchy_property_is_child_and_floor_variants_inherit_only_postcode(rows):
    assert of(rows, 2, "hierarchy_level", "postcode") == {
        "2 HIGH ST": ("C", "AB1 2CD"),
        "SECOND 2 HIGH ST": (None, "AB1 2CD"),
    }


def test_keeps_address_with_unmatched_street(rows):
    assert of(rows, 3) == {"3": ()}


def test_both_languages_are_primary_and_fall_back_field_by_field(rows):
    assert of(rows, 4, "is_primary") == {
        "4 MILL RD OAKS NEWTON": (True,),
        "4 FFORDD OAKS DRE": (True,),
    }


def test_labels_rank_alphabetically_without_approved_address(rows):
    assert set(of(rows, 5, "variant_label", "is_primary").values()) == {
        ("HISTORICAL", True),
        ("PROVISIONAL", False),
    }


def test_non_postal_property_keeps_only_delivery_point_variant(rows):
    assert of(rows, 6, "is_primary") == {"SHED": (True,)}


@pytest.mark.parametrize("uprn", [7, 15, 16])
def test_excludes_properties_without_valid_address(rows, uprn):
    assert not of(rows, uprn)


@pytest.mark.parametrize("uprn, number", [(8, 8), (9, 1), (10, 1), (11, 8)])
def test_historical_organisation_uses_address_with_overlapping_dates_or_top_ranked(
    rows, uprn, number
):
    assert [address for address in of(rows, uprn) if "PAST" in address] == [
        f"PAST {number} HIGH ST"
    ]


def test_current_organisation_never_uses_historical_address(rows):
    assert of(rows, 12) == {"12 HIGH ST": ()}


def test_deduplication_prefers_historical_lpi_over_delivery_point(rows):
    assert of(rows, 13, "source", "postcode") == {"13 HIGH ST": ("LPI", "AB1 2CD")}


def test_every_delivery_point_is_a_variant_with_current_udprn(rows):
    assert of(rows, 14, "udprn", "is_primary") == {"NEW": (2, True), "OLD": (2, False)}
