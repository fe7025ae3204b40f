import sys
import unicodedata

from pyspark.sql import functions as F

from doorplate.functions import addresses, text
from doorplate.session import create_literal_df
from tests.builders import make_arrow_table


def assert_cases(spark, column_fn, cases: dict):
    df = create_literal_df(spark, [(value,) for value in cases], "value string")
    assert dict(df.select("value", column_fn("value")).collect()) == cases


def test_space_separators_match_unicode_zs_category():
    all_chars = (chr(code_point) for code_point in range(sys.maxunicode + 1))
    assert text.SPACE_SEPARATORS == "".join(
        c for c in all_chars if unicodedata.category(c) == "Zs"
    )


def test_trim_spaces_strips_unicode_spaces_but_not_tabs(spark):
    assert_cases(
        spark,
        text.trim_spaces,
        {"\u00a0 A  B\u2003": "A  B", " \tA": "\tA", "  ": "", None: None},
    )


def test_normalise_address_collapses_only_first_whitespace_run(spark):
    cases = {
        "KING'S ROAD": "KINGS ROAD",
        "KING’S ROAD": "KING’S ROAD",
        "A  B  C": "A B  C",
        "A B  C": "A B  C",
        "A '\tB": "A B",
        "\t\tA": " A",
        "'": "",
    }
    assert_cases(spark, text.normalise_address, cases)


def test_tidy_address_collapses_all_whitespace_runs(spark):
    assert_cases(
        spark, text.tidy_address, {"\tA \u00a0B  C'S\u2003": "A B CS", "' '": ""}
    )


def test_tokens_preserve_combining_marks_and_ignore_apostrophes(spark):
    cases = {
        "st. John’s, 12a-14": ["ST", "JOHNS", "12A", "14"],
        "cafe\u0301 straße": ["CAFE\u0301", "STRASSE"],
    }
    assert_cases(spark, text.tokens, {**cases, "--": [], None: None})
    assert_cases(spark, text.match_text, {" a,,b ": "A B", "--": None, None: None})


def test_derives_postcode_key_and_district(spark):
    assert_cases(
        spark, text.postcode_key, {"ab1  2cd": "AB12CD", "ß２ ": None, None: None}
    )
    district_cases = {
        "b1 2cd": "B1",
        "AB10 2CD": "AB10",
        "AB1": "UNKNOWN",
        "AB100 2CD": "UNKNOWN",
        None: "UNKNOWN",
    }
    assert_cases(spark, text.postcode_district, district_cases)


def test_floor_word_maps_known_levels_and_returns_null_otherwise(spark):
    known_levels = {
        "-1": "BASEMENT",
        "0": "GROUND",
        "-0": "GROUND",
        "01": "FIRST",
        "2,3": "SECOND",
        "6": "SIXTH",
    }
    unknown_levels = [
        "7",
        "-2",
        "10",
        "G",
        " 1",
        "+1",
        "1.0",
        "1\n",
        "１",
        "99999999999",
        "",
        None,
    ]
    assert_cases(
        spark, addresses.floor_word, known_levels | dict.fromkeys(unknown_levels)
    )


def test_address_component_matches_in_dataframe_api_and_sql(spark):
    cases = {
        (None, 12, None, None, None): "12",
        ("FLAT", 3, "B", None, "C"): "FLAT 3B",
        (None, 12, "A", 14, "B"): "12A-14B",
        ("MILL", None, "A", 14, None): "MILL",
        ("\u00a0MILL ", 1, None, None, None): "MILL  1",
        (None, None, None, None, None): "",
    }
    schema = """sao_text string, sao_start_number int, sao_start_suffix string,
        sao_end_number int, sao_end_suffix string"""
    df = create_literal_df(spark, cases, schema)
    addresses.register_sql_functions(spark)
    result_df = df.select(
        addresses.address_component("sao"),
        F.expr(f"address_component({', '.join(df.columns)})"),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (value, value) for value in cases.values()
    ]


def test_base_address_sql_function_skips_empty_components(spark):
    addresses.register_sql_functions(spark)
    sql_expr = "base_address('FLAT', 1, NULL, NULL, NULL, '', NULL, NULL, NULL, NULL, 'HIGH ST', '', 'ELY')"
    assert spark.sql(f"SELECT {sql_expr}").first()[0] == "FLAT 1 HIGH ST ELY"


def test_empty_premises_field_leaves_double_space_in_postal_address(spark):
    delivery_point = {
        "department_name": "HR",
        "organisation_name": "",
        "building_name": "MILL",
        "thoroughfare": "",
    }
    towns = {"post_town": "NEWPORT", "welsh_post_town": "CASNEWYDD"}
    df = spark.createDataFrame(
        make_arrow_table("delivery_point", [delivery_point | towns])
    )
    rendered = df.select(
        addresses.postal_address(), addresses.postal_address(welsh=True)
    ).first()
    assert tuple(rendered) == ("HR  MILL NEWPORT", "HR  MILL CASNEWYDD")
