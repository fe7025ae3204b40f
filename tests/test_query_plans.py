"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from doorplate.cli import available_jobs
from doorplate.inputs import load_gazetteer
from doorplate.operators.joins import BROADCAST_BYTES, broadcast_if_small, lookup
from doorplate.plans import flatfile, packages, reports, streets
from doorplate.sources.storage import materialise

# The JVM does not JIT-compile methods above this bytecode size, so they run many times slower.
HUGE_METHOD_LIMIT = 8000


def explained(capsys, df, mode="simple") -> str:
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture
def no_broadcasts(session_settings):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_variants_are_shuffled_once_without_python_udfs(
    spark, small_dir, capsys, no_broadcasts
):
    plan = explained(capsys, flatfile.build(load_gazetteer(spark, small_dir)))
    assert plan[: plan.index("Union")].count("Exchange") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_scans_prune_columns_and_push_down_uprn_filter(spark, small_dir, capsys):
    filtered_gazetteer = load_gazetteer(spark, small_dir).subset(
        lambda df: reports.filter_by_uprn(df, 77)
    )
    plan = explained(capsys, flatfile.build(filtered_gazetteer), "formatted")
    pushed_filters = re.findall(r"\.parquet\]\nPushedFilters: (.*)", plan)
    assert len(pushed_filters) == 8 and all(
        "uprn,77)" in predicates for predicates in pushed_filters
    )
    assert not re.search("entry_date|pro_order|welsh_|x_coordinate", plan)


@pytest.mark.parametrize(
    "name",
    [
        "dedupe_variants",
        "distinct_addresses",
        "parse_records",
        "latest_changes",
        "welsh_postal_variants",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, small_dir, capsys, name):
    result_df = available_jobs()[name](spark, small_dir)
    result_df.collect()
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explained(capsys, result_df, "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < HUGE_METHOD_LIMIT


def test_lookup_uses_skew_join_against_aggregate_of_same_input(
    spark, capsys, session_settings, no_broadcasts
):
    session_settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in explained(capsys, joined_df)


def test_broadcast_if_small_respects_size_threshold(spark, capsys, no_broadcasts):
    def explain_join(size_bytes):
        return explained(
            capsys,
            spark.range(9).join(broadcast_if_small(spark.range(9), size_bytes), "id"),
        )

    assert "Broadcast" in explain_join(BROADCAST_BYTES)
    assert "Broadcast" not in explain_join(BROADCAST_BYTES + 1)


def test_street_row_size_is_bounded_with_many_language_codes(spark, small_dir):
    descriptor_df = (
        load_gazetteer(spark, small_dir)["street_descriptor"]
        .dropna(subset="usrn")
        .limit(1)
    )

    def get_max_row_size(num_codes: int) -> int:
        exploded_df = descriptor_df.selectExpr(
            "*", f"explode(sequence(1000, {1000 + num_codes})) AS code"
        )
        localised_df = exploded_df.withColumns(
            dict.fromkeys(["language", "locality"], exploded_df["code"].cast("string"))
        )
        return (
            streets.street_texts(localised_df)
            .selectExpr("max(length(to_json(struct(*))))")
            .first()[0]
        )

    assert get_max_row_size(1000) == get_max_row_size(2000)


def test_packaging_adds_no_flatfile_shuffle_or_table_sort(
    spark, small_dir, capsys, no_broadcasts
):
    gazetteer = load_gazetteer(spark, small_dir)
    authority_map_df = materialise(packages.map_properties_to_authorities(gazetteer))
    tables = packages.split_by_authority(
        gazetteer, authority_map_df, flatfile.build(gazetteer, owners=authority_map_df)
    )
    plan = explained(capsys, tables["flatfile"])
    assert plan[: plan.index("Union")].count("Exchange") == 1
    assert not re.search("Sort|Broadcast", explained(capsys, tables["lpi"]))
