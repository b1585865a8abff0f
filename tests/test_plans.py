"""Tests for the physical plan properties that determine whether queries scale to large tables."""

import re

import pytest

from earnmark.datasets import CLICKS, FEEDS
from earnmark.operators import frames
from earnmark.operators.cleanse import clean_rows
from earnmark.operators.deals import DealResolver
from earnmark.operators.mappings import standardize_operator_names
from earnmark.operators.reconcile import reconcile_repeated, reconcile_summed
from earnmark.plans.models import ALL_TABLES
from earnmark.queries import audits, insights, models
from earnmark.queries.inputs import CALENDAR, open_views
from earnmark.session import checkpoint
from tests.support import (
    to_multiset,
    executed_plans,
    make_df,
    session_settings,
    get_sample_data_dir,
)

BROADCAST_DISABLED_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(rows) -> str:
        rows.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_models_run_in_jvm_without_broadcast_or_single_partition(spark, plan_of):
    views = open_views(spark, get_sample_data_dir("sf0.001"), CALENDAR)
    with session_settings(spark, BROADCAST_DISABLED_CONF):
        for name in ALL_TABLES:
            plan = plan_of(views[name])
            assert not re.findall(
                "Broadcast|Cartesian|SinglePartition|Python|InArrow", plan
            ), name


@pytest.mark.parametrize("name_length, is_broadcast", [(10, True), (11, False)])
def test_broadcast_above_default_threshold_respects_byte_limit_and_is_measured_once(
    spark, plan_of, monkeypatch, name_length, is_broadcast
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 1)
    monkeypatch.setattr(frames, "MEASURED_BYTES", 1000 * (24 + 10))
    files_df = spark.range(1000).selectExpr(
        "id", f"lpad(id, {name_length}, 'x') AS file_name"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        frames.broadcast_if_small(files_df)
        with executed_plans(spark) as plans:
            joined_df = spark.range(5000).join(
                frames.broadcast_if_small(files_df), "id"
            )
        assert ("Broadcast" in plan_of(joined_df)) == is_broadcast and not plans


@pytest.mark.parametrize(
    "query, feeds",
    [
        (models.total_commission_per_source, ["routy", "manual", "scrapers", "voluum"]),
        (models.merged_daily_per_source, ["routy", "manual", "voluum"]),
        (models.scraper_gap_fill, ["scrapers"]),
    ],
)
def test_each_raw_feed_is_scanned_once(spark, query, feeds):
    with executed_plans(spark) as plans:
        query(spark, get_sample_data_dir("sf0.001"))
    scanned = [
        feed.name for plan in plans for feed in FEEDS if f"{feed.table}.parquet" in plan
    ]
    assert sorted(scanned) == sorted(feeds)


def test_pricing_uses_codegen_when_all_formula_shapes_are_common(spark, plan_of):
    schema = "marketing_source string, deal string, calc_formula string, usable boolean"
    deals_df = make_df(spark, schema, [("Default", None, "raw_earnings*3/10", True)])
    daily_df = spark.range(9).selectExpr(
        "string(id) AS marketing_source", "id AS raw_earnings"
    )
    assert "lambda" not in plan_of(
        DealResolver(checkpoint(deals_df)).with_commission(daily_df)
    )


def test_bigint_overflow_error_includes_row_key(spark):
    df = make_df(
        spark, "marketing_source string, commission bigint", [("greedy", 2**62)]
    )
    with pytest.raises(Exception, match="overflows for marketing_source greedy"):
        reconcile_repeated(df, df, ["marketing_source"]).collect()


def test_scraped_rows_are_aggregated_by_key_before_join(spark):
    schema = "key string, commission bigint"
    reported = make_df(
        spark, schema, [("both", 10), ("reported", 7), ("unknown", 2), (None, 1)]
    )
    scraped = [("both", 5, 2), ("both", None, 1), ("both", 1, 4), ("scraped", 3, 2)]
    scraped = make_df(
        spark,
        f"{schema}, copies bigint",
        [*scraped, ("unknown", None, 3), (None, 4, 1)],
    )
    assert to_multiset(reconcile_summed(reported, scraped, ["key"])) == to_multiset(
        [
            ("both", 70, 14, 84),
            ("reported", 7, None, 7),
            ("scraped", None, 6, 6),
            ("unknown", 6, None, 6),
            (None, 1, None, 1),
            (None, None, 4, 4),
        ]
    )


def test_values_are_parsed_once_and_unused_columns_are_pruned(spark, plan_of):
    views = open_views(spark, get_sample_data_dir("sf0.001"))
    plan = plan_of(views["clean_routy"].groupBy("date").sum("visits"))
    assert plan.count("RLIKE(date") == plan.count("RLIKE(visits") == 1
    assert "country" not in plan and "operator" not in plan


@pytest.mark.parametrize(
    "query", [insights.top_sources_per_operator, audits.correction_row_diff]
)
def test_window_group_limit_is_applied_before_shuffle(spark, plan_of, query):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        plan_of(query(spark, get_sample_data_dir("sf0.001"))),
    )


def crowded_file(rows, keys):
    raw_df = rows.selectExpr(
        "'2024-01-01' AS date",
        "string(id) AS voluum_brand",
        "'1' AS clicks",
        "key AS file_id",
    )
    versions_df = keys.selectExpr("key AS id", "string(key) AS file_name")
    return (
        clean_rows(raw_df, versions_df, CLICKS)
        .groupBy("file_id")
        .agg({"voluum_brand": "max"})
    )


def crowded_operator(rows, keys):
    mapping_df = keys.selectExpr(
        "string(key) AS variants", "string(key % 2) AS std_operator"
    )
    return standardize_operator_names(
        rows.selectExpr("id", "string(key) AS operator"), mapping_df
    )


def crowded_day(rows, keys):
    join_inputs = (df.selectExpr("key", "id AS commission") for df in (keys, rows))
    return reconcile_repeated(*join_inputs, ["key"])


@pytest.mark.parametrize("join", [crowded_file, crowded_operator, crowded_day])
def test_aqe_splits_skewed_join_partition(spark, plan_of, join):
    ids_df = spark.range(0, 20_000, numPartitions=6)
    skewed_df = ids_df.selectExpr("id", "if(id % 2 = 0, 0, id % 999) AS key")
    with session_settings(spark, {**BROADCAST_DISABLED_CONF, **SMALL_PARTITIONS_CONF}):
        joined_df = join(skewed_df, spark.range(999).selectExpr("id", "id AS key"))
        joined_df.collect()
        assert "skew=true" in plan_of(joined_df)
