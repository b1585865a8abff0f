"""Check the error bounds of sketch estimates against exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from earnmark.queries import insights
from earnmark.reports.sketches import (
    estimate_earnings_quantiles,
    estimate_distinct_sources,
    find_heavy_hitter_pairs,
    build_source_sketches,
)
from tests.support import run_sql_definition, get_sample_data_dir

MONTH_EXPR = "date_trunc('month', date)::DATE"


@pytest.fixture(params=["sf0.01", "awkward"])
def folder(request, awkward) -> str:
    return awkward if request.param == "awkward" else get_sample_data_dir(request.param)


def assert_heavy_hitters(rows, exact_counts: Counter) -> None:
    total = exact_counts.total()
    estimates = {
        (row.marketing_source, row.operator): row.estimated_rows for row in rows
    }
    assert len(estimates) == len(rows) and {row.total_rows for row in rows} == {total}
    assert {
        pair for pair, count in exact_counts.items() if count >= total / 1000
    } <= estimates.keys()
    for pair, estimate in estimates.items():
        assert exact_counts[pair] >= total / 2000 >= abs(estimate - exact_counts[pair])


def test_active_source_estimates_are_within_five_percent(spark, folder):
    groups = defaultdict(list)
    query = f"""SELECT {MONTH_EXPR}, operator, marketing_source
        FROM defined WHERE marketing_source IS NOT NULL"""
    for month, operator, source in run_sql_definition(
        folder, "standardised_earnings_rows", query
    ):
        groups[month, operator].append(source)
        groups[None, operator].append(source)
    for row in insights.approx_active_sources(spark, folder).collect():
        sources = groups.pop((row.month, row.operator))
        assert row.row_count == len(sources) and row.sources >= 1
        assert row.sources == pytest.approx(len(set(sources)), rel=0.05, abs=2)
    assert not groups


def test_sketches_can_be_merged_across_months(spark):
    df = spark.range(300_000).selectExpr(
        "make_date(2024, id div 100000 + 1, 1) AS date",
        "'x' AS operator",
        "string(id % 150000) AS marketing_source",
    )
    sketches_df = build_source_sketches(df).filter("month >= '2024-02-01'")
    assert estimate_distinct_sources(
        sketches_df, "operator"
    ).first().sources == pytest.approx(150_000, rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    query = f"""SELECT {MONTH_EXPR}, operator, list(raw_earnings ORDER BY raw_earnings)
        FROM defined WHERE raw_earnings IS NOT NULL GROUP BY ALL"""
    groups = {
        row[:2]: row[2]
        for row in run_sql_definition(folder, "standardised_events", query)
    }
    for row in insights.approx_earnings_quantiles(spark, folder).collect():
        values = groups.pop((row.month, row.operator))
        assert row[2:5] == (len(values), values[0], values[-1])
        assert row.p50 <= row.p90 <= row.p99
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in values
            assert bisect_left(values, value) <= (quantile + 0.005) * len(values)
            assert bisect_right(values, value) >= (quantile - 0.005) * len(values)
    assert not groups


def test_quantile_error_bound_holds_when_merging_many_sorted_partitions(spark):
    events_df = spark.range(0, 200_000, numPartitions=40).selectExpr(
        "DATE'2024-01-01' AS date",
        "string(NULL) AS operator",
        "int(id) AS raw_earnings",
    )
    (row,) = estimate_earnings_quantiles(events_df).collect()
    assert [row.p50, row.p90, row.p99] == pytest.approx(
        [100_000, 180_000, 198_000], abs=1000
    )


def test_finds_all_heavy_hitter_pairs(spark, folder):
    pairs = run_sql_definition(
        folder, "network_events", "SELECT marketing_source, operator FROM defined"
    )
    assert_heavy_hitters(
        insights.approx_heavy_pairs(spark, folder).collect(), Counter(pairs)
    )


@pytest.mark.parametrize("partitions", [1, 12])
def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(
    spark, partitions
):
    df = spark.range(0, 200_000, numPartitions=partitions).selectExpr(
        "string(CASE WHEN id % 4 = 0 THEN -floor(sqrt(id * 0.75)) ELSE id END) AS marketing_source",
        "string(NULL) AS operator",
    )
    assert_heavy_hitters(
        find_heavy_hitter_pairs(df).collect(), Counter(map(tuple, df.collect()))
    )
