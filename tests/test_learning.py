"""Tests for the ML models: holdout accuracy, exact fits and independence of row order."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import accumulate

import numpy as np
import pytest

from earnmark.learning import segments
from earnmark.learning.forecast import forecast_earnings
from earnmark.learning.name_matching import suggest_standard_names
from earnmark.learning.outages import estimate_outages
from earnmark.learning.regression import fit_rates
from earnmark.queries import insights
from earnmark.queries.inputs import CALENDAR, FORECAST_START, open_views
from tests.support import to_multiset, run_sql_definition, make_df, get_sample_data_dir

SCALE_FACTORS = ["sf0.001", "sf0.01"]
TOTALS_SCHEMA = (
    "marketing_source string, operator string, date date, total_earnings int"
)
CLICKS_SCHEMA = "date date, marketing_source string, clicks bigint"
SOURCES_SCHEMA = "marketing_source string, visits int, signups int, raw_earnings int"


@pytest.mark.parametrize("size", SCALE_FACTORS)
def test_forecast_outperforms_baseline(spark, size):
    query = """SELECT marketing_source,
            2 * coalesce(sum(raw_earnings) FILTER (date BETWEEN '2024-02-23' AND '2024-02-29'), 0),
            coalesce(sum(raw_earnings) FILTER (date BETWEEN '2024-03-01' AND '2024-03-14'), 0)
        FROM defined WHERE marketing_source IS NOT NULL
        GROUP BY 1 HAVING min(date) < '2024-03-01'"""
    result = forecast_earnings(
        open_views(spark, get_sample_data_dir(size))["clean_routy"], FORECAST_START
    )
    rows = result.rows.collect()
    expected = run_sql_definition(get_sample_data_dir(size), "network_events", query)
    assert to_multiset(result.rows.drop("forecast")) == to_multiset(expected)
    assert result.forecast_error == sum(abs(row.forecast - row.actual) for row in rows)
    assert result.forecast_error <= 0.95 * result.baseline_error


def test_forecast_is_independent_of_future_data_and_row_order(spark, awkward):
    network_df = open_views(spark, awkward)["clean_routy"]
    history_df = network_df.filter(f"date < '{FORECAST_START}'").repartition(5)
    full_result_df, history_result_df = (
        forecast_earnings(df, FORECAST_START).rows for df in (network_df, history_df)
    )
    assert to_multiset(full_result_df.drop("actual")) == to_multiset(
        history_result_df.drop("actual")
    )
    assert all(row.forecast is not None for row in full_result_df.collect())


def test_forecast_ignores_outliers_and_handles_new_and_churned_sources(spark):
    days = [FORECAST_START - timedelta(n) for n in range(1, 141)]
    rows = [("steady", day, 1000 if n == 3 else 10) for n, day in enumerate(days)]
    rows += [("left", day, 10) for day in days[40:]] + [
        ("new", day, 10) for day in days[:7]
    ]
    rows += [
        ("blank", days[0], None),
        ("future", FORECAST_START, 5),
        (None, days[0], 5),
    ]
    network_df = make_df(
        spark, "marketing_source string, date date, raw_earnings int", rows
    )
    forecast_df = forecast_earnings(network_df, FORECAST_START).rows.select(
        "marketing_source", "forecast"
    )
    assert dict(forecast_df.collect()) == {
        "steady": 140,
        "left": 0,
        "new": 140,
        "blank": 0,
    }


def test_fitted_rates_match_numpy_least_squares(spark):
    data_dir = get_sample_data_dir("sf0.001")
    points = defaultdict(list)
    query = "SELECT operator, 1, visits, signups, raw_earnings FROM defined"
    for row in run_sql_definition(
        data_dir, "standardised_events", f"{query} WHERE dataset = 'routy'"
    ):
        if None not in row:
            points[row[0]].append(row[1:])
    fits = insights.earnings_regression(spark, data_dir).collect()
    assert {fit.operator for fit in fits} == {
        name for name in points if len(points[name]) >= 30
    }
    for fit in fits:
        values = np.array(points[fit.operator], dtype=float)
        coefficients, residual_sum_squares, rank, _ = np.linalg.lstsq(
            values[:, :3], values[:, 3]
        )
        expected = (
            [*coefficients, np.sqrt(residual_sum_squares[0] / len(values))]
            if rank == 3
            else [None] * 4
        )
        assert list(fit[1:]) == pytest.approx([len(values), *expected])


def test_regression_distinguishes_exact_from_near_collinearity(spark):
    int_max = 2**31 - 1
    collinear_points = [
        (int_max - 3 * n, int_max - n, int_max - 2 * n) for n in range(30)
    ]
    rows = [("line", *point) for point in collinear_points] + [
        ("near", *point) for point in collinear_points
    ]
    rows += [
        ("near", int_max - 1, int_max, int_max - 1),
        ("few", 1, 2, 3),
        ("line", None, 0, 1),
    ]
    network_df = make_df(
        spark, "operator string, raw_earnings int, visits int, signups int", rows
    )
    fits = {fit.operator: fit[1:] for fit in fit_rates(network_df).collect()}
    assert fits == {
        "line": (30, None, None, None, None),
        "near": (31, -int_max, 1, 1, 0),
    }


@pytest.mark.parametrize("size", SCALE_FACTORS)
def test_segments_are_compact_and_converged(spark, size):
    rows = insights.source_segments(spark, get_sample_data_dir(size)).collect()
    query = """SELECT marketing_source, coalesce(sum(visits), 0), coalesce(sum(signups), 0),
        coalesce(sum(raw_earnings), 0) FROM defined WHERE marketing_source IS NOT NULL GROUP BY 1"""
    expected = run_sql_definition(get_sample_data_dir(size), "network_events", query)
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert_clusters_compact_and_converged(rows)


def test_segmentation_finds_small_outlier_cluster_in_large_input(spark):
    scale_expr = "if(id < 3, 1e15, pow(30, id % 4 + 2))"
    total_exprs = [
        f"bigint({scale_expr} * (1 + pmod(hash(id, {n}), 999) / 9999))"
        for n in range(3)
    ]
    sources_df = spark.range(20_000).selectExpr("string(id)", *total_exprs)
    rows = segments.segment_sources(
        sources_df.toDF("marketing_source", *segments.TOTALS)
    ).collect()
    assert_clusters_compact_and_converged(rows)
    assert min(to_multiset(row[-1:] for row in rows).values()) == 3


def test_typo_penalty_is_independent_of_name_length(spark):
    long_name = "".join(random.Random(1).choices("abcdefgh", k=100))
    for name in (long_name[:30], long_name):
        typo = f"{name[:15]}x{name[16:]}"
        # The lookalike shares more n-grams with the typo, but is at edit distance 2 from it.
        examples = [(name, "right"), (f"{typo[:-2]}yz", "lookalike")]
        examples = make_df(spark, "operator string, std_operator string", examples)
        result = suggest_standard_names(
            examples, make_df(spark, "operator string", [(typo,)])
        ).first()
        assert result.suggestion == "right" and result.confidence >= 0.9


def assert_clusters_compact_and_converged(rows):
    points = np.log1p(np.maximum([row[1:4] for row in rows], 0))
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.2 * len(points) * points.var(
        axis=0
    ).sum()


def test_segments_are_independent_of_row_order_and_partitioning(spark):
    rng = random.Random(2)
    rows = [(str(n), *(rng.randint(0, 999) for _ in range(3))) for n in range(200)]
    df = make_df(spark, SOURCES_SCHEMA, rows)
    shuffled_df = make_df(spark, SOURCES_SCHEMA, rows[::-1]).repartition(7)
    assert to_multiset(segments.segment_sources(df)) == to_multiset(
        segments.segment_sources(shuffled_df)
    )


def test_initially_empty_segments_are_assigned_sources(spark, monkeypatch):
    initial_centroids = np.array([[0.0] * 3, [90.0] * 3, [99.0] * 3])
    monkeypatch.setattr(
        segments, "_starting_centres", lambda points, count: initial_centroids
    )
    rows = [
        (f"{size}{suffix}", size, size, size)
        for size in (0, 50, 9000)
        for suffix in "ab"
    ]
    assignments = segments.segment_sources(
        make_df(spark, SOURCES_SCHEMA, rows), segments=3
    ).collect()
    assert len({(row.visits, row.segment) for row in assignments}) == 3
    assert {row.segment for row in assignments} == {0, 1, 2}


def test_identical_points_share_a_segment(spark):
    rows = [("a", 0, 0, -5), ("b", None, 0, 0), ("c", 9, 9, 9), (None, 1, 1, 1)]
    segments_df = segments.segment_sources(make_df(spark, SOURCES_SCHEMA, rows))
    assert dict(segments_df.select("marketing_source", "segment").collect()) == {
        "a": 0,
        "b": 0,
        "c": 1,
    }


def test_held_out_variants_match_their_standard_operator(spark):
    data_dir = get_sample_data_dir("sf0.01")
    variants = defaultdict(set)
    for variant, standard, *_ in run_sql_definition(data_dir, "operator_mapping"):
        if variant is not None and standard is not None:
            variants[standard].add(variant)
    held_out = {min(names) for names in variants.values() if len(names) >= 3}
    unmapped = [row[0] for row in run_sql_definition(data_dir, "unmapped_operators")]

    rows = insights.operator_name_matching(spark, data_dir).collect()

    expected = [(name, name in held_out) for name in [*held_out, *unmapped]]
    assert to_multiset(row[:2] for row in rows) == to_multiset(expected)
    for row in rows:
        if row.suggestion is None:
            assert row.confidence == 0
        else:
            assert 0 < row.confidence <= 1 and variants[row.suggestion] - held_out
    correct_count = sum(
        row.operator in variants[row.suggestion] for row in rows if row.held_out
    )
    assert correct_count >= 0.9 * len(held_out)


def test_matching_tolerates_missing_character_and_skips_most_unmapped_operators(spark):
    rng = random.Random(4)
    query = "SELECT variants, std_operator FROM defined WHERE variants LIKE '% % %' ORDER BY ALL"
    pairs = [
        row
        for row in run_sql_definition(
            get_sample_data_dir("sf0.01"), "operator_mapping", query
        )
        if row[1]
    ]
    unmapped = set(rng.sample(sorted({standard for _, standard in pairs}), 40))
    typos = {}
    for name, standard in pairs:
        index = rng.randrange(5)
        typos[name[:index] + name[index + 1 :]] = standard
    examples = [pair for pair in pairs if pair[1] not in unmapped]
    suggestions = suggest_standard_names(
        make_df(spark, "operator string, std_operator string", examples),
        make_df(spark, "operator string", [(name,) for name in typos]),
    ).collect()
    mapped_rows = [row for row in suggestions if typos[row.operator] not in unmapped]
    unmapped_rows = [row for row in suggestions if typos[row.operator] in unmapped]
    assert (
        np.mean([row.suggestion == typos[row.operator] for row in mapped_rows]) >= 0.95
    )
    assert np.mean([row.suggestion is None for row in unmapped_rows]) >= 0.5


def test_matching_tolerates_typos_and_skips_unknown_names(spark):
    examples = [
        ("Northwind Bets DE", "NORTH_DE"),
        ("Northwind Bets FR", "NORTH_FR"),
        ("Sunpeak Bets DE", "SUN"),
    ]
    # Synthetic misspellings.
    expected = {
        "NÖRTHWIND\xa0bets (fr)": "NORTH_FR",
        "Nortwind Bets DE": "NORTH_DE",
        "sunpeak_bets_de old account": "SUN",
        "Quicksilver Casino": None,
        "": None,
    }
    suggestions_df = suggest_standard_names(
        make_df(spark, "operator string, std_operator string", examples),
        make_df(spark, "operator string", [(name,) for name in expected]),
    )
    assert dict(suggestions_df.select("operator", "suggestion").collect()) == expected


def test_outage_estimates_outperform_linear_interpolation(spark):
    data_dir = get_sample_data_dir("sf0.01")
    start = CALENDAR.first
    actual_totals = {
        row[:3]: row[3] for row in run_sql_definition(data_dir, "series_steps")
    }
    observed = [
        (*key, total)
        for key, total in actual_totals.items()
        if (key[2] - start).days % 20 >= 6
    ]
    clicks_df = make_df(
        spark, CLICKS_SCHEMA, run_sql_definition(data_dir, "click_totals")
    )
    estimates_df = estimate_outages(
        make_df(spark, TOTALS_SCHEMA, observed), clicks_df
    ).filter("method = 'shared_out'")

    outages = defaultdict(list)
    for row in estimates_df.collect():
        outages[row.marketing_source, row.operator, row.outage_start].append(row)
    model_error = linear_error = 0
    for (*series_key, outage_start), rows in outages.items():
        totals = [
            actual_totals.get((*series_key, outage_start + timedelta(n)))
            for n in range(-1, len(rows))
        ]
        estimated = np.array([row.estimated_earnings for row in sorted(rows)])
        delta = totals[-1] - totals[0]
        assert estimated.sum() == pytest.approx(delta, abs=0.01)
        if None not in totals and delta > 0 and min(np.diff(totals)) >= 0:
            model_error += (((estimated - np.diff(totals)) / delta) ** 2).sum()
            linear_error += ((1 / len(rows) - np.diff(totals) / delta) ** 2).sum()
    assert 0 < model_error < 0.97 * linear_error


def test_outage_with_counter_reset_is_estimated_from_history_and_clicks(spark):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(90)]
    clicks = {day: 30 if n % 3 == 0 else 10 for n, day in enumerate(days)}
    totals = [
        ("s", "x", day, total)
        for day, total in zip(days[:85], accumulate(clicks.values()))
    ]
    estimates = estimate_outages(
        make_df(spark, TOTALS_SCHEMA, [*totals, ("s", "x", days[-1], 0)]),
        make_df(
            spark, CLICKS_SCHEMA, [(day, "s", count) for day, count in clicks.items()]
        ),
    ).collect()
    assert sorted(row.date for row in estimates) == days[85:]
    for row in estimates:
        assert row.method == "history"
        assert row.estimated_earnings == pytest.approx(clicks[row.date], rel=0.1)
