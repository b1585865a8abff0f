"""Test segmented windows, row expansion and gap filling against brute-force results."""

import random
import re
from datetime import date, timedelta
from itertools import accumulate

import pytest

from earnmark.operators import copies, gap_fill, segmented, versions
from earnmark.operators.calendar import Calendar
from earnmark.operators.frames import aggregate, with_columns
from earnmark.operators.segmented import SegmentedWindow
from earnmark.plans.models import SERIES_PROFILE, Views
from earnmark.plans.refresh import refresh
from earnmark.queries.inputs import CALENDAR, open_copy
from tests.support import assert_matches_sql_definition, to_multiset, make_df

READINGS_SCHEMA = "date date, operator string, marketing_source string, total_earnings int, visits int"


@pytest.mark.parametrize(
    "segment, finer",
    [
        (None, None),
        ("place div 7", None),
        ("place div 1", None),
        ("place div 20", "place div 6"),
    ],
)
def test_segmentation_preserves_window_results(spark, segment, finer):
    rng, expected = random.Random(3), []
    for key, row_count in (("crowded", 80), (None, 9), ("lone", 1)):
        positions = sorted(rng.sample(range(-50, 50), row_count))
        amounts = [rng.randint(-9, 9) for _ in positions]
        columns = (
            positions,
            amounts,
            accumulate(amounts),
            [None, *amounts],
            [*amounts[1:], None],
        )
        expected += [(key, *values) for values in zip(*columns)]
    input_df = make_df(
        spark, "key string, place int, amount int", [row[:3] for row in expected]
    )
    window = SegmentedWindow(["key"], ["place"], segment)
    running_sum_df = window.with_running_sum(input_df, "amount")
    assert to_multiset(
        window.with_neighbours(running_sum_df, "amount", finer)
    ) == to_multiset(expected)


def test_expands_rows_to_exact_copy_counts(spark):
    counts = {"one": 1, "a lot": copies.LOT_SIZE, "more": 2 * copies.LOT_SIZE + 1}
    expanded_df = copies.spell_out(
        make_df(spark, "name string, copies bigint", counts.items())
    )
    assert to_multiset(expanded_df) == {
        (name,): count for name, count in counts.items()
    }


def fill_by_brute_force(readings, calendar):
    def interpolate(values, index):
        neighbours = values[index - 1 : index + 2 : 2] if index else []
        if values[index] is None and len(neighbours) == 2 and None not in neighbours:
            return int(sum(neighbours) / 2)
        return values[index]

    for series_key in {reading[1:3] for reading in readings}:
        grid = []
        for day in (calendar.first + timedelta(n) for n in range(len(calendar))):
            day_readings = [
                r
                for r in readings
                if r[:3] == (day, *series_key) and None not in series_key
            ]
            day_readings.sort(
                key=lambda reading: [(v is not None, v) for v in reading[3:]]
            )
            grid += day_readings or [(day, *series_key, None, None)]
        totals = [row[3] for row in grid]
        visits = [row[4] for row in grid]
        for n, row in enumerate(grid):
            yield (*row[:4], interpolate(totals, n), row[4], interpolate(visits, n))


@pytest.mark.parametrize("crowded", [False, True])
@pytest.mark.parametrize("days", [1, 7])
def test_gap_fill_matches_brute_force(spark, monkeypatch, days, crowded):
    monkeypatch.setattr(copies, "LOT_SIZE", 2)
    rng = random.Random(days)
    start_date = date(2024, 2, 26)
    values = [None, None, -7, 0, 2, 3, 70_000, 2**31 - 1, -(2**31)]
    readings = [
        (
            start_date + timedelta(rng.randint(-2, 8)),
            "x",
            source,
            *rng.choices(values, k=2),
        )
        for source in [None, *map(str, range(120))]
        for _ in range(rng.choice([1, 6, 10, 40]))
    ]
    readings += rng.sample(readings, 80) + 4 * rng.sample(readings, 30)
    calendar = Calendar(start_date, start_date + timedelta(days - 1))
    filled_df = gap_fill.fill_gaps(
        make_df(spark, READINGS_SCHEMA, readings), calendar, crowded
    )
    assert to_multiset(filled_df) == to_multiset(
        fill_by_brute_force(readings, calendar)
    )


@pytest.mark.parametrize(
    "total, visits", [("70000", "1000000 + id"), ("1000000 + id", "5")]
)
def test_skewed_day_is_split_into_small_window_partitions(
    spark, monkeypatch, total, visits
):
    day = date(2024, 2, 26)
    row_count = 40_000
    max_partition_sizes = []

    def with_columns_spy(df, **window_exprs):
        partition_keys = re.search(
            "PARTITION BY (.*) ORDER BY", window_exprs["previous"]
        )[1]
        sizes_df = aggregate(df, [f"struct({partition_keys}) AS part"], size="count(*)")
        max_partition_sizes.append(sizes_df.selectExpr("max(size)").first()[0])
        return with_columns(df, **window_exprs)

    monkeypatch.setattr(segmented, "with_columns", with_columns_spy)
    readings_df = spark.range(row_count).selectExpr(
        f"DATE'{day}' AS date",
        "'x' AS operator",
        "'crowded' AS marketing_source",
        f"int({total}) AS total_earnings",
        f"int({visits}) AS visits",
    )
    assert gap_fill.fill_gaps(readings_df, Calendar(day, day)).count() == row_count
    assert max(max_partition_sizes) < row_count / 20


def test_commission_on_skewed_series_matches_sql_definition(
    spark, awkward, monkeypatch
):
    store = open_copy(spark, awkward)
    refresh(store, ["clean_scrapers"])
    assert not Views(store)[SERIES_PROFILE].crowded
    monkeypatch.setattr(gap_fill, "READINGS_PER_TASK", 5)
    monkeypatch.setattr(copies, "LOT_SIZE", 1)
    views = Views(store, CALENDAR)
    assert views[SERIES_PROFILE].crowded
    for name in ("scraper_gap_fill", "scraped_commission_per_source"):
        assert_matches_sql_definition(views[name], awkward, name)


def test_calendar_rejects_end_date_before_start_date():
    with pytest.raises(ValueError, match="before it starts"):
        Calendar(date(2024, 3, 2), date(2024, 3, 1))
