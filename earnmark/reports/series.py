"""Outage, reset and earnings reports for individual scraped series.

Most functions take the output of ``get_daily_max_totals`` (one row per series and day), filtered
to a calendar.
"""

from pyspark.sql import DataFrame

from earnmark.operators.frames import MONTH, aggregate, with_columns
from earnmark.operators.gap_fill import SERIES_KEYS
from earnmark.operators.mappings import standardize_operator_names
from earnmark.operators.scraped import PARTITION_BY_SERIES, with_previous_total


def find_gap_runs(totals: DataFrame) -> DataFrame:
    """Return each run of missing days between two readings, with the earnings accrued during it."""
    after_gap = with_previous_total(totals).filter("datediff(date, previous_date) > 1")
    return after_gap.selectExpr(
        *SERIES_KEYS,
        "date_add(previous_date, 1) AS first_day",
        "date_sub(date, 1) AS last_day",
        "datediff(date, previous_date) - 1 AS missing_days",
        "previous_total AS total_before",
        "total_earnings AS total_after",
        "bigint(total_earnings) - previous_total AS unseen_earnings",
    )


def find_total_drops(totals: DataFrame) -> DataFrame:
    """Return the days a running total decreased, each with the first later day it recovered.

    Each series is collected into an array for the search, bounded by the length of the calendar.
    """
    sorted_days_expr = "sort_array(collect_list(struct(date, total_earnings)))"
    series = aggregate(totals, SERIES_KEYS, days=sorted_days_expr)
    has_decreased = "get(days, i).total_earnings < get(days, i - 1).total_earnings"
    has_recovered = "later > i AND day.total_earnings >= days[i - 1].total_earnings"
    drop_struct = f"""struct(
        days[i].date AS date,
        days[i].total_earnings AS total_earnings,
        days[i - 1].date AS previous_date,
        days[i - 1].total_earnings AS previous_total,
        bigint(days[i - 1].total_earnings) - days[i].total_earnings AS drop_amount,
        get(filter(days, (day, later) -> {has_recovered}), 0).date AS recovered_on)"""
    drops_expr = f"transform(filter(sequence(1, size(days)), i -> {has_decreased}), i -> {drop_struct})"
    return series.selectExpr(*SERIES_KEYS, f"inline({drops_expr})")


def interpolate_gaps(totals: DataFrame) -> DataFrame:
    """Return every day from a series' first to last reading, linearly interpolating gaps."""

    def interpolated_total_expr(offset: str) -> str:
        weighted_sum = f"bigint(previous_total) * (span - {offset}) + bigint(total_earnings) * {offset}"
        return f"(({weighted_sum}) div span)"

    readings = with_previous_total(totals)
    spans = with_columns(readings, span="coalesce(datediff(date, previous_date), 1)")
    return with_columns(spans, step="explode(sequence(1, span))").selectExpr(
        *SERIES_KEYS,
        "date_sub(date, span - step) AS date",
        f"int(coalesce({interpolated_total_expr('step')}, total_earnings)) AS total_earnings",
        "step < span AS is_filled",
        f"{interpolated_total_expr('step')} - {interpolated_total_expr('(step - 1)')} AS daily_earnings",
    )


def compute_operator_earnings(
    scrapers: DataFrame, operator_mapping: DataFrame
) -> DataFrame:
    """Sum the change in each series' monthly peak by month and standard operator."""
    peaks = aggregate(
        scrapers.filter("total_earnings IS NOT NULL"),
        [*SERIES_KEYS, MONTH],
        peak="bigint(max(total_earnings))",
    )
    deltas = with_columns(
        peaks,
        gain=f"peak - lag(peak, 1, 0) OVER ({PARTITION_BY_SERIES} ORDER BY month)",
    )
    return aggregate(
        standardize_operator_names(deltas, operator_mapping),
        ["month", "operator"],
        earnings="sum(gain)",
        series="count(*)",
        falling_series="count_if(gain < 0)",
    )
