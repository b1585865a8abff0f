"""Daily commission from the running totals scraped from the operators' sites."""

from pyspark.sql import DataFrame

from earnmark.operators.deals import DealResolver
from earnmark.operators.frames import aggregate, with_columns
from earnmark.operators.gap_fill import SERIES_KEYS
from earnmark.operators.reported import SOURCE_DAY_KEYS

PARTITION_BY_SERIES = "PARTITION BY marketing_source, operator"


def daily_deltas(filled: DataFrame) -> DataFrame:
    """Compute day-over-day deltas of each source's total earnings and visits, floored at 0.

    Each row is aggregated into its own day and, as the previous total, into the next. This needs
    one shuffle instead of two for a sum plus a window, and partitions the result for the next join.
    """
    stacked = with_columns(filled, is_own_day="stack(2, true, false)")
    daily_totals = aggregate(
        stacked,
        ["if(is_own_day, date, date_add(date, 1)) AS date", "marketing_source"],
        has_rows="max(is_own_day)",
        total_earnings="sum(total_earnings) FILTER (WHERE is_own_day)",
        total_visits="sum(visits) FILTER (WHERE is_own_day)",
        earnings_before="sum(total_earnings) FILTER (WHERE NOT is_own_day)",
        visits_before="sum(visits) FILTER (WHERE NOT is_own_day)",
    )
    return daily_totals.filter("has_rows").selectExpr(
        *SOURCE_DAY_KEYS,
        "total_earnings",
        "total_visits",
        "total_earnings - earnings_before AS earnings_change",
        "greatest(total_earnings - earnings_before, 0) AS raw_earnings",
        "greatest(total_visits - visits_before, 0) AS visits",
    )


def select_scraped_measures(deltas: DataFrame) -> DataFrame:
    """Select the formula inputs from the deltas. Signups aren't scraped, so they are null."""
    return deltas.selectExpr(
        *SOURCE_DAY_KEYS, "raw_earnings", "visits", "bigint(NULL) AS signups"
    )


def join_daily_clicks(deltas: DataFrame, counted_clicks: DataFrame) -> DataFrame:
    """Left join daily measures to clicks: one row per click row, or one if the day has none.

    Duplicate rows are counted in ``copies``.
    """
    joined = select_scraped_measures(deltas).join(
        counted_clicks, SOURCE_DAY_KEYS, "left"
    )
    return with_columns(joined, clicks="bigint(clicks)", copies="coalesce(copies, 1)")


def counted_commission(
    deltas: DataFrame, counted_clicks: DataFrame, deals: DealResolver
) -> DataFrame:
    """Add commission to the output of ``join_daily_clicks``."""
    return deals.with_commission(join_daily_clicks(deltas, counted_clicks)).selectExpr(
        *SOURCE_DAY_KEYS,
        "raw_earnings",
        "visits",
        "int(clicks) AS clicks",
        "commission",
        "copies",
    )


def get_daily_max_totals(readings: DataFrame) -> DataFrame:
    """Return the maximum total per series and observed day, ignoring null keys and totals.

    With one row per day, a window over a series is bounded by the length of the history.
    """
    valid_readings = readings.filter(
        "marketing_source IS NOT NULL AND operator IS NOT NULL AND total_earnings IS NOT NULL"
    )
    return aggregate(
        valid_readings, [*SERIES_KEYS, "date"], total_earnings="max(total_earnings)"
    )


def with_previous_total(totals: DataFrame) -> DataFrame:
    """Add ``previous_date`` and ``previous_total`` from the series' preceding observation."""
    window = f"OVER ({PARTITION_BY_SERIES} ORDER BY date)"
    return with_columns(
        totals,
        previous_date=f"lag(date) {window}",
        previous_total=f"lag(total_earnings) {window}",
    )
