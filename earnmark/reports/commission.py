"""Commission reports for finance: statements, reconciliations, restatements and what-if views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from earnmark.operators import reported
from earnmark.operators.deals import DealResolver
from earnmark.operators.frames import (
    MONTH,
    aggregate,
    union_by_name,
    sums,
    sums_or_zero,
    with_columns,
)
from earnmark.operators.reconcile import COMMISSION_COLUMNS, total_commission_sql
from earnmark.operators.reported import SOURCE_DAY_KEYS
from earnmark.operators.scraped import select_scraped_measures

_AMOUNT_COLUMNS = dict(
    zip(("reported", "scraped", "total"), (*COMMISSION_COLUMNS, "total_commission"))
)


def build_payout_statements(totals: DataFrame, deals: DealResolver) -> DataFrame:
    """Return monthly commission per source, with the formula used to calculate it."""
    amount_columns = [f"{kind}_commission" for kind in _AMOUNT_COLUMNS]
    # Count distinct dates with a day-of-month bitmask to avoid an extra shuffle.
    day_count_expr = "bigint(bit_count(bit_or(shiftleft(1L, day(date)))))"
    monthly = aggregate(
        totals,
        [MONTH, "marketing_source"],
        days=day_count_expr,
        **_commission_sum_exprs(amount_columns),
    )
    statements = deals.with_deal(monthly)
    return statements.selectExpr(
        "month", "marketing_source", "formula", "days", *amount_columns
    )


def compare_views(per_source: DataFrame, per_operator: DataFrame) -> DataFrame:
    """Return the monthly totals of the source and operator views and their difference."""
    source_columns, operator_columns = (
        [f"{view}_{kind}" for kind in _AMOUNT_COLUMNS]
        for view in ("source", "operator")
    )
    monthly_totals = [
        aggregate(per_source, [MONTH], **_commission_sum_exprs(source_columns)),
        aggregate(per_operator, ["month"], **_commission_sum_exprs(operator_columns)),
    ]
    combined = aggregate(
        union_by_name(monthly_totals),
        ["month"],
        **sums_or_zero(*source_columns, *operator_columns),
    )
    return with_columns(combined, difference="source_total - operator_total")


def aggregate_cost_by_deal(activity: DataFrame, deals: DealResolver) -> DataFrame:
    """Aggregate commission by month and deal label, counting clamped and fallback days."""
    return aggregate(
        deals.with_commission(activity),
        [MONTH, "deal"],
        sources="count(DISTINCT marketing_source)",
        source_days="count(*)",
        **sums_or_zero("raw_earnings", "commission"),
        clamped_days="count_if(formula_value < 0)",
        clamped_amount="-sum(least(formula_value, 0))",
        fallback_days="count_if(formula_value IS NULL)",
    )


def compute_deal_change_impact(
    activity: DataFrame, old_deals: DealResolver, new_deals: DealResolver
) -> DataFrame:
    """Compare commission under the old and new deals for sources whose formula changed."""
    baseline = old_deals.with_commission(activity).selectExpr(
        *activity.columns, "formula AS old_formula", "commission AS old_commission"
    )
    changed = new_deals.with_commission(baseline).filter(
        "NOT (formula <=> old_formula)"
    )
    impact = aggregate(
        changed,
        ["marketing_source", "old_formula", "formula AS new_formula"],
        days="count(*)",
        **sums_or_zero("old_commission"),
        new_commission="coalesce(sum(commission), 0)",
    )
    return with_columns(impact, difference="new_commission - old_commission")


def find_restatements(activity: DataFrame, deals: DealResolver) -> DataFrame:
    """Return each source and month whose commission has changed since the month was closed.

    ``activity`` holds daily rows from both snapshots, with ``is_closed`` true for the earlier one.
    """
    daily = aggregate(
        deals.with_commission(activity),
        SOURCE_DAY_KEYS,
        closed_commission="coalesce(sum(commission) FILTER (WHERE is_closed), 0)",
        current_commission="coalesce(sum(commission) FILTER (WHERE NOT is_closed), 0)",
    )
    return aggregate(
        daily,
        [MONTH, "marketing_source"],
        **sums("closed_commission", "current_commission"),
        adjustment="sum(current_commission) - sum(closed_commission)",
        changed_days="count_if(current_commission != closed_commission)",
    ).filter("adjustment != 0")


def compute_commission_without_fanout(
    events: DataFrame, deltas: DataFrame, click_totals: DataFrame, deals: DealResolver
) -> DataFrame:
    """Compute total commission per day and source, joining each side to at most one click total.

    ``events`` comes from ``aggregate_events`` and ``deltas`` from ``daily_deltas``. Null sources
    on the reported and scraped sides are grouped together.
    """
    clicks = with_columns(click_totals, click_rows="1", click_total="clicks")
    sides = {
        COMMISSION_COLUMNS[0]: reported.merge_activity(
            events.join(clicks, SOURCE_DAY_KEYS, "left")
        ),
        COMMISSION_COLUMNS[1]: select_scraped_measures(deltas).join(
            clicks, SOURCE_DAY_KEYS, "left"
        ),
    }
    activity = union_by_name(
        with_columns(df, side=f"'{side}'") for side, df in sides.items()
    )
    return aggregate(
        deals.with_commission(activity),
        SOURCE_DAY_KEYS,
        clicks="max(click_total)",
        **{side: f"max(commission) FILTER (WHERE side = '{side}')" for side in sides},
    ).selectExpr("*", total_commission_sql(SOURCE_DAY_KEYS))


def compute_overpayment(paid: DataFrame, expected: DataFrame) -> DataFrame:
    """Return each source and month where paid and expected total commission differ."""
    amounts = union_by_name(
        totals.selectExpr(*SOURCE_DAY_KEYS, f"total_commission AS {alias}")
        for alias, totals in (("paid", paid), ("fair", expected))
    )
    monthly = aggregate(
        amounts, [MONTH, "marketing_source"], **sums_or_zero("paid", "fair")
    )
    return with_columns(monthly, overpaid="paid - fair").filter("overpaid != 0")


def compute_rolling_commission(daily_commission: DataFrame) -> DataFrame:
    """Return daily commission with rolling 7-day, 28-day and month-to-date sums per source."""

    def trailing_window(days: int) -> str:
        return f"OVER (PARTITION BY marketing_source ORDER BY date RANGE {days - 1} PRECEDING)"

    month_window = (
        "OVER (PARTITION BY marketing_source, trunc(date, 'month') ORDER BY date)"
    )
    sum_expr = "sum(coalesce(commission, 0))"
    return daily_commission.selectExpr(
        *SOURCE_DAY_KEYS,
        "commission",
        f"{sum_expr} {trailing_window(7)} AS commission_7d",
        f"{sum_expr} {trailing_window(28)} AS commission_28d",
        f"{sum_expr} {month_window} AS month_to_date",
        f"count(*) {trailing_window(28)} AS active_days_28d",
    )


def _commission_sum_exprs(aliases: Sequence[str]) -> dict[str, str]:
    """Map ``aliases`` to SQL sums of reported, scraped and total commission, with null as 0."""
    return {
        alias: f"coalesce(sum({column}), 0)"
        for alias, column in zip(aliases, _AMOUNT_COLUMNS.values())
    }
