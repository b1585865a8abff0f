"""Forecast each source's earnings for two weeks from its weekly history.

Earnings are noisy and contain data entry errors, so a source's level is a trimmed mean of its
recent weeks, dropping the top and bottom 25% and counting only weeks since it first appeared.
Inactive sources are assumed to stay inactive. The window length and inactivity threshold are
tuned by backtesting on earlier two-week periods.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from earnmark.operators.frames import aggregate, observe_metrics, with_columns
from earnmark.session import checkpoint

logger = logging.getLogger(__name__)

WINDOW_WEEKS = (4, 8, 12)
INACTIVITY_WEEKS = (1, 2, 4)

# Backtests start this many weeks before the forecast start date.
BACKTEST_SHIFTS = (2, 4, 6)

_HISTORY_WEEKS = max(WINDOW_WEEKS) + max(BACKTEST_SHIFTS)


@dataclass(frozen=True)
class Forecast:
    """Per-source forecasts, the tuned hyperparameters and the total absolute errors."""

    rows: DataFrame
    window_weeks: int
    quiet_weeks: int
    forecast_error: float
    baseline_error: int


def forecast_earnings(network_df: DataFrame, start_date: date) -> Forecast:
    """Forecast the 14 days from ``start_date`` using only earlier rows, and compare with actuals.

    The naive baseline is twice the previous week's earnings.
    """
    history_df = checkpoint(_build_weekly_histories(network_df, start_date))
    window_weeks, inactivity_weeks = _tune_hyperparameters(history_df)
    forecast_df, error_metrics = observe_metrics(
        history_df.selectExpr(
            "marketing_source",
            f"double(if({_is_active_sql(0, inactivity_weeks)}, {_earnings_level_sql(0, window_weeks)}, 0)) AS forecast",
            f"2 * {_week_earnings_sql(1)} AS baseline",
            f"{_two_week_earnings_sql(0)} AS actual",
        ),
        forecast_error="coalesce(sum(abs(forecast - actual)), 0)",
        baseline_error="coalesce(sum(abs(baseline - actual)), 0)",
    )
    result = Forecast(
        checkpoint(forecast_df), window_weeks, inactivity_weeks, **error_metrics.get
    )
    logger.info(
        "the forecast from %d weeks is off by %.0f in all, the baseline by %d",
        window_weeks,
        result.forecast_error,
        result.baseline_error,
    )
    return result


def _build_weekly_histories(network_df: DataFrame, start_date: date) -> DataFrame:
    """Build a map from week index to earnings for each source.

    Week 1 ends just before ``start_date``; weeks 0 and -1 are the forecast horizon. Weeks older
    than the lookback period share one bucket, which bounds the map size.
    """
    week_expr = f"int(least(ceil(datediff(DATE'{start_date}', date) / 7), {_HISTORY_WEEKS + 1})) AS week"
    filtered_df = network_df.filter(
        f"marketing_source IS NOT NULL AND datediff(date, DATE'{start_date}') < 14"
    )
    weekly_df = aggregate(
        filtered_df,
        ["marketing_source", week_expr],
        amount="coalesce(sum(raw_earnings), 0)",
    )
    return aggregate(
        weekly_df,
        ["marketing_source"],
        weeks="map_from_entries(collect_list(struct(week, amount)))",
        oldest_week="max(week)",
    ).filter("oldest_week >= 1")


def _tune_hyperparameters(history_df: DataFrame) -> tuple[int, int]:
    """Grid search for the window length and inactivity threshold with the lowest backtest error.

    Errors are integers, so the result doesn't depend on summation order.
    """
    backtest_df = with_columns(history_df, shift=f"explode(array{BACKTEST_SHIFTS})")
    backtest_df = with_columns(backtest_df, span=f"explode(array{WINDOW_WEEKS})")
    backtest_df = with_columns(
        backtest_df,
        level=_earnings_level_sql("shift", "span"),
        actual=_two_week_earnings_sql("shift"),
    )
    errors_df = aggregate(
        with_columns(backtest_df, quiet=f"explode(array{INACTIVITY_WEEKS})"),
        ["span", "quiet"],
        error=f"sum(abs(if({_is_active_sql('shift', 'quiet')}, level, 0) - actual))",
    )
    best = errors_df.orderBy("error", "span", "quiet").first()
    return (best.span, best.quiet) if best else (WINDOW_WEEKS[0], INACTIVITY_WEEKS[0])


def _earnings_level_sql(shift: int | str, window_weeks: int | str) -> str:
    """Build SQL for twice the trimmed mean of weekly earnings before week ``shift``."""
    n_weeks = f"greatest(least({window_weeks}, oldest_week - {shift}), 1)"
    amounts = f"sort_array(transform(sequence(1, {n_weeks}), age -> {_week_earnings_sql(f'{shift} + age')}))"
    n_trimmed = f"int({n_weeks} div 4)"
    n_retained = f"({n_weeks} - 2 * {n_trimmed})"
    return f"2 * aggregate(slice({amounts}, {n_trimmed} + 1, {n_retained}), 0L, (a, b) -> a + b) div {n_retained}"


def _is_active_sql(shift: int | str, inactivity_weeks: int | str) -> str:
    return f"arrays_overlap(map_keys(weeks), sequence({shift} + 1, {shift} + {inactivity_weeks}))"


def _two_week_earnings_sql(shift: int | str) -> str:
    return f"({_week_earnings_sql(shift)} + {_week_earnings_sql(f'{shift} - 1')})"


def _week_earnings_sql(week: int | str) -> str:
    return f"coalesce(try_element_at(weeks, {week}), 0)"
