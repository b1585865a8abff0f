"""Impute the daily earnings of scraped series during scraper outages.

The cumulative readings around an outage give the total earned, but not its daily breakdown. A
model fitted on observed days estimates how earnings, relative to a series' daily mean (``level``),
vary with the weekday and the source's clicks. The outage total is allocated using those weights.
If the running total was reset, the amount is also unknown, so the daily mean is used instead.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from earnmark.operators.frames import aggregate, with_columns
from earnmark.operators.gap_fill import SERIES_KEYS
from earnmark.operators.reported import SOURCE_DAY_KEYS
from earnmark.operators.scraped import PARTITION_BY_SERIES, with_previous_total
from earnmark.session import checkpoint

# Cap ratios to the mean so that data entry errors don't skew the fit.
MAX_RATIO = 5.0

# Lower bound that gives every day a positive weight.
MIN_WEIGHT = 0.05


@dataclass(frozen=True)
class DayWeights:
    """Model of a day's expected earnings, as a multiple of its series' daily mean.

    ``earnings`` and ``clicks`` hold the mean ratios from Monday to Sunday. ``per_click_ratio``
    is the coefficient on the click ratio's deviation from its weekday mean.
    """

    earnings: tuple[float, ...]
    clicks: tuple[float, ...]
    per_click_ratio: float

    def sql(self) -> str:
        """Build SQL for a row's weight from its ``date`` and nullable ``click_ratio``."""

        def weekday_lookup_sql(values: tuple[float, ...]) -> str:
            return (
                f"array({', '.join(f'{value!r}D' for value in values)})[weekday(date)]"
            )

        click_deviation = (
            f"coalesce(click_ratio - {weekday_lookup_sql(self.clicks)}, 0)"
        )
        weight = f"{weekday_lookup_sql(self.earnings)} + ({self.per_click_ratio!r}D) * {click_deviation}"
        return f"greatest({weight}, {MIN_WEIGHT}D)"


def estimate_outages(
    totals_df: DataFrame, click_totals_df: DataFrame, min_days: int = 2
) -> DataFrame:
    """Estimate daily earnings for every outage of at least ``min_days`` and the day after it.

    That day has a reading, but its delta covers the whole outage. ``method`` is ``shared_out``,
    in which case the outage's estimates sum to that delta, or ``history`` after a reset.
    """
    daily_df = checkpoint(_expand_reading_intervals(totals_df, click_totals_df))
    outages_df = with_columns(
        daily_df.filter(f"span > {min_days}"), weight=learn_day_weights(daily_df).sql()
    )
    normalized_weight = (
        f"weight / sum(weight) OVER ({PARTITION_BY_SERIES}, previous_date)"
    )
    estimate = f"if(rise >= 0, rise * {normalized_weight}, coalesce(level, 0) * weight)"
    return outages_df.selectExpr(
        *SERIES_KEYS,
        "date",
        "date_add(previous_date, 1) AS outage_start",
        "span - 1 AS outage_days",
        "datediff(date, previous_date) = span AS is_observed",
        "clicks",
        f"round({estimate}, 4) AS estimated_earnings",
        "if(rise >= 0, 'shared_out', 'history') AS method",
    )


def learn_day_weights(daily_df: DataFrame) -> DayWeights:
    """Fit least squares with one intercept per weekday, using readings from consecutive days."""
    train_df = daily_df.filter("span = 1 AND rise >= 0 AND level > 0")
    weekday_stats = aggregate(
        with_columns(train_df, ratio=f"least(rise / level, {MAX_RATIO}D)"),
        ["weekday(date) AS weekday"],
        earnings="avg(ratio)",
        clicks="coalesce(avg(click_ratio), 1)",
        covariation="coalesce(regr_sxy(ratio, click_ratio), 0)",
        variation="coalesce(regr_sxx(ratio, click_ratio), 0)",
    ).collect()
    by_weekday = {row.weekday: row for row in weekday_stats}
    # The ridge penalty of 1 shrinks the slope toward zero when clicks have little variance.
    slope = sum(row.covariation for row in weekday_stats) / (
        1 + sum(row.variation for row in weekday_stats)
    )
    return DayWeights(
        earnings=tuple(
            by_weekday[day].earnings if day in by_weekday else 1.0 for day in range(7)
        ),
        clicks=tuple(
            by_weekday[day].clicks if day in by_weekday else 1.0 for day in range(7)
        ),
        per_click_ratio=slope,
    )


def _expand_reading_intervals(
    totals_df: DataFrame, click_totals_df: DataFrame
) -> DataFrame:
    """Return one row per day after a series' first, with its reading interval's ``span`` in days."""
    intervals_df = with_columns(
        with_previous_total(totals_df).filter("previous_date IS NOT NULL"),
        span="datediff(date, previous_date)",
        rise="bigint(total_earnings) - previous_total",
    )
    series_earnings = f"sum(if(rise >= 0, rise, NULL)) OVER ({PARTITION_BY_SERIES})"
    series_days = f"sum(if(rise >= 0, span, NULL)) OVER ({PARTITION_BY_SERIES})"
    daily_df = with_columns(
        intervals_df, level=f"{series_earnings} / {series_days}"
    ).selectExpr(
        *SERIES_KEYS,
        "previous_date",
        "span",
        "rise",
        "level",
        "explode(sequence(date_add(previous_date, 1), date)) AS date",
    )
    mean_clicks = "avg(clicks) OVER (PARTITION BY marketing_source)"
    click_ratios_df = click_totals_df.filter("clicks >= 0").selectExpr(
        *SOURCE_DAY_KEYS,
        "clicks",
        f"least(coalesce(try_divide(clicks, {mean_clicks}), 1), {MAX_RATIO}D) AS click_ratio",
    )
    return daily_df.join(click_ratios_df, SOURCE_DAY_KEYS, "left")
