"""Per-series scraper queries: outages, resets, gap filling and earnings."""

from pyspark.sql import DataFrame, SparkSession

from earnmark.datasets import BRAND_MAPPING, OPERATOR_MAPPING
from earnmark.learning.outages import estimate_outages
from earnmark.operators.calendar import Calendar
from earnmark.operators.mappings import get_brand_source_pairs, aggregate_clicks
from earnmark.operators.scraped import get_daily_max_totals
from earnmark.plans.models import Views
from earnmark.queries.inputs import CALENDAR, read_current_rows, open_views
from earnmark.reports import series


def scraper_gap_runs(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return each outage in a scraped series, with its length and the earnings accrued during it.

    A series is keyed by source and operator. Only gaps between two readings are included.
    """
    return series.find_gap_runs(_get_daily_totals(open_views(spark, folder), calendar))


def scraper_total_drops(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the days a running total decreased (reset or clawback) and when it recovered.

    ``recovered_on`` is the first later day that reaches the previous total, or null if none does.
    """
    return series.find_total_drops(
        _get_daily_totals(open_views(spark, folder), calendar)
    )


def scraper_linear_fill(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return one row per series and day in its date range, linearly interpolating all gaps.

    Unlike ``scraper_gap_fill``, this preserves all earnings: a series' daily earnings sum to its
    last total minus its first.
    """
    return series.interpolate_gaps(
        _get_daily_totals(open_views(spark, folder), calendar)
    )


def learned_gap_fill(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Estimate daily earnings during long outages from weekday, clicks and the series' baseline.

    Returns one row per outage day, plus one for the reading that ends the outage. Unless the total
    was reset, an outage's estimates sum to the increase in the total across it.
    """
    views = open_views(spark, folder)
    clicks = aggregate_clicks(
        views["clean_voluum"],
        get_brand_source_pairs(read_current_rows(views, BRAND_MAPPING)),
    )
    return estimate_outages(
        _get_daily_totals(views, calendar), clicks.filter(calendar.covers())
    )


def scraped_operator_earnings_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly scraped earnings per operator, summing its series instead of taking the max.

    ``falling_series`` counts the series whose peak was lower than in their previous month.
    """
    views = open_views(spark, folder)
    return series.compute_operator_earnings(
        views["clean_scrapers"], read_current_rows(views, OPERATOR_MAPPING)
    )


def _get_daily_totals(views: Views, calendar: Calendar) -> DataFrame:
    return get_daily_max_totals(views["clean_scrapers"].filter(calendar.covers()))
