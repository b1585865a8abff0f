"""Source and operator analytics: dashboards, approximate aggregates, ownership and ML models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from earnmark.datasets import (
    BRAND_MAPPING,
    EARNINGS_FEEDS,
    MANUAL,
    NETWORK,
    OPERATOR_MAPPING,
    Dataset,
)
from earnmark.learning.forecast import forecast_earnings
from earnmark.learning.name_matching import suggest_with_holdout
from earnmark.learning.regression import fit_rates
from earnmark.learning.segments import segment_sources
from earnmark.operators.frames import union_by_name
from earnmark.operators.mappings import standardize_operator_names
from earnmark.plans.models import Views
from earnmark.queries.inputs import FORECAST_START, read_current_rows, open_views
from earnmark.reports import ownership, performance, sketches
from earnmark.reports.coverage import filter_unmapped_operator_rows
from earnmark.sources.store import Store


def earnings_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up network earnings by month, country and standardised operator for dashboards.

    ``level`` is the number of grouping columns, which distinguishes subtotals from null keys.
    """
    return performance.build_earnings_rollup(
        _read_standardised_feeds(open_views(spark, folder), NETWORK)
    )


def top_sources_per_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top ten sources by earnings per standardised operator and month, with shares."""
    return performance.rank_top_sources(
        _read_standardised_feeds(open_views(spark, folder), NETWORK, MANUAL)
    )


def source_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Build each source's monthly funnel of clicks, visits, signups and earnings.

    Includes conversion rates. Each click counts once per source, even on days without earnings.
    """
    views = open_views(spark, folder)
    return performance.build_source_funnel(
        views.clean(NETWORK, MANUAL),
        views["clean_voluum"],
        read_current_rows(views, BRAND_MAPPING),
    )


def earnings_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers in each source's daily earnings, to catch data entry errors.

    ``usual`` is the source's median daily earnings, ``spread`` is the median absolute deviation
    (MAD), and ``score`` is the day's distance from the median in MADs.
    """
    return performance.find_earnings_outliers(
        open_views(spark, folder).clean(NETWORK, MANUAL)
    )


def operator_alias_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each operator's ultimate owner across renames and takeovers, with earnings for both.

    ``hops`` is the number of mapping lookups. Cycles resolve to their lexicographically smallest
    name.
    """
    views = open_views(spark, folder)
    return ownership.aggregate_earnings_by_owner(
        views.clean(NETWORK, MANUAL), read_current_rows(views, OPERATOR_MAPPING)
    )


def shared_brand_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find clusters of sources that share tracker brands, and so are paid for the same clicks.

    Returns one row per mapped source. Each cluster is labelled with its minimum source name.
    """
    views = open_views(spark, folder)
    return ownership.find_brand_clusters(
        read_current_rows(views, BRAND_MAPPING), views["clean_voluum"]
    )


def approx_active_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct sources per operator and month; a null month marks the overall count.

    The monthly sketches are stored and can be merged to estimate any range of months.
    """
    earnings_df = _read_standardised_feeds(open_views(spark, folder), *EARNINGS_FEEDS)
    monthly_sketches = Store.temporary(spark).write(
        "active_source_sketches", sketches.build_source_sketches(earnings_df)
    )
    return union_by_name(
        [
            sketches.estimate_distinct_sources(monthly_sketches, "month", "operator"),
            sketches.estimate_distinct_sources(monthly_sketches, "operator"),
        ]
    )


def approx_earnings_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of per-event earnings by operator and month, to set expected ranges."""
    return sketches.estimate_earnings_quantiles(
        _read_standardised_feeds(open_views(spark, folder), NETWORK, MANUAL)
    )


def approx_heavy_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: source and operator pairs with at least 0.1% of the network feed's rows.

    These keys may cause data skew. Counts may be overestimated by up to 0.05% of all rows.
    """
    return sketches.find_heavy_hitter_pairs(open_views(spark, folder)["clean_routy"])


def earnings_forecast(
    spark: SparkSession, folder: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast each source's network earnings for the two weeks from ``start``.

    Returns forecast, baseline and actual values. Training uses only rows before ``start``. The
    total forecast and baseline errors are logged.
    """
    return forecast_earnings(open_views(spark, folder)["clean_routy"], start).rows


def earnings_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate earnings per visit and per signup for each standardised operator, to set deal rates.

    Fits a least-squares regression for operators with at least 30 complete rows. Coefficients are
    null if there is no unique solution.
    """
    return fit_rates(_read_standardised_feeds(open_views(spark, folder), NETWORK))


def source_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster sources into five segments by traffic, signups and earnings, to align deal terms."""
    return segment_sources(open_views(spark, folder)["clean_routy"])


def operator_name_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a standardised operator for each unmapped name and for a holdout set of known names.

    Rows flagged ``held_out`` are excluded from training and measure the model's accuracy.
    ``suggestion`` is null if no candidate meets the similarity threshold.
    """
    views = open_views(spark, folder)
    mapping = read_current_rows(views, OPERATOR_MAPPING)
    operator_names = views.clean(*EARNINGS_FEEDS).selectExpr("operator").distinct()
    return suggest_with_holdout(
        mapping, filter_unmapped_operator_rows(operator_names, mapping)
    )


def _read_standardised_feeds(views: Views, *feeds: Dataset) -> DataFrame:
    return standardize_operator_names(
        views.clean(*feeds), read_current_rows(views, OPERATOR_MAPPING)
    )
