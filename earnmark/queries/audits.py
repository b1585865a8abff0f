"""Audit queries for loads, feeds, deals and mappings."""

import logging

from pyspark.sql import DataFrame, SparkSession

from earnmark.datasets import (
    BRAND_MAPPING,
    DATASETS,
    EARNINGS_FEEDS,
    FEEDS,
    LOAD_LOG,
    NETWORK,
    OPERATOR_MAPPING,
)
from earnmark.operators.calendar import Calendar
from earnmark.operators.cleanse import list_invalid_values
from earnmark.operators.frames import broadcast_if_small, union_by_name
from earnmark.operators.versions import filter_by_versions
from earnmark.plans.models import Views
from earnmark.plans.refresh import refresh
from earnmark.queries.inputs import (
    CALENDAR,
    build_tables,
    read_current_rows,
    open_copy,
    open_views,
)
from earnmark.reports import coverage, loads, quality
from earnmark.session import checkpoint
from earnmark.sources.store import Store

logger = logging.getLogger(__name__)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each load's stored row count, version number and change from the previous version.

    ``row_change`` reveals corrections with far fewer rows than the previous version. Raw rows
    without a load log entry are reported separately.
    """
    views = open_views(spark, folder)
    load_log = views[LOAD_LOG]
    row_counts = checkpoint(_get_load_row_counts(views))
    store = Store.temporary(spark)
    unlogged_loads = store.write(
        "unlogged_loads", loads.find_unlogged_loads(load_log, row_counts)
    )
    if unlogged_row_count := unlogged_loads.selectExpr("sum(stored_rows)").first()[0]:
        logger.warning(
            "%d raw rows have no log entry; see unlogged_loads in %s",
            unlogged_row_count,
            store.root,
        )
    return loads.audit_loads(load_log, row_counts)


def unlogged_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw rows per file id missing from the load log. All models exclude these rows."""
    views = open_views(spark, folder)
    return loads.find_unlogged_loads(views[LOAD_LOG], _get_load_row_counts(views))


def load_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feed's latency in days from event date to load, to schedule period closes.

    Returns one row per feed and delay. ``loaded_share`` is the cumulative fraction loaded within
    that delay, and ``corrected_rows`` counts rows from redelivered files.
    """
    views = open_views(spark, folder)
    return loads.compute_load_latency(
        views[LOAD_LOG], {feed: views[feed.table] for feed in FEEDS}
    )


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find exact duplicates of earlier loads, which are double-counted if the file name differs.

    Returns one row per duplicate, with the first load of the same rows. ``counts_again`` is true
    if an earlier identical load is also still current.
    """
    views = open_views(spark, folder)
    return loads.find_duplicate_loads(
        views[LOAD_LOG], {feed: views[feed.table] for feed in FEEDS}
    )


def correction_row_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows added or removed by the latest correction of each network file.

    Rows are compared as raw strings, taking duplicate counts into account, so an updated row
    appears as one removal and one addition.
    """
    views = open_views(spark, folder)
    return loads.diff_latest_versions(views[LOAD_LOG], views[NETWORK.table], NETWORK)


def daily_earnings_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the change history of each source's daily network earnings, versioned by load.

    A value is valid from load ``file_id`` until load ``next_file_id``, which is null for the
    current value.
    """
    store = open_copy(spark, folder, [NETWORK])
    history = loads.build_earnings_history(
        store.read(LOAD_LOG), store.read(NETWORK.table), NETWORK
    )
    return store.write("daily_earnings_history", history)


def rejected_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid rows and report the file, column and value of each validation error.

    Returns one row per invalid value. ``bad_value`` is null for a missing date that cannot be
    inferred from the file name.
    """
    store = open_copy(spark, folder, FEEDS)
    refresh(store, ["current_files", *(feed.rejected_table for feed in FEEDS)])
    return union_by_name(
        list_invalid_values(store.read(feed.rejected_table), feed) for feed in FEEDS
    )


def duplicate_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate network events, within a file or across files.

    Events are compared after type casting. ``excess_earnings`` sums all occurrences but one.
    """
    return quality.find_duplicate_rows(open_views(spark, folder)["clean_routy"])


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each feed column's null, distinct and invalid values and range, to guide data tests.

    The profile covers all current rows as raw strings, including rejected rows. ``bad_rows``
    applies to dates and integers, and the range to integers only.
    """
    views = open_views(spark, folder)
    versions = broadcast_if_small(views["current_files"])
    return quality.profile_columns(
        {f: filter_by_versions(views[f.table], versions) for f in FEEDS}
    )


def candidate_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check which combinations of date, source and operator are candidate keys per earnings feed.

    ``is_key`` is true if the combination has no duplicates and no nulls.
    """
    return quality.check_candidate_keys(
        open_views(spark, folder).clean(*EARNINGS_FEEDS), EARNINGS_FEEDS
    )


def feed_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when multiple feeds report the same source and operator, risking double payment.

    Operators are matched on standardised name. Includes each feed's row count and earnings.
    """
    views = open_views(spark, folder)
    return quality.find_feed_overlap(
        views.clean(*EARNINGS_FEEDS), read_current_rows(views, OPERATOR_MAPPING)
    )


def feed_calendar_coverage(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Report each feed's volume per calendar day, to detect missing or incomplete deliveries.

    ``names`` counts sources, or brands for the tracker. ``week_change`` compares the row count
    with the same weekday a week earlier.
    """
    calendar_days = build_tables(spark, folder, "calendar_days", calendar=calendar)
    return quality.compute_calendar_coverage(
        open_views(spark, folder).clean(*FEEDS), FEEDS, calendar_days
    )


def silent_sources(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Find once-regular sources that a feed no longer reports, due to churn or a broken export.

    Returns one row per feed and source, with its days of inactivity and longest previous gap.
    """
    return quality.find_inactive_sources(
        open_views(spark, folder).clean(*EARNINGS_FEEDS), calendar
    )


def deal_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which sources use the default deal, have invalid or conflicting deals, or lack data.

    ``status`` is unused, default, broken, conflict or own. ``formula`` is the effective formula.
    """
    views = open_views(spark, folder)
    return coverage.compute_deal_coverage(
        views.clean(*EARNINGS_FEEDS), views["current_deals"]
    )


def mapping_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate mapping keys, which inflate earnings or clicks through join fan-out.

    ``kind`` identifies the key as an operator name variant, a brand or a source. The rows are
    plain duplicates if ``targets`` shows a single target, and conflict if it shows several.
    """
    views = open_views(spark, folder)
    return coverage.find_mapping_conflicts(
        read_current_rows(views, OPERATOR_MAPPING),
        read_current_rows(views, BRAND_MAPPING),
    )


def unmapped_operators(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise row counts and earnings for operator names that the mapping doesn't standardise."""
    views = open_views(spark, folder)
    return coverage.unmapped_operators(
        views.clean(*EARNINGS_FEEDS), read_current_rows(views, OPERATOR_MAPPING)
    )


def click_attribution_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the daily tracked clicks that are credited to a source, dropped or double-counted.

    Attributed clicks match a source; credited clicks also match a day with network events.
    ``extra_clicks`` come from brands with multiple mapping rows.
    """
    views = open_views(spark, folder)
    return coverage.compute_click_attribution(
        views["clean_voluum"],
        read_current_rows(views, BRAND_MAPPING),
        views["clean_routy"],
    )


def _get_load_row_counts(views: Views) -> DataFrame:
    return loads.count_rows_per_load(
        {dataset: views[dataset.table] for dataset in DATASETS}
    )
