"""Commission queries for finance: payouts, reconciliation, point-in-time and what-if analysis."""

import logging
from datetime import datetime
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession

from earnmark.datasets import (
    BRAND_MAPPING,
    CLICKS,
    DEALS,
    LOAD_LOG,
    MANUAL,
    NETWORK,
    SQL_DEALS,
)
from earnmark.operators import reported
from earnmark.operators.calendar import Calendar
from earnmark.operators.cleanse import clean_rows
from earnmark.operators.frames import union_by_name, with_columns
from earnmark.operators.mappings import get_brand_source_pairs, aggregate_clicks
from earnmark.operators.sql_deals import numbered_deals
from earnmark.operators.versions import current_versions, filter_log_before
from earnmark.plans import sql_commission
from earnmark.plans.ingest import stage_load
from earnmark.plans.models import Views
from earnmark.plans.publish import export_statements
from earnmark.queries.inputs import (
    CALENDAR,
    LAST_CLOSE,
    read_current_rows,
    open_archive,
    open_views,
)
from earnmark.reports import commission
from earnmark.session import checkpoint, get_shared_folder
from earnmark.sources.store import Store, open_tables, create_working_copy

logger = logging.getLogger(__name__)

_REPORTED_FEEDS = (NETWORK, MANUAL, CLICKS)


def monthly_payout_statement(
    spark: SparkSession,
    folder: str,
    calendar: Calendar = CALENDAR,
    export: str | None = None,
) -> DataFrame:
    """Return monthly commission per source and export it as CSV, with one folder per month.

    Amounts are the monthly sums of ``total_commission_per_source``, listed with the effective
    formula. A rerun overwrites the files in ``export``, which defaults to a deterministic path
    derived from ``folder`` under the cluster's shared folder.
    """
    views = open_views(spark, folder, calendar)
    statements = checkpoint(
        commission.build_payout_statements(
            views["summed_total_commission"], views["deal_book"]
        )
    )
    export = (
        export
        or f"{get_shared_folder(spark)}/payout_statements/{uuid5(NAMESPACE_URL, folder)}"
    )
    for month, path in export_statements(statements, export).items():
        logger.info("the statements of %s are in %s", month, path)
    return statements


def source_vs_operator_totals(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Reconcile per-source commission against per-operator commission as a month-end control.

    A ``difference`` is expected: only the source view includes deals, clicks and gap-filled days.
    """
    views = open_views(spark, folder, calendar)
    return commission.compare_views(
        views["summed_total_commission"], views["total_commission_per_operator"]
    )


def commission_by_deal(spark: SparkSession, folder: str) -> DataFrame:
    """Report each deal type's monthly cost and how often its formula result is negative or null.

    Returns one row per month and deal label. ``clamped_amount`` is the cost of clamping negative
    values to 0, and ``fallback_days`` counts the days that fell back to raw earnings.
    """
    views = open_views(spark, folder)
    return commission.aggregate_cost_by_deal(
        views["merged_daily_per_source"], views["deal_book"]
    )


def rolling_commission(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling 7-day, 28-day and month-to-date reported commission per source.

    Windows span calendar days and end on the row's date. Days without events have no row.
    """
    daily_commission = open_views(spark, folder)["reported_commission_per_source"]
    return commission.compute_rolling_commission(daily_commission)


def commission_as_of(
    spark: SparkSession, folder: str, moment: datetime = LAST_CLOSE
) -> DataFrame:
    """Compute reported commission from the feed files as of ``moment``, using the current deals.

    Versions superseded since then are included, provided that they haven't been purged.
    """
    source = open_tables(spark, folder)
    log_as_of = filter_log_before(source.read(LOAD_LOG), moment, _REPORTED_FEEDS)
    return Views(source, **{LOAD_LOG: log_as_of})["reported_commission_per_source"]


def commission_restatements(
    spark: SparkSession, folder: str, closed_at: datetime = LAST_CLOSE
) -> DataFrame:
    """Find sources whose closed-month commission changed due to corrections or late-arriving files.

    Returns one row per month and source whose total differs. ``adjustment`` is the amount still
    owed, or to be clawed back if negative.
    """
    views = open_views(spark, folder)
    log_snapshots = {
        True: filter_log_before(views[LOAD_LOG], closed_at, _REPORTED_FEEDS),
        False: views[LOAD_LOG],
    }
    # Union the closed and current file versions so that each feed is scanned only once.
    versions = union_by_name(
        with_columns(current_versions(load_log), is_closed=str(is_closed))
        for is_closed, load_log in log_snapshots.items()
    )
    clean_feeds = [
        clean_rows(views[feed.table], versions, feed).filter(
            f"date < DATE'{closed_at.date()}'"
        )
        for feed in _REPORTED_FEEDS
    ]
    merged = reported.merged_daily(
        *clean_feeds, read_current_rows(views, BRAND_MAPPING), by=["is_closed"]
    )
    return commission.find_restatements(merged, views["deal_book"])


def deal_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report the commission impact on sources whose terms the pending deals file would change.

    This is a dry run: the file is validated as in a real load, but never committed.
    """
    views = open_views(spark, folder)
    dry_run_store = create_working_copy(views.source, [DEALS])
    staged_tables = stage_load(
        dry_run_store, open_archive(spark, folder), [DEALS]
    ).tables
    proposed_views = Views(
        dry_run_store,
        **{name: table.read(spark) for name, table in staged_tables.items()},
    )
    return commission.compute_deal_change_impact(
        views["merged_daily_per_source"],
        views["deal_book"],
        proposed_views["deal_book"],
    )


def commission_without_click_fanout(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute total commission with clicks pre-aggregated per source to avoid fan-out by brand.

    Returns exactly one row per day and source, using null-safe matching on source.
    """
    return _compute_fanout_free_commission(open_views(spark, folder, calendar))


def click_fanout_overpayment(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute each source's monthly overpayment caused by fan-out in the join to click rows.

    ``paid`` is the standard total and ``fair`` is that of ``commission_without_click_fanout``.
    """
    views = open_views(spark, folder, calendar)
    return commission.compute_overpayment(
        views["summed_total_commission"], _compute_fanout_free_commission(views)
    )


def commission_with_sql_formulas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily reported commission from SQL deals, which allow tiers, caps, decimals or dates.

    An example formula is ``least(raw_earnings * 0.35, 500)``. Deals come from the ``sql_deals``
    table, or from the current deals file if that table doesn't exist. Returns one row per merged
    daily row, with the applied ``deal_id`` and the unrounded ``commission``. ``deal_refused`` flags
    a source that fell back to the default deal because none of its own is valid. In divisions,
    only ``clicks`` is treated as an integer.
    """
    return _build_sql_deals_store(spark, folder).read(sql_commission.REPORTED_SIDE)


def total_commission_with_sql_formulas(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute reported, scraped and total commission from SQL deals.

    Rows are joined as in ``total_commission_per_source``. All scraped measures are integers, so
    ``raw_earnings / 8`` truncates on the scraped side.
    """
    return _build_sql_deals_store(spark, folder, calendar).read(sql_commission.TOTAL)


def _build_sql_deals_store(
    spark: SparkSession, folder: str, calendar: Calendar | None = None
) -> Store:
    views = open_views(spark, folder)
    has_sql_deals_table = SQL_DEALS in views.source
    deals = (
        views[SQL_DEALS]
        if has_sql_deals_table
        else numbered_deals(views["current_deals"])
    )
    store = create_working_copy(views.source)
    sql_commission.build_sql_commission(store, deals, calendar)
    return store


def _compute_fanout_free_commission(views: Views) -> DataFrame:
    return commission.compute_commission_without_fanout(
        reported.aggregate_events(views["clean_routy"], views["clean_manual"]),
        views["scraper_daily_deltas"],
        aggregate_clicks(
            views["clean_voluum"],
            get_brand_source_pairs(read_current_rows(views, BRAND_MAPPING)),
        ),
        views["deal_book"],
    )
