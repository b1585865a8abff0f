"""Queries for the model tables, from file versions to total commission.

Each query materialises its table, along with the upstream rejected rows and validated deals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from earnmark.operators.calendar import Calendar
from earnmark.operators.frames import union_by_name
from earnmark.plans.models import OPERATOR_TABLES, SOURCE_TABLES
from earnmark.plans.refresh import refresh
from earnmark.queries.inputs import CALENDAR, build_tables, open_copy, open_views


def current_file_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current version of each delivered file, which is the one with the highest id.

    Load timestamps are ignored because they can tie or be out of order.
    """
    return build_tables(spark, folder, "current_files")


def file_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every loaded file version, with the time at which the next load superseded it.

    Versions are ordered by load time, with the id only as a tiebreaker. Each file's latest version
    has a null ``overwritten_at``. The result is sorted by file, with the newest load first.
    """
    history = build_tables(spark, folder, "file_history")
    return history.orderBy("dataset", "file_name", desc("loaded_at"), desc("id"))


def clean_routy_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed network events from the latest version of each file."""
    return build_tables(spark, folder, "clean_routy").drop("countrycode", "file_id")


def clean_manual_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed manual feed events from the latest version of each file."""
    return build_tables(spark, folder, "clean_manual")


def clean_scraper_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed scraper running totals from the latest version of each file."""
    return build_tables(spark, folder, "clean_scrapers").drop("loaded_at")


def clean_click_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed tracker clicks per brand from the latest version of each file."""
    return build_tables(spark, folder, "clean_voluum")


def current_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current deals, each with its commission formula and whether it can be evaluated.

    Duplicate and unusable rows are retained so that the source file can be corrected.
    """
    return build_tables(spark, folder, "current_deals")


def current_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the current operator and brand mappings, with load metadata."""
    store = open_copy(spark, folder)
    refresh(store, ["operator_mapping", "brand_mapping"])
    operator_mapping = store.read("operator_mapping").selectExpr(
        "'operator' AS mapping", "variants AS from_name", "std_operator AS to_name", "*"
    )
    brand_mapping = store.read("brand_mapping").selectExpr(
        "'brand' AS mapping",
        "voluum_brand AS from_name",
        "marketing_source AS to_name",
        "*",
    )
    return union_by_name([operator_mapping, brand_mapping]).selectExpr(
        "mapping", "from_name", "to_name", "country", "file_id", "loaded_at"
    )


def mapped_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Map tracker click rows to marketing sources by brand.

    Rows are not aggregated. A click row appears once per matching mapping row, or once with a
    null source if its brand is unmapped.
    """
    return build_tables(spark, folder, "clean_voluum", "brand_mapping", "mapped_clicks")


def merged_daily_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Combine three feeds into earnings, visits, signups and clicks per day and source.

    Only days with network or manual events have a row. Clicks count only on days with network
    events, and the join fans out: the network totals are counted once per click row.
    """
    return build_tables(spark, folder, "current_files", "merged_daily_per_source")


def reported_commission_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each source's daily commission by applying its deal to reported events and clicks.

    Returns one row per row of ``merged_daily_per_source``. Negative formula results are clamped
    to 0, and null results fall back to the raw earnings.
    """
    return build_tables(
        spark,
        folder,
        "current_files",
        "clean_routy",
        "clean_manual",
        "clean_voluum",
        "merged_daily_per_source",
        "reported_commission_per_source",
    )


def reported_commission_per_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly commission per mapped operator as the sum of its reported earnings.

    Earnings count once per matching mapping row, so a duplicate row doubles them. No deal applies.
    """
    return build_tables(spark, folder, "reported_commission_per_operator")


def scraper_gap_fill(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return scraped totals for every calendar day, filling isolated gaps from adjacent rows.

    The ``raw_`` columns hold observed values, and the other two also include imputed values. A day
    with multiple readings has multiple rows.
    """
    return build_tables(spark, folder, "scraper_gap_fill", calendar=calendar)


def scraper_daily_deltas(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Derive daily earnings and visits per source from gap-filled totals, with the unclamped delta.

    ``earnings_change`` may be negative or null, in which case ``raw_earnings`` is 0. Comparing the
    two shows the cost of counter resets and outages.
    """
    return open_views(spark, folder, calendar)["scraper_daily_deltas"]


def scraped_commission_per_source(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute each source's daily commission by applying its deal to the scraped daily deltas.

    Every scraped source appears on every calendar day, once per click row of that day, so flat
    fees are also paid on days without earnings.
    """
    upstream_tables = (
        "current_files",
        "clean_scrapers",
        "clean_voluum",
        "scraper_gap_fill",
    )
    return build_tables(
        spark,
        folder,
        *upstream_tables,
        "scraped_commission_per_source",
        calendar=calendar
    )


def scraped_commission_per_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly commission per mapped operator as the change in its maximum scraped total.

    The first month uses the full total, and negative deltas are kept. No calendar or deal applies.
    """
    return build_tables(spark, folder, "scraped_commission_per_operator")


def total_commission_per_source(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute reported, scraped and total commission per day and source.

    ``sol_1_commission`` is the reported amount and ``sol_2_commission`` is the scraped amount. If a
    day has multiple scraped rows, its reported commission is repeated on each.
    """
    return build_tables(
        spark, folder, "current_files", *SOURCE_TABLES, calendar=calendar
    )


def total_commission_per_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Compute reported, scraped and total commission per month and operator.

    ``sol_1_commission`` is the reported amount and ``sol_2_commission`` is the scraped amount.
    """
    return build_tables(spark, folder, "current_files", *OPERATOR_TABLES)
