"""Store maintenance: purges, rollbacks, compaction, upserts and strict pre-publish validation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from earnmark.datasets import DATASETS, FEEDS, LOAD_LOG, NETWORK
from earnmark.operators.calendar import Calendar
from earnmark.operators.frames import aggregate, sums, with_columns
from earnmark.operators.reported import SOURCE_DAY_KEYS
from earnmark.operators.versions import current_versions
from earnmark.plans import incremental, maintenance
from earnmark.plans.daily import run_day
from earnmark.plans.publish import GATED_MODELS, publish_validated_tables
from earnmark.plans.refresh import refresh
from earnmark.queries.inputs import (
    CALENDAR,
    LAST_CLOSE,
    PURGE_BEFORE,
    ROLL_BACK_SINCE,
    create_landing_folder,
    open_copy,
)
from earnmark.reports.changes import compare_by_key, flag_changed_keys


def purge_superseded_versions(
    spark: SparkSession, folder: str, before: datetime = PURGE_BEFORE
) -> DataFrame:
    """Delete old superseded file versions and their rows, and list what was deleted.

    Current versions are never deleted, so commission is unaffected. The size of the replaced files
    is logged; here they belong to the source folder, so the working copy never removes them.
    """
    return maintenance.purge_superseded(open_copy(spark, folder), before)


def reclaim_replaced_tables(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Build all models, run the daily pipeline, and reclaim the storage used by replaced data.

    Returns one row each for the load log, the raw tables and the commission tables, with the row
    count on read-back and the bytes in use, freed, and unused but still on disk.
    """
    store = open_copy(spark, folder)
    refresh(store, calendar=calendar, by_month=True)
    run_day(store, create_landing_folder(spark, folder), calendar)
    tables = [LOAD_LOG, *(dataset.table for dataset in DATASETS), *GATED_MODELS]
    return maintenance.reclaim_space(store, tables)


def rollback_file_versions(
    spark: SparkSession, folder: str, since: datetime = ROLL_BACK_SINCE
) -> DataFrame:
    """Roll back feed loads from ``since`` onward and list the restored file versions.

    Returns one row per affected file. ``restored_id`` is null if the file had no earlier version.
    """
    return maintenance.roll_back(open_copy(spark, folder, FEEDS), since)


def compact_raw_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the raw network table into one partition per load month and summarise each one.

    Daily loads leave many small files. Superseded and unparseable rows are preserved.
    """
    store = open_copy(spark, folder, [NETWORK])
    compacted = maintenance.compact(store, NETWORK)
    load_counts = aggregate(compacted, ["load_month", "file_id"], row_count="count(*)")
    versions = current_versions(store.read(LOAD_LOG))
    current_ids = versions.selectExpr("id AS file_id", "true AS is_current")
    return aggregate(
        load_counts.join(current_ids, "file_id", "left"),
        ["load_month"],
        **sums("row_count"),
        loads="count(*)",
        current_rows="sum(if(is_current, row_count, 0))",
        first_file_id="min(file_id)",
        last_file_id="max(file_id)",
    )


def strict_publish_gate(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Publish only the commission tables with valid inputs, and report what blocks the others.

    Returns one row per commission table. Any rejected row blocks the tables that read its feed; an
    unusable deal or a missing default deal blocks the per-source tables.
    """
    return publish_validated_tables(open_copy(spark, folder), calendar)


def upsert_reported_commission(
    spark: SparkSession, folder: str, since: datetime = LAST_CLOSE
) -> DataFrame:
    """Upsert daily commission for loads from ``since`` onward and list the net changes.

    Returns one row per inserted, updated or deleted day and source, with its new values and
    ``old_commission``.
    """
    old, new = _build_upsert_snapshots(
        spark, folder, incremental.REPORTED_COMMISSION, since
    )
    changes = compare_by_key(old, new, SOURCE_DAY_KEYS).filter("action IS NOT NULL")
    return with_columns(changes, old_commission="old.commission").drop("old")


def upsert_scraped_commission(
    spark: SparkSession,
    folder: str,
    since: datetime = LAST_CLOSE,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Upsert scraped commission for loads from ``since`` onward and flag the changes.

    Returns the full table. ``changed`` is set on all rows of a day and source if they differ in
    any way from the previous snapshot.
    """
    old, new = _build_upsert_snapshots(
        spark, folder, incremental.SCRAPED_COMMISSION, since, calendar
    )
    return flag_changed_keys(old, new, SOURCE_DAY_KEYS)


def upsert_operator_commission(
    spark: SparkSession, folder: str, since: datetime = LAST_CLOSE
) -> DataFrame:
    """Upsert monthly commission for loads from ``since`` onward, rewriting the affected months.

    Returns the full table. Each row has its previous commission or is flagged ``is_new``.
    """
    old, new = _build_upsert_snapshots(
        spark, folder, incremental.OPERATOR_COMMISSION, since
    )
    current_rows = compare_by_key(old, new, ["month", "operator"]).filter(
        "NOT (action <=> 'delete')"
    )
    return current_rows.selectExpr(
        *new.columns, "old.commission AS old_commission", "old IS NULL AS is_new"
    )


def _build_upsert_snapshots(
    spark: SparkSession,
    folder: str,
    model: incremental.IncrementalModel,
    since: datetime,
    calendar: Calendar | None = None,
) -> tuple[DataFrame, DataFrame]:
    store = open_copy(spark, folder, [*model.feeds, *model.mappings, *model.terms])
    initial_snapshot = incremental.apply_loads(store, model, calendar, before=since)
    return initial_snapshot, incremental.apply_loads(store, model, calendar)
