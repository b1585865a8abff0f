"""Streaming jobs that process all available data in the folder's tables and then stop."""

import math

from pyspark.sql import DataFrame, SparkSession

from earnmark.datasets import (
    BRAND_MAPPING,
    CLICKS,
    DEALS,
    FEEDS,
    LANDING_ARCHIVE,
    LOAD_LOG,
    MANUAL,
    NETWORK,
    SCRAPERS,
)
from earnmark.operators.frames import aggregate
from earnmark.plans.ingest import MAX_FILE_ID_KEY, highest_id
from earnmark.plans.models import Views
from earnmark.session import create_scratch_folder
from earnmark.sources.store import Store, create_working_copy
from earnmark.sources.tables import TableFolder
from earnmark.streaming import commission, deltas, earnings, loads
from earnmark.streaming.batches import run_available_now


def stream_landing_ingest(
    spark: SparkSession, folder: str, batches: int = 3
) -> DataFrame:
    """Ingest feed files as they arrive, then count clean rows per feed and day."""
    source = TableFolder(spark, folder)
    store = create_working_copy(source, FEEDS)
    last_stored_id = highest_id(store)
    store.commit({}, {MAX_FILE_ID_KEY: last_stored_id})
    landing_stream = _ensure_min_files(source, LANDING_ARCHIVE, batches).stream(
        LANDING_ARCHIVE, batches
    )
    run_available_now(loads.ingest_arrivals(store, landing_stream))
    return aggregate(
        Views(store).clean(*FEEDS),
        ["dataset", "date"],
        clean_rows="count(*)",
        new_rows=f"count_if(file_id > {last_stored_id})",
        amount="sum(coalesce(raw_earnings, total_earnings, clicks, 0))",
    )


def stream_current_files(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each file's current version, previous version and version count from load events."""
    store = Store.temporary(spark)
    run_available_now(
        loads.maintain_current_files(store, TableFolder(spark, folder).stream(LOAD_LOG))
    )
    return store.read(loads.LIVE_FILES)


def stream_daily_earnings(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily network totals per source, retracting rows from superseded file versions."""
    source = TableFolder(spark, folder)
    store = Store.temporary(spark)
    network_stream = source.stream(NETWORK.table)
    log_stream = source.stream(LOAD_LOG)
    run_available_now(
        earnings.maintain_daily_earnings(store, network_stream, log_stream)
    )
    return store.read(earnings.LIVE_EARNINGS)


def stream_source_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain weekly clicks per source from the click tracker stream."""
    source = TableFolder(spark, folder)
    store = create_working_copy(source, [BRAND_MAPPING])
    run_available_now(
        commission.maintain_weekly_clicks(store, source.stream(CLICKS.table))
    )
    return store.read(commission.LIVE_CLICKS)


def stream_scraper_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each series' earnings deltas between readings, updating them for late data."""
    source = TableFolder(spark, folder)
    store = create_working_copy(source, [])
    run_available_now(
        deltas.maintain_scraper_deltas(store, source.stream(SCRAPERS.table))
    )
    return store.read(deltas.LIVE_DELTAS)


def stream_reported_commission(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily reported commission per source from the event and click streams."""
    source = TableFolder(spark, folder)
    store = create_working_copy(source, [BRAND_MAPPING, DEALS])
    streams = [source.stream(feed.table) for feed in (NETWORK, MANUAL, CLICKS)]
    run_available_now(commission.maintain_reported_commission(store, *streams))
    return store.read(commission.LIVE_COMMISSION)


def _ensure_min_files(source: TableFolder, name: str, files: int) -> TableFolder:
    """Copy a table into more files if it has too few, since micro-batches read whole files."""
    df = source.read(name)
    if len(df.inputFiles()) >= files:
        return source
    scratch_folder = TableFolder(
        source.spark, create_scratch_folder(source.spark, name)
    )
    rows_per_file = max(math.ceil(df.count() / files), 1)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        *scratch_folder.table(name).folders
    )
    return scratch_folder
