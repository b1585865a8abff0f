"""Streaming file ingestion and file version tracking from load events."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from earnmark.datasets import FEEDS
from earnmark.operators.frames import aggregate, with_columns
from earnmark.operators.versions import FILE_KEYS, current_versions, get_latest_versions
from earnmark.plans.ingest import stage_load
from earnmark.plans.partitions import BY_FILE_NAME_MONTH, PartitionedTable
from earnmark.sources.landing import LandingArchive
from earnmark.sources.store import StagedChanges, Store
from earnmark.streaming.batches import write_to_store

LIVE_FILES = "live_current_files"


def ingest_arrivals(store: Store, arrivals: DataFrame) -> DataStreamWriter:
    """Ingest feed files from a stream with ``path``, ``modified_at`` and ``content`` columns.

    Each micro-batch runs as a regular load, with the same validation, log entries and receipts.
    """
    folders = [feed.name for feed in FEEDS]

    def stage_batch(batch: DataFrame, scratch_dir: str) -> StagedChanges:
        load = stage_load(store, LandingArchive(batch, folders), FEEDS)
        return StagedChanges(load.tables, load.marks)

    return write_to_store(arrivals, store, "arrivals", stage_batch)


def maintain_current_files(
    store: Store, log: DataFrame, layout: str = BY_FILE_NAME_MONTH
) -> DataStreamWriter:
    """Maintain ``live_current_files``: each file's two highest ids and its version count."""
    table = PartitionedTable(store, LIVE_FILES, layout)

    def stage_batch(batch: DataFrame, scratch_dir: str) -> StagedChanges:
        entries = with_columns(
            batch,
            previous_id="bigint(NULL)",
            versions="1L",
            first_loaded_at="loaded_at",
        )
        merged, _ = table.merged(entries, _combine_versions)
        return StagedChanges({LIVE_FILES: merged})

    return write_to_store(
        log, store, LIVE_FILES, stage_batch, [LIVE_FILES], basis=[layout]
    )


def _combine_versions(parts: DataFrame) -> DataFrame:
    latest_versions = current_versions(
        parts, versions="sum(versions)", first_loaded_at="min(first_loaded_at)"
    )
    previous_ids = aggregate(
        get_latest_versions(parts, 2),
        FILE_KEYS,
        previous_id="max(if(age = 1, previous_id, id))",
    )
    return latest_versions.join(previous_ids, FILE_KEYS).selectExpr(
        *FILE_KEYS, "id", "loaded_at", "previous_id", "versions", "first_loaded_at"
    )
