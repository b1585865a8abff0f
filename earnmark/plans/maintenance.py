"""Store maintenance: purge superseded versions, roll back bad loads and compact tables."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row

from earnmark.datasets import DATASETS, FEEDS, LOAD_LOG, Dataset
from earnmark.operators.frames import (
    aggregate,
    broadcast_if_small,
    fingerprint,
    aggregate_for_join,
    observe_metrics,
    union_by_name,
    sums,
    with_columns,
)
from earnmark.operators.versions import (
    FILE_KEYS,
    ID_BOUNDS,
    loaded_since_predicate,
    dataset_predicate,
    filter_by_versions,
    id_bounds_predicate,
)
from earnmark.plans.ingest import MAX_FILE_ID_KEY, highest_id
from earnmark.plans.partitions import PARTITION_COLUMN
from earnmark.plans.refresh import refresh
from earnmark.session import checkpoint, run_concurrently
from earnmark.sources.filesystem import Folder
from earnmark.sources.store import Store
from earnmark.sources.tables import Table

logger = logging.getLogger(__name__)


def purge_superseded(store: Store, before: datetime) -> DataFrame:
    """Delete superseded versions loaded before the given time, along with their rows.

    Returns the deleted log entries with ``rows_deleted`` and the ``current_id`` of their file.
    """
    with store.exclusive():
        load_log = store.read(LOAD_LOG)
        current_ids = aggregate_for_join(load_log, FILE_KEYS, current_id="max(id)")
        old_entries = load_log.filter(f"loaded_at < TIMESTAMP_NTZ'{before}'")
        deleted = delete_versions(
            store,
            old_entries.join(current_ids, FILE_KEYS).filter("id < current_id"),
            DATASETS,
        )
    return deleted.selectExpr("id", *FILE_KEYS, "rows_deleted", "current_id")


def roll_back(
    store: Store, since: datetime, feeds: Sequence[Dataset] = FEEDS
) -> DataFrame:
    """Delete the feeds' loads from ``since`` onward, restoring each file's previous version.

    The deleted versions stay marked as processed, so the next run doesn't reingest them.
    Returns one row per affected file with what was deleted and what was restored.
    """
    with store.exclusive():
        entries_to_delete = store.read(LOAD_LOG).filter(
            loaded_since_predicate(since, feeds)
        )
        deleted = delete_versions(store, entries_to_delete, feeds)
        refresh(store, ["current_files"])
    files = aggregate(
        deleted, FILE_KEYS, versions_deleted="count(*)", **sums("rows_deleted")
    )
    restored = store.read("current_files").selectExpr(*FILE_KEYS, "id")
    files, id_bounds = observe_metrics(
        files.join(restored, FILE_KEYS, "left"), **ID_BOUNDS
    )
    files = checkpoint(files).withColumnRenamed("id", "restored_id")
    file_ids = union_by_name(store.read(feed.table).select("file_id") for feed in feeds)
    ids_in_range = file_ids.filter(id_bounds_predicate(id_bounds.get))
    row_counts = aggregate(
        ids_in_range, ["file_id AS restored_id"], rows_restored="count(*)"
    )
    return files.join(row_counts, "restored_id", "left").selectExpr(
        *files.columns, "coalesce(rows_restored, 0) AS rows_restored"
    )


def delete_versions(
    store: Store, entries: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    """Atomically delete log entries and their rows; return the entries with ``rows_deleted``.

    Only the entries' id range is scanned, and only the files containing their rows are rewritten,
    each within its ``load_month``. The size of those files is logged; the space is freed later by
    ``Store.reclaim`` or by the retention job that uses ``Store.obsolete_folders``.
    """
    with store.exclusive():
        dataset_expr = f"if({dataset_predicate(datasets)}, dataset, 'other')"
        entries, entry_metrics = observe_metrics(
            entries, datasets=f"collect_set({dataset_expr})", **ID_BOUNDS
        )
        entries_to_delete = checkpoint(entries)
        row_counts, file_metrics = observe_metrics(
            filter_by_versions(
                _count_rows_per_file(
                    store, datasets, id_bounds_predicate(entry_metrics.get)
                ),
                entries_to_delete,
            ),
            files="collect_set(array(dataset, file_path))",
        )
        row_counts = checkpoint(row_counts)

        if files := {name: set() for name in entry_metrics.get["datasets"]}:
            for name, path in file_metrics.get["files"]:
                files.setdefault(name, set()).add(PurePosixPath(unquote(path)))
            _commit_deletion(
                store,
                entries_to_delete,
                {d: files[d.name] for d in datasets if d.name in files},
            )

    counts_per_entry = aggregate(
        row_counts, ["file_id AS id"], rows_deleted="sum(row_count)"
    )
    deleted = entries_to_delete.join(counts_per_entry, "id", "left")
    return with_columns(deleted, rows_deleted="coalesce(rows_deleted, 0)")


def reclaim_space(store: Store, tables: Sequence[str]) -> DataFrame:
    """Delete the obsolete files this run wrote to any table, and report storage for ``tables``.

    For each of ``tables``, returns ``row_count``, ``live_bytes`` in use, ``freed_bytes``, and the
    ``stale_bytes`` that remain because an earlier run wrote them or the write is still in progress.
    """
    with store.exclusive():
        freed_bytes = store.reclaim()
        stale_bytes = store.bytes_by_table(store.obsolete_folders())
        logger.info(
            "%d bytes were freed, and %d are left unused",
            freed_bytes.total(),
            stale_bytes.total(),
        )
        return union_by_name(
            store.read(name).selectExpr(
                f"'{name}' AS table_name",
                "count(*) AS row_count",
                f"{store.bytes_of(store.table(name).folders)}L AS live_bytes",
                f"{freed_bytes[name]}L AS freed_bytes",
                f"{stale_bytes[name]}L AS stale_bytes",
            )
            for name in tables
        )


def compact(store: Store, dataset: Dataset) -> DataFrame:
    """Compact a raw table into a few large files, partitioned by load month.

    The new files are committed only if their checksum matches that of the original rows. Returns
    the rewritten rows with their ``load_month``, which is null for rows without a log entry.
    """
    spark = store.spark
    with store.exclusive():
        original = store.table(dataset.table)
        load_months = store.read(LOAD_LOG).selectExpr(
            "id AS file_id", "trunc(date(loaded_at), 'month') AS load_month"
        )
        rows = (
            original.read(spark)
            .join(broadcast_if_small(load_months), "file_id", "left")
            .selectExpr(*dataset.columns, "file_id", "load_month")
            .hint("rebalance", "load_month")
            .sortWithinPartitions("load_month", "file_id")
        )
        results = run_concurrently(
            spark,
            {
                "new": partial(
                    store.stage, dataset.table, rows, partition_by="load_month"
                ),
                "expected": partial(_compute_checksum, original.read(spark)),
            },
        )
        compacted = results["new"]
        if _compute_checksum(compacted.read(spark)) != results["expected"]:
            raise RuntimeError(f"compacting {dataset.table} would change its rows")
        # The rows are unchanged, so downstream models stay up to date.
        store.commit({dataset.table: replace(original, folders=compacted.folders)})
    return spark.read.schema(f"{compacted.schema}, load_month date").parquet(
        compacted.version
    )


def consolidate(store: Store, name: str) -> None:
    """Merge the folders of a table that gains one per load or batch, such as the load log."""
    with store.exclusive():
        table = store.table(name)
        if any(f"/{PARTITION_COLUMN}=" in folder for folder in table.folders):
            raise ValueError(
                f"{name} has one folder per partition, which upserts rely on"
            )
        rows = table.read(store.spark).hint("rebalance")
        if PARTITION_COLUMN in rows.columns:
            rows = rows.sortWithinPartitions(PARTITION_COLUMN)
        store.commit({name: replace(table, folders=store.stage(name, rows).folders)})


def _count_rows_per_file(
    store: Store, datasets: Sequence[Dataset], id_predicate: str
) -> DataFrame:
    """Count rows per load and ``file_path`` within an id range."""

    def read_with_file_path(dataset: Dataset) -> DataFrame:
        path_expr = (
            "_metadata.file_path"
            if store.table(dataset.table).folders
            else "'' AS file_path"
        )
        rows = store.read(dataset.table).filter(id_predicate)
        return rows.selectExpr(f"'{dataset.name}' AS dataset", path_expr, "file_id")

    group_keys = ["dataset", "file_path", "file_id"]
    return aggregate(
        union_by_name(map(read_with_file_path, datasets)),
        group_keys,
        row_count="count(*)",
    )


def _commit_deletion(
    store: Store,
    doomed: DataFrame,
    affected_files: Mapping[Dataset, Collection[PurePosixPath]],
) -> None:
    """Commit the deletion, recording the highest file id so that deleted ids are never reused."""
    remaining_entries = store.read(LOAD_LOG).join(doomed, "id", "anti")
    jobs = {
        dataset.table: partial(_stage_row_deletion, store, dataset, files, doomed)
        for dataset, files in affected_files.items()
    }
    jobs[LOAD_LOG] = partial(store.stage, LOAD_LOG, remaining_entries)
    jobs[MAX_FILE_ID_KEY] = partial(highest_id, store)
    tables = run_concurrently(store.spark, jobs)
    metadata = {MAX_FILE_ID_KEY: tables.pop(MAX_FILE_ID_KEY)}
    store.commit(tables, metadata)


def _stage_row_deletion(
    store: Store, dataset: Dataset, files: Collection[PurePosixPath], doomed: DataFrame
) -> Table:
    """Stage a rewrite of ``files`` without the rows of the deleted log entries.

    The table version always changes, since deleting even an empty file version can restore another.
    """
    table = store.table(dataset.table)
    if not files:
        return table.plus(Table(table.schema, version=store.new_folder(dataset.table)))
    affected_paths = {path for file in files for path in (file, *file.parents)}
    paths_to_rewrite, unchanged_paths = [], []
    for folder in table.folders:
        is_affected = PurePosixPath(folder) in affected_paths
        for path in (
            Folder(store.spark, folder).data_files(folder) if is_affected else [folder]
        ):
            (
                paths_to_rewrite if PurePosixPath(path) in files else unchanged_paths
            ).append(path)
    logger.info(
        "replacing %d files of %s: %d bytes",
        len(paths_to_rewrite),
        dataset.table,
        store.bytes_of(paths_to_rewrite),
    )
    month_expr = "nullif(regexp_extract(_metadata.file_path, '/load_month=([^/]*)/'), '') AS load_month"
    rows = (
        replace(table, folders=paths_to_rewrite)
        .read(store.spark)
        .selectExpr("*", month_expr)
    )
    ids_to_delete = broadcast_if_small(doomed.selectExpr("id AS file_id"))
    remaining_rows = rows.join(ids_to_delete, "file_id", "anti").select(rows.columns)
    if any("/load_month=" in path for path in paths_to_rewrite):
        rewritten = store.stage(
            dataset.table, remaining_rows, partition_by="load_month"
        )
    else:
        rewritten = store.stage(dataset.table, remaining_rows.drop("load_month"))
    return replace(table, folders=unchanged_paths).plus(rewritten)


def _compute_checksum(rows: DataFrame) -> Row:
    return rows.selectExpr("count(*)", fingerprint(rows.columns)).first()
