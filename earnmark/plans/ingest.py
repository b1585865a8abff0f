"""Ingest CSV files from the landing zone into the raw tables, each under a new version id.

A single job parses the pending files of all datasets and writes their rows. Rows, log entries and
receipts are then committed atomically, so an interrupted load leaves the tables unchanged.
Receipts track which files have been processed; the source files are never modified.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame

from earnmark.datasets import DATASETS, LOAD_LOG, Dataset
from earnmark.operators.frames import (
    aggregate,
    observe_metrics,
    union_by_name,
    with_columns,
)
from earnmark.operators.records import BLOCK_CHECKS, parse_blocks, record_outputs
from earnmark.operators.versions import FILE_KEYS
from earnmark.session import checkpoint, run_concurrently, scratch_space
from earnmark.sources.file_tasks import FILE_CHANGED_ERROR
from earnmark.sources.landing import Landing, Volume
from earnmark.sources.store import Store
from earnmark.sources.tables import Table

logger = logging.getLogger(__name__)

RECEIPTS_TABLE = "load_receipts"
MAX_FILE_ID_KEY = "highest_file_id"
MAX_LOGGED_REJECTIONS = 20

_RECEIPT_TYPES = {
    "dataset": "string",
    "file_name": "string",
    "status": "string",
    "rows_loaded": "bigint",
    "replaces_id": "bigint",
    "file_id": "bigint",
    "problem": "string",
    "path": "string",
    "size": "bigint",
    "modified_at": "timestamp_ntz",
    "loaded_at": "timestamp_ntz",
}
_EMPTY_RECEIPTS = Table(
    ", ".join(f"{name} {data_type}" for name, data_type in _RECEIPT_TYPES.items())
)

# ``monotonically_increasing_id`` holds the row number in its lower bits, the partition id above.
_ROW_BITS = 33


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: a receipt for each selected file, and the changes to commit."""

    receipts: DataFrame
    loaded_files: Mapping[str, int] = field(default_factory=dict)
    refused_files: int = 0
    tables: Mapping[str, Table] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)


def plan_load(landing: Landing, load_log: DataFrame) -> DataFrame:
    """Return the planned action for each file, and whether it corrects a previously loaded one."""
    version_counts = aggregate(load_log, FILE_KEYS, versions="count(*)")
    is_correction = "if(action = 'ignore', NULL, versions IS NOT NULL) AS is_correction"
    files = landing.files().join(version_counts, FILE_KEYS, "left")
    return files.selectExpr("path", "action", *FILE_KEYS, is_correction)


def load_files(
    store: Store, landing: Landing, datasets: Sequence[Dataset] = DATASETS
) -> LoadResult:
    """Load the pending files of the given datasets. Datasets with none are left unchanged.

    A malformed file is rejected in full without blocking other files. Until it changes, later
    loads report it from its stored receipt without reading it again.
    """
    with store.exclusive():
        result = stage_load(store, landing, datasets)
        if result.tables:
            store.commit(result.tables, result.marks)
    return result


def stage_load(
    store: Store, landing: Landing, datasets: Sequence[Dataset] = DATASETS
) -> LoadResult:
    """Stage all writes for a load without committing them."""
    spark = store.spark
    with scratch_space(spark) as scratch_dir:
        files, volume, prior_rejection_count = _snapshot_pending_files(
            store, landing, datasets, scratch_dir
        )
        prior_rejections = _EMPTY_RECEIPTS.read(spark)
        if prior_rejection_count:
            prior_rejections = checkpoint(
                files.filter("refusal IS NOT NULL").select("refusal.*")
            )
            _log_rejected_files(prior_rejections, prior_rejection_count)
        if not volume.files:
            return LoadResult(prior_rejections, refused_files=prior_rejection_count)
        files = files.filter("refusal IS NULL")
        records = parse_blocks(landing.blocks(files, volume), datasets)
        staged_records = store.stage_split(
            "deliveries", records, record_outputs(datasets)
        )
        file_statuses = _with_load_status(
            files, staged_records[BLOCK_CHECKS].read(spark), store.read(LOAD_LOG)
        )
        staged_entries, metrics = _stage_entries(store, file_statuses, datasets)

    receipts = staged_entries[RECEIPTS_TABLE].read(spark)
    loaded_datasets = [dataset for dataset in datasets if metrics[dataset.name]]
    tables = {
        RECEIPTS_TABLE: store.appended(RECEIPTS_TABLE, staged_entries[RECEIPTS_TABLE])
    }
    for dataset in loaded_datasets:
        staged = staged_records[dataset.table]
        if dataset.name in metrics["partly_written"]:
            valid_rows = staged.read(spark).join(
                receipts.selectExpr("file_id"), "file_id", "semi"
            )
            staged = store.stage(
                dataset.table, valid_rows.selectExpr(*dataset.columns, "file_id")
            )
        overwrite = dataset.name in metrics["replaced"]
        tables[dataset.table] = (
            staged if overwrite else store.appended(dataset.table, staged)
        )
    if loaded_datasets:
        tables[LOAD_LOG] = store.appended(LOAD_LOG, staged_entries[LOAD_LOG])
    if metrics["refused"]:
        _log_rejected_files(receipts, metrics["refused"])
    return LoadResult(
        receipts.unionByName(prior_rejections),
        loaded_files={
            dataset.name: metrics[dataset.name] for dataset in loaded_datasets
        },
        refused_files=metrics["refused"] + prior_rejection_count,
        tables=tables,
        marks={MAX_FILE_ID_KEY: metrics["highest_id"]},
    )


def highest_id(store: Store) -> int:
    """Return the highest file id the store has ever held.

    Imported raw tables may contain rows that were never logged. Their ids are included so that a
    later file doesn't inherit those rows. This takes one scan; loads then maintain the value.
    """
    high_water_mark = store.mark(MAX_FILE_ID_KEY)
    if high_water_mark is not None:
        return high_water_mark
    file_id_dfs = [store.read(LOAD_LOG).selectExpr("id AS file_id")]
    file_id_dfs += [
        store.read(d.table).selectExpr("file_id") for d in DATASETS if d.table in store
    ]
    return union_by_name(file_id_dfs).selectExpr("greatest(max(file_id), 0)").first()[0]


def get_raw_table_offset(store: Store, dataset: Dataset) -> list:
    """Return a raw table's current end offset, for use with ``read_rows_from_id``."""
    return [store.mark(MAX_FILE_ID_KEY), *store.table(dataset.table).folders[-1:]]


def read_rows_from_id(
    store: Store, dataset: Dataset, offset: list, min_file_id: int | None
) -> DataFrame:
    """Read a raw table's rows with ``file_id >= min_file_id``, or no rows if the id is None.

    If the id is past ``offset`` (see ``get_raw_table_offset``), folders up to the offset are skipped.
    """
    table, (offset_id, *last_folder) = store.table(dataset.table), offset
    if min_file_id is None:
        return replace(table, folders=[]).read(store.spark)
    if (
        offset_id is not None
        and min_file_id > offset_id
        and last_folder
        and last_folder[0] in table.folders
    ):
        table = replace(
            table, folders=table.folders[table.folders.index(last_folder[0]) + 1 :]
        )
    return table.read(store.spark).filter(f"file_id >= {min_file_id}")


def _snapshot_pending_files(
    store: Store, landing: Landing, datasets: Sequence[Dataset], scratch_dir: str
) -> tuple[DataFrame, Volume, int]:
    """Snapshot the pending files and assign ids. For a given path, newer files get higher ids.

    Previously rejected files (``refusal`` is set) are excluded from the volume and counted separately.
    """
    pending = _filter_unprocessed_files(store, landing, landing.files(datasets))
    sorted_files = pending.sortWithinPartitions("modified_at", "path")
    row_expr = f"serial % {1 << _ROW_BITS}"
    partition_expr = f"shiftright(serial, {_ROW_BITS})"
    pending, observation = observe_metrics(
        with_columns(sorted_files, serial="monotonically_increasing_id()"),
        refused_before="count(refusal)",
        files="count_if(refusal IS NULL)",
        total_bytes="coalesce(sum(if(refusal IS NULL, size, 0)), 0)",
        largest_bytes="coalesce(max(if(refusal IS NULL, size, 0)), 0)",
        ids_per_partition=f"coalesce(max({row_expr}), 0) + 1",
    )
    results = run_concurrently(
        store.spark,
        {
            "files": partial(checkpoint, pending, scratch_dir),
            "highest": partial(highest_id, store),
        },
    )
    metrics = dict(observation.get)
    file_id_expr = f"{results['highest'] + 1} + {partition_expr} * {metrics.pop('ids_per_partition')} + {row_expr}"
    prior_rejection_count = metrics.pop("refused_before")
    return (
        with_columns(results["files"], file_id=file_id_expr),
        Volume(**metrics),
        prior_rejection_count,
    )


def _filter_unprocessed_files(
    store: Store, landing: Landing, files: DataFrame
) -> DataFrame:
    """Return the files that are new or have changed since their path was last loaded.

    ``refusal`` holds the stored receipt of a file that was rejected and hasn't changed since.
    """
    if RECEIPTS_TABLE not in store:
        return with_columns(
            files, refusal=f"cast(NULL AS struct<{_EMPTY_RECEIPTS.schema}>)"
        )
    join_keys = ["path", "modified_at", "size"]
    rejected = store.read(RECEIPTS_TABLE).filter(
        f"status = 'refused' AND problem != '{FILE_CHANGED_ERROR}'"
    )
    rejections = aggregate(
        rejected, join_keys, refusal=f"max(struct({', '.join(_RECEIPT_TYPES)}))"
    )
    file_signature = "struct(modified_at, size)"
    loaded = store.read(RECEIPTS_TABLE).filter("status = 'loaded'")
    last_loaded = aggregate(
        loaded, ["path"], previous=f"max_by({file_signature}, file_id)"
    )
    is_new = (
        f"{file_signature} {'>' if landing.may_hold_outdated_files else '!='} previous"
    )
    joined = files.join(rejections, join_keys, "left").join(last_loaded, "path", "left")
    return joined.filter(f"previous IS NULL OR {is_new}").drop("previous")


def _with_load_status(
    files: DataFrame, block_checks: DataFrame, load_log: DataFrame
) -> DataFrame:
    file_checks = aggregate(
        block_checks,
        ["file_id"],
        problem="min(problem)",
        rows_written="coalesce(sum(records) FILTER (WHERE problem IS NULL), 0)",
    )
    previous_versions = aggregate(load_log, FILE_KEYS, replaces_id="max(id)")
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return with_columns(
        files.join(file_checks, "file_id").join(previous_versions, FILE_KEYS, "left"),
        id="file_id",
        status="if(problem IS NULL, 'loaded', 'refused')",
        rows_loaded="if(problem IS NULL, rows_written, NULL)",
        replaces_id="if(problem IS NULL, replaces_id, NULL)",
        file_id="if(problem IS NULL, file_id, NULL)",
        loaded_at=f"TIMESTAMP_NTZ'{now}'",
    )


def _stage_entries(
    store: Store, file_statuses: DataFrame, datasets: Sequence[Dataset]
) -> tuple[dict[str, Table], dict]:
    """Stage a receipt per file and a log entry per loaded file, and collect summary metrics.

    A dataset is ``partly_written`` if a file was rejected for one block after others were written.
    """
    file_statuses, observation = observe_metrics(
        file_statuses,
        highest_id="max(id)",
        refused="count_if(status = 'refused')",
        replaced="collect_set(if(action = 'replace', dataset, NULL))",
        partly_written="collect_set(if(status = 'refused' AND rows_written > 0, dataset, NULL))",
        **{
            d.name: f"count_if(status = 'loaded' AND dataset = '{d.name}')"
            for d in datasets
        },
    )
    outputs = f"if(status = 'loaded', array('{RECEIPTS_TABLE}', '{LOAD_LOG}'), array('{RECEIPTS_TABLE}'))"
    staged = store.stage_split(
        LOAD_LOG,
        with_columns(file_statuses, output=f"explode({outputs})"),
        {
            RECEIPTS_TABLE: list(_RECEIPT_TYPES),
            LOAD_LOG: ["id", *FILE_KEYS, "loaded_at"],
        },
    )
    return staged, observation.get


def _log_rejected_files(receipts: DataFrame, count: int) -> None:
    logger.warning(
        "%d files were refused; table %s lists them all", count, RECEIPTS_TABLE
    )
    for receipt in (
        receipts.filter("status = 'refused'")
        .orderBy("path")
        .take(MAX_LOGGED_REJECTIONS)
    ):
        logger.warning("refused %r: %s", receipt.path, receipt.problem)
