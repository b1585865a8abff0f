"""File versioning. A file redelivered under the same name supersedes the earlier version."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from earnmark.datasets import DATASETS, Dataset
from earnmark.operators.frames import aggregate, with_columns
from earnmark.operators.segmented import SegmentedWindow

FILE_KEYS = ["dataset", "file_name"]

# Maximum number of log entries for which a window with one row per entry fits in one task.
ENTRIES_PER_TASK = 1_000_000
NUM_ID_RANGES = 4096

# Log aggregates for ``id_bounds_predicate``: the minimum and maximum id of each dataset.
_DATASET_INDEX_SQL = (
    f"array_position(array{tuple(dataset.name for dataset in DATASETS)}, dataset)"
)
ID_BOUNDS = {
    f"ids_{n}": f"array(min(if({_DATASET_INDEX_SQL} = {n}, id, NULL)), max(if({_DATASET_INDEX_SQL} = {n}, id, NULL)))"
    for n in range(len(DATASETS) + 1)
}


def current_versions(log: DataFrame, **measures: str) -> DataFrame:
    """Return the current log entry for each file: the one with the highest id.

    ``measures`` are additional aggregates over all of the file's entries.
    """
    latest = aggregate(
        log, FILE_KEYS, id="max(id)", loaded_at="max_by(loaded_at, id)", **measures
    )
    return latest.selectExpr("id", *FILE_KEYS, "loaded_at", *measures)


def filter_by_versions(raw: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the raw rows that belong to the given file versions, unchanged."""
    return raw.join(versions.selectExpr("id AS file_id"), "file_id", "semi")


def id_bounds_predicate(bounds: Mapping[str, list]) -> str:
    """Build a SQL range predicate on ``file_id`` from the ``ID_BOUNDS`` of a set of log entries.

    Ids increase over time, so predicate pushdown skips the Parquet files of all other loads.
    """
    id_ranges = [bounds[name] for name in ID_BOUNDS if bounds[name][0] is not None]
    return (
        " OR ".join(f"file_id BETWEEN {low} AND {high}" for low, high in id_ranges)
        or "false"
    )


def rows_with_load_time(raw: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the raw rows of the given file versions, each with its version's ``loaded_at``."""
    load_times = versions.selectExpr("id AS file_id", "loaded_at")
    return raw.join(load_times, "file_id").selectExpr(*raw.columns, "loaded_at")


def version_history(log: DataFrame) -> DataFrame:
    """Add ``overwritten_at`` to each log entry: the file's next load time, or null if none."""
    window = SegmentedWindow(
        FILE_KEYS, ["loaded_at", "id"], "struct(date(loaded_at), hour(loaded_at))"
    )
    linked = window.with_neighbours(log, "loaded_at")
    return linked.selectExpr(*log.columns, "next AS overwritten_at")


def get_latest_versions(log: DataFrame, num_versions: int) -> DataFrame:
    """Return each file's latest ``num_versions`` entries by id, with ``age`` 1 for the current one.

    Spark applies the limit in every task before the shuffle, however many versions a file has.
    """
    rank_expr = "row_number() OVER (PARTITION BY dataset, file_name ORDER BY id DESC)"
    return with_columns(log, age=rank_expr).filter(f"age <= {num_versions}")


def id_segment_expr(log: DataFrame, column: str) -> str | None:
    """Return a ``SegmentedWindow`` segment for a log id column, or ``None`` if the log is small."""
    entry_count, min_id, max_id = log.selectExpr(
        "count(*)", "min(id)", "max(id)"
    ).first()
    if entry_count <= ENTRIES_PER_TASK:
        return None
    return f"{column} div {(max_id - min_id) // NUM_ID_RANGES + 1}"


def dataset_predicate(datasets: Iterable[Dataset]) -> str:
    """Build a SQL predicate for the log entries or files of the given datasets."""
    names = ", ".join(f"'{dataset.name}'" for dataset in datasets)
    return f"dataset IN ({names})" if names else "false"


def loaded_since_predicate(cutoff: datetime, datasets: Iterable[Dataset]) -> str:
    """Build a SQL predicate for the datasets' log entries loaded at or after ``cutoff``."""
    return f"({dataset_predicate(datasets)} AND loaded_at >= TIMESTAMP_NTZ'{cutoff}')"


def filter_log_before(
    log: DataFrame, cutoff: datetime | None, datasets: Iterable[Dataset]
) -> DataFrame:
    """Exclude the datasets' log entries loaded at or after ``cutoff``, if one is given."""
    return (
        log
        if cutoff is None
        else log.filter(f"NOT {loaded_since_predicate(cutoff, datasets)}")
    )
