"""Load audits: row counts, latency, duplicate loads and changes between file versions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from earnmark.datasets import Dataset
from earnmark.operators.cleanse import clean_rows
from earnmark.operators.frames import (
    aggregate,
    broadcast_if_small,
    fingerprint,
    aggregate_for_join,
    union_by_name,
    with_columns,
)
from earnmark.operators.reported import SOURCE_DAY_KEYS
from earnmark.operators.segmented import SegmentedWindow
from earnmark.operators.versions import (
    FILE_KEYS,
    current_versions,
    id_segment_expr,
    get_latest_versions,
    dataset_predicate,
)
from earnmark.session import checkpoint


def count_rows_per_load(raw_tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count the rows in each raw table by ``file_id``."""
    file_ids = union_by_name(
        raw.selectExpr(f"'{dataset.name}' AS dataset", "file_id")
        for dataset, raw in raw_tables.items()
    )
    return aggregate(file_ids, ["dataset", "file_id"], stored_rows="count(*)")


def find_unlogged_loads(log: DataFrame, load_counts: DataFrame) -> DataFrame:
    """Return the loads in ``count_rows_per_load`` with no log entry. No model reads their rows."""
    unlogged = load_counts.join(log.selectExpr("id AS file_id"), "file_id", "anti")
    return unlogged.selectExpr(*load_counts.columns)


def audit_loads(log: DataFrame, load_counts: DataFrame) -> DataFrame:
    """Return each log entry with its version number and row count from ``count_rows_per_load``."""
    counts = aggregate(load_counts, ["file_id AS id"], stored_rows="sum(stored_rows)")
    entries = with_columns(
        log.join(counts, "id", "left"), stored_rows="coalesce(stored_rows, 0)"
    )
    window = SegmentedWindow(FILE_KEYS, ["id"], id_segment_expr(log, "id"))
    return window.with_neighbours(
        window.with_running_sum(entries, "1"), "stored_rows"
    ).selectExpr(
        "id",
        *FILE_KEYS,
        "int(running_sum) AS version",
        "next IS NULL AS is_current",
        "stored_rows",
        "stored_rows - previous AS row_change",
    )


def compute_load_latency(
    log: DataFrame, raw_feeds: Mapping[Dataset, DataFrame]
) -> DataFrame:
    """Count each feed's clean rows by load latency in days, with the cumulative share loaded."""
    versions = current_versions(log, is_correction="count(*) > 1")
    feed_rows = union_by_name(
        with_columns(clean_rows(raw, versions, feed), dataset=f"'{feed.name}'")
        for feed, raw in raw_feeds.items()
    )
    counts = aggregate(
        feed_rows,
        ["dataset", "datediff(date(loaded_at), date) AS days_late"],
        row_count="count(*)",
        corrected_rows="count_if(is_correction)",
    )
    cumulative_expr = "sum(row_count) OVER (PARTITION BY dataset ORDER BY days_late)"
    total_expr = "sum(row_count) OVER (PARTITION BY dataset)"
    return with_columns(counts, loaded_share=f"{cumulative_expr} / {total_expr}")


def find_duplicate_loads(
    log: DataFrame, raw_feeds: Mapping[Dataset, DataFrame]
) -> DataFrame:
    """Return the loads that exactly duplicate an earlier load of their feed, ignoring row order.

    Each load is fingerprinted and matched to the first load with that fingerprint, which avoids
    pairwise file comparisons. ``counts_again`` flags a current load that duplicates an earlier
    current load.
    """
    fingerprints = union_by_name(
        aggregate(
            raw,
            ["file_id AS id"],
            row_count="count(*)",
            content=f"concat_ws(' ', '{feed.name}', count(*), {fingerprint(feed.columns)})",
        )
        for feed, raw in raw_feeds.items()
    )
    current_ids = current_versions(log).selectExpr("id", "true AS is_current")
    entries = checkpoint(fingerprints.join(log, "id").join(current_ids, "id", "left"))
    originals = aggregate_for_join(
        entries,
        ["content"],
        original_id="min(id)",
        original_name="min_by(file_name, id)",
        first_current_id="min(id) FILTER (WHERE is_current)",
    )
    duplicates = entries.join(originals, "content").filter("id > original_id")
    return duplicates.selectExpr(
        "id",
        *FILE_KEYS,
        "row_count",
        "original_id",
        "original_name",
        "(is_current AND id > first_current_id) IS TRUE AS counts_again",
    )


def diff_latest_versions(log: DataFrame, raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the raw rows whose occurrence count differs between a file's latest two versions."""
    latest_versions = with_columns(
        get_latest_versions(log.filter(dataset_predicate([dataset])), 2),
        versions="count(*) OVER (PARTITION BY dataset, file_name)",
    )
    corrected_files = latest_versions.filter("versions = 2").selectExpr(
        "id AS file_id", "file_name", "age"
    )
    return aggregate(
        raw.join(broadcast_if_small(corrected_files), "file_id"),
        ["file_name", *dataset.columns],
        old_copies="count_if(age = 2)",
        new_copies="count_if(age = 1)",
    ).filter("old_copies != new_copies")


def build_earnings_history(log: DataFrame, raw: DataFrame, feed: Dataset) -> DataFrame:
    """Return every change to a source's daily earnings, with the load that caused it.

    To avoid replaying the log, each version posts its amounts at its own id and reverses them at
    the next version's id. Earnings are the running sum of those changes.
    """
    entries = log.filter(dataset_predicate([feed]))
    segment_expr = id_segment_expr(entries, "id")
    versions = SegmentedWindow(FILE_KEYS, ["id"], segment_expr).with_neighbours(
        entries, "id"
    )
    postings = clean_rows(raw, versions, feed).selectExpr(
        *SOURCE_DAY_KEYS,
        "stack(2, file_id, bigint(raw_earnings), next, -bigint(raw_earnings)) AS (id, amount)",
    )
    changes = aggregate(
        postings.filter("id IS NOT NULL AND amount != 0"),
        [*SOURCE_DAY_KEYS, "id"],
        earnings_change="sum(amount)",
    ).filter("earnings_change != 0")
    window = SegmentedWindow(SOURCE_DAY_KEYS, ["id"], segment_expr)
    running_totals = window.with_running_sum(changes, "earnings_change")
    return window.with_neighbours(running_totals, "id").selectExpr(
        *SOURCE_DAY_KEYS,
        "id AS file_id",
        "running_sum AS raw_earnings",
        "earnings_change",
        "next AS next_file_id",
    )
