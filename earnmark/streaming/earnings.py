"""Streaming daily totals of the network feed, from a stream of rows and a stream of log entries."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from earnmark.datasets import NETWORK
from earnmark.operators.cleanse import clean_rows, rejected_rows
from earnmark.operators.frames import (
    aggregate,
    observe_metrics,
    union_by_name,
    sums,
    with_columns,
)
from earnmark.operators.reported import EVENT_MEASURES, SOURCE_DAY_KEYS
from earnmark.operators.versions import FILE_KEYS, current_versions
from earnmark.plans.partitions import BY_MONTH, BY_FILE_NAME_MONTH, PartitionedTable
from earnmark.session import checkpoint, run_concurrently
from earnmark.sources.store import StagedChanges, Store
from earnmark.streaming.batches import appending, write_to_store

LIVE_EARNINGS = "live_daily_earnings"
ENTRIES_TABLE = f"{LIVE_EARNINGS}_loads"
PER_FILE_TABLE = f"{LIVE_EARNINGS}_per_file"
PENDING_TABLE = f"{LIVE_EARNINGS}_waiting"
REJECTED_TABLE = f"{LIVE_EARNINGS}_rejected"

_EMPTY_PARTITIONS_EXPR = "cast(array() AS array<string>)"


def maintain_daily_earnings(
    store: Store, network: DataFrame, log: DataFrame, layout: str = BY_MONTH
) -> DataStreamWriter:
    """Maintain ``live_daily_earnings``: the sums of the clean rows per day and source.

    Rows that arrive before their log entry are buffered. The rest are aggregated per file version,
    and each entry is stored with the ``partitions`` that hold its aggregates. A newer entry can thus
    retract exactly what earlier versions contributed, and a batch processes only its own files.
    """
    entries_table = PartitionedTable(store, ENTRIES_TABLE, BY_FILE_NAME_MONTH)
    per_file_table = PartitionedTable(store, PER_FILE_TABLE, layout)
    totals_table = PartitionedTable(store, LIVE_EARNINGS, layout)

    def stage_aggregates(
        rows: DataFrame,
        entries: DataFrame,
        entry_partitions: list[str],
        scratch_dir: str,
    ) -> dict:
        versions = current_versions(entries)
        measures = {"row_count": "count(*)", **sums(*EVENT_MEASURES)}
        new_totals = aggregate(
            clean_rows(rows, versions, NETWORK),
            ["file_id", *SOURCE_DAY_KEYS],
            **measures,
        )
        new_totals, affected_partitions = per_file_table.locate(new_totals, scratch_dir)
        superseded = entries.join(versions, "id", "anti").selectExpr(
            "id AS file_id", "partitions"
        )
        stale_partitions = (
            superseded.selectExpr("explode(partitions)").distinct().collect()
        )
        affected_partitions = {
            *affected_partitions,
            *(row[0] for row in stale_partitions),
        }
        retained_totals = per_file_table.read(
            affected_partitions, like=new_totals
        ).join(superseded, "file_id", "anti")
        staged_per_file = per_file_table.replaced(
            affected_partitions, retained_totals.unionByName(new_totals)
        )
        daily_totals = aggregate(
            staged_per_file.only(affected_partitions).read(store.spark),
            SOURCE_DAY_KEYS,
            **sums(*measures),
        )
        updated_entries = _with_partitions(entries, versions, new_totals, layout)
        return {
            PER_FILE_TABLE: staged_per_file,
            LIVE_EARNINGS: totals_table.replaced(affected_partitions, daily_totals),
            ENTRIES_TABLE: entries_table.upserted(
                entry_partitions, entries, updated_entries, on=["id"]
            ),
        }

    def stage_batch(batch: DataFrame, scratch_dir: str) -> StagedChanges:
        rows = batch.filter("id IS NULL").selectExpr(*network.columns)
        entries = batch.filter("id IS NOT NULL").selectExpr(
            *log.columns, f"{_EMPTY_PARTITIONS_EXPR} AS partitions"
        )
        if ENTRIES_TABLE in store:
            entries = entries.unionByName(
                _get_existing_entries(entries_table, entries, rows, scratch_dir)
            )
            rows = rows.unionByName(store.read(PENDING_TABLE))
        entries, entry_partitions = entries_table.locate(entries, scratch_dir)
        pending = rows.join(entries.selectExpr("id AS file_id"), "file_id", "anti")
        rejected = rejected_rows(rows, current_versions(entries), NETWORK)
        staged = run_concurrently(
            store.spark,
            {
                PENDING_TABLE: partial(store.stage, PENDING_TABLE, pending),
                REJECTED_TABLE: partial(appending, store, REJECTED_TABLE, rejected),
                "sums": partial(
                    stage_aggregates, rows, entries, entry_partitions, scratch_dir
                ),
            },
        )
        return StagedChanges({**staged.pop("sums"), **staged})

    input_stream = union_by_name([network, log])
    tables = [
        LIVE_EARNINGS,
        ENTRIES_TABLE,
        PER_FILE_TABLE,
        PENDING_TABLE,
        REJECTED_TABLE,
    ]
    dependencies = [layout, entries_table.layout]
    return write_to_store(
        input_stream, store, LIVE_EARNINGS, stage_batch, tables, dependencies
    )


def _get_existing_entries(
    entries_table: PartitionedTable,
    new_entries: DataFrame,
    rows: DataFrame,
    scratch_dir: str,
) -> DataFrame:
    """Return the stored log entries for the files referenced by a batch's entries or rows."""
    ids = rows.selectExpr("file_id AS id").distinct().join(new_entries, "id", "anti")
    ids, bounds = observe_metrics(
        ids, low="coalesce(min(id), 1)", high="coalesce(max(id), 0)"
    )
    ids = checkpoint(ids, scratch_dir)
    files = new_entries.select(FILE_KEYS)
    if bounds.get["low"] <= bounds.get["high"]:
        in_range = f"id BETWEEN {bounds.get['low']} AND {bounds.get['high']}"
        candidates = entries_table.store.read(ENTRIES_TABLE).filter(in_range)
        files = files.union(candidates.join(ids, "id", "semi").select(FILE_KEYS))
    files, partitions = entries_table.locate(files.distinct(), scratch_dir)
    return entries_table.read(partitions, like=new_entries).join(
        files, FILE_KEYS, "semi"
    )


def _with_partitions(
    entries: DataFrame, versions: DataFrame, new_totals: DataFrame, layout: str
) -> DataFrame:
    """Add the partitions of ``new_totals`` to current entries and clear those of superseded ones."""
    new_partitions = aggregate(
        new_totals, ["file_id AS id"], gained=f"collect_set({layout})"
    )
    current_ids = versions.selectExpr("id", "true AS counts")
    partitions_expr = f"if(counts, array_union(partitions, coalesce(gained, array())), {_EMPTY_PARTITIONS_EXPR})"
    joined = entries.join(current_ids, "id", "left").join(new_partitions, "id", "left")
    return with_columns(joined, partitions=partitions_expr).select(entries.columns)
