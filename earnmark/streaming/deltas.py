"""Streaming earnings deltas between consecutive readings of the scraped cumulative totals."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from earnmark.datasets import LOAD_LOG, SCRAPERS
from earnmark.operators.cleanse import clean_rows
from earnmark.operators.frames import aggregate, union_by_name, with_columns
from earnmark.operators.gap_fill import SERIES_KEYS
from earnmark.operators.scraped import get_daily_max_totals, with_previous_total
from earnmark.plans.models import Views
from earnmark.plans.partitions import BY_MONTH, PartitionedTable
from earnmark.session import checkpoint
from earnmark.sources.store import StagedChanges, Store
from earnmark.streaming.batches import get_table_versions, write_to_store

LIVE_DELTAS = "live_scraper_deltas"
LATEST_TABLE = f"{LIVE_DELTAS}_latest"

_KEY_COLUMNS = [*SERIES_KEYS, "date"]
_VALUE_COLUMNS = ["total_earnings", "previous_date", "raw_earnings"]


def maintain_scraper_deltas(
    store: Store, scrapers: DataFrame, layout: str = BY_MONTH
) -> DataStreamWriter:
    """Maintain ``live_scraper_deltas``: each series' increase since its previous observed date.

    A late reading also changes the next row in its series, regardless of the gap between them. Each
    series in a batch is therefore recomputed from its earliest new date, and changed rows are upserted.

    The latest reading per series is stored in a separate table, so history is read only for late
    data, and only from the affected dates onward. This partition pruning requires ``layout`` to
    name each partition after its first date.

    The load log is a static input: if it has changed at startup, the stream restarts from scratch.
    """
    versions = Views(store)["current_files"]
    table = PartitionedTable(store, LIVE_DELTAS, layout)

    def stage_batch(batch: DataFrame, scratch_dir: str) -> StagedChanges:
        totals = checkpoint(
            get_daily_max_totals(clean_rows(batch, versions, SCRAPERS)), scratch_dir
        )
        if LIVE_DELTAS in store:
            updates = _recompute_deltas(
                _read_series_history(store, totals, scratch_dir), totals
            )
            updates, partitions = table.locate(updates, scratch_dir)
            deltas = table.upserted(partitions, updates, updates, on=_KEY_COLUMNS)
            totals = totals.unionByName(store.read(LATEST_TABLE))
        else:
            deltas = table.stage(_with_earnings_delta(totals))
        latest = aggregate(
            totals, SERIES_KEYS, last="max(struct(date, total_earnings))"
        )
        latest = store.stage(LATEST_TABLE, latest.select(*SERIES_KEYS, "last.*"))
        return StagedChanges({LIVE_DELTAS: deltas, LATEST_TABLE: latest})

    dependencies = [layout, LATEST_TABLE, *get_table_versions(store, LOAD_LOG)]
    return write_to_store(
        scrapers,
        store,
        LIVE_DELTAS,
        stage_batch,
        [LIVE_DELTAS, LATEST_TABLE],
        dependencies,
    )


def _read_series_history(
    store: Store, totals: DataFrame, scratch_dir: str
) -> DataFrame:
    """Read stored rows covering each series' last date before its new totals and all later dates."""
    latest = store.read(LATEST_TABLE)
    table = store.table(LIVE_DELTAS)
    start_dates = aggregate(totals, SERIES_KEYS, since="min(date)")
    late_series = (
        start_dates.join(latest, SERIES_KEYS)
        .filter("since <= date")
        .select(*SERIES_KEYS, "since")
    )
    late_series = checkpoint(late_series, scratch_dir)
    min_late_date = late_series.selectExpr("min(since)").first()[0]
    if min_late_date is None:
        return union_by_name([table.only([]).read(store.spark), latest])

    def read_partitions_from(start_date: date) -> DataFrame:
        first_partition = max(
            (name for name in table.partitions if name <= str(start_date)), default=""
        )
        rows = table.only(
            [name for name in table.partitions if name >= first_partition]
        ).read(store.spark)
        return rows.join(late_series, SERIES_KEYS)

    subsequent_rows = read_partitions_from(min_late_date).filter("date >= since")
    lookback_date = subsequent_rows.selectExpr(
        "min(coalesce(previous_date, date))"
    ).first()[0]
    return union_by_name([read_partitions_from(lookback_date).drop("since"), latest])


def _with_earnings_delta(totals: DataFrame) -> DataFrame:
    delta_expr = "greatest(bigint(total_earnings) - previous_total, 0)"
    return with_columns(with_previous_total(totals), raw_earnings=delta_expr).drop(
        "previous_total"
    )


def _recompute_deltas(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """Recompute deltas for the series in ``totals`` and return the new or changed rows.

    Rows before a series' first new date are reduced to the latest one, as only it affects the deltas.
    """
    history = stored.join(
        aggregate(totals, SERIES_KEYS, since="min(date)"), SERIES_KEYS
    ).selectExpr(
        *_KEY_COLUMNS,
        "total_earnings",
        "date < since AS is_earlier",
        *(f"{column} AS stored_{column}" for column in _VALUE_COLUMNS),
    )
    daily_totals = aggregate(
        union_by_name([history, totals]),
        [*SERIES_KEYS, "if(is_earlier, NULL, date) AS open_day"],
        date="max(date)",
        total_earnings="if(any(is_earlier), max_by(total_earnings, date), max(total_earnings))",
        **{f"stored_{column}": f"max(stored_{column})" for column in _VALUE_COLUMNS},
    )
    is_unchanged = " AND ".join(
        f"{column} <=> stored_{column}" for column in _VALUE_COLUMNS
    )
    updates = _with_earnings_delta(daily_totals).filter(
        f"open_day IS NOT NULL AND NOT ({is_unchanged})"
    )
    return updates.selectExpr(*_KEY_COLUMNS, *_VALUE_COLUMNS)
