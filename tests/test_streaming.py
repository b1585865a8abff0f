"""Test streams against their batch definitions, using out-of-order batches and restarts."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from earnmark.datasets import LANDING_ARCHIVE, LOAD_LOG, NETWORK, SCHEMAS, SCRAPERS
from earnmark.plans.ingest import RECEIPTS_TABLE
from earnmark.plans.models import Views
from earnmark.plans.partitions import BY_DAY
from earnmark.queries.inputs import open_copy
from earnmark.session import run_concurrently
from earnmark.sources.store import Store, create_working_copy
from earnmark.sources.tables import TableFolder
from earnmark.streaming import commission, deltas, earnings, loads
from earnmark.streaming.batches import run_available_now
from earnmark.streaming.catalog import STREAMS
from tests.support import (
    make_arrow_table,
    assert_matches_sql_definition,
    to_multiset,
    make_df,
    make_log_entries,
    unreadable,
)

STREAM_DEFINITIONS = {
    loads.LIVE_FILES: "stream_current_files",
    earnings.LIVE_EARNINGS: "stream_daily_earnings",
    deltas.LIVE_DELTAS: "stream_scraper_deltas",
    commission.LIVE_CLICKS: "stream_source_clicks",
    commission.LIVE_COMMISSION: "stream_reported_commission",
}


class StreamHarness:
    """Appends Parquet files to source tables and runs a stream from its persisted state."""

    def __init__(self, store: Store, folder: Path, stream_name: str):
        self.store, self._folder = store, folder
        self._job, self.tables = STREAMS[stream_name]
        for table in self.tables:
            (folder / f"{table}.parquet").mkdir(parents=True)

    def add(self, table: str, rows) -> None:
        folder = self._folder / f"{table}.parquet"
        file_index = len(list(folder.iterdir()))
        pq.write_table(
            make_arrow_table(SCHEMAS[table], rows), folder / f"{file_index}.parquet"
        )

    def run(self, stop: str | None = None) -> Store:
        """Run the stream. Set ``stop`` to fail ``before`` or ``after`` the first batch commits."""
        store = Store(self.store.spark, self.store.root)
        source = TableFolder(store.spark, str(self._folder))
        original_commit = store.commit
        writer = self._job(store, *map(source.stream, self.tables))
        if stop is None:
            run_available_now(writer)
            return store

        def failing_commit(*changes):
            if stop == "after":
                original_commit(*changes)
            raise OSError("stopped")

        store.commit = failing_commit
        with pytest.raises(StreamingQueryException, match="stopped"):
            run_available_now(writer)
        return store


def test_streams_match_batch_results_despite_reordering_and_restarts(
    spark, awkward, tmp_path
):
    def check_stream(name: str) -> None:
        harness = StreamHarness(open_copy(spark, awkward), tmp_path / name, name)
        rows_by_table = {
            table: TableFolder(spark, awkward).read(table).collect()
            for table in harness.tables
        }
        for batch_index, stop in enumerate(["after", "before", None]):
            for table in harness.tables:
                harness.add(table, rows_by_table[table][batch_index::3])
            store = harness.run(stop)
        assert store.mark(f"stream:{name}")["batch"] == 2, name
        assert_matches_sql_definition(
            store.read(name), awkward, STREAM_DEFINITIONS[name]
        )

    run_concurrently(
        spark, {name: partial(check_stream, name) for name in STREAM_DEFINITIONS}
    )


def test_rows_stay_pending_until_logged_and_empty_correction_retracts_them(
    store, tmp_path
):
    harness = StreamHarness(store, tmp_path, earnings.LIVE_EARNINGS)
    harness.add(NETWORK.table, [(None, "s", "x", None, None, "7", None, "1", 1)])
    assert harness.run().read(earnings.LIVE_EARNINGS).count() == 0

    harness.add(NETWORK.table, [(None, "s", "x", None, None, "seven", None, "1", 1)])
    harness.add(LOAD_LOG, [(1, "routy", "2024-03-01.csv", datetime(2024, 3, 2))])
    totals_df = harness.run().read(earnings.LIVE_EARNINGS)
    assert to_multiset(totals_df) == to_multiset(
        [(date(2024, 3, 1), "s", 1, 7, None, 1)]
    )

    harness.add(LOAD_LOG, [(2, "routy", "2024-03-01.csv", datetime(2024, 3, 3))])
    store = harness.run()
    assert (
        store.read(earnings.LIVE_EARNINGS).count()
        == store.read(earnings.PENDING_TABLE).count()
        == 0
    )
    assert to_multiset(
        store.read(earnings.REJECTED_TABLE).select("original.raw_earnings")
    ) == {("seven",): 1}


def test_incremental_batch_does_not_read_or_rewrite_earlier_partitions(
    spark, store, tmp_path
):
    days = ["2024-01-31", "2024-03-01", "2024-03-01", "2024-03-02"]
    log_entries = make_log_entries(*(f"routy/{day}.csv" for day in days))
    store.write(LOAD_LOG, make_df(spark, SCHEMAS[LOAD_LOG], log_entries))
    rows_by_table = {
        LOAD_LOG: log_entries,
        NETWORK.table: [
            (None, "s", "x", None, None, str(n), None, None, n) for n in range(1, 5)
        ],
        SCRAPERS.table: [
            (None, "s", "x", None, str(n * n), None, n) for n in range(1, 5)
        ],
    }
    expected = {
        loads.LIVE_FILES: ("id", [1, 3, 4]),
        earnings.LIVE_EARNINGS: ("raw_earnings", [1, 3, 4]),
        deltas.LIVE_DELTAS: ("raw_earnings", [0, 9 - 1, 16 - 9]),
    }

    def check_stream(name: str) -> None:
        harness = StreamHarness(create_working_copy(store), tmp_path / name, name)
        for table in harness.tables:
            harness.add(table, rows_by_table[table][:2])
        initial_store = harness.run()
        tables = [
            initial_store.table(t)
            for t in (name, earnings.ENTRIES_TABLE, earnings.PER_FILE_TABLE)
            if t in initial_store
        ]
        january_folders = [
            folder
            for table in tables
            for folder in table.folders
            if "=2024-01" in folder
        ]
        for table in harness.tables:
            harness.add(table, rows_by_table[table][2:])
        with unreadable(january_folders):
            updated_store = harness.run()
        column, expected_values = expected[name]
        assert january_folders[0] in updated_store.table(name).folders
        assert to_multiset(updated_store.read(name).select(column)) == to_multiset(
            zip(expected_values)
        )

    run_concurrently(spark, {name: partial(check_stream, name) for name in expected})


def test_ingests_files_exactly_once_and_uses_latest_delivery(store, tmp_path):
    def make_delivery(day: int, content: str, path: str = "voluum/2024-03-01.csv"):
        return path, datetime(2024, 3, day), content

    harness = StreamHarness(store, tmp_path, RECEIPTS_TABLE)
    harness.add(
        LANDING_ARCHIVE, [make_delivery(4, "h\n,b,4\n"), make_delivery(3, "h\n,b,3\n")]
    )
    harness.run(stop="after")
    # Synthetic inputs: a stale delivery, a malformed CSV, and a file in the landing root.
    malformed = make_delivery(5, 'h\n"', "voluum/cut.csv")
    ignored = make_delivery(5, "h\n", "manual.csv")
    harness.add(LANDING_ARCHIVE, [make_delivery(2, "h\n,b,2\n"), malformed, ignored])
    store = harness.run()

    assert [row.clicks for row in Views(store)["clean_voluum"].collect()] == [4]
    assert to_multiset(store.read(RECEIPTS_TABLE).select("status")) == {
        ("loaded",): 2,
        ("refused",): 1,
    }


def test_stream_rebuilds_when_load_log_or_partition_layout_changes(
    spark, store, tmp_path
):
    harness = StreamHarness(store, tmp_path, deltas.LIVE_DELTAS)
    harness.add(SCRAPERS.table, [("2024-03-05", "s", "x", None, "90", "1", 1)])
    harness.add(SCRAPERS.table, [("2024-03-05", "s", "x", None, "9", "1", 2)])
    for version_count, expected_total in ((1, 90), (2, 9)):
        log_entries = make_log_entries(*["scrapers/a.csv"] * version_count)
        store.write(LOAD_LOG, make_df(spark, SCHEMAS[LOAD_LOG], log_entries))
        assert to_multiset(
            harness.run().read(deltas.LIVE_DELTAS).select("total_earnings")
        ) == {(expected_total,): 1}

    readings_df = TableFolder(spark, str(tmp_path)).stream(SCRAPERS.table)
    run_available_now(deltas.maintain_scraper_deltas(store, readings_df, layout=BY_DAY))
    assert store.table(deltas.LIVE_DELTAS).partitions == {"2024-03-05"}
