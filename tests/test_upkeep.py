"""Test upserts, purges, rollbacks, compaction and publishing. All deliveries are synthetic."""

import uuid
from datetime import date, datetime, timezone
from functools import partial

import pyarrow.parquet as pq
import pytest

from earnmark.datasets import CLICKS, LOAD_LOG, MANUAL, NETWORK
from earnmark.plans import incremental, maintenance, publish
from earnmark.plans.models import Views
from earnmark.plans.partitions import PartitionedTable
from earnmark.queries.inputs import CALENDAR, open_copy
from earnmark.queries.upkeep import reclaim_replaced_tables
from earnmark.session import run_concurrently
from earnmark.sources.tables import Table
from tests.support import (
    make_arrow_table,
    assert_matches_sql_definition,
    to_multiset,
    make_df,
    make_log_entries,
    reference_parse_csv,
    session_settings,
    write_tables,
)

UPSERTS = {
    "reported_commission_per_source": incremental.REPORTED_COMMISSION,
    "scraped_commission_per_source": incremental.SCRAPED_COMMISSION,
    "reported_commission_per_operator": incremental.OPERATOR_COMMISSION,
}


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def stop(*args):
    raise KeyboardInterrupt


def test_upserts_with_out_of_order_cutoffs_match_full_rebuild(spark, awkward):
    def check_upsert(name: str) -> None:
        store = open_copy(spark, awkward)
        model = UPSERTS[name]
        for cutoff in (datetime(2024, 3, 1), datetime(2024, 1, 16), None):
            result_df = incremental.apply_loads(store, model, CALENDAR, cutoff)
        assert_matches_sql_definition(result_df, awkward, name)

        upserted_table = store.table(model.name)
        incremental.apply_loads(store, model, CALENDAR)
        assert store.table(model.name) == upserted_table, name

    run_concurrently(spark, {name: partial(check_upsert, name) for name in UPSERTS})


def test_purge_deletes_only_superseded_rows_and_is_idempotent(spark, awkward):
    store = open_copy(spark, awkward)
    raw_rows = store.read(NETWORK.table).collect()
    clean_rows = to_multiset(Views(store)["clean_routy"])
    deleted_ids = {
        row.id for row in maintenance.purge_superseded(store, utc_now()).collect()
    }

    assert deleted_ids and deleted_ids.isdisjoint(
        row.id for row in store.read(LOAD_LOG).collect()
    )
    assert to_multiset(store.read(NETWORK.table)) == to_multiset(
        row for row in raw_rows if row.file_id not in deleted_ids
    )
    assert to_multiset(Views(store)["clean_routy"]) == clean_rows
    assert maintenance.purge_superseded(store, utc_now()).count() == 0


def test_purge_handles_external_files_with_special_characters_in_paths(spark, tmp_path):
    folder = write_tables(
        tmp_path / "old tables", file_load_log=make_log_entries(*["voluum/a.csv"] * 2)
    )
    clicks_dir = tmp_path / "100% clicks"
    schema = CLICKS.schema
    clicks_dir.mkdir()
    for file_id in (1, 2):
        arrow_table = make_arrow_table(schema, [(None, "a", "1", file_id)])
        pq.write_table(arrow_table, clicks_dir / f"{uuid.uuid4().hex}-0.parquet")
    store = open_copy(spark, folder)
    store.commit({CLICKS.table: Table(schema, [f"file:{clicks_dir}"])})
    maintenance.purge_superseded(store, utc_now())
    assert [row.file_id for row in store.read(CLICKS.table).collect()] == [2]
    assert (
        sum("100% clicks/" in path for path in store.table(CLICKS.table).folders) == 1
    )
    assert not store.reclaim()[CLICKS.table] and len(list(clicks_dir.iterdir())) == 2


def test_compaction_preserves_all_rows(spark, awkward):
    store = open_copy(spark, awkward)
    original_rows = to_multiset(store.read(NETWORK.table))
    for _ in range(2):
        maintenance.compact(store, NETWORK)
        assert to_multiset(store.read(NETWORK.table)) == original_rows
    month_partitions = store.table(NETWORK.table).partitions
    assert len(store.read(NETWORK.table).inputFiles()) == len(month_partitions) == 4
    compacted_bytes = store.bytes_of(store.table(NETWORK.table).folders)

    deleted_ids = {
        row.id for row in maintenance.purge_superseded(store, utc_now()).collect()
    }
    remaining_rows = [
        row for row in original_rows.elements() if row[-1] not in deleted_ids
    ]
    assert to_multiset(store.read(NETWORK.table)) == to_multiset(remaining_rows)
    assert store.table(NETWORK.table).partitions <= month_partitions
    assert (
        store.reclaim()[NETWORK.table]
        > compacted_bytes
        > store.bytes_of([f"{store.root}/{NETWORK.table}"])
    )
    assert to_multiset(store.read(NETWORK.table)) == to_multiset(remaining_rows)


def test_consolidation_merges_folders_and_rejects_partitioned_tables(spark, store):
    for _ in range(3):
        store.commit(
            {
                "numbers": store.appended(
                    "numbers", store.stage("numbers", spark.range(2))
                )
            }
        )
    original_table = store.table("numbers")
    maintenance.consolidate(store, "numbers")
    merged_table = store.table("numbers")
    assert (len(merged_table.folders), merged_table.version) == (
        1,
        original_table.version,
    )
    assert to_multiset(merged_table.read(spark)) == to_multiset(
        original_table.read(spark)
    )

    store.commit(
        {"numbers": PartitionedTable(store, "numbers", "id").stage(spark.range(2))}
    )
    with pytest.raises(ValueError, match="one folder per partition"):
        maintenance.consolidate(store, "numbers")


def test_compaction_is_not_committed_if_rows_change(spark, awkward, monkeypatch):
    store = open_copy(spark, awkward)
    original_table = store.table(NETWORK.table)
    original_stage = store.stage

    def stage_with_nulls_filled(name, df, **options):
        return original_stage(name, df.fillna(""), **options)

    monkeypatch.setattr(store, "stage", stage_with_nulls_filled)
    with pytest.raises(RuntimeError, match="would change its rows"):
        maintenance.compact(store, NETWORK)
    assert store.table(NETWORK.table) == original_table


def test_statement_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    schema = "month date, marketing_source string, formula string"
    names = [None, "", " padded ", 'a "b", c', "two\nlines", "c\rr", "cr\r\nlf"]
    names += ["back\\slash\\", "#é\U0001f600", '""', '"']
    old_rows = [
        (date(2024, month, 1), f"old {n}", None) for month in (1, 3) for n in range(3)
    ]
    (tmp_path / "notes.txt").write_text("not ours")
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        publish.export_statements(make_df(spark, schema, old_rows), str(tmp_path))
    new_rows = [
        (date(2024, month, 1), name, name) for month in (1, 2) for name in names
    ]
    folders = publish.export_statements(make_df(spark, schema, new_rows), str(tmp_path))

    exported_rows = [
        (file.parent.name, *record)
        for file in tmp_path.rglob("*.csv")
        for record in reference_parse_csv(file.read_bytes().decode(), width=3)
    ]
    assert to_multiset(exported_rows) == to_multiset(
        (f"period={month}", str(month), *rest) for month, *rest in new_rows
    )
    assert (
        list(folders) == ["2024-01-01", "2024-02-01"]
        and (tmp_path / "notes.txt").exists()
    )
    assert spark.read.csv(f"{tmp_path}/period=2024-03-01", header=True).isEmpty()
    assert not spark.read.csv(folders["2024-01-01"], header=True).isEmpty()
