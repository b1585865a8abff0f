"""Shuffle and write behaviour of a refresh when tables exceed the auto-broadcast threshold."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from earnmark.datasets import MANUAL
from earnmark.operators import copies, frames
from earnmark.operators.deals import DealResolver
from earnmark.operators.reconcile import reconcile_repeated
from earnmark.plans import ranges
from earnmark.plans.refresh import refresh
from earnmark.queries.inputs import open_copy
from earnmark.session import checkpoint
from earnmark.sources.tables import Table
from tests.support import (
    make_arrow_table,
    to_multiset,
    executed_plans,
    make_df,
    make_log_entries,
    session_settings,
    write_tables,
)


@pytest.fixture(autouse=True)
def large_tables(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


def find_write_plans(table: str, plans: list[str]) -> list[str]:
    write_plans = [
        plan for plan in plans if re.search(rf"Arguments: file:[^,]*/{table}/", plan)
    ]
    assert write_plans
    return write_plans


def test_partitioned_table_is_smaller_than_plain_parquet(spark, store):
    df = spark.range(20_000).selectExpr(
        "'source ' || hash(id) AS name", "'all' AS part"
    )
    plain = store.stage("plain", df.drop("part"))
    partitioned = store.stage("packed", df, "part")
    assert store.bytes_of(partitioned.folders) < 0.75 * store.bytes_of(plain.folders)
    assert to_multiset(partitioned.read(spark)) == to_multiset(plain.read(spark))


def test_pricing_and_row_expansion_do_not_shuffle(spark):
    schema = "marketing_source string, deal string, calc_formula string, usable boolean"
    resolver = DealResolver(
        make_df(spark, schema, [("1", None, "raw_earnings*3", True)])
    )
    daily_df = spark.range(0, 60, numPartitions=4).selectExpr(
        "string(id % 5) AS marketing_source",
        "id AS raw_earnings",
        "1 + id % 2 AS copies",
        "spark_partition_id() AS task",
    )
    expanded_df = copies.spell_out(resolver.with_commission(daily_df))
    assert to_multiset(
        expanded_df.selectExpr("commission", "task = spark_partition_id()")
    ) == to_multiset(
        (3 * n if n % 5 == 1 else n, True) for n in range(60) for _ in range(1 + n % 2)
    )


def store_with_a_long_log(spark, tmp_path, monkeypatch):
    """Build a store whose active loads (2 to 9) do not fit in a single broadcast.

    Each load includes one synthetic malformed row.
    """
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 1)
    monkeypatch.setattr(frames, "MEASURED_BYTES", 350)
    monkeypatch.setattr(ranges, "RANGE_BYTES", 250)
    load_log = make_log_entries(*(f"manual/{n % 8}.csv" for n in range(9)))
    store = open_copy(spark, write_tables(tmp_path / "tables", file_load_log=load_log))
    (loads_dir := tmp_path / "loads").mkdir()
    for n in range(1, 11):
        rows = [
            ("2024-03-08", "s", "x", earnings, "1", "1", n)
            for earnings in (str(n), "?")
        ]
        pq.write_table(
            make_arrow_table(MANUAL.schema, rows), loads_dir / f"{n}.parquet"
        )
    store.commit({MANUAL.table: Table(MANUAL.schema, [f"file:{loads_dir}"])})
    return store


@pytest.mark.parametrize("max_reads, shuffled", [(3, [False, False]), (0, [True])])
def test_large_load_log_is_joined_one_range_at_a_time(
    spark, tmp_path, monkeypatch, max_reads, shuffled
):
    store = store_with_a_long_log(spark, tmp_path, monkeypatch)
    monkeypatch.setattr(ranges, "MAX_READS", max_reads)
    with executed_plans(spark) as plans:
        assert refresh(store, ["clean_manual"], by_month=True).rejected_rows == {
            "manual": 8
        }
    assert [
        "SortMergeJoin" in plan for plan in find_write_plans("clean_manual", plans)
    ] == shuffled
    clean_df = store.read("clean_manual").select("file_id", "raw_earnings")
    assert to_multiset(clean_df) == to_multiset((n, n) for n in range(2, 10))


def test_reconciliation_shuffles_reported_side_once(spark, capsys):
    reported_df, scraped_df = (
        checkpoint(make_df(spark, "key string, commission bigint", rows))
        for rows in (
            [("a", 1), ("b", 2), (None, 3)],
            [("a", 10), ("a", 20), (None, 30)],
        )
    )
    total_df = reconcile_repeated(reported_df, scraped_df, ["key"])
    unmatched = [("b", 2, None, 2), (None, 3, None, 3), (None, None, 30, 30)]
    assert to_multiset(total_df.collect()) == to_multiset(
        [("a", 1, 10, 11), ("a", 1, 20, 21), *unmatched]
    )
    total_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


@pytest.mark.parametrize(
    "table, column, values",
    [
        ("clean_manual", "raw_earnings", range(2, 10)),
        ("monthly_manual", "amount", [44]),
    ],
)
def test_single_build_also_splits_join_into_ranges(
    spark, tmp_path, monkeypatch, table, column, values
):
    store = store_with_a_long_log(spark, tmp_path, monkeypatch)
    with executed_plans(spark) as plans:
        assert refresh(store, [table]).rejected_rows == {"manual": 8}
    assert not any("SortMergeJoin" in plan for plan in find_write_plans(table, plans))
    assert to_multiset(store.read(table).select(column)) == to_multiset(
        [value] for value in values
    )
