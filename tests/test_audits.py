"""Test audit queries on small synthetic inputs against hand-calculated results."""

from datetime import date

from earnmark.operators.calendar import Calendar
from earnmark.queries import audits, finance
from tests.support import to_multiset, make_log_entries, write_tables

MARCH = Calendar(date(2024, 3, 1), date(2024, 3, 31))


def test_counts_raw_rows_without_load_log_entry(spark, tmp_path):
    clicks = [(None, "b", "1", file_id) for file_id in (1, 7, 7)]
    folder = write_tables(
        tmp_path, file_load_log=make_log_entries("voluum/a.csv"), raw_voluum=clicks
    )
    assert to_multiset(audits.unlogged_raw_rows(spark, folder)) == to_multiset(
        [("voluum", 7, 2)]
    )


def test_duplicate_load_is_double_counted_only_with_different_file_name(
    spark, tmp_path
):
    log = make_log_entries(
        "voluum/a.csv", "voluum/a.csv", "voluum/b.csv", "voluum/c.csv"
    )
    contents = {1: "12", 2: "21", 3: "12", 4: "122"}
    clicks = [
        (None, "b", n, file_id)
        for file_id, click_counts in contents.items()
        for n in click_counts
    ]
    folder = write_tables(tmp_path, file_load_log=log, raw_voluum=clicks)
    actual = audits.repeated_deliveries(spark, folder).select(
        "id", "original_id", "counts_again"
    )
    assert to_multiset(actual) == to_multiset([(2, 1, False), (3, 1, True)])


def test_flags_only_previously_regular_sources_as_inactive(spark, tmp_path):
    active_days = {
        "stopped": range(1, 15),
        "still there": range(1, 30),
        "occasional": range(1, 4),
    }
    events = [
        (f"2024-03-{day}", s, "x", "1", None, None, 1)
        for s in active_days
        for day in active_days[s]
    ]
    folder = write_tables(
        tmp_path, file_load_log=make_log_entries("manual/a.csv"), raw_manual=events
    )
    expected = ("manual", "stopped", 14, date(2024, 3, 14), 1, 17)
    assert to_multiset(audits.silent_sources(spark, folder, MARCH)) == to_multiset(
        [expected]
    )


def test_join_fanout_from_two_brands_double_counts_source_earnings(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        file_load_log=make_log_entries(
            "routy/a.csv", "voluum/a.csv", "voluum_mapper.csv", "deals.csv"
        ),
        raw_routy=[("2024-03-05", "s", "x", None, None, "100", "1", "0", 1)],
        raw_voluum=[("2024-03-05", "one", "3", 2), ("2024-03-05", "other", "4", 2)],
        raw_voluum_mapper=[("one", "s", 3), ("other", "s", 3)],
        raw_deals=[("Default", None, "raw_earnings + clicks", 4)],
    )
    expected = (date(2024, 3, 1), "s", 207, 107, 100)
    assert to_multiset(
        finance.click_fanout_overpayment(spark, folder, MARCH)
    ) == to_multiset([expected])
