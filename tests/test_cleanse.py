"""Test date and integer parsing and the rejection of invalid rows. All values are synthetic."""

from datetime import date

import pytest

from earnmark.datasets import MANUAL
from earnmark.functions.text import date_of_file, read_date, read_integer
from earnmark.plans.refresh import refresh
from earnmark.queries.inputs import open_copy
from tests.support import (
    to_multiset,
    make_df,
    make_log_entries,
    session_settings,
    write_tables,
)

DAY = date(2024, 3, 8)
GOOD_DATES = [
    "2024-03-08",
    "2024/3/8",
    "  2024/03-08",
    "2024-03-08T25:61",
    "2024-3-8 00:00:5\n",
]
BAD_DATES = [
    *("", "NULL", "2024-03", "08.03.2024", "2023-02-29", "0000-01-01", "12024-03-08"),
    *(
        "+2024-03-08",
        "\t2024-03-08",
        "2024-03-08\n",
        "2024-03-081",
        "2024-03-08t00",
        "２０２４-03-08",
    ),
]
GOOD_INTEGERS = {
    "7": 7,
    " +7  ": 7,
    "-0": 0,
    "0" * 30 + "7": 7,
    "-2147483648": -(2**31),
}
BAD_INTEGERS = [
    "",
    " ",
    "-",
    "x",
    "NULL",
    "7.0",
    "1e3",
    "1 000",
    "\t7",
    "7\n",
    "４",
    "2147483648",
]


def parse_values(spark, parser, texts) -> dict:
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.selectExpr("text", parser("text")).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_and_integer_parsing_is_independent_of_ansi_mode(spark, ansi):
    dates = {**dict.fromkeys(GOOD_DATES, DAY), **dict.fromkeys([None, *BAD_DATES])}
    integers = {**GOOD_INTEGERS, **dict.fromkeys([None, *BAD_INTEGERS])}
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_values(spark, read_date, dates) == dates
        assert parse_values(spark, read_integer, integers) == integers


def test_parses_date_from_file_name(spark):
    dates_by_file_name = {
        "2024-03-08.csv": DAY,
        "2024-03-08 0211.csv.csv": DAY,
        "_2024-03-08.csv": None,
    }
    assert parse_values(spark, date_of_file, dates_by_file_name) == dates_by_file_name


@pytest.mark.parametrize(
    "table", [MANUAL.clean_table, MANUAL.monthly_table, MANUAL.rejected_table]
)
def test_each_rejected_row_is_stored_once_and_unchanged(spark, tmp_path, table):
    two_errors = ("soon", "s", "x", " 1.5", None, "1", 2)
    empty_number = ("2024-03-08", None, "x", "1", "", "1", 2)
    missing_date = (None, "s", "x", "1", "1", "1", 2)
    invalid_rows = [two_errors, two_errors, empty_number, missing_date]
    valid_row = ("2024-03-08", "s", "x", None, "1", "1", 2)
    folder = write_tables(
        tmp_path,
        file_load_log=make_log_entries("manual/march.csv", "manual/march.csv"),
        raw_manual=[(*two_errors[:-1], 1), valid_row, *invalid_rows],
    )
    store = open_copy(spark, folder)
    assert refresh(store, [table]).rejected_rows == {"manual": 4}
    assert to_multiset(
        store.read(MANUAL.rejected_table).select("original.*", "file_id")
    ) == to_multiset(invalid_rows)
