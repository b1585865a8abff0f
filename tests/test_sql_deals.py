"""Check deals written as SQL expressions against manually calculated commissions."""

from datetime import date

import pytest
from earnmark.queries import finance
from tests.support import to_multiset, run_sql_definition, make_df, get_sample_data_dir

DAILY_METRICS_SCHEMA = (
    "date date, marketing_source string, "
    "raw_earnings bigint, visits bigint, signups bigint, clicks bigint"
)
TIER_WHEN_CLAUSES = " ".join(
    f"WHEN raw_earnings > {n} THEN raw_earnings*0.{n:03}" for n in range(500, 0, -1)
)

# Expected commission on Saturday 2024-03-02, for earnings of 101, 4 visits, null signups and
# 7 clicks. Tuples hold the (reported, scraped) commissions.
EXPECTED_COMMISSION_BY_FORMULA = {
    "total commision= raw_earnings * 0.35": 35.35,
    "raw_earnings * .5 + 1": 51.5,
    "raw_earnings*0.33333333333": 33.66666666633,
    "raw_earnings*0.5" + "0" * 50 + "1": 50.5,
    "1000000*raw_earnings*0.50000000000*0.50000000000*0.50000000000": 12_625_000,
    "floor(100*0.29)": 29,
    "raw_earnings / 8": (12.625, 12),
    "least(raw_earnings/8, 500)": (12.625, 12),
    "raw_earnings / 8.0": 12.625,
    "clicks/2 + 10 * (-clicks/2) + 100 + clicks % 4": 76,
    "floor(7.5)/2 + abs(7)/2 + 7/2/2.0": 8,
    "21 / CASE clicks/2 WHEN 3 THEN 5/2 WHEN 0.5 THEN NULL ELSE 1 END": 10,
    "21 / CASE WHEN visits > 0 THEN 2 ELSE 0.5 END": 10.5,
    "0.5" + " + visits*0.5 - 1" * 1000: 1000.5,
    "if(1" + " - 1" * 60 + " < 0" + " + 1" * 60 + ", 1" + " + 1" * 60 + ", 0)": 61,
    "abs(" * 45 + "visits" + " + 1)" * 45: 49,
    "(" * 3000 + "1.5" + ")" * 3000: 1.5,
    "2 * ((((1 + 2)) * 3) + 4)": 26,
    f"CASE {TIER_WHEN_CLAUSES} END": 10.1,
    "LEAST(raw_earnings, 80)": 80,
    "round(raw_earnings / 3.0,  1)": 33.7,
    "round(raw_earnings * 0.45, -1)": 50,
    "round(raw_earnings * 0.5, 10) + round(2.5)": 53.5,
    "cast(raw_earnings*0.35 as int)": 35,
    "cast(raw_earnings*0.333 as decimal(12, 2))": 33.63,
    "extract(month from date)": 3,
    "if(date_trunc('month', date) = DATE '2024-03-01', 7, 9)": 7,
    "if(date + interval 30 day = DATE '2024-04-02' - INTERVAL '1' DAY, 7, 9)": 7,
    "if(date >= '2024-03-03', 7, 9)": 9,
    "if(weekday(date) IN (5, 6), raw_earnings * 2, raw_earnings)": 202,
    "ifnull(signups, 3)": 3,
    "length('No #1? it''s 1/2 -- select;')": 26,
    "if(marketing_source LIKE 'source %', 1, 22)": 1,
    "1.5 -- 2": 1.5,
    "1 /* 2 */ +\n1": 2,
    "2000000000 * 2000000000 * 20": 8e19,
    "visits - 10.5": 0,
    "1.5 * visits / 0": 101,
    "coalesce(visits % 0, 1 / 0, 6)": 6,
    "sqrt(-visits)": 101,
    "999999999999999999 * 999999999999999999 * 999999999999999999 * 1.5": 101,
}

# Synthetic malicious and malformed formulas. Their sources fall back to the default deal.
REJECTED_FORMULAS = [
    *(
        "length(reflect('java.lang.System', 'exit', 1))",
        "(select 1)",
        "1; select 2",
        "rand()",
    ),
    *(
        "length(try_reflect('java.lang.System', 'exit', 1))",
        "if(1 IN (select 1), 1, 2)",
    ),
    *(
        "sum(visits)",
        "lag(visits) over (order by date)",
        "explode(array(1))",
        "count(*)",
    ),
    *(
        "(visits",
        "1) + (2",
        "1, 2",
        "visits clicks",
        "1 AS one",
        "abs 5",
        "deposits * 2",
    ),
    *(
        "visits > 1",
        "date",
        "'1'",
        "*",
        "",
        " ",
        "-- 1",
        None,
        "(" * 3000,
        "size(_literals)",
    ),
    *(
        "year(current_date)",
        "unix_timestamp()",
        "day(DATE 'today')",
        "day(DATE '2024-13-01')",
    ),
    *("length(current_user())", "length(version())", "coalesce(raise_error('x'), 1)"),
    *(
        "if(marketing_source LIKE 'a\\', 1, 2)",
        "spark_partition_id()",
        "1 + ?",
        "0.5 *",
    ),
]


def create_single_day_df(spark, sources):
    return make_df(
        spark,
        DAILY_METRICS_SCHEMA,
        [(date(2024, 3, 2), source, 101, 4, None, 7) for source in sources],
    )


def test_sample_deals_price_every_row_and_revenue_shares_match_duckdb(spark):
    data_dir = get_sample_data_dir("sf0.001")
    rows = finance.total_commission_with_sql_formulas(spark, data_dir).collect()
    select_list = (
        "date, marketing_source, sol_1_commission IS NULL, sol_2_commission IS NULL"
    )
    expected = run_sql_definition(
        data_dir, "total_commission_per_source", f"SELECT {select_list} FROM defined"
    )
    assert to_multiset(
        (*row[:2], row[4] is None, row[5] is None) for row in rows
    ) == to_multiset(expected)
    revenue_share_query = """SELECT date, marketing_source, deal_id,
            greatest(raw_earnings * split_part(comments, '*', 2)::DECIMAL(9, 4), 0)::DOUBLE
        FROM defined JOIN sql_deals USING (marketing_source)
        WHERE comments SIMILAR TO 'total commision= raw_earnings[*]0[.][0-9]+'
            AND raw_earnings IS NOT NULL"""
    commission_by_key = {row[:3]: row.sol_1_commission for row in rows}
    expected = run_sql_definition(
        data_dir, "merged_daily_per_source", revenue_share_query
    )
    matched_rows = [row for row in expected if row[:3] in commission_by_key]
    assert matched_rows and all(
        commission_by_key[row[:3]] == pytest.approx(row[3]) for row in matched_rows
    )
