"""Join reported and scraped commission and compute their total.

``sol_1_commission`` is the reported side and ``sol_2_commission`` the scraped one. All functions
have full outer join semantics: unmatched rows are kept, and null keys never match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from earnmark.operators.frames import aggregate, union_by_name, with_columns

COMMISSION_COLUMNS = ("sol_1_commission", "sol_2_commission")


def reconcile(
    reported: DataFrame, scraped: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join reported and scraped commission, each with one row per key."""
    left = reported.selectExpr(*keys, "commission AS sol_1_commission")
    right = scraped.selectExpr(*keys, "commission AS sol_2_commission")
    return left.join(right, list(keys), "full").selectExpr(
        *keys, *COMMISSION_COLUMNS, total_commission_sql(keys)
    )


def reconcile_summed(
    reported: DataFrame, counted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return per-key sums over the one-to-many join of reported and ``counted`` scraped rows.

    The scraped side is pre-aggregated, so the join only ever processes one row per key.
    """
    left = reported.selectExpr(*keys, "commission")
    right = aggregate(
        counted, keys, sol_2_commission="sum(commission * copies)", pairs="sum(copies)"
    )
    joined = left.join(right, list(keys), "full")
    summed = with_columns(joined, sol_1_commission="commission * coalesce(pairs, 1)")
    return summed.selectExpr(*keys, *COMMISSION_COLUMNS, total_commission_sql(keys))


def reconcile_repeated(
    reported: DataFrame,
    scraped: DataFrame,
    keys: Sequence[str],
    shared: Sequence[str] = (),
) -> DataFrame:
    """Join two materialized inputs, where the scraped one may have any number of rows per key.

    Spark can split a skewed key in a left join but not in a full join, so this uses a left join
    and unions in the unmatched reported rows. ``shared`` columns agree on both sides and are kept.
    """
    left = reported.selectExpr(*keys, *shared, "commission")
    right = scraped.selectExpr(*keys, *shared, "commission AS sol_2_commission")
    # Filter out null keys so both joins read identical reported rows and reuse one shuffle.
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    joined = right.join(left.filter(keys_not_null).drop(*shared), list(keys), "left")
    unmatched = left.filter(keys_not_null).join(
        right.selectExpr(*keys).distinct(), list(keys), "anti"
    )
    rows = union_by_name([joined, unmatched, left.filter(f"NOT ({keys_not_null})")])
    rows = rows.withColumnRenamed("commission", "sol_1_commission")
    return rows.selectExpr(
        *keys, *shared, *COMMISSION_COLUMNS, total_commission_sql(keys)
    )


def total_commission_sql(keys: Sequence[str]) -> str:
    """Build SQL for ``total_commission``. A 64-bit overflow fails the job and reports the keys."""
    total_expr = "try_add(coalesce(sol_1_commission, 0), coalesce(sol_2_commission, 0))"
    row_format = ", ".join(f"{name} %s" for name in [*keys, *COMMISSION_COLUMNS])
    format_args = ", ".join(f"string({name})" for name in [*keys, *COMMISSION_COLUMNS])
    message = (
        f"the total commission overflows for {row_format}; correct the deal in force"
    )
    return f"coalesce({total_expr}, raise_error(printf('{message}', {format_args}))) AS total_commission"
