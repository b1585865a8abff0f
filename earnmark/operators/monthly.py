"""Monthly commission per operator. Deals apply per source, so commission here equals earnings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from earnmark.datasets import SCRAPERS, Dataset
from earnmark.operators.frames import MONTH, aggregate, union_by_name
from earnmark.operators.mappings import expand_operator_mappings

OPERATOR_MONTH_KEYS = ["month", "operator"]


def monthly_amounts(
    rows: DataFrame, feed: Dataset, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``amount`` per month and raw operator name: the event sum or maximum running total.

    The result is small, so a new operator mapping can be applied without rescanning the feed.
    """
    amount_expr = (
        "bigint(max(total_earnings))" if feed == SCRAPERS else "sum(raw_earnings)"
    )
    return aggregate(
        rows, [*by, MONTH, "operator"], amount=amount_expr, row_count="count(*)"
    )


def combine_monthly_amounts(partial_amounts: DataFrame, feed: Dataset) -> DataFrame:
    """Merge partial ``monthly_amounts`` aggregates into the result for the whole feed."""
    amount_expr = "max(amount)" if feed == SCRAPERS else "sum(amount)"
    return aggregate(
        partial_amounts,
        OPERATOR_MONTH_KEYS,
        amount=amount_expr,
        row_count="sum(row_count)",
    )


def reported_per_operator(
    operator_mapping: DataFrame, *amounts: DataFrame
) -> DataFrame:
    """Sum event amounts per month and mapped operator, weighted by the mapping match count."""
    mapped = expand_operator_mappings(union_by_name(amounts), operator_mapping)
    return aggregate(mapped, OPERATOR_MONTH_KEYS, commission="sum(amount * matches)")


def scraped_per_operator(operator_mapping: DataFrame, amounts: DataFrame) -> DataFrame:
    """Return the change in each mapped operator's maximum total since its last observed month."""
    mapped = expand_operator_mappings(amounts, operator_mapping)
    peaks = aggregate(mapped, OPERATOR_MONTH_KEYS, peak="max(amount)")
    previous_peak = "lag(peak) OVER (PARTITION BY operator ORDER BY month)"
    return peaks.selectExpr(
        *OPERATOR_MONTH_KEYS, f"peak - coalesce({previous_peak}, 0) AS commission"
    )
