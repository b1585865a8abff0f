"""Approximate aggregations using sketches, whose size is fixed regardless of row count."""

from pyspark.sql import DataFrame

from earnmark.operators.frames import MONTH, aggregate, sums, with_columns

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard errors away.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Per-task frequent-item sketches are pre-aggregated into this many groups before the final merge.
_MERGE_GROUPS = 256


def build_source_sketches(df: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of sources per month and operator."""
    # Hash first: the sketch ignores empty strings, but an empty string is a valid source.
    sketch_expr = f"hll_sketch_agg(xxhash64(marketing_source), {_REGISTER_BITS})"
    non_null_df = df.filter("marketing_source IS NOT NULL")
    return aggregate(
        non_null_df, [MONTH, "operator"], row_count="count(*)", sketch=sketch_expr
    )


def estimate_distinct_sources(sketches_df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count and approximate distinct source count, grouped by ``keys``.

    Filter ``sketches_df`` first to restrict the estimate to a range of months.
    """
    estimate_expr = "hll_sketch_estimate(hll_union_agg(sketch))"
    return aggregate(sketches_df, keys, **sums("row_count"), sources=estimate_expr)


def estimate_earnings_quantiles(events_df: DataFrame) -> DataFrame:
    """Summarise earnings per month and operator.

    The count, minimum and maximum are exact; the ``QUANTILES`` are approximate.
    """
    probabilities = ", ".join(f"{probability}D" for probability in QUANTILES.values())
    summary_df = aggregate(
        events_df.filter("raw_earnings IS NOT NULL"),
        [MONTH, "operator"],
        row_count="count(*)",
        min_earnings="min(raw_earnings)",
        max_earnings="max(raw_earnings)",
        quantiles=f"percentile_approx(raw_earnings, array({probabilities}), {_QUANTILE_ACCURACY})",
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    return summary_df.selectExpr("*", *quantile_exprs).drop("quantiles")


def find_heavy_hitter_pairs(df: DataFrame, threshold_divisor: int = 1000) -> DataFrame:
    """Find (source, operator) pairs with at least ``total_rows / threshold_divisor`` rows.

    Runs in a single pass with ten counters per possible result. Counts are never underestimated
    and are overestimated by less than half the threshold, so there are no false negatives and
    no pair below half the threshold is returned.
    """
    pair_expr = (
        "coalesce(hex(marketing_source), '-') || ',' || coalesce(hex(operator), '-')"
    )
    capacity = 10 * threshold_divisor
    partial_df = aggregate(
        with_columns(
            df, pair=pair_expr, merge_group=f"spark_partition_id() % {_MERGE_GROUPS}"
        ),
        ["merge_group"],
        sketch=f"approx_top_k_accumulate(pair, {capacity})",
        total_rows="count(*)",
    )
    merged_df = aggregate(
        partial_df,
        ["true"],
        sketch=f"approx_top_k_combine(sketch, {capacity})",
        **sums("total_rows"),
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {2 * threshold_divisor}))"
    top_k_df = merged_df.selectExpr("total_rows", top_k_expr)
    return top_k_df.filter(f"count * {threshold_divisor} >= total_rows").selectExpr(
        "string(unhex(nullif(split_part(item, ',', 1), '-'))) AS marketing_source",
        "string(unhex(nullif(split_part(item, ',', 2), '-'))) AS operator",
        "count AS estimated_rows",
        "total_rows",
    )
