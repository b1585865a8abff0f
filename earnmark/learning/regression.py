"""Estimate each operator's earnings per visit and per signup by ordinary least squares.

Spark aggregates each operator's rows into ten exact sums, from which the fit is solved in integer
arithmetic. The result is therefore independent of row order, and exact collinearity is
distinguished from near collinearity, which floating point cannot do.
"""

import math
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from earnmark.operators.frames import aggregate

# Pickle the solver by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIT_COLUMNS = ("intercept", "per_visit", "per_signup", "rmse")


def fit_rates(network_df: DataFrame, min_rows: int = 30) -> DataFrame:
    """Fit ``raw_earnings = intercept + per_visit * visits + per_signup * signups`` per operator.

    The fit columns are null when there is no unique solution.
    """
    valid_df = network_df.dropna(
        subset=["operator", "raw_earnings", "visits", "signups"]
    )
    # (visits, signups) has low cardinality, so pre-aggregate by it before computing most sums.
    grouped_df = aggregate(
        valid_df,
        ["operator", "bigint(visits) AS v", "bigint(signups) AS s"],
        n="cast(count(*) AS decimal(18))",
        e="cast(sum(raw_earnings) AS decimal(19))",
        ee="sum(cast(bigint(raw_earnings) * raw_earnings AS decimal(28)))",
    )
    moments_df = aggregate(
        grouped_df,
        ["operator"],
        row_count="bigint(sum(n))",
        v="sum(n * v)",
        s="sum(n * s)",
        e="sum(e)",
        vv="sum(n * (v * v))",
        vs="sum(n * (v * s))",
        ss="sum(n * (s * s))",
        ve="sum(e * v)",
        se="sum(e * s)",
        ee="sum(ee)",
    ).filter(f"row_count >= {min_rows}")
    fit_schema = ", ".join(f"{name} double" for name in _FIT_COLUMNS)
    return moments_df.mapInArrow(
        _solve_batches, f"operator string, row_count bigint, {fit_schema}"
    )


def _solve_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        moments = batch.drop_columns("operator").to_pylist()
        fits = [_solve_normal_equations(*map(int, row.values())) for row in moments]
        result = batch.select(["operator", "row_count"])
        for index, name in enumerate(_FIT_COLUMNS):
            values = [fit[index] if fit else None for fit in fits]
            result = result.append_column(name, pa.array(values, pa.float64()))
        yield result


def _solve_normal_equations(
    n, v, s, e, vv, vs, ss, ve, se, ee
) -> tuple[float, ...] | None:
    """Apply Cramer's rule to sums of visits (v), signups (s), earnings (e) and their products."""
    vv = n * vv - v * v
    vs = n * vs - v * s
    ss = n * ss - s * s
    ve = n * ve - v * e
    se = n * se - s * e
    ee = n * ee - e * e
    determinant = vv * ss - vs * vs
    if determinant == 0:
        return None
    visit_det = ve * ss - se * vs
    signup_det = se * vv - ve * vs
    return (
        (e * determinant - visit_det * v - signup_det * s) / (n * determinant),
        visit_det / determinant,
        signup_det / determinant,
        math.sqrt(
            (ee * determinant - visit_det * ve - signup_det * se)
            / (n * n * determinant)
        ),
    )
