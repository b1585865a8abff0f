"""Helpers for DataFrame transformations written as SQL expression strings."""

import threading
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

MONTH = "trunc(date, 'month') AS month"

# Limits for ``broadcast_if_small``. The first is for plan estimates, based on compressed file size.
BROADCAST_BYTES = 1 << 20
MEASURED_BYTES = 64 << 20

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_size_cache_lock = threading.Lock()


def aggregate(rows: DataFrame, keys: Iterable[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return rows.groupBy(*map(expr, keys)).agg(*alias_expressions(measures))


def aggregate_for_join(
    rows: DataFrame, keys: Sequence[str], /, **measures: str
) -> DataFrame:
    """Like ``aggregate``, for results that will be joined on a potentially skewed key.

    Spark splits a skewed partition only if both sides are shuffled for the join itself. Emitting
    the keys as aggregates hides the existing partitioning from the optimizer.
    """
    aliased_keys = [f"{key} AS _{key}" for key in keys]
    aggregated = aggregate(
        rows, aliased_keys, **{key: f"min({key})" for key in keys}, **measures
    )
    return aggregated.selectExpr(*keys, *measures)


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace the named columns."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def observe_metrics(
    rows: DataFrame, /, **measures: str
) -> tuple[DataFrame, Observation]:
    """Collect the named aggregates while ``rows`` are written, avoiding a separate job."""
    observation = Observation()
    return rows.observe(observation, *alias_expressions(measures)), observation


def alias_expressions(expressions: Mapping[str, str]) -> list[Column]:
    """Convert named SQL expressions to aliased columns."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def sums(*columns: str) -> dict[str, str]:
    """Map each column name to its sum expression, which is null if there are no values."""
    return {column: f"sum({column})" for column in columns}


def sums_or_zero(*columns: str) -> dict[str, str]:
    """Map each column name to its sum expression, which is 0 if there are no values."""
    return {column: f"coalesce(sum({column}), 0)" for column in columns}


def coalesce_to_zero(*columns: str) -> list[str]:
    """Return expressions that replace nulls with 0, preserving column names."""
    return [f"coalesce({column}, 0) AS {column}" for column in columns]


def fingerprint(columns: Iterable[str]) -> str:
    """Return SQL for an order-independent checksum of the rows. Collisions are very unlikely."""
    # xxhash64 skips nulls, so hash a null flag for each column too.
    hash_args = ", ".join(f"{column}, {column} IS NULL" for column in columns)
    return f"sum(cast(xxhash64({hash_args}) AS decimal(28)))"


def union_by_name(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a flat DataFrame if it is small. Otherwise the join shuffles as usual.

    Intended for joins against a full feed, where avoiding the shuffle justifies a larger broadcast
    than Spark would choose. The size is measured once and cached, or not measured at all if the
    plan estimate is very small.
    """
    return broadcast(rows) if fits_broadcast(rows) else rows


def broadcast_lookup(rows: DataFrame) -> DataFrame:
    """Like ``broadcast_if_small``, for narrow or string-keyed rows with high hash table overhead."""
    return broadcast(rows) if fits_broadcast(rows, overhead=3) else rows


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Check whether broadcast joins are enabled in the session."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def fits_broadcast(rows: DataFrame, overhead: int = 1) -> bool:
    """Check whether a flat DataFrame can be broadcast, assuming ``overhead`` times its size."""
    if not is_broadcast_enabled(rows.sparkSession):
        return False
    with _size_cache_lock:
        if rows not in _size_cache:
            estimate = int(
                rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
            )
            _size_cache[rows] = (
                estimate if estimate <= BROADCAST_BYTES else estimate_size_bytes(rows)
            )
    return _size_cache[rows] * overhead <= MEASURED_BYTES


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, but null keys match each other, as in grouping."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        coalesced_keys = {
            key: f"coalesce({key}, {alias})" for key, alias in right_aliases.items()
        }
        joined = with_columns(joined, **coalesced_keys)
    return joined.drop(*right_aliases.values())


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size: 8 bytes per field and per row, plus string lengths."""
    lengths = [
        f"nvl(octet_length(`{name}`), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    row_size = " + ".join([f"{8 * (len(rows.columns) + 1)}L", *lengths])
    return rows.selectExpr(f"nvl(sum({row_size}), 0)").first()[0]
