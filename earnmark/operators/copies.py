"""Weighted rows, where a ``copies`` column holds the number of identical rows represented.

The feeds have no primary keys, and duplicates of one row can dominate a table. Collapsing them
into a count before a join or window avoids skew. They are expanded again as the final step.
"""

from pyspark.sql import DataFrame

from earnmark.operators.frames import with_columns

# Maximum number of copies exploded from a single row.
LOT_SIZE = 1000


def row_weight_sql(rows: DataFrame) -> str:
    """Return SQL for each row's weight: ``copies`` if the column exists, otherwise 1."""
    return "copies" if "copies" in rows.columns else "1L"


def split_heavy_rows(counted: DataFrame) -> DataFrame:
    """Split each row into chunks of at most ``LOT_SIZE`` copies, identified by ``lot``."""
    chunks = with_columns(counted, lot=f"explode(sequence(0L, copies - 1, {LOT_SIZE}))")
    return with_columns(chunks, copies=f"least(copies - lot, {LOT_SIZE})")


def spell_out(counted: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times. Only rows over ``LOT_SIZE`` are shuffled to rebalance."""
    # The partition id is never negative. Checking it blocks predicate pushdown, so both branches
    # reuse the same upstream shuffles.
    is_large = f"if(spark_partition_id() >= 0, copies, 0) > {LOT_SIZE}"
    rebalanced = (
        split_heavy_rows(counted.filter(is_large)).hint("rebalance").drop("lot")
    )
    chunks = counted.filter(f"NOT ({is_large})").unionByName(rebalanced)
    exploded = with_columns(chunks, copy="explode(array_repeat(0, int(copies)))")
    return exploded.drop("copies", "copy")
