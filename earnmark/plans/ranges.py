"""Shuffle-free joins of full feeds to a file versions table too large for a single broadcast.

The versions are split into id ranges, which are processed one at a time. Rows from the same load
are stored together, so Parquet data skipping prunes most of a feed for each range. This is checked
first: a feed that is poorly clustered by load uses a shuffle join to avoid repeated scans.
"""

import itertools
import math
from collections.abc import Callable, Iterable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx

from earnmark.operators.frames import (
    aggregate,
    is_broadcast_enabled,
    estimate_size_bytes,
    fits_broadcast,
    union_by_name,
    sums,
)
from earnmark.session import checkpoint, scratch_space

T = TypeVar("T")

# Target in-memory size of the file versions in one range.
RANGE_BYTES = 32 << 20

# Maximum average reads per row; above this, a shuffle join is cheaper.
MAX_READS = 3


def write_by_version_ranges(
    write_range: Callable[[str, DataFrame], T],
    versions: DataFrame,
    feeds: Iterable[DataFrame],
) -> list[T]:
    """Call ``write_range`` for each file id range and return the results.

    The callback receives a SQL predicate for the range's raw rows and a DataFrame of its versions,
    which is only readable during the call. There is always at least one range.
    """
    spark = versions.sparkSession
    if fits_broadcast(versions) or not is_broadcast_enabled(spark):
        return [write_range("true", versions)]
    block_expr = "xxhash64(input_file_name(), input_file_block_start()) AS block"
    file_ids = union_by_name(
        raw_df.selectExpr("file_id AS id", block_expr) for raw_df in feeds
    )
    with scratch_space(spark) as scratch_dir:
        block_counts = checkpoint(
            aggregate(file_ids, ["block", "id"], row_count="count(*)"), scratch_dir
        )
        used_versions = checkpoint(
            versions.join(block_counts, "id", "semi"), scratch_dir
        )
        bounds = itertools.pairwise(
            [-(2**63), *_cuts(used_versions, block_counts), 2**63]
        )
        id_ranges = [f"BETWEEN {low} AND {high - 1}" for low, high in bounds]
        return [
            write_range(f"file_id {id_range}", used_versions.filter(f"id {id_range}"))
            for id_range in id_ranges
        ]


def _cuts(versions: DataFrame, block_counts: DataFrame) -> list[int]:
    """Return the ids that start a new range, or an empty list if read amplification is too high."""
    num_ranges = math.ceil(estimate_size_bytes(versions) / RANGE_BYTES)
    if num_ranges <= 1:
        return []
    quantiles = percentile_approx("id", [n / num_ranges for n in range(1, num_ranges)])
    split_points = sorted(set(versions.select(quantiles).first()[0]))
    block_stats = aggregate(
        block_counts, ["block"], low="min(id)", high="max(id)", **sums("row_count")
    )
    extra_reads_expr = f"size(filter(array({', '.join(map(str, split_points))}), cut -> low < cut AND cut <= high))"
    avg_reads = block_stats.selectExpr(
        f"1 + sum(row_count * {extra_reads_expr}) / sum(row_count)"
    ).first()[0]
    return split_points if avg_reads <= MAX_READS else []
