"""Skew-tolerant window functions that stay parallel when one key holds most of the rows.

A regular window sorts all rows of a key in one task. Here each key's rows are split into ordered
segments that are processed independently. A second, small window then combines the segments
using only one or two boundary rows from each.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from earnmark.operators.frames import with_columns


@dataclass(frozen=True)
class SegmentedWindow:
    """A window partitioned by ``keys`` in ascending ``order``, which must be unique if segmented.

    ``segment`` is a non-null SQL expression that is non-decreasing in that order, such as a
    timestamp truncated to the hour. It may be ``None`` if every key is known to fit in one task.
    """

    keys: Sequence[str]
    order: Sequence[str]
    segment: str | None

    def with_neighbours(
        self, rows: DataFrame, value_expr: str, subsegment: str | None = None
    ) -> DataFrame:
        """Add ``previous`` and ``next``: lag and lead of ``value_expr``, which must not be null.

        If a segment may itself be skewed, ``subsegment`` splits it further in the same order.
        """
        window = self._over(self.segment, subsegment)
        linked = with_columns(
            rows,
            previous=f"lag({value_expr}) {window}",
            next=f"lead({value_expr}) {window}",
        )
        if subsegment:
            linked = self._stitched(linked, value_expr, self.segment)
        return self._stitched(linked, value_expr) if self.segment else linked

    def with_running_sum(self, rows: DataFrame, value_expr: str) -> DataFrame:
        """Add ``running_sum``: the cumulative sum of ``value_expr`` within each key."""
        window = self._over(self.segment)
        segment_sums = with_columns(
            rows,
            running_sum=f"sum({value_expr}) {window}",
            _is_last=f"lead(1) {window} IS NULL",
        )
        if self.segment is None:
            return segment_sums.drop("_is_last")
        offset_expr = f"sum(running_sum) {self._over_only('_is_last')} - running_sum"
        with_offsets = with_columns(
            segment_sums, _carried=f"if(_is_last, {offset_expr}, NULL)"
        )
        segment_window = f"OVER (PARTITION BY {', '.join([*self.keys, self.segment])})"
        totals = with_columns(
            with_offsets, running_sum=f"running_sum + max(_carried) {segment_window}"
        )
        return totals.drop("_is_last", "_carried")

    def _stitched(
        self, linked: DataFrame, value_expr: str, part: str | None = None
    ) -> DataFrame:
        """Fill in missing neighbours at segment boundaries, per key or per key and ``part``."""
        boundary_window = self._over_only("previous IS NULL OR next IS NULL", part)
        return with_columns(
            linked,
            previous=f"coalesce(previous, lag({value_expr}) {boundary_window})",
            next=f"coalesce(next, lead({value_expr}) {boundary_window})",
        )

    def _over(self, *parts: str | None) -> str:
        partition_exprs = [*self.keys, *filter(None, parts)]
        return f"OVER (PARTITION BY {', '.join(partition_exprs)} ORDER BY {', '.join(self.order)})"

    def _over_only(self, condition: str, part: str | None = None) -> str:
        """Build a window over each key's matching rows. Other rows are salted to avoid skew."""
        return self._over(
            part, f"if({condition}, NULL, xxhash64({', '.join(self.order)}))"
        )
