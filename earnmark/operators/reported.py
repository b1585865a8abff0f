"""Daily commission from the event-level feeds: network and manual.

Where a function takes ``by``, it lists additional grouping columns, such as the id of the
source file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from earnmark.functions.formulas import MEASURES
from earnmark.operators.deals import DealResolver
from earnmark.operators.frames import aggregate, union_by_name, sums
from earnmark.operators.mappings import attribute_clicks, aggregate_clicks

SOURCE_DAY_KEYS = ["date", "marketing_source"]
EVENT_MEASURES = ("raw_earnings", "visits", "signups")

_EVENT_SUM_COLUMNS = [
    f"{feed}_{name}"
    for feed in ("network", "manual")
    for name in ("rows", *EVENT_MEASURES)
]
_ACTIVITY_COLUMNS = [*_EVENT_SUM_COLUMNS, "click_rows", "clicks"]


def event_measures(rows: DataFrame) -> DataFrame:
    """Select the event columns used by the daily models. Pre-aggregated rows work as well."""
    return rows.selectExpr(*SOURCE_DAY_KEYS, *EVENT_MEASURES)


def union_events(
    network: DataFrame, manual: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Union both feeds, prefixing each measure column with its feed name."""
    return union_by_name(
        rows.selectExpr(
            *by,
            *SOURCE_DAY_KEYS,
            f"1 AS {feed}_rows",
            *(f"{name} AS {feed}_{name}" for name in EVENT_MEASURES),
        )
        for feed, rows in (("network", network), ("manual", manual))
    )


def aggregate_events(
    network: DataFrame, manual: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum the output of ``union_events`` per day and source."""
    return aggregate(
        union_events(network, manual, by),
        [*by, *SOURCE_DAY_KEYS],
        **sums(*_EVENT_SUM_COLUMNS),
    )


def build_partial_activity(
    events: DataFrame,
    clicks: DataFrame,
    brand_mapping: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Union the output of ``union_events`` or ``aggregate_events`` with per-source click rows.

    Unlike merged daily rows, these partial aggregates are additive across files and batches.
    """
    attributed_clicks = attribute_clicks(clicks, brand_mapping, [*by, "date"])
    return union_by_name(
        [events, attributed_clicks.filter("marketing_source IS NOT NULL")]
    )


def sum_activity(parts: DataFrame) -> DataFrame:
    """Sum the output of ``build_partial_activity`` to one row per day and source."""
    return aggregate(parts, SOURCE_DAY_KEYS, **sums(*_ACTIVITY_COLUMNS))


def merge_activity(activity: DataFrame) -> DataFrame:
    """Compute earnings, visits, signups and clicks for each day on which a source has events.

    Clicks are tied to the network feed: they count only on days with network rows, and the
    network sums count once for each click row of that day. Manual values count once.
    """

    def merge_measure_sql(measure: str) -> str:
        network_expr = f"network_{measure} * coalesce(click_rows, 1)"
        manual_expr = f"manual_{measure}"
        return f"coalesce({network_expr} + {manual_expr}, {network_expr}, {manual_expr}) AS {measure}"

    return activity.filter("network_rows > 0 OR manual_rows > 0").selectExpr(
        *(column for column in activity.columns if column not in _ACTIVITY_COLUMNS),
        *map(merge_measure_sql, EVENT_MEASURES),
        "if(network_rows > 0, coalesce(clicks, 0), 0) AS clicks",
    )


def merged_daily(
    network: DataFrame,
    manual: DataFrame,
    clicks: DataFrame,
    brand_mapping: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute daily earnings, visits, signups and clicks per source from the three clean feeds."""
    source_clicks = aggregate_clicks(clicks, brand_mapping, [*by, "date"])
    activity = aggregate_events(network, manual, by).join(
        source_clicks, [*by, *SOURCE_DAY_KEYS], "left"
    )
    return merge_activity(activity)


def commission_per_source(merged: DataFrame, deals: DealResolver) -> DataFrame:
    """Add commission to the merged daily rows by applying each source's deal."""
    return deals.with_commission(merged).selectExpr(
        *SOURCE_DAY_KEYS, *MEASURES, "commission"
    )
