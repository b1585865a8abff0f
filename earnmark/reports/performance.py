"""Source and operator performance reports: rollups, rankings, funnels and outliers."""

from pyspark.sql import DataFrame

from earnmark.operators.frames import (
    MONTH,
    aggregate,
    alias_expressions,
    union_by_name,
    sums,
    sums_or_zero,
    with_columns,
)
from earnmark.operators.mappings import attribute_clicks, get_brand_source_pairs
from earnmark.operators.reported import EVENT_MEASURES, SOURCE_DAY_KEYS


def build_earnings_rollup(network: DataFrame) -> DataFrame:
    """Roll up measures by month, country and operator; ``level`` 0 is the grand total."""
    keys = ["month", "country", "operator"]
    per_source = aggregate(
        network,
        [MONTH, "country", "operator", "marketing_source"],
        row_count="count(*)",
        **sums(*EVENT_MEASURES),
    )
    level_expr = f"int({len(keys)} - {' - '.join(f'grouping({key})' for key in keys)})"
    measures = {
        **sums("row_count"),
        "sources": "count(DISTINCT marketing_source)",
        **sums(*EVENT_MEASURES),
    }
    subtotals = per_source.rollup(*keys).agg(
        *alias_expressions({"level": level_expr, **measures})
    )
    # A rollup of empty input returns no rows, but the grand total row must always be present.
    total_placeholder = network.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        "0 AS level"
    )
    return aggregate(
        union_by_name([subtotals, total_placeholder]),
        ["level", *keys],
        **sums_or_zero(*measures),
    )


def rank_top_sources(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` sources by earnings per month and operator, with their share.

    The ranking keeps only each task's top rows before the shuffle, and the total comes from a
    separate aggregate, so no single task has to hold all of an operator's sources.
    """
    group_keys = ["month", "operator"]
    earnings = aggregate(
        events.filter("marketing_source IS NOT NULL AND operator IS NOT NULL"),
        [MONTH, "operator", "marketing_source"],
        **sums("raw_earnings"),
    ).filter("raw_earnings > 0")
    window_spec = (
        "PARTITION BY month, operator ORDER BY raw_earnings DESC, marketing_source"
    )
    ranked = with_columns(earnings, position=f"row_number() OVER ({window_spec})")
    totals = aggregate(earnings, group_keys, total="sum(raw_earnings)")
    top_sources = ranked.filter(f"position <= {top_n}").join(totals, group_keys)
    return top_sources.selectExpr(
        *group_keys,
        "position",
        "marketing_source",
        "raw_earnings",
        "raw_earnings / total AS share",
    )


def build_source_funnel(
    events: DataFrame, clicks: DataFrame, brand_mapping: DataFrame
) -> DataFrame:
    """Return clicks, visits, signups, earnings and conversion rates per month and source."""
    attributed = attribute_clicks(
        clicks, get_brand_source_pairs(brand_mapping), [MONTH]
    )
    monthly = aggregate(events, [MONTH, "marketing_source"], **sums(*EVENT_MEASURES))
    funnel = aggregate(
        union_by_name([monthly, attributed]).filter("marketing_source IS NOT NULL"),
        ["month", "marketing_source"],
        **sums_or_zero("clicks", "visits", "signups", "raw_earnings"),
    )
    return with_columns(
        funnel,
        visit_rate="try_divide(visits, clicks)",
        signup_rate="try_divide(signups, visits)",
        earnings_per_click="try_divide(raw_earnings, clicks)",
    )


def find_earnings_outliers(
    events: DataFrame, min_days: int = 14, mad_threshold: float = 50
) -> DataFrame:
    """Return the days with earnings more than ``mad_threshold`` MADs from the source's median.

    MAD is the median absolute deviation. Medians are exact and computed over one row per day.
    """
    source_window = "OVER (PARTITION BY marketing_source)"
    daily = aggregate(
        events.filter("marketing_source IS NOT NULL"),
        SOURCE_DAY_KEYS,
        **sums_or_zero("raw_earnings"),
    )
    with_median = with_columns(
        daily,
        usual=f"median(raw_earnings) {source_window}",
        days=f"count(*) {source_window}",
    ).filter(f"days >= {min_days}")
    with_mad = with_columns(
        with_median, spread=f"median(abs(raw_earnings - usual)) {source_window}"
    )
    outliers = with_mad.filter(
        f"spread > 0 AND abs(raw_earnings - usual) > {mad_threshold} * spread"
    )
    return with_columns(outliers, score="(raw_earnings - usual) / spread").drop("days")
