"""Reports on how well the deals and the operator and brand mappings cover the feeds."""

from pyspark.sql import DataFrame

from earnmark.operators.deals import DEFAULT_SOURCE, DealResolver
from earnmark.operators.frames import (
    aggregate,
    coalesce_to_zero,
    union_by_name,
    sums,
    sums_or_zero,
    with_columns,
)
from earnmark.operators.mappings import BRAND_SOURCE_KEYS, build_standard_name_lookup
from earnmark.operators.reported import SOURCE_DAY_KEYS


def compute_deal_coverage(feed_rows: DataFrame, deals: DataFrame) -> DataFrame:
    """Return the deal status and formula of every source in the feeds or the deals."""
    source_keys = ["marketing_source"]
    feed_counts = aggregate(feed_rows, source_keys, feed_rows="count(*)")
    deal_counts = aggregate(
        deals,
        source_keys,
        deal_rows="count(*)",
        usable_formulas="count(DISTINCT if(usable, calc_formula, NULL))",
    )
    sources = (
        feed_counts.join(deal_counts, source_keys, "full")
        .filter(f"marketing_source != '{DEFAULT_SOURCE}'")
        .selectExpr(
            *source_keys, *coalesce_to_zero("feed_rows", "deal_rows", "usable_formulas")
        )
    )
    status_expr = """CASE
        WHEN feed_rows = 0 THEN 'unused'
        WHEN deal_rows = 0 THEN 'default'
        WHEN usable_formulas = 0 THEN 'broken'
        WHEN usable_formulas > 1 THEN 'conflict'
        ELSE 'own' END"""
    return (
        DealResolver(deals)
        .with_deal(with_columns(sources, status=status_expr))
        .drop("deal")
    )


def find_mapping_conflicts(
    operator_mapping: DataFrame, brand_mapping: DataFrame
) -> DataFrame:
    """Return the operator name variants, brands and sources with more than one mapping row."""
    directions = {
        "operator": (operator_mapping, "variants", "std_operator"),
        "brand": (brand_mapping, "voluum_brand", "marketing_source"),
        "source": (brand_mapping, "marketing_source", "voluum_brand"),
    }
    pairs = union_by_name(
        mapping.selectExpr(
            f"'{kind}' AS kind", f"{key_column} AS name", f"{target_column} AS target"
        )
        for kind, (mapping, key_column, target_column) in directions.items()
    )
    return aggregate(
        pairs.filter("name IS NOT NULL"),
        ["kind", "name"],
        mapping_rows="count(*)",
        targets="count(DISTINCT target)",
        first_target="min(target)",
        last_target="max(target)",
    ).filter("mapping_rows > 1")


def filter_unmapped_operator_rows(
    df: DataFrame, operator_mapping: DataFrame
) -> DataFrame:
    """Return the rows whose non-null ``operator`` has no standard name in the mapping."""
    non_null_rows = df.filter("operator IS NOT NULL")
    return non_null_rows.join(
        build_standard_name_lookup(operator_mapping), "operator", "anti"
    )


def unmapped_operators(feed_rows: DataFrame, operator_mapping: DataFrame) -> DataFrame:
    """Return the row count, source count, date range and earnings of each unmapped operator."""
    operators = aggregate(
        feed_rows,
        ["operator"],
        feed_rows="count(*)",
        sources="count(DISTINCT marketing_source)",
        first_date="min(date)",
        last_date="max(date)",
        **sums("raw_earnings"),
    )
    return filter_unmapped_operator_rows(operators, operator_mapping)


def compute_click_attribution(
    clicks: DataFrame, brand_mapping: DataFrame, network: DataFrame
) -> DataFrame:
    """Return daily totals of tracked, unmapped, attributed and credited clicks."""
    mapped = brand_mapping.filter("marketing_source IS NOT NULL")
    # Give each mapped brand an extra null-source row, like the one an unmapped brand gets from
    # the left join. The null-source rows then count each tracked click exactly once.
    targets = mapped.selectExpr(
        "voluum_brand",
        "stack(2, marketing_source, 1, NULL, 0) AS (marketing_source, matches)",
    )
    per_brand = aggregate(clicks, ["date", "voluum_brand"], **sums("clicks"))
    match_counts = aggregate(targets, BRAND_SOURCE_KEYS, **sums("matches"))
    per_source = aggregate(
        per_brand.join(match_counts, "voluum_brand", "left"),
        SOURCE_DAY_KEYS,
        tracked_clicks="sum(clicks) FILTER (WHERE marketing_source IS NULL)",
        unmapped_clicks="sum(clicks) FILTER (WHERE matches IS NULL)",
        attributed_clicks="sum(clicks * matches)",
    )
    credited = with_columns(
        per_source.join(
            aggregate(network, SOURCE_DAY_KEYS, events="count(*)"),
            SOURCE_DAY_KEYS,
            "left",
        ),
        credited_clicks="if(events > 0, attributed_clicks, 0)",
    )
    click_columns = (
        "tracked_clicks",
        "unmapped_clicks",
        "attributed_clicks",
        "credited_clicks",
    )
    return with_columns(
        aggregate(credited, ["date"], **sums_or_zero(*click_columns)),
        extra_clicks="attributed_clicks + unmapped_clicks - tracked_clicks",
    )
