"""Transitive relationships in the mappings: final owners and clusters of sources sharing clicks."""

from pyspark.sql import DataFrame

from earnmark.operators.frames import (
    aggregate,
    aggregate_for_join,
    coalesce_to_zero,
    union_by_name,
    sums,
    sums_or_zero,
)
from earnmark.operators.graphs import (
    resolve_chains,
    connected_components,
    find_cycle_leaders,
)
from earnmark.operators.mappings import (
    get_brand_source_pairs,
    build_standard_name_lookup,
)
from earnmark.session import checkpoint, run_concurrently


def resolve_final_operators(operator_mapping: DataFrame) -> DataFrame:
    """Resolve each mapped ``operator`` transitively to its final name and count the ``hops``.

    A chain that enters a cycle resolves to the lexicographically smallest name in that cycle.
    """
    lookup = build_standard_name_lookup(operator_mapping).filter(
        "operator != standard_name"
    )
    edges = checkpoint(lookup.selectExpr("operator AS name", "standard_name AS target"))
    cycle_leaders = find_cycle_leaders(edges)
    resolved = union_by_name(
        [
            resolve_chains(edges.join(cycle_leaders, "name", "anti")),
            cycle_leaders.selectExpr("name", "name AS target", "0 AS hops"),
        ]
    )
    cycle_flags = cycle_leaders.selectExpr("name AS target", "true AS in_cycle")
    return resolved.join(cycle_flags, "target", "left").selectExpr(
        "name AS operator",
        "target AS final_operator",
        "hops",
        "in_cycle IS TRUE AS in_cycle",
    )


def aggregate_earnings_by_owner(
    events: DataFrame, operator_mapping: DataFrame
) -> DataFrame:
    """Return each operator in ``events`` with its earnings, final owner and that owner's total."""
    earnings = aggregate(
        events.filter("operator IS NOT NULL"),
        ["operator"],
        **sums_or_zero("raw_earnings"),
    )
    results = run_concurrently(
        events.sparkSession,
        {
            "earnings": lambda: checkpoint(earnings),
            "owners": lambda: resolve_final_operators(operator_mapping),
        },
    )
    joined = results["earnings"].join(results["owners"], "operator", "left")
    resolved = joined.selectExpr(
        "operator",
        "coalesce(final_operator, operator) AS final_operator",
        *coalesce_to_zero("hops"),
        "in_cycle IS TRUE AS in_cycle",
        "raw_earnings",
    )
    owner_totals = aggregate_for_join(
        resolved, ["final_operator"], group_earnings="sum(raw_earnings)"
    )
    return resolved.join(owner_totals, "final_operator").selectExpr(
        *resolved.columns, "group_earnings"
    )


def find_brand_clusters(brand_mapping: DataFrame, clicks: DataFrame) -> DataFrame:
    """Cluster mapped sources by shared brands, returning each source's cluster and its size.

    Each brand's sources are linked only to its lexicographically smallest source, which yields
    the same connected components as linking every pair.
    """
    pairs = checkpoint(get_brand_source_pairs(brand_mapping))
    min_sources = aggregate_for_join(
        pairs, ["voluum_brand"], name="min(marketing_source)"
    )
    joined = pairs.join(min_sources, "voluum_brand")
    edges = joined.selectExpr("marketing_source AS one", "name AS other")
    sources = checkpoint(
        connected_components(
            pairs.selectExpr("marketing_source AS name").distinct(), edges
        )
    )

    brand_clicks = aggregate(clicks, ["voluum_brand"], **sums("clicks"))
    brands = min_sources.join(brand_clicks, "voluum_brand", "left").join(
        sources, "name"
    )
    members = [
        sources.selectExpr("component", "1 AS cluster_sources"),
        brands.selectExpr(
            "component", "1 AS cluster_brands", "clicks AS cluster_clicks"
        ),
    ]
    size_exprs = sums_or_zero("cluster_sources", "cluster_brands", "cluster_clicks")
    clusters = aggregate_for_join(union_by_name(members), ["component"], **size_exprs)
    return sources.join(clusters, "component").selectExpr(
        "name AS marketing_source", "component AS cluster", *size_exprs
    )
