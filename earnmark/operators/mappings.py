"""Map operator name variants to standard names, and tracker brands to marketing sources.

Neither mapping has a unique key. The commission models count a row once per matching mapping
row, while most reports need each row exactly once. This module supports both.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from earnmark.operators.copies import row_weight_sql
from earnmark.operators.frames import (
    aggregate,
    broadcast_lookup,
    aggregate_for_join,
    sums,
    with_columns,
)

BRAND_SOURCE_KEYS = ["voluum_brand", "marketing_source"]


def build_standard_name_lookup(operator_mapping: DataFrame) -> DataFrame:
    """Return one ``standard_name`` per mapped ``operator``, taking the minimum on conflicts."""
    valid_mappings = operator_mapping.filter(
        "variants IS NOT NULL AND std_operator IS NOT NULL"
    )
    lookup = aggregate_for_join(
        valid_mappings, ["variants"], standard_name="min(std_operator)"
    )
    return lookup.withColumnRenamed("variants", "operator")


def standardize_operator_names(
    rows: DataFrame, operator_mapping: DataFrame
) -> DataFrame:
    """Replace ``operator`` with its standard name, if any, without duplicating rows."""
    joined = rows.join(build_standard_name_lookup(operator_mapping), "operator", "left")
    return with_columns(joined, operator="coalesce(standard_name, operator)").drop(
        "standard_name"
    )


def expand_operator_mappings(rows: DataFrame, operator_mapping: DataFrame) -> DataFrame:
    """Emit each row once per distinct mapped operator name. Unmapped operators keep their name.

    ``matches`` counts the mapping rows that give that name, so duplicate mappings can weight
    a sum without duplicating rows.
    """
    keys = ["variants AS operator", "std_operator"]
    mapping_counts = aggregate(operator_mapping, keys, matches="count(*)")
    return with_columns(
        rows.join(mapping_counts, "operator", "left"),
        operator="coalesce(std_operator, operator)",
        matches="coalesce(matches, 1)",
    ).drop("std_operator")


def get_brand_source_pairs(brand_mapping: DataFrame) -> DataFrame:
    """Return the distinct non-null (brand, source) pairs."""
    valid_mappings = brand_mapping.filter(
        "voluum_brand IS NOT NULL AND marketing_source IS NOT NULL"
    )
    return valid_mappings.selectExpr(*BRAND_SOURCE_KEYS).distinct()


def map_clicks(clicks: DataFrame, brand_mapping: DataFrame) -> DataFrame:
    """Left join clicks to the brand mapping: one row per match, or one with a null source."""
    source_lookup = broadcast_lookup(brand_mapping.selectExpr(*BRAND_SOURCE_KEYS))
    joined = clicks.join(source_lookup, "voluum_brand", "left")
    return joined.selectExpr("date", "marketing_source", "clicks")


def attribute_clicks(
    clicks: DataFrame, brand_mapping: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return partial ``click_rows`` and ``clicks`` sums that add up to the ``map_clicks`` totals.

    There is one row per ``by`` group, brand and source. Both sides are pre-aggregated to avoid
    join fan-out on a high-volume brand with many duplicate mapping rows.
    """
    clicks_per_brand = aggregate(
        clicks,
        [*by, "voluum_brand"],
        click_rows=f"sum({row_weight_sql(clicks)})",
        clicks="sum(clicks)",
    )
    mapping_counts = aggregate(brand_mapping, BRAND_SOURCE_KEYS, matches="count(*)")
    return with_columns(
        clicks_per_brand.join(broadcast_lookup(mapping_counts), "voluum_brand", "left"),
        click_rows="click_rows * coalesce(matches, 1)",
        clicks="clicks * coalesce(matches, 1)",
    ).drop("voluum_brand", "matches")


def aggregate_clicks(
    clicks: DataFrame, brand_mapping: DataFrame, by: Sequence[str] = ("date",)
) -> DataFrame:
    """Return ``click_rows`` and ``clicks`` totals of ``map_clicks`` per source and ``by`` group."""
    partial_sums = attribute_clicks(clicks, brand_mapping, by)
    return aggregate(
        partial_sums, [*by, "marketing_source"], **sums("click_rows", "clicks")
    )


def counted_clicks(
    clicks: DataFrame, brand_mapping: DataFrame, by: Sequence[str] = ("date",)
) -> DataFrame:
    """Return the ``map_clicks`` rows that have a source, with duplicates counted in ``copies``."""
    partial_sums = attribute_clicks(
        clicks, brand_mapping, [*by, "clicks AS row_clicks"]
    )
    return partial_sums.filter("marketing_source IS NOT NULL").selectExpr(
        *by, "marketing_source", "row_clicks AS clicks", "click_rows AS copies"
    )
