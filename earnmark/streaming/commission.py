"""Streaming aggregation of raw rows into live clicks and reported commission.

The store's load log, brand mapping and deals are static inputs. If one of a stream's static
inputs changes, the stream reprocesses its sources on the next start.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from earnmark.datasets import (
    BRAND_MAPPING,
    CLICKS,
    DEALS,
    LOAD_LOG,
    MANUAL,
    NETWORK,
    Dataset,
)
from earnmark.functions.formulas import MEASURES
from earnmark.operators import reported
from earnmark.operators.cleanse import validate_feed, clean_rows
from earnmark.operators.copies import spell_out
from earnmark.operators.frames import aggregate, union_by_name, sums, with_columns
from earnmark.operators.mappings import attribute_clicks
from earnmark.operators.versions import dataset_predicate
from earnmark.plans.models import Views
from earnmark.plans.partitions import BY_MONTH, PartitionedTable
from earnmark.session import checkpoint, run_concurrently
from earnmark.sources.store import StagedChanges, Store
from earnmark.sources.tables import Table
from earnmark.streaming.batches import appending, get_table_versions, write_to_store

LIVE_CLICKS = "live_weekly_clicks"
LIVE_COMMISSION = "live_reported_commission"
ACTIVITY_TABLE = f"{LIVE_COMMISSION}_activity"
REJECTED_TABLE = f"{LIVE_COMMISSION}_rejected"

BY_MONTH_OF_WEEK = "string(trunc(week_start, 'month'))"

# A combined schema for the three feeds, so that a micro-batch can be cast in a single pass.
_FEEDS = (NETWORK, MANUAL, CLICKS)
_COMBINED_FEED = Dataset(
    "any",
    tuple(dict.fromkeys(column for feed in _FEEDS for column in feed.columns)),
    MEASURES,
)


def maintain_weekly_clicks(
    store: Store, clicks: DataFrame, layout: str = BY_MONTH_OF_WEEK
) -> DataStreamWriter:
    """Maintain ``live_weekly_clicks``: attributed clicks per source and week (starting Monday)."""
    views = Views(store)
    versions_df = views["current_files"]
    brand_mapping_df = views["brand_mapping"]
    table = PartitionedTable(store, LIVE_CLICKS, layout)

    def sum_weekly_clicks(df: DataFrame) -> DataFrame:
        return aggregate(
            df, ["week_start", "marketing_source"], **sums("click_rows", "clicks")
        )

    def stage_batch(batch_df: DataFrame, scratch_dir: str) -> StagedChanges:
        week_expr = "date_sub(date, weekday(date)) AS week_start"
        attributed_df = attribute_clicks(
            clean_rows(batch_df, versions_df, CLICKS), brand_mapping_df, [week_expr]
        )
        merged_table, _ = table.merged(attributed_df, sum_weekly_clicks)
        return StagedChanges({LIVE_CLICKS: merged_table})

    dependencies = [layout, *get_table_versions(store, LOAD_LOG, BRAND_MAPPING.table)]
    return write_to_store(
        clicks, store, LIVE_CLICKS, stage_batch, [LIVE_CLICKS], dependencies
    )


def maintain_reported_commission(
    store: Store,
    network: DataFrame,
    manual: DataFrame,
    clicks: DataFrame,
    layout: str = BY_MONTH,
) -> DataStreamWriter:
    """Maintain ``live_reported_commission``: reported commission per day and source.

    Daily activity is accumulated across micro-batches, including clicks with no earnings yet.
    Deal terms are applied to the accumulated totals so that a flat fee is counted only once.
    """
    views = Views(store)
    versions_df = views["current_files"]
    brand_mapping_df = views["brand_mapping"]
    deals_df = views["deal_book"]
    activity_table = PartitionedTable(store, ACTIVITY_TABLE, layout)
    commission_table = PartitionedTable(store, LIVE_COMMISSION, layout)

    def stage_totals(aggregated_df: DataFrame) -> dict[str, Table]:
        valid_df = aggregated_df.filter("date IS NOT NULL")
        feed_dfs = {feed: valid_df.filter(dataset_predicate([feed])) for feed in _FEEDS}
        events_df = reported.union_events(feed_dfs[NETWORK], feed_dfs[MANUAL])
        partial_df = reported.build_partial_activity(
            events_df, feed_dfs[CLICKS], brand_mapping_df
        )
        staged_activity, affected_partitions = activity_table.merged(
            partial_df, reported.sum_activity
        )
        daily_df = reported.merge_activity(
            staged_activity.only(affected_partitions).read(store.spark)
        )
        staged_commission = commission_table.replaced(
            affected_partitions, reported.commission_per_source(daily_df, deals_df)
        )
        return {ACTIVITY_TABLE: staged_activity, LIVE_COMMISSION: staged_commission}

    def stage_batch(batch_df: DataFrame, scratch_dir: str) -> StagedChanges:
        aggregated_df = checkpoint(
            _aggregate_validated_rows(
                validate_feed(batch_df, versions_df, _COMBINED_FEED)
            ),
            scratch_dir,
        )
        rejected_df = aggregated_df.filter("date IS NULL").selectExpr(
            "dataset", "rejected.*", "copies"
        )
        staged = run_concurrently(
            store.spark,
            {
                "totals": partial(stage_totals, aggregated_df),
                REJECTED_TABLE: partial(
                    appending, store, REJECTED_TABLE, spell_out(rejected_df)
                ),
            },
        )
        return StagedChanges(
            {**staged["totals"], REJECTED_TABLE: staged[REJECTED_TABLE]}
        )

    streams = zip(_FEEDS, (network, manual, clicks))
    combined_df = union_by_name(
        with_columns(df, dataset=f"'{feed.name}'") for feed, df in streams
    )
    output_tables = [LIVE_COMMISSION, ACTIVITY_TABLE, REJECTED_TABLE]
    dependencies = [
        layout,
        *get_table_versions(store, LOAD_LOG, BRAND_MAPPING.table, DEALS.table),
    ]
    return write_to_store(
        combined_df, store, LIVE_COMMISSION, stage_batch, output_tables, dependencies
    )


def _aggregate_validated_rows(validated_df: DataFrame) -> DataFrame:
    """Sum the measures of valid rows by dataset, date, source and brand.

    Rejected rows retain their original content, with duplicates counted in ``copies``.
    """
    rejected_expr = (
        "if(date IS NULL, struct(file_id, file_name, original), NULL) AS rejected"
    )
    group_keys = ["dataset", "date", "marketing_source", "voluum_brand", rejected_expr]
    return aggregate(validated_df, group_keys, copies="count(*)", **sums(*MEASURES))
