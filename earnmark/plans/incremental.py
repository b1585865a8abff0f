"""Incrementally update commission tables from new loads, without reprocessing history.

Each file version is cast and summarised once, when it first becomes active. The summaries are
persisted, so they also record the keys of superseded versions. Applying a load recomputes only the
keys of versions that became active or inactive, and rewrites only the partitions holding them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame

from earnmark import datasets
from earnmark.datasets import LOAD_LOG, Dataset
from earnmark.operators import monthly, reported, scraped
from earnmark.operators.calendar import Calendar, group_into_date_ranges
from earnmark.operators.cleanse import clean_rows
from earnmark.operators.copies import spell_out
from earnmark.operators.frames import (
    aggregate,
    broadcast_lookup,
    null_safe_join,
    observe_metrics,
    union_by_name,
    with_columns,
)
from earnmark.operators.gap_fill import fill_gaps, profile_series
from earnmark.operators.mappings import counted_clicks
from earnmark.operators.reported import SOURCE_DAY_KEYS
from earnmark.operators.versions import FILE_KEYS, current_versions, filter_log_before
from earnmark.plans.ingest import get_raw_table_offset, read_rows_from_id
from earnmark.plans.models import CALENDAR, Views, dependency_versions_key
from earnmark.plans.partitions import (
    BY_MONTH,
    PartitionedTable,
    filter_by_partitions,
    stage_summaries,
)
from earnmark.plans.ranges import write_by_version_ranges
from earnmark.session import MAX_CONCURRENT_WRITERS, checkpoint, scratch_space
from earnmark.sources.store import Store
from earnmark.sources.tables import Table

_SOURCE_KEY = ["marketing_source"]


@dataclass(frozen=True)
class UpdateContext:
    """Inputs to an incremental update.

    ``summaries`` holds the active summaries, and ``changed`` those that became active or inactive,
    as flagged by ``counts``. ``stored`` is the existing table, whose calendar ends on ``last_day``.
    """

    views: Views
    summaries: DataFrame
    changed: DataFrame
    stored: DataFrame
    last_day: date | None
    scratch: str


@dataclass(frozen=True)
class IncrementalModel:
    """A table that can be computed from per-file summaries, independently for each ``scope`` key.

    ``summarise`` builds rows with a ``file_id`` and the scope columns from the ``feeds`` and
    ``mappings``. ``finish`` computes the table rows for a set of keys from all their active
    summaries, and may read the ``terms``. ``layout`` is the expression mapping keys to partitions.
    """

    name: str
    feeds: Sequence[Dataset]
    mappings: Sequence[Dataset]
    terms: Sequence[Dataset]
    scope: Sequence[str]
    layout: str
    summarise: Callable[[Views], DataFrame]
    finish: Callable[[DataFrame, Views], DataFrame]

    @property
    def summaries(self) -> str:
        """Name of the table of per-file summaries."""
        return f"{self.name}_summaries"

    @property
    def ledger(self) -> str:
        """Name of the table that tracks applied loads and whether each is still active."""
        return f"{self.name}_loads"

    def touched(self, context: UpdateContext) -> DataFrame:
        """Return the distinct scope keys whose rows may have changed."""
        return context.changed.selectExpr(*self.scope).distinct()

    def recomputed(
        self, context: UpdateContext, affected_keys: DataFrame, partitions: list[str]
    ) -> DataFrame:
        """Recompute the table rows for the affected keys, which lie in the given partitions."""
        summaries = filter_by_partitions(context.summaries, partitions)
        return self.finish(
            null_safe_join(summaries, affected_keys, self.scope, "semi"), context.views
        )


def apply_loads(
    store: Store,
    model: IncrementalModel,
    calendar: Calendar | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Update the model's table with the feeds' loads, optionally only those ``before`` a cutoff.

    The table and the ledger of applied loads are committed atomically, so reruns are idempotent
    after either failure or success. Changing the calendar's end date affects only the trailing
    days. New terms or a new start date may change any row, so they trigger a full rebuild from
    the summaries. Only a new mapping or layout requires reprocessing the raw rows. Returns the
    stored rows.
    """
    with store.exclusive():
        mapping_versions = [
            store.table(dataset.table).version for dataset in model.mappings
        ]
        term_versions = [store.table(dataset.table).version for dataset in model.terms]
        current_state = {
            "summaries": [model.layout, *mapping_versions],
            "table": [calendar and str(calendar.first), *term_versions],
            "last_day": calendar and str(calendar.last),
        }
        saved_state = store.mark(dependency_versions_key(model.summaries), {})
        can_resume = saved_state.get("summaries") == current_state["summaries"]
        versions = current_versions(
            filter_log_before(store.read(LOAD_LOG), before, model.feeds)
        )
        loads, observation = observe_metrics(
            _build_next_ledger(
                versions, store.read(model.ledger) if can_resume else None
            ),
            first_changed="min(if(has_changed, id, NULL))",
            first_new="min(if(is_new, id, NULL))",
        )
        ledger = store.stage(model.ledger, loads)
        loads, metrics = ledger.read(store.spark), observation.get
        if saved_state == current_state and metrics["first_changed"] is None:
            return store.read(model.name)

        views = Views(store, calendar, current_files=_get_active_loads(loads))
        summaries = _stage_new_summaries(
            store, model, loads, metrics["first_new"], can_resume
        )
        offsets = {
            _offset_key(model, feed): get_raw_table_offset(store, feed)
            for feed in model.feeds
        }
        rows = summaries.read(store.spark)
        if can_resume and saved_state["table"] == current_state["table"]:
            table = _stage_updated_table(
                model,
                views,
                rows,
                loads,
                metrics["first_changed"],
                saved_state["last_day"],
            )
        else:
            rows = _filter_active_summaries(rows, loads) if can_resume else rows
            table = _get_target_table(model, views).stage(model.finish(rows, views))
        tables = {model.summaries: summaries, model.ledger: ledger, model.name: table}
        store.commit(
            tables, {**offsets, dependency_versions_key(model.summaries): current_state}
        )
        return store.read(model.name)


def _build_next_ledger(versions: DataFrame, ledger: DataFrame | None) -> DataFrame:
    if ledger is None:
        return versions.selectExpr(
            "*", "true AS counts", "true AS is_new", "true AS has_changed"
        )
    return versions.join(
        ledger.selectExpr("id", "counts AS counted"), "id", "full"
    ).selectExpr(
        *versions.columns,
        "dataset IS NOT NULL AS counts",
        "counted IS NULL AS is_new",
        "(dataset IS NOT NULL) != coalesce(counted, false) AS has_changed",
    )


def _get_active_loads(loads: DataFrame) -> DataFrame:
    return loads.filter("counts").selectExpr("id", *FILE_KEYS, "loaded_at")


def _filter_active_summaries(summaries: DataFrame, loads: DataFrame) -> DataFrame:
    """Anti join on the inactive loads, the smaller set. The ledger covers every summarised load."""
    inactive_loads = loads.filter("NOT counts").selectExpr("id AS file_id")
    return summaries.join(broadcast_lookup(inactive_loads), "file_id", "anti")


def _get_target_table(model: IncrementalModel, views: Views) -> PartitionedTable:
    has_few_months = (
        views.calendar is not None
        and len(views.calendar.months()) < MAX_CONCURRENT_WRITERS
    )
    in_place = has_few_months and model.layout == BY_MONTH
    return PartitionedTable(views.source, model.name, model.layout, in_place)


def _offset_key(model: IncrementalModel, feed: Dataset) -> str:
    return f"read:{model.name}:{feed.name}"


def _filter_from_id(rows: DataFrame, min_id: int | None) -> DataFrame:
    """Keep rows from ``min_id`` on. Ids increase over time, so older Parquet files are skipped."""
    return rows.filter("false" if min_id is None else f"file_id >= {min_id}")


def _stage_new_summaries(
    store: Store,
    model: IncrementalModel,
    loads: DataFrame,
    first_new_id: int | None,
    can_resume: bool,
) -> Table:
    """Stage summaries for the new loads, appending them to the existing ones when resuming."""
    if can_resume and first_new_id is None:
        return store.table(model.summaries)
    raw = {}
    for feed in model.feeds:
        offset = store.mark(_offset_key(model, feed))
        raw[feed] = (
            read_rows_from_id(store, feed, offset, first_new_id)
            if can_resume
            else store.read(feed.table)
        )

    def summarise_range(id_predicate: str, entries: DataFrame) -> Table:
        clean = {
            feed.clean_table: clean_rows(raw[feed].filter(id_predicate), entries, feed)
            for feed in raw
        }
        summaries = model.summarise(
            Views(store, current_files=_get_active_loads(loads), **clean)
        )
        return stage_summaries(store, model.summaries, summaries, model.layout)[0]

    new_loads = _get_active_loads(loads.filter("is_new"))
    new_summaries = reduce(
        Table.plus, write_by_version_ranges(summarise_range, new_loads, raw.values())
    )
    return (
        store.table(model.summaries).plus(new_summaries)
        if can_resume
        else new_summaries
    )


def _stage_updated_table(
    model: IncrementalModel,
    views: Views,
    summaries: DataFrame,
    loads: DataFrame,
    first_changed_id: int | None,
    last_day: str | None,
) -> Table:
    store = views.source
    table = _get_target_table(model, views)
    changed_loads = broadcast_lookup(
        loads.filter("has_changed").selectExpr("id AS file_id", "counts")
    )
    with scratch_space(store.spark) as scratch_dir:
        context = UpdateContext(
            views,
            summaries=_filter_active_summaries(summaries, loads),
            changed=_filter_from_id(summaries, first_changed_id).join(
                changed_loads, "file_id"
            ),
            stored=store.read(model.name),
            last_day=last_day and date.fromisoformat(last_day),
            scratch=scratch_dir,
        )
        affected_keys, partitions = table.locate(model.touched(context), scratch_dir)
        if not partitions:
            return store.table(model.name)
        rows = model.recomputed(context, affected_keys, partitions)
        return table.upserted(partitions, affected_keys, rows, on=model.scope)


class _CalendarIncrementalModel(IncrementalModel):
    """Scraped commission, where each source has rows for every day and readings affect nearby days.

    A reading is used to gap-fill the adjacent days, and each day's total feeds the next day's
    delta. A reading therefore affects the range from one day before it to two days after.
    """

    def touched(self, context: UpdateContext) -> DataFrame:
        """Return the keys affected by changed rows, a new end date, or added or removed sources."""
        calendar = context.views[CALENDAR]
        earlier_end, later_end = (
            f"DATE'{d}'" for d in sorted([context.last_day, calendar.last])
        )
        sources = checkpoint(_get_source_presence(context), context.scratch)
        start_date_expr = (
            f"if(existed AND exists, {earlier_end}, DATE'{calendar.first}')"
        )
        calendar_keys = with_columns(
            sources.filter("existed != exists" if earlier_end == later_end else "true"),
            date=f"explode(sequence({start_date_expr}, {later_end}))",
        )
        affected_dates_expr = (
            "if(copies IS NULL, sequence(date - 1, date + 2), array(date))"
        )
        changed_keys = context.changed.filter(calendar.covers()).selectExpr(
            f"explode({affected_dates_expr}) AS date", *_SOURCE_KEY
        )
        affected_keys = (
            union_by_name([calendar_keys, changed_keys])
            .select(SOURCE_DAY_KEYS)
            .distinct()
        )
        affected_keys = null_safe_join(
            affected_keys, broadcast_lookup(sources), _SOURCE_KEY
        )
        return affected_keys.select(*SOURCE_DAY_KEYS, "exists")

    def recomputed(
        self, context: UpdateContext, affected_keys: DataFrame, partitions: list[str]
    ) -> DataFrame:
        """Recompute each affected date range separately, on a calendar padded by two days."""
        calendar = context.views[CALENDAR]
        target_keys = affected_keys.filter(f"exists AND {calendar.covers()}")
        sources = checkpoint(
            target_keys.select(_SOURCE_KEY).distinct(), context.scratch
        )
        results = [context.stored.limit(0)]
        for date_range in group_into_date_ranges(
            row.date for row in target_keys.select("date").distinct().collect()
        ):
            padded_range = date_range.widened(2).within(calendar)
            summaries = context.summaries.filter(padded_range.covers())
            summaries = null_safe_join(
                summaries, broadcast_lookup(sources), _SOURCE_KEY, "semi"
            )
            rows = _compute_scraped_commission(
                union_by_name([summaries, sources]), context.views, padded_range
            )
            results.append(rows.filter(date_range.covers()))
        return null_safe_join(
            union_by_name(results),
            target_keys.select(SOURCE_DAY_KEYS),
            SOURCE_DAY_KEYS,
            "semi",
        )


def _get_source_presence(context: UpdateContext) -> DataFrame:
    """Flag whether each source ``existed`` in the table and ``exists`` in the active readings.

    Historical readings are scanned only if a source had readings removed and none added.
    """
    last_day_rows = context.stored.filter(f"date = DATE'{context.last_day}'")
    changed_readings = context.changed.filter("copies IS NULL").select(
        *_SOURCE_KEY, "counts"
    )
    sources, observation = observe_metrics(
        aggregate(
            union_by_name(
                [
                    last_day_rows.selectExpr(*_SOURCE_KEY, "true AS existed"),
                    changed_readings,
                ]
            ),
            _SOURCE_KEY,
            existed="count(existed) > 0",
            exists="max(counts) IS NOT FALSE",
        ),
        in_doubt="count_if(NOT exists)",
    )
    sources = checkpoint(sources, context.scratch)
    if not observation.get["in_doubt"]:
        return sources
    active_sources = aggregate(
        context.summaries.filter("copies IS NULL"), _SOURCE_KEY, remains="true"
    )
    joined = null_safe_join(sources, active_sources, _SOURCE_KEY, "left")
    return joined.selectExpr(*_SOURCE_KEY, "existed", "remains IS TRUE AS exists")


def _aggregate_activity_per_file(views: Views) -> DataFrame:
    group_keys = ["file_id"]
    events = reported.aggregate_events(
        views["clean_routy"], views["clean_manual"], group_keys
    )
    return reported.build_partial_activity(
        events, views["clean_voluum"], views["brand_mapping"], group_keys
    )


def _compute_reported_commission(activity: DataFrame, views: Views) -> DataFrame:
    merged = reported.merge_activity(reported.sum_activity(activity))
    return reported.commission_per_source(merged, views["deal_book"])


def _union_readings_and_clicks(views: Views) -> DataFrame:
    """Union the clean readings with per-source click rows. Only click rows have ``copies`` set."""
    clicks = counted_clicks(
        views["clean_voluum"], views["brand_mapping"], ["file_id", "date"]
    )
    return union_by_name([views["clean_scrapers"].drop("country", "loaded_at"), clicks])


def _compute_scraped_commission(
    rows: DataFrame, views: Views, days: Calendar | None = None
) -> DataFrame:
    readings = rows.filter("copies IS NULL")
    skewed = profile_series(with_columns(readings, readings="1")).crowded
    deltas = scraped.daily_deltas(fill_gaps(readings, days or views[CALENDAR], skewed))
    clicks = rows.filter("copies IS NOT NULL").selectExpr(
        *SOURCE_DAY_KEYS, "clicks", "copies"
    )
    return spell_out(scraped.counted_commission(deltas, clicks, views["deal_book"]))


def _aggregate_earnings_per_file(views: Views) -> DataFrame:
    feeds = (datasets.NETWORK, datasets.MANUAL)
    return union_by_name(
        monthly.monthly_amounts(views[f.clean_table], f, ["file_id"]) for f in feeds
    )


def _compute_operator_commission(earnings: DataFrame, views: Views) -> DataFrame:
    return monthly.reported_per_operator(views["operator_mapping"], earnings)


REPORTED_COMMISSION = IncrementalModel(
    name="upserted_reported_commission",
    feeds=(datasets.NETWORK, datasets.MANUAL, datasets.CLICKS),
    mappings=(datasets.BRAND_MAPPING,),
    terms=(datasets.DEALS,),
    scope=SOURCE_DAY_KEYS,
    layout=BY_MONTH,
    summarise=_aggregate_activity_per_file,
    finish=_compute_reported_commission,
)

SCRAPED_COMMISSION = _CalendarIncrementalModel(
    name="upserted_scraped_commission",
    feeds=(datasets.SCRAPERS, datasets.CLICKS),
    mappings=(datasets.BRAND_MAPPING,),
    terms=(datasets.DEALS,),
    scope=SOURCE_DAY_KEYS,
    layout=BY_MONTH,
    summarise=_union_readings_and_clicks,
    finish=_compute_scraped_commission,
)

OPERATOR_COMMISSION = IncrementalModel(
    name="upserted_operator_commission",
    feeds=(datasets.NETWORK, datasets.MANUAL),
    mappings=(),
    terms=(datasets.OPERATOR_MAPPING,),
    scope=["month"],
    layout="string(month)",
    summarise=_aggregate_earnings_per_file,
    finish=_compute_operator_commission,
)
