"""Refresh a store's model tables from its raw tables."""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from earnmark.datasets import FEEDS, Dataset
from earnmark.operators.calendar import Calendar
from earnmark.operators.cleanse import REJECTED_COLUMNS, validate_feed
from earnmark.operators.copies import spell_out
from earnmark.operators.frames import aggregate, sums, with_columns
from earnmark.operators.monthly import (
    OPERATOR_MONTH_KEYS,
    combine_monthly_amounts,
    monthly_amounts,
)
from earnmark.operators.reported import EVENT_MEASURES, SOURCE_DAY_KEYS
from earnmark.plans import months
from earnmark.plans.models import (
    ALL_TABLES,
    KEPT_BY_MONTH,
    MODELS,
    Views,
    ancestors,
    get_dependency_versions,
    dependency_versions_key,
    is_up_to_date,
)
from earnmark.plans.ranges import write_by_version_ranges
from earnmark.session import submit
from earnmark.sources.store import StagedChanges, Store
from earnmark.sources.tables import Table

logger = logging.getLogger(__name__)

# SQL predicates, keyed by table, that select the rows needing manual correction.
QUALITY_ISSUE_FILTERS = {
    **{feed.rejected_table: "true" for feed in FEEDS},
    "current_deals": "NOT usable",
}


@dataclass(frozen=True)
class RefreshReport:
    """Summary of a refresh. The rejected rows and unusable deals themselves are in the store."""

    rebuilt: list[str]
    skipped: list[str]
    rejected_rows: Mapping[str, int]
    unusable_deals: int


def refresh(
    store: Store,
    tables: Collection[str] = ALL_TABLES,
    calendar: Calendar | None = None,
    by_month: bool = False,
) -> RefreshReport:
    """Rebuild and overwrite any of ``tables`` whose upstream datasets have changed.

    Intermediate models that aren't requested are computed on the fly, and each raw feed is scanned
    once. Upstream rejected rows and deals are always materialised and counted, so no data is
    dropped silently.

    ``by_month`` enables incremental refresh for a frequently refreshed store, and persists across
    runs: all intermediate models are materialised, and dated models only rebuild changed months.

    Each table is committed with the versions of the raw tables it was derived from. Detecting
    staleness from those versions, rather than from a list of new loads, also recovers from a run
    that stopped between loading and rebuilding. Independent tables are built concurrently.
    """
    with store.exclusive(), ThreadPoolExecutor(2 * len(ALL_TABLES)) as pool:
        if by_month and not store.mark(KEPT_BY_MONTH):
            store.commit({}, {KEPT_BY_MONTH: True})
        target_tables = _resolve_refresh_tables(
            tables, store.mark(KEPT_BY_MONTH, False)
        )
        stale_tables = [
            name for name in target_tables if not is_up_to_date(store, name, calendar)
        ]
        build_futures: dict[str, Future] = {}

        def schedule_job(job: Callable, dependencies: Iterable[str]) -> Future:
            upstream = [
                build_futures[name] for name in dependencies if name in build_futures
            ]
            return submit(pool, store.spark, partial(_run_after, upstream, job))

        for table_names, stage in _plan_writes(store, stale_tables, calendar):
            build_future = schedule_job(
                partial(_rebuild, store, stage, calendar), ancestors(table_names[0])
            )
            build_futures.update(dict.fromkeys(table_names, build_future))
        count_futures = {
            name: schedule_job(partial(_count_quality_issues, store, name), [name])
            for name in target_tables
            if name in QUALITY_ISSUE_FILTERS
        }
        for build_future in build_futures.values():
            build_future.result()
        issue_counts = {name: future.result() for name, future in count_futures.items()}

    report = RefreshReport(
        rebuilt=stale_tables,
        skipped=[name for name in target_tables if name not in stale_tables],
        rejected_rows={
            f.name: issue_counts[f.rejected_table]
            for f in FEEDS
            if f.rejected_table in issue_counts
        },
        unusable_deals=issue_counts.get("current_deals", 0),
    )
    _log_refresh_report(report)
    return report


def _resolve_refresh_tables(
    tables: Collection[str], materialise_all: bool
) -> list[str]:
    """Return the tables to refresh, in dependency order.

    Includes the data quality tables and the first model derived from each upstream feed.
    """
    if unknown := set(tables).difference(ALL_TABLES):
        raise ValueError(f"not a model table: {', '.join(sorted(unknown))}")
    lineage = set(tables).union(*map(ancestors, tables))
    materialised = (
        ALL_TABLES
        if materialise_all
        else [*tables, *QUALITY_ISSUE_FILTERS, *(f.monthly_table for f in FEEDS)]
    )
    target_tables = lineage.intersection(materialised)
    for feed in (feed for feed in FEEDS if feed.table in lineage):
        consumers = {
            name
            for name in lineage & MODELS.keys()
            if feed.clean_table in MODELS[name].inputs
        }
        aggregates_only = consumers <= {feed.monthly_table} or consumers <= {
            feed.events_table
        }
        target_tables |= (
            consumers if aggregates_only and not materialise_all else {feed.clean_table}
        )
        target_tables.add(feed.rejected_table)
        if feed.clean_table in target_tables:
            target_tables.discard(feed.events_table)
    return [name for name in MODELS if name in target_tables]


def _plan_writes(
    store: Store, stale_tables: list[str], calendar: Calendar | None
) -> Iterable[tuple[list[str], Callable[[], StagedChanges]]]:
    """Plan one write per table.

    Rejected rows are written in the same pass that cleans or aggregates their feed.
    """
    by_month, writes = store.mark(KEPT_BY_MONTH), {}
    for name in stale_tables:
        is_partitioned = by_month and MODELS[name].reach is not None
        stage = months.stage_model if is_partitioned else _stage_model
        writes[name] = [name], partial(stage, store, name, calendar)
    for feed in FEEDS:
        for name in (feed.clean_table, feed.events_table, feed.monthly_table):
            if name in writes and writes.pop(feed.rejected_table, None):
                stage = (
                    months.stage_feed if by_month else partial(_stage_feed, name=name)
                )
                writes[name] = [name, feed.rejected_table], partial(stage, store, feed)
    return writes.values()


def _stage_model(store: Store, name: str, calendar: Calendar | None) -> StagedChanges:
    return StagedChanges({name: store.stage(name, Views(store, calendar)[name])})


def _stage_feed(store: Store, feed: Dataset, name: str) -> StagedChanges:
    """Stage a feed's clean rows, or their daily or monthly aggregates, with its rejected rows."""
    raw_df = store.read(feed.table)

    def stage_range(id_filter: str, versions: DataFrame) -> dict[str, Table]:
        return _stage_validated_rows(
            store, feed, name, validate_feed(raw_df.filter(id_filter), versions, feed)
        )

    batches = write_by_version_ranges(
        stage_range, Views(store)["current_files"], [raw_df]
    )
    tables = {
        key: reduce(Table.plus, (batch[key] for batch in batches)) for key in batches[0]
    }
    if name == feed.monthly_table and len(batches) > 1:
        tables[name] = store.stage(
            name, combine_monthly_amounts(tables[name].read(store.spark), feed)
        )
    return StagedChanges(tables)


def _stage_validated_rows(
    store: Store, feed: Dataset, name: str, df: DataFrame
) -> dict[str, Table]:
    df = with_columns(
        df,
        output=f"if(date IS NULL, '{feed.rejected_table}', '{name}')",
        file_name="if(date IS NULL, file_name, NULL)",
    )
    columns = [*feed.columns, "file_id", "loaded_at"]
    if name != feed.clean_table:
        # Group rejected rows by all their columns so the aggregation preserves them with a count.
        group_keys = [
            "output",
            *(f"if(date IS NULL, {c}, NULL) AS {c}" for c in REJECTED_COLUMNS),
        ]
        if name == feed.monthly_table:
            columns = [*OPERATOR_MONTH_KEYS, "amount", "row_count"]
            df = monthly_amounts(df, feed, group_keys)
        else:
            columns = [*SOURCE_DAY_KEYS, *EVENT_MEASURES]
            df = aggregate(
                df,
                group_keys + SOURCE_DAY_KEYS,
                row_count="count(*)",
                **sums(*EVENT_MEASURES),
            )
        df = spell_out(with_columns(df, copies=f"if(output = '{name}', 1, row_count)"))
    output_columns = {name: columns, feed.rejected_table: REJECTED_COLUMNS}
    return store.stage_split(name, df, output_columns)


def _rebuild(
    store: Store, stage: Callable[[], StagedChanges], calendar: Calendar | None
):
    staged = stage()
    model_names = MODELS.keys() & staged.tables
    dependency_versions = {
        dependency_versions_key(name): get_dependency_versions(store, name, calendar)
        for name in model_names
    }
    store.commit(staged.tables, {**staged.marks, **dependency_versions})


def _run_after(upstream: list[Future], job: Callable):
    for future in upstream:
        future.result()
    return job()


def _count_quality_issues(store: Store, name: str) -> int:
    return store.read(name).filter(QUALITY_ISSUE_FILTERS[name]).count()


def _log_refresh_report(report: RefreshReport) -> None:
    logger.info("rebuilt: %s", ", ".join(report.rebuilt) or "nothing")
    logger.info("up to date: %s", ", ".join(report.skipped) or "nothing")
    for feed, rejected_count in report.rejected_rows.items():
        if rejected_count:
            logger.warning(
                "%d rows of %s are unreadable; see table rejected_%s",
                rejected_count,
                feed,
                feed,
            )
    if report.unusable_deals:
        logger.warning(
            "%d deals are unusable; see table current_deals", report.unusable_deals
        )
