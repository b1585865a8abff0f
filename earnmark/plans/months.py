"""Incrementally refresh date-based models by month, so a run's cost scales with its new data.

Feeds cast only newly current file versions, and rewrite only the months containing rows of versions
that are no longer current. Folders are immutable, so each month of a downstream model is
fingerprinted by its input folders and rebuilt only when that set of folders changes.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from earnmark.datasets import SCRAPERS, Dataset
from earnmark.operators.calendar import Calendar
from earnmark.operators.cleanse import REJECTED_COLUMNS, validate_feed
from earnmark.operators.frames import (
    broadcast_if_small,
    alias_expressions,
    union_by_name,
    with_columns,
)
from earnmark.operators.gap_fill import SERIES_KEYS
from earnmark.operators.versions import (
    ID_BOUNDS,
    filter_by_versions,
    id_bounds_predicate,
)
from earnmark.plans.ingest import get_raw_table_offset, read_rows_from_id
from earnmark.plans.models import (
    CALENDAR,
    MODELS,
    SERIES_PROFILE,
    Views,
    get_dependency_versions,
)
from earnmark.plans.partitions import BY_MONTH, PartitionedTable
from earnmark.plans.ranges import write_by_version_ranges
from earnmark.session import MAX_CONCURRENT_WRITERS
from earnmark.sources.store import StagedChanges, Store
from earnmark.sources.tables import Table, partition_of, get_schema_ddl

# Each run that appends to a month adds a folder. The month is compacted at this threshold.
MAX_FOLDERS = 16


def stage_feed(store: Store, feed: Dataset) -> StagedChanges:
    """Incrementally stage a feed's clean and rejected rows from changes to the current files."""
    clean_table = feed.clean_table
    rejected_table = feed.rejected_table
    processed_table = f"{feed.clean_table}_files"
    target = PartitionedTable(
        store, clean_table, f"nvl({BY_MONTH}, '{rejected_table}')", in_place=True
    )
    current_versions = store.read("current_files")
    previous_state = store.mark(_months_metadata_key(clean_table), {})
    state = {
        "lineage": store.table(feed.table).lineage,
        "read": get_raw_table_offset(store, feed),
    }

    def validate_rows(rows: DataFrame, entries: DataFrame) -> DataFrame:
        rows = validate_feed(rows, entries, feed)
        return with_columns(rows, file_name="if(date IS NULL, file_name, NULL)")

    if previous_state.get("lineage") == state["lineage"]:
        new_versions = current_versions.join(store.read(processed_table), "id", "anti")
        removed_versions = store.read(processed_table).join(
            current_versions, "id", "anti"
        )
        id_bounds = new_versions.select(
            alias_expressions({"lowest": "min(id)", **ID_BOUNDS})
        ).first()
        recent_rows = read_rows_from_id(
            store, feed, previous_state["read"], id_bounds.lowest
        )
        rows = validate_rows(
            recent_rows.filter(id_bounds_predicate(id_bounds)), new_versions
        )
        table = replace(
            store.table(clean_table).plus(store.table(rejected_table)),
            schema=get_schema_ddl(rows),
        )
        affected_months = _months_to_rewrite(table, target, removed_versions)
        existing_rows = table.only(affected_months).read(store.spark)
        existing_rows = existing_rows.join(
            broadcast_if_small(removed_versions).selectExpr("id AS file_id"),
            "file_id",
            "anti",
        )
        table = table.without(affected_months).plus(
            target.stage(rows.unionByName(existing_rows))
        )
    else:
        rows = validate_rows(raw := store.read(feed.table), current_versions)
        staged_batches = write_by_version_ranges(
            lambda id_predicate, entries: target.stage(
                validate_rows(raw.filter(id_predicate), entries)
            ),
            current_versions,
            [raw],
        )
        table = reduce(Table.plus, staged_batches)
    clean_schema = get_schema_ddl(rows, [*feed.columns, "file_id", "loaded_at"])
    tables = {
        clean_table: replace(table.without([rejected_table]), schema=clean_schema),
        rejected_table: replace(
            table.only([rejected_table]), schema=get_schema_ddl(rows, REJECTED_COLUMNS)
        ),
        processed_table: store.table("current_files"),
    }
    return StagedChanges(tables, {_months_metadata_key(clean_table): state})


def stage_model(store: Store, name: str, calendar: Calendar | None) -> StagedChanges:
    """Stage the months of a date-based model whose inputs have changed, reusing all others."""
    padding_days = MODELS[name].reach
    inputs = sorted(set(_iter_stored_inputs(name)))
    dated_inputs = {table: store.table(table) for table in inputs if _is_dated(table)}
    shared_versions = [
        get_dependency_versions(store, table, None)
        for table in inputs
        if table in MODELS.keys() - dated_inputs
    ]
    months = set().union(*(table.partitions for table in dated_inputs.values()))
    overrides = {}
    if uses_calendar := CALENDAR in inputs:
        overrides[SERIES_PROFILE] = Views(store)[SERIES_PROFILE]
        shared_versions.append(overrides[SERIES_PROFILE].fingerprint)
        months = set(calendar.months())

    def get_input_window(month: str) -> Calendar:
        return Calendar.month_of(date.fromisoformat(month)).widened(padding_days)

    def compute_fingerprint(month: str) -> str:
        window = get_input_window(month)
        folders = [
            sorted(table.only(window.months()).folders)
            for table in dated_inputs.values()
        ]
        payload = repr(
            [shared_versions, folders, uses_calendar and window.within(calendar)]
        )
        return hashlib.sha256(payload.encode()).hexdigest()[:16]

    fingerprints = {month: compute_fingerprint(month) for month in months}
    previous_fingerprints = store.mark(_months_metadata_key(name))
    unchanged_months = {
        month
        for month, _ in fingerprints.items() & (previous_fingerprints or {}).items()
    }
    stale_months = sorted(months - unchanged_months)
    metadata = {_months_metadata_key(name): fingerprints}
    if previous_fingerprints is not None and not stale_months:
        return StagedChanges({name: store.table(name).only(unchanged_months)}, metadata)

    if unchanged_months:
        input_months = {
            input_month
            for month in stale_months
            for input_month in get_input_window(month).months()
        }
        overrides |= {
            key: table.only(input_months).read(store.spark)
            for key, table in dated_inputs.items()
        }
    if unchanged_months and uses_calendar:
        # Series with no readings in these months still need a row for each day.
        series = store.read("scraper_series").select(SERIES_KEYS).distinct()
        overrides[SCRAPERS.clean_table] = union_by_name(
            [overrides[SCRAPERS.clean_table], series]
        )
        date_range = Calendar(
            get_input_window(stale_months[0]).first,
            get_input_window(stale_months[-1]).last,
        )
        calendar = date_range.within(calendar)
    rows = Views(store, calendar, **overrides)[name]
    if "month" in rows.columns:
        target = PartitionedTable(store, name, "string(month)")
    else:
        target = PartitionedTable(
            store, name, BY_MONTH, in_place=len(stale_months) < MAX_CONCURRENT_WRITERS
        )
    if not unchanged_months:
        return StagedChanges({name: target.stage(rows)}, metadata)
    rebuilt = target.stage(
        rows.filter(f"{target.layout} IN ({', '.join(map(repr, stale_months))})")
    )
    return StagedChanges(
        {name: store.table(name).only(unchanged_months).plus(rebuilt)}, metadata
    )


def _months_to_rewrite(
    table: Table, target: PartitionedTable, removed_versions: DataFrame
) -> set[str]:
    id_predicate = id_bounds_predicate(
        removed_versions.select(alias_expressions(ID_BOUNDS)).first()
    )
    rows_in_range = table.read(removed_versions.sparkSession).filter(id_predicate)
    removed_rows = filter_by_versions(
        rows_in_range, broadcast_if_small(removed_versions)
    )
    months = removed_rows.selectExpr(target.layout).distinct().collect()
    folder_counts = Counter(map(partition_of, table.folders))
    fragmented_months = {
        month for month, count in folder_counts.items() if count >= MAX_FOLDERS
    }
    return fragmented_months | {row[0] for row in months}


def _iter_stored_inputs(name: str) -> Iterator[str]:
    """Yield a model's nearest upstream materialised tables and parameters.

    The series profile is skipped because it is tracked by its fingerprint.
    """
    for table in set(MODELS[name].inputs) - {SERIES_PROFILE}:
        is_intermediate = table in MODELS and not MODELS[table].stored
        yield from _iter_stored_inputs(table) if is_intermediate else [table]


def _is_dated(table: str) -> bool:
    return table in MODELS and MODELS[table].reach is not None


def _months_metadata_key(name: str) -> str:
    return f"months:{name}"
