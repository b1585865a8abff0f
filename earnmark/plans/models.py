"""Model definitions: each derived table, its build function and its inputs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame

from earnmark.datasets import (
    EARNINGS_FEEDS,
    EVENT_FEEDS,
    FEEDS,
    LOAD_LOG,
    SCRAPERS,
    Dataset,
)
from earnmark.operators import (
    cleanse,
    deals,
    mappings,
    monthly,
    reported,
    scraped,
    versions,
)
from earnmark.operators.calendar import Calendar, calendar_days
from earnmark.operators.copies import spell_out
from earnmark.operators.frames import union_by_name, with_columns
from earnmark.operators.gap_fill import (
    SeriesProfile,
    fill_gaps,
    monthly_series,
    profile_series,
)
from earnmark.operators.reconcile import reconcile, reconcile_repeated, reconcile_summed
from earnmark.sources.store import Store, Tables

# Model inputs that are parameters rather than tables.
SESSION = "session"
CALENDAR = "calendar"

SERIES_PROFILE = "series_profile"

# Metadata key set on stores that partition their date-based models by month.
KEPT_BY_MONTH = "kept_by_month"


@dataclass(frozen=True)
class Model:
    """A derived table, computed by calling ``build`` with ``inputs`` in order.

    A model that isn't ``stored`` is an intermediate step and is not materialised. A model with a
    ``reach`` is *date-based*: within its date-based inputs, each output row depends only on rows
    at most ``reach`` days outside its own month.
    """

    build: Callable
    inputs: Sequence[str]
    stored: bool = True
    reach: int | None = None


# In topological order: each model comes after its dependencies.
MODELS = {
    "current_files": Model(versions.current_versions, [LOAD_LOG]),
    "file_history": Model(versions.version_history, [LOAD_LOG]),
    "calendar_days": Model(calendar_days, [SESSION, CALENDAR]),
    **{
        table: Model(
            partial(build_fn, feed=feed),
            [feed.table, "current_files"],
            reach=padding_days,
        )
        for feed in FEEDS
        for table, build_fn, padding_days in (
            (feed.clean_table, cleanse.clean_rows, 0),
            (feed.rejected_table, cleanse.rejected_rows, None),
        )
    },
    **{
        feed.events_table: Model(
            reported.event_measures, [feed.clean_table], stored=False
        )
        for feed in EVENT_FEEDS
    },
    **{
        feed.monthly_table: Model(
            partial(monthly.monthly_amounts, feed=feed), [feed.clean_table], reach=0
        )
        for feed in EARNINGS_FEEDS
    },
    "operator_mapping": Model(
        versions.rows_with_load_time, ["raw_central_mapping", "current_files"]
    ),
    "brand_mapping": Model(
        versions.rows_with_load_time, ["raw_voluum_mapper", "current_files"]
    ),
    "current_deals": Model(deals.current_deals, ["raw_deals", "current_files"]),
    "deal_book": Model(deals.DealResolver, ["current_deals"], stored=False),
    "mapped_clicks": Model(
        mappings.map_clicks, ["clean_voluum", "brand_mapping"], reach=0
    ),
    "merged_daily_per_source": Model(
        reported.merged_daily,
        ["events_routy", "events_manual", "clean_voluum", "brand_mapping"],
        reach=0,
    ),
    "reported_commission_per_source": Model(
        reported.commission_per_source,
        ["merged_daily_per_source", "deal_book"],
        reach=0,
    ),
    "reported_commission_per_operator": Model(
        monthly.reported_per_operator,
        ["operator_mapping", "monthly_routy", "monthly_manual"],
    ),
    "scraper_series": Model(monthly_series, ["clean_scrapers"], reach=0),
    SERIES_PROFILE: Model(profile_series, ["scraper_series"], stored=False),
    "scraper_gap_fill": Model(
        lambda readings, calendar, profile: fill_gaps(
            readings, calendar, profile.crowded
        ),
        ["clean_scrapers", CALENDAR, SERIES_PROFILE],
        reach=1,
    ),
    "scraper_daily_deltas": Model(
        scraped.daily_deltas, ["scraper_gap_fill"], stored=False
    ),
    "counted_clicks": Model(
        mappings.counted_clicks, ["clean_voluum", "brand_mapping"], stored=False
    ),
    "counted_scraped_commission": Model(
        scraped.counted_commission,
        ["scraper_daily_deltas", "counted_clicks", "deal_book"],
        stored=False,
    ),
    "scraped_commission_per_source": Model(
        spell_out, ["counted_scraped_commission"], reach=1
    ),
    "scraped_commission_per_operator": Model(
        monthly.scraped_per_operator, ["operator_mapping", "monthly_scrapers"]
    ),
    "summed_total_commission": Model(
        partial(reconcile_summed, keys=reported.SOURCE_DAY_KEYS),
        ["reported_commission_per_source", "counted_scraped_commission"],
        stored=False,
    ),
    "total_commission_per_source": Model(
        partial(reconcile_repeated, keys=reported.SOURCE_DAY_KEYS),
        ["reported_commission_per_source", "scraped_commission_per_source"],
        reach=0,
    ),
    "total_commission_per_operator": Model(
        partial(reconcile, keys=monthly.OPERATOR_MONTH_KEYS),
        ["reported_commission_per_operator", "scraped_commission_per_operator"],
    ),
}

ALL_TABLES = tuple(name for name, model in MODELS.items() if model.stored)
SOURCE_TABLES = tuple(
    f"{prefix}_commission_per_source" for prefix in ("reported", "scraped", "total")
)
OPERATOR_TABLES = tuple(name.replace("source", "operator") for name in SOURCE_TABLES)


@cache
def ancestors(name: str) -> frozenset[str]:
    """Return all models, raw tables and parameters a model depends on, directly or transitively."""
    inputs = MODELS[name].inputs if name in MODELS else ()
    return frozenset(inputs).union(*map(ancestors, inputs))


def get_dependency_versions(
    store: Store, name: str, calendar: Calendar | None
) -> dict[str, str]:
    """Return the current versions of a model's upstream dependencies.

    Any change to a dataset's log entries also changes its raw table's version. The log is therefore
    tracked only for models that read no raw table, so new deals don't invalidate the feeds.
    """
    dependencies = ancestors(name)
    raw_tables = [table for table in dependencies if table.startswith("raw_")]
    dependency_versions = {
        table: store.table(table).version
        for table in raw_tables or dependencies & {LOAD_LOG}
    }
    if store.mark(KEPT_BY_MONTH):
        dependency_versions["layout"] = KEPT_BY_MONTH
    return (
        {**dependency_versions, CALENDAR: str(calendar)}
        if CALENDAR in dependencies
        else dependency_versions
    )


def dependency_versions_key(name: str) -> str:
    """Return the metadata key for the dependency versions committed with a materialised table."""
    return f"built:{name}"


def is_up_to_date(store: Store, name: str, calendar: Calendar | None) -> bool:
    """Return whether the model is materialised and its dependencies haven't changed since."""
    return name in store and store.mark(
        dependency_versions_key(name)
    ) == get_dependency_versions(store, name, calendar)


class Views:
    """Read-only access to models and input tables by name, e.g. ``Views(source)["clean_routy"]``.

    Up-to-date materialised models are read from the store. Other models are composed from their
    inputs, so that Spark optimises the whole chain as one query. ``overrides`` substitutes
    DataFrames for tables, to evaluate the models against different data.
    """

    def __init__(
        self, source: Tables, calendar: Calendar | None = None, **overrides: DataFrame
    ):
        self.source = source
        self.calendar = calendar
        self._replaced = set(overrides)
        self._known = {SESSION: source.spark, **overrides}

    def __getitem__(self, name: str):
        if name not in self._known:
            self._known[name] = self._find(name)
        return self._known[name]

    def clean(self, *feeds: Dataset) -> DataFrame:
        """Union the clean rows of the given feeds, adding a ``dataset`` column."""
        return union_by_name(
            with_columns(self[f.clean_table], dataset=f"'{f.name}'") for f in feeds
        )

    def _find(self, name: str):
        if name == CALENDAR:
            if self.calendar is None:
                raise ValueError(
                    "the models of the scraped totals per day need a calendar"
                )
            return self.calendar
        if name not in MODELS or self._is_stored(name):
            return self.source.read(name)
        if name == SERIES_PROFILE and not self._is_stored(SCRAPERS.clean_table):
            # Casting the feed again to profile it would cost more than using the ``crowded`` plan.
            return SeriesProfile()
        return MODELS[name].build(*(self[table] for table in MODELS[name].inputs))

    def _is_stored(self, name: str) -> bool:
        return (
            isinstance(self.source, Store)
            and self._replaced.isdisjoint({name, *ancestors(name)})
            and is_up_to_date(self.source, name, self.calendar)
        )
