"""Input helpers and default dates for queries."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from earnmark.datasets import DATASETS, LANDING_ARCHIVE, Dataset
from earnmark.operators.calendar import Calendar
from earnmark.operators.versions import filter_by_versions
from earnmark.plans.models import Views
from earnmark.plans.refresh import refresh
from earnmark.sources.landing import Landing, LandingArchive
from earnmark.sources.store import Store, open_tables, create_working_copy
from earnmark.sources.tables import TableFolder

CALENDAR = Calendar(date(2023, 10, 1), date(2024, 3, 28))
RUN_DATES = (date(2024, 3, 26), date(2024, 3, 27), date(2024, 3, 28))
LAST_CLOSE = datetime(2024, 2, 1)
PURGE_BEFORE = datetime(2024, 3, 1)
ROLL_BACK_SINCE = datetime(2024, 3, 15)
FORECAST_START = date(2024, 3, 1)


def open_views(
    spark: SparkSession, folder: str, calendar: Calendar | None = None
) -> Views:
    """Return the models as views over the folder's tables, without materialising them."""
    return Views(open_tables(spark, folder), calendar)


def open_copy(
    spark: SparkSession, folder: str, datasets: Sequence[Dataset] = DATASETS
) -> Store:
    """Create a working copy of the folder's load log and raw tables."""
    return create_working_copy(open_tables(spark, folder), datasets)


def build_tables(
    spark: SparkSession, folder: str, *tables: str, calendar: Calendar | None = None
) -> DataFrame:
    """Materialise the given models in a working copy and return the stored rows of the last one."""
    store = open_copy(spark, folder)
    refresh(store, tables, calendar)
    return store.read(tables[-1])


def open_archive(spark: SparkSession, folder: str) -> LandingArchive:
    """Open the folder's landing archive, which stores pending files as a table."""
    return LandingArchive(TableFolder(spark, folder).read(LANDING_ARCHIVE))


def create_landing_folder(
    spark: SparkSession, folder: str, datasets: Sequence[Dataset] | None = None
) -> Landing:
    """Extract pending files into a new landing folder, optionally filtered by dataset."""
    return open_archive(spark, folder).unpack(datasets)


def read_current_rows(views: Views, dataset: Dataset) -> DataFrame:
    """Read a dataset's current rows as raw strings.

    Spark's size estimate for the result is bounded by the raw table, so it can choose to broadcast
    a small mapping before shuffling the other side of the join.
    """
    return filter_by_versions(views[dataset.table], views["current_files"])
