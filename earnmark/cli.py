"""The command line: ``python -m earnmark COMMAND``. Each command is one job for a scheduler."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

import earnmark
from earnmark.datasets import FEEDS
from earnmark.operators.calendar import Calendar
from earnmark.plans import incremental, maintenance, publish, sql_commission
from earnmark.plans.daily import run_day
from earnmark.plans.models import ALL_TABLES, Views
from earnmark.plans.refresh import refresh
from earnmark.queries.catalog import all_queries
from earnmark.reports.commission import build_payout_statements
from earnmark.session import build_session
from earnmark.sources.landing import LandingFolder
from earnmark.sources.store import Store
from earnmark.sources.tables import TableFolder
from earnmark.streaming.batches import run_available_now
from earnmark.streaming.catalog import STREAMS

_FEEDS = {feed.name: feed for feed in FEEDS}
_UPSERTS = {
    "reported": incremental.REPORTED_COMMISSION,
    "scraped": incremental.SCRAPED_COMMISSION,
    "operator": incremental.OPERATOR_COMMISSION,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in the session that ``spark-submit`` or the environment describes."""
    options = vars(_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("earnmark").setLevel(logging.INFO)
    spark = build_session()
    command = options.pop("command")
    command(
        Store(spark, options.pop("store")) if "store" in options else spark, **options
    )


def _run(store: Store, landing: str, calendar: Calendar) -> None:
    """Load the waiting files and rebuild the models that depend on them."""
    run_day(store, LandingFolder(store.spark, landing), calendar)


def _load(store: Store, landing: str) -> None:
    """Load the waiting files without rebuilding anything."""
    run_day(store, LandingFolder(store.spark, landing), tables=())


def _adopt(store: Store, tables: str) -> None:
    """Start a store from an existing log and raw tables."""
    store.adopt(TableFolder(store.spark, tables))


def _refresh(store: Store, tables: Sequence[str], calendar: Calendar) -> None:
    """Rebuild the models that are out of date."""
    refresh(store, tables, calendar, by_month=True)


def _publish(store: Store, calendar: Calendar) -> None:
    """Rebuild only the commission tables whose inputs are faultless; fail if any is held back."""
    verdicts = publish.publish_validated_tables(store, calendar)
    verdicts.show(truncate=False)
    if not verdicts.filter("NOT published").isEmpty():
        raise SystemExit(1)


def _upsert(store: Store, model: str, calendar: Calendar) -> None:
    """Apply new loads to a commission table without rebuilding it."""
    incremental.apply_loads(
        store, _UPSERTS[model], calendar if model == "scraped" else None
    )


def _stream(store: Store, name: str, tables: str, every: str | None) -> None:
    """Keep a live table from the files that arrive in some tables; once, or at an interval."""
    job, inputs = STREAMS[name]
    writer = job(store, *map(TableFolder(store.spark, tables).stream, inputs))
    if every:
        writer.trigger(processingTime=every).start().awaitTermination()
    else:
        run_available_now(writer)


def _statements(store: Store, calendar: Calendar, export: str) -> None:
    """Export the monthly payout statements as CSV and print each month's folder."""
    views = Views(store, calendar)
    statements = build_payout_statements(
        views["total_commission_per_source"], views["deal_book"]
    )
    for month, folder in publish.export_statements(statements, export).items():
        print(month, folder)


def _price(store: Store, deals: str, calendar: Calendar) -> None:
    """Build both sides and the total commission under the SQL deals in a Parquet table."""
    sql_commission.build_sql_commission(
        store, store.spark.read.parquet(deals), calendar
    )


def _purge(store: Store, before: datetime) -> None:
    """Delete superseded file versions that were loaded before a time."""
    print(maintenance.purge_superseded(store, before).count(), "versions deleted")


def _rollback(store: Store, since: datetime) -> None:
    """Undo the feeds' loads from a time on."""
    print(maintenance.roll_back(store, since).count(), "files rolled back")


def _compact(store: Store, feed: str) -> None:
    """Rewrite a feed's raw table into few large files."""
    maintenance.compact(store, _FEEDS[feed])


def _consolidate(store: Store, table: str) -> None:
    """Merge the folders of a table that gains one per load or batch."""
    maintenance.consolidate(store, table)


def _obsolete(store: Store) -> None:
    """Print the folders that no table uses any longer."""
    for folder in store.obsolete_folders():
        print(folder)


def _show(store: Store, table: str) -> None:
    """Print the first rows of a stored table."""
    store.read(table).show(truncate=False)


def _query(spark: SparkSession, name: str, tables: str, output: str | None) -> None:
    """Run a query, and print its first rows or write all of them to a new Parquet folder."""
    rows = all_queries()[name](spark, tables)
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=False)


def _calendar(text: str) -> Calendar:
    first, last = map(date.fromisoformat, text.split(".."))
    return Calendar(first, last)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="earnmark", description=earnmark.__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command, **options: dict) -> None:
        sub = commands.add_parser(command.__name__.lstrip("_"), help=command.__doc__)
        sub.set_defaults(command=command)
        for name, settings in options.items():
            sub.add_argument(
                f"--{name}", required="default" not in settings, **settings
            )

    folder = {"metavar": "FOLDER"}
    time = {"type": datetime.fromisoformat, "metavar": "UTC_TIME"}
    calendar = {"type": _calendar, "metavar": "FIRST..LAST"}
    models = {
        "nargs": "+",
        "choices": ALL_TABLES,
        "default": ALL_TABLES,
        "metavar": "TABLE",
    }
    add(_run, store=folder, landing=folder, calendar=calendar)
    add(_load, store=folder, landing=folder)
    add(_adopt, store=folder, tables=folder)
    add(_refresh, store=folder, tables=models, calendar=calendar)
    add(_publish, store=folder, calendar=calendar)
    add(
        _upsert,
        store=folder,
        model={"choices": _UPSERTS},
        calendar={**calendar, "default": None},
    )
    add(
        _stream,
        store=folder,
        name={"choices": STREAMS},
        tables=folder,
        every={"default": None},
    )
    add(_statements, store=folder, calendar=calendar, export=folder)
    add(_price, store=folder, deals=folder, calendar=calendar)
    add(_purge, store=folder, before=time)
    add(_rollback, store=folder, since=time)
    add(_compact, store=folder, feed={"choices": _FEEDS})
    add(_consolidate, store=folder, table={})
    add(_obsolete, store=folder)
    add(_show, store=folder, table={})
    add(
        _query,
        name={"choices": all_queries(), "metavar": "NAME"},
        tables=folder,
        output={**folder, "default": None},
    )
    return parser
