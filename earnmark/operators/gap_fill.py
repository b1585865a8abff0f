"""Align scraped running totals to the calendar and interpolate isolated missing values."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from earnmark.operators.calendar import Calendar
from earnmark.operators.copies import split_heavy_rows
from earnmark.operators.frames import MONTH, aggregate, fingerprint, with_columns
from earnmark.operators.segmented import SegmentedWindow

SERIES_KEYS = ["marketing_source", "operator"]

# Maximum number of readings per series to sort in a single task.
READINGS_PER_TASK = 250_000

_READING_COLUMNS = ["date", "total_earnings", "visits"]

# Log-scale buckets of width 0.001. About 43,000 buckets cover all 32-bit integers.
_LOG_BUCKET_SQL = "int(1000 * sign({0}) * log1p(abs(double({0}))))"

# Readings are segmented by date and total bucket, then subdivided by total and visits bucket.
_SEGMENT = f"struct(date, {_LOG_BUCKET_SQL.format('total_earnings')})"
_FINER_SEGMENT = f"struct(total_earnings, {_LOG_BUCKET_SQL.format('visits')})"


@dataclass(frozen=True)
class SeriesProfile:
    """A skew flag (some series may be too large for one task) and a hash of the set of series."""

    crowded: bool = True
    fingerprint: str | None = None


def monthly_series(scrapers: DataFrame) -> DataFrame:
    """Count ``readings`` per series and month."""
    return aggregate(scrapers, [MONTH, *SERIES_KEYS], readings="count(*)")


def profile_series(series: DataFrame) -> SeriesProfile:
    """Build a ``SeriesProfile`` from the output of ``monthly_series``."""
    counts = aggregate(series, SERIES_KEYS, readings="sum(readings)")
    is_skewed = f"max(readings) > {READINGS_PER_TASK} IS TRUE"
    return SeriesProfile(
        *counts.selectExpr(is_skewed, f"string({fingerprint(SERIES_KEYS)})").first()
    )


def fill_gaps(
    scrapers: DataFrame, calendar: Calendar, crowded: bool = True
) -> DataFrame:
    """Densify each series over the calendar, keeping duplicates and adding a row per missing day.

    A missing value is imputed as the truncated mean of the adjacent rows' observed values,
    ordered by date, total and visits. Longer gaps and gaps at the calendar boundaries stay null.

    Instead of joining to a series-by-date grid, each reading looks up its neighbours and is
    exploded into itself and the adjacent missing days. This takes one shuffle. If ``crowded`` is
    set, three more shuffles first handle skew by collapsing duplicates and segmenting each series.
    """
    readings = _prepare_readings(scrapers, calendar)
    if crowded:
        copies = f"if({calendar.covers()}, count(*), 1)"
        readings = split_heavy_rows(
            aggregate(readings, [*SERIES_KEYS, *_READING_COLUMNS], copies=copies)
        )
    segment, subsegment = (_SEGMENT, _FINER_SEGMENT) if crowded else (None, None)
    window = SegmentedWindow(SERIES_KEYS, [*_READING_COLUMNS, "lot"], segment)
    readings = window.with_neighbours(
        readings, f"struct({', '.join(_READING_COLUMNS)})", subsegment
    )

    # Negative slots are the missing days before a reading, the next ``copies`` slots are the
    # reading itself, and the rest are the missing days after it.
    first = f"DATE'{calendar.first}'"
    last = f"DATE'{calendar.last}'"
    gap_before = f"if(previous IS NULL, greatest(datediff(date, {first}), 0), 0)"
    gap_after = (
        f"greatest(coalesce(datediff(next.date, date) - 1, datediff({last}, date)), 0)"
    )
    slots = with_columns(
        readings,
        slot=f"explode(sequence(-{gap_before}, int(copies) - 1 + {gap_after}))",
    )
    days = with_columns(
        slots, days_later="if(slot < 0, slot, greatest(slot - int(copies) + 1, 0))"
    )
    return days.selectExpr(
        "date_add(date, days_later) AS date",
        "operator",
        "marketing_source",
        *_imputation_exprs("total_earnings"),
        *_imputation_exprs("visits"),
    ).filter(calendar.covers())


def _prepare_readings(scrapers: DataFrame, calendar: Calendar) -> DataFrame:
    """Convert readings to weighted rows with one copy each.

    A row outside the calendar or with a null series key matches no date, but its series must
    still appear in the output. It becomes a null placeholder dated the day before the calendar.
    """
    is_valid = (
        f"{calendar.covers()} AND marketing_source IS NOT NULL AND operator IS NOT NULL"
    )
    return scrapers.selectExpr(
        *SERIES_KEYS,
        f"if({is_valid}, date, date_sub(DATE'{calendar.first}', 1)) AS date",
        f"if({is_valid}, total_earnings, NULL) AS total_earnings",
        f"if({is_valid}, visits, NULL) AS visits",
        "1 AS copies",
        "0 AS lot",
    )


def _imputation_exprs(column: str) -> list[str]:
    """Return SQL for a column's raw and imputed values.

    A null reading that is duplicated or next to a missing day has a null neighbour, so it stays null.
    """
    between_readings = """days_later = 0 AND copies = 1
        AND datediff(date, previous.date) <= 1 AND datediff(next.date, date) <= 1"""
    is_single_day_gap = "days_later = 1 AND datediff(next.date, date) = 2"
    return [
        f"if(days_later = 0, {column}, NULL) AS raw_{column}",
        f"""int(CASE
            WHEN days_later = 0 AND {column} IS NOT NULL THEN {column}
            WHEN {between_readings} THEN (bigint(previous.{column}) + next.{column}) div 2
            WHEN {is_single_day_gap} THEN (bigint({column}) + next.{column}) div 2
        END) AS {column}""",
    ]
