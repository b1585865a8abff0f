"""Parse raw feeds into typed columns. Rows with any invalid value are rejected, never repaired."""

from pyspark.sql import DataFrame

from earnmark.datasets import Dataset
from earnmark.functions.text import date_of_file, read_date, read_integer
from earnmark.operators.frames import broadcast_if_small

# Rejected rows keep all their raw fields, unchanged, in the ``original`` struct.
REJECTED_COLUMNS = ("file_id", "file_name", "original")


def validate_feed(raw: DataFrame, versions: DataFrame, feed: Dataset) -> DataFrame:
    """Parse the rows of the given file versions and join in the metadata from their log entries.

    ``date`` is null if and only if the row is rejected. Parsing precedes the join so that numbers
    are shuffled instead of strings. Because ``date`` depends on both sides of the join, filters
    on it are not pushed down, which would parse every value a second time.
    """
    parsed = raw.selectExpr(
        "*",
        f"{read_date('date')} AS _date",
        *(f"{read_integer(column)} AS _{column}" for column in feed.integers),
    )
    integers_valid = " AND ".join(
        f"({c} IS NULL OR _{c} IS NOT NULL)" for c in feed.integers
    )
    value_cols = [column for column in raw.columns if column not in ("date", "file_id")]
    original = f"struct({', '.join(feed.columns)})"
    typed = parsed.selectExpr(
        "file_id AS id",
        *(
            f"_{column} AS {column}" if column in feed.integers else column
            for column in value_cols
        ),
        f"if({integers_valid}, _date, NULL) AS _date",
        f"date IS NULL AND {integers_valid} AS _needs_file_date",
        f"if(_date IS NOT NULL AND {integers_valid}, NULL, {original}) AS original",
    )
    # Output ``file_id`` as a copy of the join key. Downstream steps on the key itself would reuse
    # the join's partitioning, preventing Spark from splitting a very large file's skewed partition.
    meta_cols = [
        column for column in versions.columns if column not in ("id", "dataset")
    ]
    files = broadcast_if_small(versions).selectExpr(
        "id", "id AS file_id", *meta_cols, f"{date_of_file('file_name')} AS _file_date"
    )
    return typed.join(files, "id").selectExpr(
        "if(_needs_file_date, _file_date, _date) AS date",
        *value_cols,
        "file_id",
        *meta_cols,
        "original",
    )


def clean_rows(raw: DataFrame, versions: DataFrame, feed: Dataset) -> DataFrame:
    """Return the valid, typed rows of the given file versions, including duplicates."""
    return (
        validate_feed(raw, versions, feed)
        .filter("date IS NOT NULL")
        .drop("original", "file_name")
    )


def rejected_rows(raw: DataFrame, versions: DataFrame, feed: Dataset) -> DataFrame:
    """Return the rows of the given file versions that fail to parse, with their raw values."""
    # The ``original`` check is redundant, but lets Spark filter out valid rows before the join.
    rejected = validate_feed(raw, versions, feed).filter(
        "original IS NOT NULL AND date IS NULL"
    )
    return rejected.selectExpr(*REJECTED_COLUMNS)


def list_invalid_values(rejected: DataFrame, feed: Dataset) -> DataFrame:
    """Unpivot rejected rows into one row per invalid value, with its file and column name."""
    date_expr = f"if(date IS NULL, {date_of_file('file_name')}, {read_date('date')})"
    is_invalid = {
        "date": f"{date_expr} IS NULL",
        **{c: f"{c} IS NOT NULL AND {read_integer(c)} IS NULL" for c in feed.integers},
    }
    stack_args = ", ".join(
        f"'{column}', {column}, {check}" for column, check in is_invalid.items()
    )
    return (
        rejected.selectExpr("file_id", "file_name", "original.*")
        .selectExpr(
            f"'{feed.name}' AS dataset",
            "file_id",
            "file_name",
            f"stack({len(is_invalid)}, {stack_args}) AS (column_name, bad_value, is_bad)",
        )
        .filter("is_bad")
        .drop("is_bad")
    )
