"""Data quality reports for the feeds, which have no keys, value ranges or delivery guarantees."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from earnmark.datasets import MANUAL, NETWORK, SCRAPERS, Dataset
from earnmark.functions.text import read_date, read_integer
from earnmark.operators.calendar import Calendar
from earnmark.operators.frames import (
    aggregate,
    coalesce_to_zero,
    union_by_name,
    sums,
    with_columns,
)
from earnmark.operators.mappings import standardize_operator_names

KEY_CANDIDATES = ("date", "marketing_source", "operator")


def find_duplicate_rows(network: DataFrame) -> DataFrame:
    """Return duplicate events in the clean network rows, with the excess earnings they add."""
    dedup_columns = [column for column in NETWORK.columns if column != "countrycode"]
    counts = aggregate(
        network,
        dedup_columns,
        copies="count(*)",
        files="count(DISTINCT file_id)",
        first_file_id="min(file_id)",
    )
    return with_columns(
        counts.filter("copies > 1"), excess_earnings="raw_earnings * (copies - 1)"
    )


def profile_columns(raw_feeds: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return null, distinct and unparseable counts and the value range for each feed column.

    Values are counted first, so each distinct string is parsed only once.
    """
    return union_by_name(_profile_feed(raw, feed) for feed, raw in raw_feeds.items())


def check_candidate_keys(feed_rows: DataFrame, feeds: Sequence[Dataset]) -> DataFrame:
    """Check each subset of ``KEY_CANDIDATES`` for duplicates and nulls in each ``dataset``.

    Rows are counted once by all candidate columns, and smaller subsets re-aggregate those counts.
    """
    sizes = range(1, len(KEY_CANDIDATES))
    subsets = [
        subset for size in sizes for subset in combinations(KEY_CANDIDATES, size)
    ]
    counts = aggregate(feed_rows, ["dataset", *KEY_CANDIDATES], copies="count(*)")
    full_key_counts = _expand_grouping_sets(counts, [KEY_CANDIDATES])
    subset_counts = _expand_grouping_sets(counts, subsets)
    subset_counts = aggregate(
        subset_counts, subset_counts.drop("copies").columns, **sums("copies")
    )
    measures = {
        "distinct_keys": "count(*)",
        "repeated_keys": "count_if(copies > 1)",
        "max_rows": "max(copies)",
        "null_rows": "sum(copies) FILTER (WHERE has_null)",
    }
    key_stats = aggregate(
        union_by_name([full_key_counts, subset_counts]),
        ["dataset", "key_columns"],
        **measures,
    )
    expected = with_columns(
        feed_rows.sparkSession.sql(
            f"SELECT {_explode_literals_expr([feed.name for feed in feeds])} AS dataset"
        ),
        key_columns=_explode_literals_expr(
            [",".join(subset) for subset in [*subsets, KEY_CANDIDATES]]
        ),
    )
    joined = expected.join(key_stats, expected.columns, "left")
    return with_columns(
        joined.selectExpr(*expected.columns, *coalesce_to_zero(*measures)),
        is_key="repeated_keys = 0 AND null_rows = 0",
    )


def find_feed_overlap(feed_rows: DataFrame, operator_mapping: DataFrame) -> DataFrame:
    """Return the (date, source, standard operator) keys reported by more than one ``dataset``."""
    feeds_by_alias = {
        "routy_rows": NETWORK,
        "manual_rows": MANUAL,
        "scraper_rows": SCRAPERS,
    }
    non_null_rows = feed_rows.filter(
        "marketing_source IS NOT NULL AND operator IS NOT NULL"
    )
    return aggregate(
        standardize_operator_names(non_null_rows, operator_mapping),
        KEY_CANDIDATES,
        **{
            alias: f"count_if(dataset = '{feed.name}')"
            for alias, feed in feeds_by_alias.items()
        },
        **{
            f"{feed.name}_earnings": f"sum(raw_earnings) FILTER (WHERE dataset = '{feed.name}')"
            for feed in (NETWORK, MANUAL)
        },
    ).filter(" + ".join(f"int({alias} > 0)" for alias in feeds_by_alias) + " > 1")


def compute_calendar_coverage(
    feed_rows: DataFrame, feeds: Sequence[Dataset], date_spine: DataFrame
) -> DataFrame:
    """Count rows, files and source or brand names per ``dataset`` and day in ``date_spine``."""
    measures = {
        "clean_rows": "count(*)",
        "files": "count(DISTINCT file_id)",
        "names": "count(DISTINCT coalesce(marketing_source, voluum_brand))",
    }
    keys = ["dataset", "date"]
    expected = with_columns(
        date_spine, dataset=_explode_literals_expr([feed.name for feed in feeds])
    )
    joined = expected.join(aggregate(feed_rows, keys, **measures), keys, "left")
    return with_columns(
        joined.selectExpr(*keys, *coalesce_to_zero(*measures)),
        week_change="clean_rows - lag(clean_rows, 7) OVER (PARTITION BY dataset ORDER BY date)",
    )


def find_inactive_sources(
    feed_rows: DataFrame, calendar: Calendar, min_days: int = 14
) -> DataFrame:
    """Return the sources that a ``dataset`` has stopped reporting by the end of the calendar.

    A source needs ``min_days`` active days to establish a reporting cadence. It is inactive once
    it has been missing for more than a week and more than twice its longest previous gap.
    """
    source_keys = ["dataset", "marketing_source"]
    filtered = feed_rows.filter(f"marketing_source IS NOT NULL AND {calendar.covers()}")
    previous_date_expr = (
        "lag(date) OVER (PARTITION BY dataset, marketing_source ORDER BY date)"
    )
    active_days = filtered.selectExpr(*source_keys, "date").distinct()
    return aggregate(
        with_columns(active_days, pause=f"datediff(date, {previous_date_expr})"),
        source_keys,
        active_days="count(*)",
        last_date="max(date)",
        longest_pause="max(pause)",
        silent_days=f"datediff(DATE'{calendar.last}', max(date))",
    ).filter(
        f"active_days >= {min_days} AND silent_days > greatest(7, 2 * longest_pause)"
    )


def _profile_feed(raw: DataFrame, feed: Dataset) -> DataFrame:
    values_expr = f"array({', '.join(feed.columns)})"
    unpivoted = raw.selectExpr(
        f"posexplode({values_expr}) AS (place, text)", "1 AS copies"
    )
    # Add a null with a count of zero so every column gets a row, even if the feed is empty.
    placeholders = raw.sparkSession.range(0, len(feed.columns), numPartitions=1)
    unpivoted = union_by_name(
        [unpivoted, placeholders.selectExpr("int(id) AS place", "0 AS copies")]
    )
    quoted_names = ", ".join(f"'{column}'" for column in feed.columns)
    value_counts = with_columns(
        aggregate(unpivoted, ["place", "text"], **sums("copies")),
        column_name=f"array({quoted_names})[place]",
    )
    is_integer = f"column_name IN ({', '.join(map(repr, feed.integers))})"
    parsed = with_columns(
        value_counts,
        number=f"if({is_integer}, {read_integer('text')}, NULL)",
        day=f"if(column_name = 'date', {read_date('text')}, NULL)",
    )
    unparseable_count_expr = (
        "sum(if(text IS NOT NULL AND number IS NULL AND day IS NULL, copies, 0))"
    )
    return aggregate(
        parsed,
        [f"'{feed.name}' AS dataset", "column_name"],
        total_rows="sum(copies)",
        null_rows="sum(if(text IS NULL, copies, 0))",
        distinct_values="count(text)",
        max_length="max(length(text))",
        bad_rows=f"if({is_integer} OR column_name = 'date', {unparseable_count_expr}, NULL)",
        min_value="min(number)",
        max_value="max(number)",
    )


def _expand_grouping_sets(
    counts: DataFrame, subsets: Sequence[Sequence[str]]
) -> DataFrame:
    """Emit each row once per subset, setting candidate columns outside that subset to null."""
    stack_args = []
    for subset in subsets:
        stack_args.append(f"'{','.join(subset)}'")
        stack_args.append(" OR ".join(f"{column} IS NULL" for column in subset))
        stack_args.extend(
            column if column in subset else "NULL" for column in KEY_CANDIDATES
        )
    aliases = ", ".join(["key_columns", "has_null", *KEY_CANDIDATES])
    return counts.selectExpr(
        "dataset",
        "copies",
        f"stack({len(subsets)}, {', '.join(stack_args)}) AS ({aliases})",
    )


def _explode_literals_expr(values: Sequence[str]) -> str:
    return f"explode(array({', '.join(map(repr, values))}))"
