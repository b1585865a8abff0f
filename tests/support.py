"""Test helpers for building small tables and landing folders, and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from earnmark.datasets import SCHEMAS
from earnmark.queries.definitions import load_sql_definition
from earnmark.session import build_session

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def start_session() -> SparkSession:
    """Start a local session tuned for many tiny jobs, which don't benefit from the C2 JIT compiler."""
    spark = build_session(
        "local[8]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans of queries run in the block."""

    def get_recent_executions(limit: int) -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(limit)
        )
        return [executions.apply(index) for index in range(executions.size())]

    last_id = max((run.executionId() for run in get_recent_executions(1)), default=-1)
    plans = []
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield plans
    plans += [
        run.physicalPlanDescription()
        for run in get_recent_executions(200)
        if run.executionId() > last_id
    ]


@contextmanager
def unreadable(paths: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt the Parquet files in these folders so that reading them fails."""
    files = [
        file
        for path in paths
        for file in Path(path.removeprefix("file:")).glob("*.parquet")
    ]
    assert files
    contents = {file: file.read_bytes() for file in files}
    try:
        for file, content in contents.items():
            file.write_bytes(bytes(len(content)))
        yield
    finally:
        for file, content in contents.items():
            file.write_bytes(content)


def get_sample_data_dir(name: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[dtype])
            for (name, dtype), values in zip(fields, columns, strict=True)
        }
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table as Parquet, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def write_landing_files(folder: Path, files: Mapping[str, str | bytes]) -> None:
    """Write files to a landing folder."""
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def reference_parse_csv(text: str, width: int) -> list[list[str | None]] | None:
    """Return the CSV records after the header, or None if the text is malformed."""
    records, fields, value, in_quotes, prev_char = [], [], None, False, ""
    for char in text if text.endswith("\n") else text + "\n":
        if char == '"':
            value = (value or "") + ('"' if prev_char == '"' and not in_quotes else "")
            in_quotes = not in_quotes
        elif char in ",\n" and not in_quotes:
            fields, value = [*fields, value], None
            if char == "\n":
                records, fields = [*records, fields], []
        else:
            value = (value or "") + char
        prev_char = char
    return (
        None
        if in_quotes or any(len(record) != width for record in records[1:])
        else records[1:]
    )


def make_log_entries(*files: str) -> list[tuple]:
    """Build load log entries an hour apart, with ids from 1, for paths such as ``routy/a.csv``."""
    start = datetime(2024, 1, 1)
    return [
        (
            n,
            path.split("/")[0].removesuffix(".csv"),
            Path(path).name,
            start + timedelta(hours=n),
        )
        for n, path in enumerate(files, 1)
    ]


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count rows for order-insensitive comparison, rounding floats to nine significant digits."""
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)
        for row in collected_rows
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view over each input table in the folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def run_sql_definition(
    folder: str, name: str, query: str = "SELECT * FROM defined"
) -> list[tuple]:
    """Run a SQL definition, or a query over it, in DuckDB and return the rows."""
    with connect_duckdb(folder) as connection:
        return connection.execute(
            f"WITH defined AS ({load_sql_definition(name)}) {query}"
        ).fetchall()


def assert_matches_sql_definition(result: DataFrame, folder: str, name: str) -> None:
    """Assert that the column names, types and rows match the SQL definition."""
    with connect_duckdb(folder) as connection:
        relation = connection.sql(load_sql_definition(name))
        dtypes = [str(dtype).lower() for dtype in relation.types]
        expected_schema = [
            (c, _SPARK_TYPES.get(dtype, dtype))
            for c, dtype in zip(relation.columns, dtypes)
        ]
        expected = to_multiset(relation.fetchall())
    assert result.dtypes == expected_schema, f"{name}: {result.dtypes}"
    actual = to_multiset(result)
    missing = list(expected - actual)
    surplus = list(actual - expected)
    assert (
        not missing and not surplus
    ), f"{name}: missing {missing[:3]}, surplus {surplus[:3]}"
