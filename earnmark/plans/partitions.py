"""Update large tables by rewriting only the affected partitions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from earnmark.operators.frames import null_safe_join, observe_metrics
from earnmark.session import enable_concurrent_writers, checkpoint
from earnmark.sources.store import Store
from earnmark.sources.tables import Table, get_schema_ddl

# Name of the partition column, stored either in the data or in the folder name.
PARTITION_COLUMN = "part"

# SQL partition expressions. Finer partitioning rewrites less data but produces more files.
BY_DAY = "string(date)"
BY_MONTH = "string(trunc(date, 'month'))"


def hash_partition_expr(*columns: str, buckets: int = 16) -> str:
    """Return a hash partition expression for keys that aren't time-based."""
    return f"string(pmod(xxhash64({', '.join(columns)}), {buckets}))"


# File names start with their date, so a day's files share a partition. Other names are hashed.
BY_FILE_NAME_MONTH = f"""coalesce(
    regexp_substr(file_name, '^[0-9]{{4}}-[0-9]{{2}}'), 'other-' || {hash_partition_expr("file_name")})"""


def stage_summaries(
    store: Store, name: str, rows: DataFrame, partition_expr: str
) -> tuple[Table, set[str]]:
    """Stage rows for an append-only table; return the staged table and the rows' partitions.

    An append-only table needs no folder per partition, which avoids a shuffle. Each file is sorted
    by partition instead, so ``filter_by_partitions`` can skip data using Parquet statistics.
    """
    partitioned = rows.selectExpr(
        "*", f"{partition_expr} AS {PARTITION_COLUMN}"
    ).sortWithinPartitions(PARTITION_COLUMN)
    partitioned, observation = observe_metrics(
        partitioned, partitions=f"collect_set({PARTITION_COLUMN})"
    )
    return store.stage(name, partitioned), set(observation.get["partitions"])


def filter_by_partitions(
    summaries: DataFrame, partitions: Collection[str]
) -> DataFrame:
    """Filter rows written by ``stage_summaries`` to the given partitions."""
    return summaries.filter(
        f"{PARTITION_COLUMN} IN ({', '.join(map(repr, ['', *partitions]))})"
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A table with one folder per value of the ``layout`` expression. It need not exist yet.

    Write methods only stage data: they return the table as it will be once committed.
    ``in_place`` is for large writes where each task holds rows from only a few partitions. Tasks
    then write their rows directly, which avoids a shuffle but produces more files.
    """

    store: Store
    name: str
    layout: str
    in_place: bool = False

    def read(self, partitions: Collection[str], like: DataFrame) -> DataFrame:
        """Read only the given partitions. ``like`` supplies the schema if the table doesn't exist."""
        table = (
            self.store.table(self.name)
            if self.name in self.store
            else Table(get_schema_ddl(like))
        )
        return table.only(partitions).read(self.store.spark)

    def locate(self, rows: DataFrame, scratch_dir: str) -> tuple[DataFrame, list[str]]:
        """Checkpoint changed rows or keys, and collect the partitions they belong to."""
        observed_rows, observation = observe_metrics(
            rows, partitions=f"collect_set({self.layout})"
        )
        return checkpoint(observed_rows, scratch_dir), observation.get["partitions"]

    def stage(self, rows: DataFrame) -> Table:
        """Stage a table containing only ``rows``. Large partitions are written by multiple tasks."""
        partitioned = rows.selectExpr("*", f"{self.layout} AS {PARTITION_COLUMN}")
        if self.in_place:
            enable_concurrent_writers(rows.sparkSession)
        else:
            partitioned = partitioned.hint("rebalance", PARTITION_COLUMN)
        return self.store.stage(self.name, partitioned, partition_by=PARTITION_COLUMN)

    def replaced(self, partitions: Collection[str], rows: DataFrame) -> Table:
        """Overwrite the given partitions with ``rows``. Partitions left empty are dropped."""
        staged = self.stage(rows)
        if self.name not in self.store:
            return staged
        return self.store.table(self.name).without(partitions).plus(staged)

    def upserted(
        self,
        partitions: Collection[str],
        keys: DataFrame,
        rows: DataFrame,
        on: Sequence[str],
    ) -> Table:
        """Upsert ``rows`` into the given partitions, replacing all rows that match ``keys``.

        Keys with no replacement row are deleted.
        """
        unchanged_rows = null_safe_join(
            self.read(partitions, like=rows), keys.selectExpr(*on), on, "anti"
        )
        return self.replaced(partitions, unchanged_rows.unionByName(rows))

    def merged(
        self, partial_aggregates: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> tuple[Table, set[str]]:
        """Merge partial aggregates into the table; return it and the affected partitions.

        ``combine`` reduces partial aggregates to one row per key, and must accept its own output.
        """
        staged = self.stage(combine(partial_aggregates))
        table = self.store.appended(self.name, staged)
        if self.name in self.store:
            if (
                overlapping_partitions := staged.partitions
                & self.store.table(self.name).partitions
            ):
                combined = self.stage(
                    combine(table.only(overlapping_partitions).read(self.store.spark))
                )
                table = table.without(overlapping_partitions).plus(combined)
        return table, staged.partitions
