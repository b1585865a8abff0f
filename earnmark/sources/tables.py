"""Parquet table metadata and read-only access to a folder of input tables."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from earnmark.datasets import SCHEMAS
from earnmark.sources.filesystem import Folder

# Maximum input size per streaming micro-batch.
BATCH_BYTES = 256 << 30


@dataclass(frozen=True)
class Table:
    """A table's schema and data folders. ``version`` changes whenever its data may have changed.

    If only some files in a folder belong to the table, ``folders`` lists those files instead.
    """

    schema: str
    folders: Sequence[str] = ()
    version: str = ""
    origin: str = ""

    @property
    def lineage(self) -> str:
        """An ID that is stable across appends (``plus``) and changes when the table is replaced."""
        return self.origin or self.version

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with an explicit schema, which avoids a schema inference job."""
        if self.folders:
            return spark.read.schema(self.schema).parquet(*self.folders)
        return spark.sql(
            f"SELECT inline(cast(NULL AS array<struct<{self.schema}>>)) LIMIT 0"
        )

    def plus(self, other: "Table") -> "Table":
        """Return a copy of this table with the rows of ``other`` appended."""
        return replace(
            other, folders=[*self.folders, *other.folders], origin=self.lineage
        )

    def only(self, partitions: Collection[str]) -> "Table":
        """Return a copy of this table restricted to the given partition values."""
        return replace(
            self, folders=[f for f in self.folders if partition_of(f) in partitions]
        )

    def without(self, partitions: Collection[str]) -> "Table":
        """Return a copy of this table excluding the given partition values."""
        return self.only(self.partitions - set(partitions))

    @property
    def partitions(self) -> set[str]:
        """The partition values of a partitioned table."""
        return {partition_of(folder) for folder in self.folders}


def partition_of(folder: str) -> str:
    """Extract the partition value from a path, e.g. ``2024-01-01`` from ``part=2024-01-01``."""
    return folder.rpartition("=")[2].partition("/")[0]


def get_schema_ddl(df: DataFrame, columns: Sequence[str] | None = None) -> str:
    """Return the DDL schema string for ``columns``, defaulting to all columns."""
    dtypes = dict(df.dtypes)
    return ", ".join(f"`{column}` {dtypes[column]}" for column in columns or dtypes)


class TableFolder:
    """A folder of input tables, each stored as a file or subfolder named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def __contains__(self, name: str) -> bool:
        return self._folder.exists(f"{name}.parquet")

    def table(self, name: str) -> Table:
        """Return a table's metadata."""
        path = f"{self._folder.path}/{name}.parquet"
        return Table(SCHEMAS[name], [path], version=path)

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.table(name).read(self.spark)

    def stream(self, name: str, num_batches: int | None = None) -> DataFrame:
        """Read a table as a stream, optionally spreading existing files over ``num_batches``."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if num_batches:
            files_per_batch = math.ceil(len(self.read(name).inputFiles()) / num_batches)
            reader = reader.option("maxFilesPerTrigger", max(files_per_batch, 1))
        else:
            reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
        if self._folder.is_folder(f"{name}.parquet"):
            # By default, a file stream ignores files over a week older than the newest one seen.
            reader = reader.option("maxFileAge", "36500d")
            return reader.parquet(f"{self._folder.path}/{name}.parquet")
        # A file stream requires a folder or a glob pattern, so match a single file with a glob.
        return reader.parquet(f"{self._folder.path}/{{{name}}}.parquet")
