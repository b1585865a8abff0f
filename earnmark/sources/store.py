"""A Parquet table store with atomic multi-table commits.

Overwriting a Parquet folder in place loses the table if the job fails mid-write, and cannot
update two tables atomically. Instead, every change is written to a new folder (``stage``), and a
small manifest then records which folders make up each table (``commit``). Until the manifest is
published, readers and restarted runs see the previous snapshot.
"""

import itertools
import json
import re
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from earnmark.datasets import DATASETS, LOAD_LOG, SCHEMAS, Dataset
from earnmark.session import create_scratch_folder
from earnmark.sources.filesystem import Folder
from earnmark.sources.lease import StoreBusyError, lease
from earnmark.sources.tables import Table, TableFolder, partition_of, get_schema_ddl

COMMITS_DIR = "_commits"
MAX_APPENDED_FOLDERS = 64


@dataclass(frozen=True)
class StagedChanges:
    """The tables and marks staged for a single commit."""

    tables: Mapping[str, Table]
    marks: Mapping[str, object] = field(default_factory=dict)


class Store:
    """The tables under ``root`` and their *marks*: key-value metadata committed with them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._commit_number = 0
        self._tables: dict[str, Table] = {}
        self._marks: dict[str, object] = {}
        self._committing = threading.Lock()
        self._holder: int | None = None
        self._check_lease: Callable[[], None] | None = None
        self._frames: dict[str, tuple[Table, DataFrame]] = {}
        # Maps each output folder allocated by this instance to whether its write has ended.
        self._own_writes: dict[str, bool] = {}
        self.reload()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store in shared scratch space, deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "store"))

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def table(self, name: str) -> Table:
        """Return the metadata of a committed table."""
        if name not in self._tables:
            raise KeyError(f"no table {name} in {self.root}")
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of a committed table. Later commits don't affect the DataFrame."""
        table, (cached_table, df) = self.table(name), self._frames.get(
            name, (None, None)
        )
        if table != cached_table:
            self._frames[name] = table, (df := table.read(self.spark))
        return df

    def mark(self, key: str, default=None):
        """Return the value last committed under ``key``."""
        return self._marks.get(key, default)

    def stage(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> Table:
        """Write rows for table ``name`` without committing them.

        The ``partition_by`` column appears only in folder names, not in the table schema.
        Partitioned tables use zstd because they are large and every file repeats the same names.
        """
        path = self.new_folder(name)
        if partition_by is None:
            rows.write.parquet(path)
            return Table(get_schema_ddl(rows), [path], version=path)
        rows.write.partitionBy(partition_by).parquet(path, compression="zstd")
        columns = [column for column in rows.columns if column != partition_by]
        return Table(
            get_schema_ddl(rows, columns), self.partition_folders(path), version=path
        )

    def stage_split(
        self, name: str, rows: DataFrame, outputs: Mapping[str, Sequence[str]]
    ) -> dict[str, Table]:
        """Stage several tables in one pass over ``rows``.

        The ``output`` column routes each row to a table; ``outputs`` maps tables to their columns.
        """
        all_columns = dict.fromkeys(
            column for columns in outputs.values() for column in columns
        )
        staged = self.stage(
            name, rows.selectExpr("output", *all_columns), partition_by="output"
        )
        return {
            output: replace(staged.only([output]), schema=get_schema_ddl(rows, columns))
            for output, columns in outputs.items()
        }

    def new_folder(self, name: str) -> str:
        """Allocate a unique output path for a write to table ``name``."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        self._own_writes[path] = False
        return path

    def partition_folders(self, path: str) -> list[str]:
        """List the partition folders directly under ``path``."""
        return [
            f"{path}/{name}" for name in self._folder.folder_names(path) if "=" in name
        ]

    def appended(self, name: str, staged: Table) -> Table:
        """Return table ``name`` with ``staged`` appended, uncommitted. It need not exist yet.

        When appends exceed ``MAX_APPENDED_FOLDERS``, the smaller half of the folders is compacted,
        so that manifests and file listings don't grow with the number of loads and batches.
        """
        table = self.table(name).plus(staged) if name in self else staged
        append_pattern = re.compile(rf"{re.escape(self.root)}/\w+/\w+(/output=\w+)?")
        candidates = list(filter(append_pattern.fullmatch, table.folders))
        if len(candidates) <= MAX_APPENDED_FOLDERS:
            return table
        smallest = sorted(candidates, key=lambda f: self.bytes_of([f]))[
            : len(candidates) // 2 + 1
        ]
        compacted = self.stage(name, replace(table, folders=smallest).read(self.spark))
        return replace(
            table, folders=[f for f in table.folders if f not in smallest]
        ).plus(compacted)

    def commit(
        self,
        tables: Mapping[str, Table | None],
        marks: Mapping[str, object] | None = None,
    ) -> None:
        """Atomically replace the given tables and marks. ``None`` drops a table."""
        with self._committing:
            merged = {**self._tables, **tables}
            all_tables = {
                name: table for name, table in merged.items() if table is not None
            }
            all_marks = {**self._marks, **(marks or {})}
            table_metadata = {name: asdict(table) for name, table in all_tables.items()}
            manifest = json.dumps(
                {"tables": table_metadata, "marks": all_marks}, indent=1
            )
            if self._check_lease:
                self._check_lease()
            if not self._folder.publish_text(
                _commit_file_path(self._commit_number + 1), manifest
            ):
                raise StoreBusyError(
                    f"another run has changed {self.root} in the meantime"
                )
            self._commit_number += 1
            self._tables, self._marks = all_tables, all_marks
            folders = (
                folder for table in tables.values() if table for folder in table.folders
            )
            self._end_writes(
                path for folder in folders for path in _iter_path_prefixes(folder)
            )

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame of the committed data."""
        with self.exclusive():
            self.commit({name: self.stage(name, rows)})
        return self.read(name)

    def reload(self) -> None:
        """Load the latest commit, picking up changes from other runs."""
        # Commit numbers are contiguous, so exponential search finds the latest without a listing.
        latest, stride = self._commit_number, 1
        while stride:
            if self._folder.exists(_commit_file_path(latest + stride)):
                latest, stride = latest + stride, 2 * stride
            else:
                stride //= 2
        if latest > self._commit_number:
            manifest = json.loads(self._folder.read_text(_commit_file_path(latest)))
            self._tables = {
                name: Table(**table) for name, table in manifest["tables"].items()
            }
            self._marks, self._commit_number = manifest["marks"], latest

    @contextmanager
    def exclusive(self, wait: float = 0) -> Iterator[None]:
        """Acquire the store's exclusive write lease and load the latest commit. Reentrant."""
        if self._holder == threading.get_ident():
            yield
            return
        with lease(self._folder, wait) as check_lease:
            self._holder, self._check_lease = threading.get_ident(), check_lease
            earlier_writes = set(self._own_writes)
            try:
                self.reload()
                yield
            finally:
                self._holder = self._check_lease = None
                self._end_writes(self._own_writes.keys() - earlier_writes)

    def create_missing(self, datasets: Iterable[Dataset] = DATASETS) -> None:
        """Create an empty load log and raw tables if they don't exist."""
        with self.exclusive():
            missing = [
                name for name in _input_table_names(datasets) if name not in self
            ]
            if missing:
                self.commit({name: Table(SCHEMAS[name]) for name in missing})

    def adopt(self, source: "Tables", datasets: Iterable[Dataset] = DATASETS) -> None:
        """Initialise an empty store as a shallow clone of the source's load log and raw tables.

        Source files are referenced read-only rather than copied, so the clone is safe to modify.
        """
        if self._tables:
            raise ValueError(f"{self.root} already holds tables")
        self.commit({name: source.table(name) for name in _input_table_names(datasets)})

    def obsolete_folders(self) -> list[str]:
        """List unreferenced folders and files left by replaced tables and aborted runs.

        The library never deletes data written by an earlier run, since it may still have active
        readers. Pass this list to the storage retention job.
        """
        with self.exclusive():
            return self._unused(
                f"{self.root}/{name}/{version}"
                for name in self._folder.folder_names()
                if not name.startswith(("_", "."))
                for version in self._folder.folder_names(name)
            )

    def reclaim(self) -> Counter[str]:
        """Delete unreferenced data written by this instance and return the bytes freed per table.

        Writes that may still be committed are skipped. Safe to retry after a failure. DataFrames
        that reference replaced table versions become unreadable.
        """
        with self.exclusive():
            unused_paths = self._unused(
                path for path, ended in self._own_writes.items() if ended
            )
            freed_bytes = self.bytes_by_table(unused_paths)
            for path in unused_paths:
                self._folder.remove(path)
        return freed_bytes

    def bytes_of(self, paths: Iterable[str]) -> int:
        """Return the total on-disk size in bytes of the data files at ``paths``."""
        return sum(
            sum(Folder(self.spark, path).data_files(path).values()) for path in paths
        )

    def bytes_by_table(self, paths: Iterable[str]) -> Counter[str]:
        """Return the size in bytes of the given store paths, grouped by table."""
        sizes = Counter()
        for path in paths:
            for file, size in self._folder.data_files(path).items():
                name = file.removeprefix(f"{self.root}/")
                is_split_output = (
                    partition_of(name) in self or partition_of(name) in SCHEMAS
                )
                sizes[
                    partition_of(name) if is_split_output else name.partition("/")[0]
                ] += size
        return sizes

    def _unused(self, write_paths: Iterable[str]) -> list[str]:
        referenced = {
            folder for table in self._tables.values() for folder in table.folders
        }
        referenced_prefixes = {
            path for f in referenced for path in _iter_path_prefixes(f)
        }
        unused_paths, stack = [], list(write_paths)
        while stack:
            path = stack.pop()
            if path not in referenced_prefixes:
                unused_paths.append(path)
            elif path not in referenced:
                stack += self.partition_folders(path) or self._folder.data_files(path)
        return sorted(unused_paths)

    def _end_writes(self, paths: Iterable[str]) -> None:
        self._own_writes.update(
            {path: True for path in paths if path in self._own_writes}
        )


Tables = Store | TableFolder


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open ``folder`` as a ``Store`` if it has a commit log, otherwise as a ``TableFolder``."""
    is_store = Folder(spark, folder).exists(COMMITS_DIR)
    return Store(spark, folder) if is_store else TableFolder(spark, folder)


def create_working_copy(
    source: Tables, datasets: Iterable[Dataset] = DATASETS
) -> Store:
    """Create a temporary store as a shallow clone of the source's load log and raw tables."""
    store = Store.temporary(source.spark)
    store.adopt(source, datasets)
    return store


def _input_table_names(datasets: Iterable[Dataset]) -> list[str]:
    return [LOAD_LOG, *(dataset.table for dataset in datasets)]


def _iter_path_prefixes(path: str) -> Iterator[str]:
    return itertools.accumulate(
        path.split("/"), lambda parent, name: f"{parent}/{name}"
    )


def _commit_file_path(commit_number: int) -> str:
    return f"{COMMITS_DIR}/{commit_number:012d}.json"
