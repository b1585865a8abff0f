"""DataFrame utilities shared by the corpus operators."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lpad,
    make_valid_utf8,
    octet_length,
    pmod,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from earnmark.llm.texts import Texts
from earnmark.operators.frames import observe_metrics
from earnmark.session import checkpoint
from earnmark.sources.file_tasks import open_file_system

T = TypeVar("T")

# Number of salt values that ``salted_join`` spreads each join key across.
NUM_SALTS = 4096

# A serialised model is stored in rows of this many bytes. The JVM holds several copies of a row
# while transferring it, and does not release that memory afterwards.
MODEL_PART_BYTES = 64 << 10

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def valid_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def document_key() -> Column:
    """Return a binary key that distinguishes documents even if ``doc_id`` is null or duplicated."""
    parts = [xxhash64("text"), col("doc_id").cast("bigint")]
    return unhex(concat_ws("", *(lpad(F.hex(part), 16, "0") for part in parts)))


def make_text_udf(
    func: Callable[[Texts], pa.Array], kind: str
) -> Callable[[Column], Column]:
    """Wrap ``func`` as an Arrow UDF that returns one value of DDL type ``kind`` per text."""
    spark_type = DataType.fromDDL(kind)
    arrow_type = to_arrow_type(spark_type)

    def apply(column: pa.Array) -> pa.Array:
        chunks = [
            func(texts).cast(arrow_type) for _, texts in Texts.of(column).batches()
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Spark would evaluate a deterministic UDF a second time when filtering on its result.
    return arrow_udf(apply, spark_type).asNondeterministic()


def stored(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and clean up the shuffle files, which are no longer needed."""
    with _temporary_conf(rows.sparkSession, _SHUFFLE_CLEANUP, "true"):
        return checkpoint(rows)


def stored_with_metrics(
    rows: DataFrame, /, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Checkpoint like ``stored`` and also return the named metrics, computed in the same pass."""
    observed_df, observation = observe_metrics(rows, **metric_exprs)
    return stored(observed_df), observation.get


def estimate_num_partitions(
    spark: SparkSession, amount: float, per_partition: int
) -> int:
    """Return a partition count that bounds partition size and is at least the default parallelism."""
    return max(math.ceil(amount / per_partition), spark.sparkContext.defaultParallelism)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup_df`` to narrow, checkpointed ``rows`` on a possibly skewed ``key``.

    Rows are salted with a hash of the ``spread`` columns, and each lookup row is replicated only
    for the salt values that occur with its key.
    """
    salted_df = rows.withColumn("_salt", pmod(F.hash(*spread), lit(NUM_SALTS)))
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"], "left").drop("_salt")


def collect_training_sample(
    docs: DataFrame, labels: DataFrame, rows: int, size: int
) -> pa.Table:
    """Collect ``text`` and ``label`` for training, up to ``rows`` documents and ``size`` bytes.

    ``labels`` has a ``doc_id`` and a numeric ``label``; multiple labels for one id are averaged.
    Whole documents are sampled in hash order, so the result is independent of partitioning. Texts
    larger than a quarter of ``size`` are skipped, and duplicate rows are sampled once.
    """
    return _sort_by_sample_order(_draw_sample(docs, labels, rows, size).toArrow())


def fit_to_sample(
    fit: Callable[[Texts, np.ndarray], T],
    docs: DataFrame,
    labels: DataFrame,
    rows: int,
    size: int,
) -> T:
    """Return the model fitted to the sample (see ``collect_training_sample``), even an empty one."""
    return fit_and_store(fit, docs, labels, rows, size)()


def fit_and_store(
    fit: Callable[[Texts, np.ndarray], T],
    docs: DataFrame,
    labels: DataFrame,
    rows: int,
    size: int,
) -> Callable[[], T]:
    """Fit a model to the sample (see ``collect_training_sample``) in a task and return its loader.

    The loader captures only URIs in shared storage, so other tasks can read the model without going
    through the driver. If pyarrow can't read that storage, Spark collects the model instead. The
    model must be plain data, such as arrays, because tasks have only copies of this package's classes.
    """

    def fit_in_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            sample = _sort_by_sample_order(pa.Table.from_batches(batches))
            model_bytes = pickle.dumps(
                fit(Texts.of(sample["text"]), sample["label"].to_numpy())
            )
            for start in range(0, len(model_bytes), MODEL_PART_BYTES):
                part = model_bytes[start : start + MODEL_PART_BYTES]
                yield pa.record_batch({"start": [start], "part": [part]})

    sample_df = _draw_sample(docs, labels, rows, size).repartition(1)
    model_df = sample_df.mapInArrow(fit_in_task, "start long, part binary")
    model_df, metrics = stored_with_metrics(model_df, parts="count(*)")
    if not metrics["parts"]:
        return partial(fit, Texts.of(pa.array([], pa.string())), np.zeros(0))
    uris = model_df.inputFiles()
    if all(map(_is_readable, uris)):
        return lambda: _deserialize_model(
            part for uri in uris for part in _read_parts(uri)
        )
    return partial(_deserialize_model, model_df.collect())


def assign_fold(num_folds: int) -> Column:
    """Assign each document a fold for held-out evaluation, using the CRC-32 of its id as a string."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _draw_sample(docs: DataFrame, labels: DataFrame, rows: int, size: int) -> DataFrame:
    keyed_df = docs.select(
        "doc_id", document_key().alias("key"), valid_text().alias("text")
    )
    sizes_df = keyed_df.select("doc_id", "key", octet_length("text").alias("bytes"))
    sample_keys = (
        sizes_df.where(col("bytes") <= size // 4)
        .join(labels.where("label IS NOT NULL"), "doc_id")
        .groupBy("key", "bytes")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("key"))
        .limit(rows)
        .toArrow()
    )
    sample_keys = sample_keys.slice(
        0, np.searchsorted(np.cumsum(sample_keys["bytes"].to_numpy()), size, "right")
    )
    if not len(sample_keys):
        return keyed_df.selectExpr("0L AS place", "text", "0D AS label").limit(0)
    sample_keys_df = broadcast(docs.sparkSession.createDataFrame(sample_keys))
    sample_df = keyed_df.join(sample_keys_df, "key").select(
        xxhash64("key").alias("place"), "text", "label"
    )
    return sample_df.distinct()


def _sort_by_sample_order(sample: pa.Table) -> pa.Table:
    return sample.sort_by("place").drop_columns("place")


def _is_readable(uri: str) -> bool:
    try:
        _open_input_file(uri).close()
    except (pa.ArrowException, OSError):
        return False
    return True


def _open_input_file(uri: str) -> pa.NativeFile:
    file_system, path = open_file_system(uri)
    return file_system.open_input_file(path)


def _read_parts(uri: str) -> Iterator[tuple[int, bytes]]:
    with _open_input_file(uri) as file:
        for batch in pq.ParquetFile(file).iter_batches(batch_size=1, use_threads=False):
            yield batch["start"][0].as_py(), batch["part"][0].as_py()


def _deserialize_model(parts: Iterable[tuple[int, bytes]]) -> Any:
    return pickle.loads(b"".join(part for _, part in sorted(parts)))


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
