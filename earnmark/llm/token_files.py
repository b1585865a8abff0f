"""Write flat token files and count tokens per document without an index.

A token file contains only little-endian unsigned ids, with a separator id after each document.
Blocks are scanned for separators independently. A prefix scan over small per-block summaries
then gives each block the start of its first document and the number of preceding documents.
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, try_element_at

from earnmark.llm.frames import (
    estimate_num_partitions,
    stored,
    stored_with_metrics,
    valid_text,
)
from earnmark.llm.texts import Texts
from earnmark.llm.tokenizing import Encoder, read_tokenizer
from earnmark.sources.file_tasks import open_file_system
from earnmark.sources.filesystem import Folder

BLOCK_TOKENS = 4 << 20
BLOCKS_PER_TASK = 32


@dataclass(frozen=True)
class TokenFormat:
    """Token file layout: the document separator id and the number of bytes per id."""

    separator: int = 50256
    width: int = 2

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"<u{self.width}")


def write_token_files(
    docs: DataFrame,
    folder: str,
    layout: TokenFormat = TokenFormat(),
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize the documents and write one flat file per partition.

    Returns the ``file`` name and ``ordinal`` of every row, including null and duplicate ids. A
    literal separator in a document is encoded as ordinary text. The folder must not already
    contain token files, and executors must be able to access it through pyarrow.
    """
    uri = Folder(docs.sparkSession, folder).uri
    write = partial(_write_partition, uri, layout, read_tokenizer(tokenizer))
    texts = docs.select(col("doc_id").cast("bigint"), valid_text().alias("text"))
    return stored(texts.mapInArrow(write, "doc_id bigint, file string, ordinal bigint"))


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the ``uri`` and ``size`` in bytes of each matching file in a folder."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files.selectExpr("_metadata.file_path AS uri", "length AS size")


def count_tokens(
    files: DataFrame,
    layout: TokenFormat = TokenFormat(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count tokens per document in ``files``, a listing with ``uri`` and ``size`` columns.

    Returns ``uri``, ``ordinal`` (zero-based), ``start`` (token offset in the file), ``n_tokens``
    (excluding the separator, so 0 for an empty document) and ``terminated``, which is false for
    tokens after the last separator. A truncated final id is ignored. Empty files and rows with
    a null ``uri`` or ``size`` are skipped, and files are deduplicated by ``uri``.
    """
    sizes = (
        files.dropna(subset=["uri", "size"])
        .groupBy("uri")
        .agg(F.max("size").alias("size"))
    )
    totals = sizes.selectExpr("uri", f"size div {layout.width} AS total").filter(
        "total > 0"
    )
    blocks = totals.selectExpr(
        "*", f"explode(sequence(0, total - 1, {block_tokens})) AS first"
    )
    blocks, metrics = stored_with_metrics(blocks, blocks="count(*)")
    num_partitions = estimate_num_partitions(
        files.sparkSession, metrics["blocks"], BLOCKS_PER_TASK
    )
    scanned = stored(
        blocks.repartition(num_partitions).mapInArrow(
            partial(_find_document_ends, layout, block_tokens),
            "uri string, total bigint, first bigint, ends array<bigint>",
        )
    )
    window = (
        Window.partitionBy("uri")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = scanned.select(
        "uri",
        "first",
        F.sum(size("ends")).over(window).alias("documents_before"),
        F.max(try_element_at("ends", lit(-1))).over(window).alias("end_before"),
    )
    document_spans = scanned.join(block_offsets, ["uri", "first"]).selectExpr(
        "uri",
        "total",
        "coalesce(documents_before, 0) AS documents_before",
        """posexplode(transform(ends, (end, i) -> named_struct(
            'start', coalesce(get(ends, i - 1), end_before, -1) + 1, 'end', end
        ))) AS (place, span)""",
    )
    return document_spans.selectExpr(
        "uri",
        "documents_before + place AS ordinal",
        "span.start",
        "span.end - span.start AS n_tokens",
        "span.end < total AS terminated",
    )


def _find_document_ends(
    layout: TokenFormat, block_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append each block's document end offsets. An unterminated document ends at EOF."""
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            start, total = block["first"], block["total"]
            count = min(block_tokens, total - start)
            file_system, path = open_file_system(block["uri"])
            with file_system.open_input_file(path) as file:
                content = file.read_at(count * layout.width, start * layout.width)
            ids = np.frombuffer(content, layout.dtype, count)
            ends = start + np.flatnonzero(ids == layout.separator)
            if start + count == total and ids[-1] != layout.separator:
                ends = np.append(ends, total)
            yield batch.slice(row_index, 1).append_column(
                "ends", pa.array([ends], pa.list_(pa.int64()))
            )


def _write_partition(
    uri: str, layout: TokenFormat, tokenizer: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write to a hidden temp file and rename it, so a failed task exposes no partial output."""
    file_system, folder = open_file_system(uri)
    file_name = f"tokens-{TaskContext.get().partitionId():06}.bin"
    temp_path = posixpath.join(folder, f".{file_name}.{uuid.uuid4().hex}")
    encoder = Encoder(tokenizer, plain_text=True)
    rows_written = 0
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, compression=None) as file:
        for batch in batches:
            for _, texts in Texts.of(batch["text"]).batches():
                ids, _ = encoder.encode(texts, layout.separator)
                if ids.max() > np.iinfo(layout.dtype).max:
                    raise ValueError(
                        f"id {ids.max()} doesn't fit in {layout.width} bytes"
                    )
                if np.count_nonzero(ids == layout.separator) != len(texts):
                    raise ValueError(
                        f"the separator {layout.separator} is an ordinary token"
                    )
                file.write(ids.astype(layout.dtype))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "file": pa.repeat(file_name, len(batch)),
                    "ordinal": rows_written + np.arange(len(batch)),
                }
            )
            rows_written += len(batch)
    file_system.move(temp_path, posixpath.join(folder, file_name))
