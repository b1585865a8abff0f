"""Best-fit bin packing of documents into training sequences, in bulk-synchronous steps.

Each step sorts the unplaced chunks and the gaps (free space in open sequences) together by
descending size, with gaps first on ties. Assignment then reduces to bracket matching: gaps are
opening brackets and chunks are closing ones, so each chunk matches the smallest gap that fits and
that no earlier chunk has taken. A prefix sum gives each row its nesting depth. Matching brackets
are adjacent within a depth, so a window function over small partitions finds them. Gap sizes are
then updated, and unmatched chunks carry over to the next step.

The driver collects only a bounded number of counts, one per range of the sort order.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
)

from earnmark.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from earnmark.llm.frames import stored, stored_with_metrics, valid_text
from earnmark.llm.texts import Texts
from earnmark.llm.tokenizing import Encoder, read_tokenizer
from earnmark.operators.frames import union_by_name

CAPACITY = 1024
END_ID = 2

# Frequent sizes are salted into ranges of about this many rows. Ranges grow larger if there would
# otherwise be too many.
RANGE_ROWS = 256
MAX_RANGES = 1 << 17


def chunk_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Columns: ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids``
    (little-endian uint32 token ids). All chunks except a document's first are full. An empty text
    yields one single-token chunk. Documents with null or duplicate ids are preserved.
    """
    chunk_batches = partial(_chunk_batches, read_tokenizer(tokenizer), capacity, end_id)
    texts = docs.select(col("doc_id").cast("bigint"), valid_text().alias("text"))
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_best_fit(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and contiguous ``offset``, keeping all rows and columns.

    Every ``length`` must be between 1 and ``capacity``. Equal-length chunks are interchangeable.
    """
    indexed_chunks = chunks.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("id"),
        col("length").cast("int").alias("size"),
        struct("*").alias("row"),
    )
    invalid_count_expr = f"count_if(size IS NULL OR size NOT BETWEEN 1 AND {capacity})"
    indexed_chunks, metrics = stored_with_metrics(
        indexed_chunks, misfits=invalid_count_expr
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have no length from 1 to {capacity}"
        )
    # No two chunks over half the capacity fit together, so each starts a sequence with its own id.
    state = indexed_chunks.selectExpr(
        "id",
        f"2 * size > {capacity} AS is_gap",
        f"least(size, {capacity} - size) AS size",
    )
    placements = [
        indexed_chunks.selectExpr("id", "id AS sequence_id", "0L AS offset").limit(0)
    ]
    placements += _place_in_steps(state, capacity)
    return indexed_chunks.join(union_by_name(placements), "id", "left").selectExpr(
        "row.*",
        "coalesce(sequence_id, id) AS sequence_id",
        "coalesce(offset, 0) AS offset",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return the concatenated token ``ids`` and chunk start ``offsets`` per ``sequence_id``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    ids_expr = "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids"
    return sequences.selectExpr("sequence_id", ids_expr, "pieces.offset AS offsets")


def min_additional_sequences(chunk_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, given chunk and gap counts by size.

    For each size, the chunks of at least that size must fit in the gaps of at least that size, both
    by total length and in whole multiples of the size.
    """
    capacity = len(chunk_counts) - 1
    sizes = np.arange(len(chunk_counts))
    lower_bound = 0
    for min_size in np.flatnonzero(chunk_counts):
        for weights in (sizes * (sizes >= min_size), sizes // min_size):
            lower_bound = max(
                lower_bound,
                -((gap_counts - chunk_counts) @ weights // weights[capacity]),
            )
    return int(lower_bound)


def _place_in_steps(state: DataFrame, capacity: int) -> Iterator[DataFrame]:
    """Yield each step's placements. ``state`` holds the ``id`` and ``size`` of chunks and gaps."""
    spark, num_opened = state.sparkSession, 0
    while True:
        state = state.filter("size > 0")
        counts = state.groupBy("size", "is_gap").count().toArrow()
        size, is_gap, count = (column.to_numpy() for column in counts.columns)
        if is_gap.all():
            return
        chunk_counts, gap_counts = counts_by_size = np.zeros(
            (2, capacity + 1), np.int64
        )
        counts_by_size[is_gap.astype(int), size] = count
        num_new = min_additional_sequences(chunk_counts, gap_counts)
        new_sequences = spark.range(-num_opened - num_new, -num_opened)
        new_sequences = new_sequences.selectExpr(
            "id", "true AS is_gap", f"{capacity} AS size"
        )
        num_opened, gap_counts[capacity] = (
            num_opened + num_new,
            gap_counts[capacity] + num_new,
        )
        min_chunk_size, max_chunk_size = np.flatnonzero(chunk_counts)[[0, -1]].tolist()
        salted = _add_range_salt(
            state.filter(f"size >= {min_chunk_size}").unionByName(new_sequences),
            chunk_counts + gap_counts,
        )
        depths = _compute_range_depths(
            salted.groupBy("size", "is_gap", "salt").count().toArrow(), max_chunk_size
        )
        step_result = stored(
            _run_packing_step(salted, broadcast(spark.createDataFrame(depths)))
        )
        yield step_result.filter("offset IS NOT NULL").selectExpr(
            "id", "sequence_id", f"{capacity} + offset AS offset"
        )
        state = step_result.filter("offset IS NULL").select("id", "is_gap", "size")


def _add_range_salt(state: DataFrame, counts_by_size: np.ndarray) -> DataFrame:
    """Add a ``salt`` column that splits rows of the same size into ranges."""
    ranges_by_size = (
        counts_by_size // max(RANGE_ROWS, counts_by_size.sum() // MAX_RANGES) + 1
    )
    num_ranges = lit(ranges_by_size.astype(np.int32))[col("size")]
    return state.withColumn("salt", pmod(F.hash("id"), num_ranges))


def _compute_range_depths(counts: pa.Table, max_chunk_size: int) -> pa.Table:
    """Compute each range's starting ``depth`` and the ``weight`` that each of its rows adds.

    A gap that fits several of the largest chunks opens that many brackets, so small chunks fill a
    sequence in a few steps instead of one chunk per step.
    """
    sort_keys = [
        ("size", "descending"),
        ("is_gap", "descending"),
        ("salt", "ascending"),
    ]
    counts = counts.sort_by(sort_keys)
    size, is_gap, _, count = (column.to_numpy() for column in counts.columns)
    weight = np.where(is_gap, np.maximum(size // max_chunk_size, 1), -1)
    depth = lengths_to_offsets(weight * count)[:-1]
    return counts.append_column("weight", [weight]).append_column("depth", [depth])


def _run_packing_step(state: DataFrame, depths: DataFrame) -> DataFrame:
    """Return the state after one step. Placed chunks get an ``offset`` from the sequence's end."""
    range_window = Window.partitionBy("size", "is_gap", "salt").orderBy("id")
    depth_before = col("depth") + col("weight") * (
        row_number().over(range_window) - 1
    ).cast("long")
    ranked = state.join(depths, ["size", "is_gap", "salt"]).withColumn(
        "before", depth_before
    )
    levels_expr = "if(is_gap, sequence(before + 1, before + weight), array(before))"
    brackets = ranked.selectExpr("*", f"posexplode({levels_expr}) AS (slot, level)")
    # Within a level, gaps and chunks alternate, and each range has at most one row.
    level_window = Window.partitionBy("level").orderBy(
        desc("size"), desc("is_gap"), "salt"
    )
    matched_gap_id = when(~col("is_gap"), lag("id").over(level_window))
    matched = brackets.withColumn("sequence_id", coalesce(matched_gap_id, "id")).filter(
        "slot = 0"
    )
    sequence_window_sql = "OVER (PARTITION BY sequence_id ORDER BY is_gap DESC, size DESC, id ROWS BETWEEN"
    free_space_sql = (
        f"sum(if(is_gap, size, -size)) {sequence_window_sql} UNBOUNDED PRECEDING AND"
    )
    return matched.selectExpr(
        "id",
        "is_gap",
        f"if(is_gap, int({free_space_sql} UNBOUNDED FOLLOWING)), size) AS size",
        "sequence_id",
        f"-{free_space_sql} 1 PRECEDING) AS offset",
    )


def _chunk_batches(
    tokenizer: str, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(tokenizer)
    for batch in batches:
        for row_slice, texts in Texts.of(batch["text"]).batches():
            token_ids, offsets = encoder.encode(texts, end_id)
            token_counts = np.diff(offsets)
            chunk_counts = -(-token_counts // capacity)
            doc_indices = offsets_to_segment_ids(lengths_to_offsets(chunk_counts))
            chunk_indices = concat_ranges(0, chunk_counts)
            end = (
                token_counts[doc_indices]
                - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
            )
            start = np.maximum(end - capacity, 0)
            id_bytes = token_ids.astype("<u4", copy=False).view(np.uint8)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": Texts(id_bytes, 4 * lengths_to_offsets(end - start))
                    .to_arrow()
                    .cast(pa.binary()),
                }
            )
