"""Exact substring deduplication of a corpus using sharded suffix arrays.

Comparing all pairs of shards would be quadratic in the corpus size, so text is partitioned by
content. Each window of ``length`` bytes has an *anchor* (minimizer), the minimum hash of its short
substrings, and equal windows have equal anchors. Consecutive windows with the same anchor form a
*chunk*. Chunks with a repeated anchor are deduplicated and shuffled once, with an occurrence count.

Each task sorts its chunks by anchor and splits them into shards. A shard's suffix array and LCP
array identify its groups of equal windows, and shards that share an anchor are merged by binary
search. Chunks of a skewed anchor are repartitioned by longer anchors, and finally by the whole
window, so no task ever holds an unbounded group.

Word-level windows use the same algorithm, with word hashes in place of bytes.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from earnmark.llm.arrays import (
    SpanHasher,
    run_start_mask,
    merge_spans,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_true_runs,
)
from earnmark.llm.frames import (
    document_key,
    estimate_num_partitions,
    stored,
    stored_with_metrics,
)
from earnmark.llm.suffix_arrays import (
    build_lcp_array,
    find_matching_windows,
    build_suffix_array,
)
from earnmark.llm.texts import Texts
from earnmark.operators.frames import aggregate_for_join

TASK_BYTES = 16 << 20

_BLOCK_BITS = 15
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class RepeatSettings:
    """The minimum ``length`` of a repeat, and two memory limits that don't affect results.

    The length is in bytes, or in words if ``in_words`` is set. Words are split on ASCII whitespace
    and are case-sensitive; the type and amount of whitespace between them is ignored.
    """

    length: int = 400
    shard_bytes: int = 1 << 18
    pieces_per_anchor: int = 1024
    in_words: bool = False

    @property
    def anchor_lengths(self) -> list[int]:
        """The length of the hashed substrings at each partitioning level."""
        return sorted(
            {max(self.length // 8, 1), self.length - self.length // 12, self.length}
        )


# Matches passages of more than 50 words, regardless of their size in bytes.
WORD_PASSAGES = RepeatSettings(length=51, shard_bytes=1 << 20, in_words=True)


def remove_repeats(
    docs: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    report: RepeatSettings | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a window that occurs more than once in the corpus.

    All occurrences are removed, even if they overlap or share a document. Windows never cross
    documents. Returns each row's ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte
    offsets, end exclusive) and the ``kept`` bytes, which may contain partial UTF-8 characters.
    Rows with null or duplicate ids are preserved, and duplicate rows count as repeats.

    If ``report`` is given, the input is also searched with those settings. The resulting maximal
    byte spans are returned as ``reported`` and do not affect what is removed.
    """
    content = coalesce(col("text"), lit("")).cast("binary").alias("content")
    texts = docs.select(
        col("doc_id").cast("bigint"), document_key().alias("key"), content
    )
    weighted_texts = texts.select(
        "key", "content", lit(1).cast("bigint").alias("copies")
    )
    spans = _find_repeated_spans(weighted_texts, settings, settings.anchor_lengths)
    with_spans = texts.join(spans.hint("shuffle_hash"), "key", "left")
    schema = f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary"
    if report:
        reported = _find_repeated_spans(
            weighted_texts, report, report.anchor_lengths
        ).toDF("key", "reported")
        with_spans = with_spans.join(reported.hint("shuffle_hash"), "key", "left")
        schema += f", reported {_SPANS_TYPE}"
    return with_spans.drop("key").mapInArrow(_remove_spans, schema)


def _find_repeated_spans(
    texts: DataFrame, settings: RepeatSettings, anchor_lengths: Sequence[int]
) -> DataFrame:
    """Return the repeated ``spans`` per ``key``, weighting each ``content`` by its ``copies``."""
    occurrences = stored(
        texts.mapInArrow(
            partial(_index_chunks, settings, anchor_lengths[0]),
            "key binary, start int, size int, anchor long, piece binary, copies long, hits long",
        )
    )
    repeated_anchors = aggregate_for_join(
        occurrences, ["anchor"], hits="sum(hits)"
    ).filter("hits > 1")
    occurrences = stored(
        occurrences.drop("hits").join(repeated_anchors, "anchor", "left_semi")
    )
    chunks, metrics = _deduplicate_chunks(
        texts, occurrences, settings, can_split=len(anchor_lengths) > 1
    )
    num_partitions = estimate_num_partitions(
        texts.sparkSession, metrics["bytes"] or 0, TASK_BYTES
    )
    spans = (
        chunks.filter("NOT crowded")
        .repartition(num_partitions, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_search_shards, settings), f"key binary, spans {_SPANS_TYPE}"
        )
    )
    if metrics["crowded"]:
        skewed_chunks = chunks.filter("crowded").select("key", "content", "copies")
        spans = spans.unionByName(
            _find_repeated_spans(skewed_chunks, settings, anchor_lengths[1:])
        )
    shifted = "transform(spans, s -> named_struct('start', start + s.start, 'end', start + s.end))"
    return stored(
        occurrences.join(spans.withColumnRenamed("key", "piece"), "piece")
        .groupBy("key")
        .agg(expr(f"flatten(collect_set({shifted})) AS spans"))
    )


def _deduplicate_chunks(
    texts: DataFrame, occurrences: DataFrame, settings: RepeatSettings, can_split: bool
) -> tuple[DataFrame, dict]:
    """Extract each distinct chunk from one source text, flagging skewed anchors as ``crowded``."""
    distinct = occurrences.groupBy("anchor", "piece").agg(
        F.sum("copies").alias("copies"),
        F.min(struct("key", "start", "size")).alias("source"),
    )
    distinct = stored(distinct.select("anchor", "piece", "copies", "source.*"))
    is_skewed = f"count(*) > {settings.pieces_per_anchor} AND {can_split}"
    skewed_anchors = aggregate_for_join(distinct, ["anchor"], crowded=is_skewed).filter(
        "crowded"
    )
    chunk_locations = (
        distinct.join(skewed_anchors, "anchor", "left")
        .groupBy("key")
        .agg(
            expr(
                "collect_list(struct(anchor, piece, copies, crowded, start, size)) AS wanted"
            )
        )
    )
    sources = texts.select("key", "content").join(
        chunk_locations.hint("shuffle_hash"), "key"
    )
    # Bind the text to a lambda variable to avoid copying the full text for every chunk.
    chunks = sources.selectExpr(
        """inline(transform(array(content), whole -> transform(wanted, w -> struct(
            w.anchor AS anchor,
            w.piece AS key,
            w.copies AS copies,
            w.crowded IS NOT NULL AS crowded,
            substring(whole, w.start + 1, w.size) AS content
        )))[0])"""
    )
    return stored_with_metrics(
        chunks, bytes="sum(length(content))", crowded="count_if(crowded)"
    )


class _SymbolSequences:
    """Texts encoded as sequences of symbols: either bytes or 64-bit word hashes."""

    def __init__(self, texts: Texts, in_words: bool):
        self.data = texts.data
        self.offsets = texts.offsets
        self._words = texts.split_at_spaces() if in_words else None
        if self._words:
            vocabulary, ids = self._words.numbered()
            hashes = map(
                xxh3_64_intdigest, vocabulary.to_arrow().to_numpy(zero_copy_only=False)
            )
            self.data, self.offsets = (
                np.fromiter(hashes, np.uint64)[ids],
                self._words.offsets,
            )

    def in_bytes(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert symbol spans to byte offsets into the text buffer."""
        if not self._words:
            return starts, ends
        word_starts = self._words.starts
        offsets = self._words.tokens.offsets
        return (
            word_starts[starts],
            word_starts[ends - 1] + offsets[ends] - offsets[ends - 1],
        )


def _index_chunks(
    settings: RepeatSettings, anchor_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's location, 128-bit digest and anchor occurrence count (``hits``)."""
    for batch in batches:
        for rows, texts in Texts.of(batch["content"]).batches():
            symbols, length = (
                _SymbolSequences(texts, settings.in_words),
                settings.length,
            )
            block_starts = range(0, len(symbols.data) - length + 1, 1 << _BLOCK_BITS)
            runs = [
                _find_anchor_runs(symbols, start, length, anchor_length)
                for start in block_starts
            ]
            if not runs:
                continue
            starts, ends, anchors, hits = map(np.concatenate, zip(*runs))
            starts, ends = symbols.in_bytes(starts, ends)
            text_ids = np.searchsorted(texts.offsets, starts, "right") - 1
            copies = batch["copies"][rows].to_numpy()[text_ids]
            content, spans = texts.data.data, zip(starts.tolist(), ends.tolist())
            yield pa.record_batch(
                {
                    "key": batch["key"][rows].take(text_ids),
                    "start": (starts - texts.offsets[text_ids]).astype(np.int32),
                    "size": (ends - starts).astype(np.int32),
                    "anchor": anchors.view(np.int64),
                    "piece": pa.array(
                        [xxh3_128_digest(content[a:b]) for a, b in spans], "binary"
                    ),
                    "copies": copies,
                    "hits": hits * copies,
                }
            )


def _find_anchor_runs(
    symbols: _SymbolSequences, block_start: int, length: int, anchor_length: int
) -> tuple:
    """Return the start, end, anchor and anchor hit count of each chunk in a block of windows."""
    data = symbols.data[block_start : block_start + (1 << _BLOCK_BITS) + length - 1]
    hashes = SpanHasher(data)(slice(None, -anchor_length), slice(anchor_length, None))
    minimizers = _find_minimizer_positions(hashes, length - anchor_length + 1)
    boundaries = symbols.offsets - block_start
    boundaries = np.concatenate([boundaries, boundaries - length + 1])
    is_boundary = np.zeros(len(minimizers), bool)
    is_boundary[boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]] = True
    starts = np.flatnonzero(run_start_mask(minimizers) | is_boundary)
    anchors = hashes[minimizers[starts]]
    text_ids = np.searchsorted(symbols.offsets, block_start + starts, "right") - 1
    # Periodic text repeats the same anchor. Merge these runs, up to a bounded size.
    segment_ids = (block_start + starts - symbols.offsets[text_ids]) // length
    first_runs = np.flatnonzero(
        run_start_mask(anchors) | run_start_mask(segment_ids) | is_boundary[starts]
    )
    hits = np.diff(first_runs, append=len(starts))
    starts = block_start + starts[first_runs]
    ends = np.append(starts[1:], block_start + len(minimizers)) + length - 1
    in_bounds = ends <= symbols.offsets[text_ids[first_runs] + 1]
    return (
        starts[in_bounds],
        ends[in_bounds],
        anchors[first_runs][in_bounds],
        hits[in_bounds],
    )


def _find_minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, comparing upper bits only."""
    index_mask = np.uint64((1 << 24) - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        covered = covered + shift
    return (minima & index_mask).view(np.int64)


class _Shard:
    """Chunks sorted by anchor, with their windows grouped by equality."""

    def __init__(self, chunks: pa.Table, length: int, in_words: bool):
        self.pieces, self.length = chunks, length
        self.texts = Texts.of(chunks["content"])
        self.anchors = chunks["anchor"].to_numpy()
        self.symbols = symbols = _SymbolSequences(self.texts, in_words)
        suffix_array = build_suffix_array(symbols.data)
        groups = np.cumsum(
            build_lcp_array(symbols.data, suffix_array, length) < length, dtype=np.int32
        )
        chunk_ids = offsets_to_segment_ids(symbols.offsets).astype(np.int32)[
            suffix_array
        ]
        in_bounds = np.flatnonzero(
            suffix_array + length <= symbols.offsets[1:][chunk_ids]
        )
        self.starts = suffix_array[in_bounds]
        self.groups = groups[in_bounds]
        self.owner = chunk_ids[in_bounds]
        self.is_repeated = (
            np.bincount(self.groups, chunks["copies"].to_numpy()[self.owner]) > 1
        )

    def merge(self, other: "_Shard", anchor: int) -> None:
        """Mark the shared windows with this anchor as repeated in both shards."""
        starts, groups = self._distinct_windows(anchor)
        other_starts, other_groups = other._distinct_windows(anchor)
        matches, other_matches = find_matching_windows(
            self.symbols.data, starts, other.symbols.data, other_starts, self.length
        )
        self.is_repeated[groups[matches]] = other.is_repeated[
            other_groups[other_matches]
        ] = True

    def repeated_spans(self) -> pa.RecordBatch:
        """Return the byte spans of repeated windows per chunk, omitting chunks with none."""
        is_start = np.zeros(len(self.symbols.data) + len(self.texts), bool)
        # Pad each chunk by one position so that runs in adjacent chunks don't merge.
        is_start[(self.starts + self.owner)[self.is_repeated[self.groups]]] = True
        padded_offsets = self.symbols.offsets + np.arange(len(self.texts) + 1)
        starts, stops = find_true_runs(is_start)
        chunk_ids = np.searchsorted(padded_offsets, starts, "right") - 1
        rows, counts = np.unique(chunk_ids, return_counts=True)
        bounds = self.symbols.in_bytes(
            starts - chunk_ids, stops - chunk_ids + self.length - 1
        )
        starts, ends = (bound - self.texts.offsets[chunk_ids] for bound in bounds)
        keys = self.pieces["key"].combine_chunks().take(rows)
        return pa.record_batch(
            {"key": keys, "spans": _to_span_lists(starts, ends, counts)}
        )

    def _distinct_windows(self, anchor: int) -> tuple[np.ndarray, np.ndarray]:
        indices = np.flatnonzero(self.anchors[self.owner] == anchor)
        indices = indices[run_start_mask(self.groups[indices])]
        return self.starts[indices], self.groups[indices]


def _search_shards(
    settings: RepeatSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans, buffering each shard while later shards share its last anchor."""
    pending: list[_Shard] = []
    for chunks in _split_into_shards(batches, settings.shard_bytes):
        shard = _Shard(chunks, settings.length, settings.in_words)
        while pending and pending[0].anchors[-1] != shard.anchors[0]:
            yield pending.pop(0).repeated_spans()
        for previous in pending:
            shard.merge(previous, shard.anchors[0])
        pending.append(shard)
    yield from (shard.repeated_spans() for shard in pending)


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    for batch in batches:
        table = pa.table(batch)
        yield from (
            table[rows] for rows, _ in Texts.of(batch["content"]).batches(shard_bytes)
        )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in Texts.of(batch["content"]).batches():
            starts, ends, counts = _merge_text_spans(batch["spans"][rows], texts)
            text_ids = offsets_to_segment_ids(lengths_to_offsets(counts))
            boundaries = (
                np.stack([starts, ends], 1) + texts.offsets[text_ids, None]
            ).ravel()
            lengths = np.diff(boundaries, prepend=0, append=len(texts.data))
            keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
            sizes = np.diff(texts.offsets)
            removed_bytes = np.bincount(text_ids, ends - starts, len(texts)).astype(
                np.int64
            )
            deduplicated = Texts(
                texts.data[keep_mask], lengths_to_offsets(sizes - removed_bytes)
            )
            columns = {
                "doc_id": batch["doc_id"][rows],
                "n_bytes": sizes,
                "spans": _to_span_lists(starts, ends, counts),
                "kept": deduplicated.to_arrow().cast(pa.binary()),
            }
            if "reported" in batch.schema.names:
                columns["reported"] = _to_span_lists(
                    *_merge_text_spans(batch["reported"][rows], texts)
                )
            yield pa.record_batch(columns)


def _merge_text_spans(
    span_lists: pa.Array, texts: Texts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's spans and return their starts, ends and per-text counts."""
    text_ids = offsets_to_segment_ids(
        lengths_to_offsets(span_lists.value_lengths().fill_null(0).to_numpy())
    )
    padded_offsets = texts.offsets + np.arange(len(texts) + 1)
    bounds = (
        padded_offsets[text_ids] + bound.to_numpy()
        for bound in span_lists.flatten().flatten()
    )
    starts, ends = merge_spans(*bounds)
    text_ids = np.searchsorted(padded_offsets, starts, "right") - 1
    return (
        starts - padded_offsets[text_ids],
        ends - padded_offsets[text_ids],
        np.bincount(text_ids, minlength=len(texts)),
    )


def _to_span_lists(
    starts: np.ndarray, ends: np.ndarray, counts: np.ndarray
) -> pa.Array:
    bounds = [starts.astype(np.int32), ends.astype(np.int32)]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.ListArray.from_arrays(lengths_to_offsets(counts), spans)
