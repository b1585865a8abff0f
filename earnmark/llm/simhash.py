"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first. Those within the Hamming radius agree on some blocks of bits,
so they are bucketed by those blocks and compared only within a bucket. Each bucket is split into a
few shards with one BK-tree each, and every tree is joined to the bucket's other shards. The search
is exact, and each task emits a spanning forest of its matches instead of all pairs.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from earnmark.llm.arrays import (
    iter_batch_slices,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from earnmark.llm.bk_trees import Forest
from earnmark.llm.frames import (
    document_key,
    salted_join,
    stored,
    stored_with_metrics,
    make_text_udf,
)
from earnmark.llm.texts import Texts
from earnmark.operators.frames import BROADCAST_BYTES, union_by_name
from earnmark.operators.graphs import connected_components

SEED = 42
SHINGLE_WORDS = 3
RADIUS = 3
SHARD_SIZE = 1024

# Buckets that would need more shards are split on additional bits, which limits tree replication.
MAX_SHARDS = 8

_BYTES_PER_NODE = 32
_NODES_PER_BATCH = 1 << 17
_SHINGLES_PER_BATCH = 1 << 18
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half the shingles, counting duplicates. A text shorter than a shingle is treated as
    one shingle, and a text without words has the fingerprint 0.
    """
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "bigint")(
        text.cast("binary")
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``fingerprint``, ``component_id`` and ``keeper``.

    Fingerprints within Hamming distance ``radius`` are connected, even for texts without words.
    ``component_id`` is the component's minimum id, and ``keeper`` is that document's key. Rows with
    null or duplicate ids are preserved; a component with only null ids has a null id.
    """
    hashed_docs, labelled, representatives = _find_groups(
        docs, shingle_words, radius, shard_size
    )
    assignments = salted_join(
        labelled.drop("first"), representatives, "component", ["fingerprint"]
    )
    return salted_join(hashed_docs, assignments, "fingerprint", ["key"]).selectExpr(
        "doc_id",
        "key",
        "fingerprint",
        "leader.doc_id AS component_id",
        "leader.key AS keeper",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the minimum id."""
    *_, representatives = _find_groups(docs, shingle_words, radius, SHARD_SIZE)
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    retained_docs = keyed_docs.join(
        representatives.select("leader.key"), "key", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        retained_docs.withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (``one``, ``other``) between the distinct fingerprints.

    The edges form the same connected components as the full set of pairs within ``radius``.
    """
    shards = _build_shards(fingerprints, radius, shard_size)
    schema = "bucket bigint, shard int, nodes array<bigint>, parents array<int>, edges array<byte>"
    trees, metrics = stored_with_metrics(
        shards.mapInArrow(_build_bk_trees, schema), nodes="sum(size(nodes))"
    )
    probes = trees.selectExpr("bucket", "shard AS probe_shard", "nodes AS probes")
    if (metrics["nodes"] or 0) * _BYTES_PER_NODE <= BROADCAST_BYTES:
        trees = broadcast(trees)
    shard_pairs = probes.join(trees, "bucket").filter("probe_shard <= shard")
    return shard_pairs.mapInArrow(
        partial(_search_bk_trees, radius), "one bigint, other bigint"
    )


def block_masks(num_fingerprints: int, radius: int, bucket_size: int) -> list[int]:
    """Return bit masks such that fingerprints within the radius are equal under at least one.

    The bits are split into blocks, and each mask omits ``radius`` of them. Larger inputs use more
    blocks, and therefore wider masks, to keep a typical bucket below ``bucket_size``.
    """
    if not 0 <= radius < 16:
        raise ValueError("the radius must be from 0 to 15 bits")
    target_bits = min(math.log2(max(num_fingerprints / bucket_size, 1)), 40)
    num_blocks = max(radius + 1, math.ceil(64 * radius / (64 - target_bits)))
    blocks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_groups(
    docs: DataFrame, shingle_words: int, radius: int, shard_size: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return row fingerprints, their components, and component representatives (``leader``)."""
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    hashed_docs = stored(
        docs.select("doc_id", document_key().alias("key"), fingerprint_col)
    )
    first_doc = F.min(struct(isnull("doc_id").alias("is_null"), "doc_id", "key")).alias(
        "first"
    )
    distinct = stored(hashed_docs.groupBy("fingerprint").agg(first_doc))
    edges = find_spanning_edges(distinct.select("fingerprint"), radius, shard_size)
    labels = connected_components(distinct.selectExpr("fingerprint AS name"), edges)
    labelled = stored(
        distinct.join(labels.withColumnRenamed("name", "fingerprint"), "fingerprint")
    )
    representatives = labelled.groupBy("component").agg(F.min("first").alias("leader"))
    return hashed_docs, labelled, representatives


def _build_shards(fingerprints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Group fingerprints into ``nodes`` by ``bucket`` and ``shard``, skipping singleton buckets."""
    masks = block_masks(fingerprints.count(), radius, max(shard_size // 16, 1))
    pending = fingerprints.select(
        "fingerprint",
        lit(0).cast("bigint").alias("bucket"),
        array(*(lit(mask).cast("bigint") for mask in masks)).alias("masks"),
    )
    is_oversized = f"size > {shard_size * MAX_SHARDS}"
    finalized = []
    while True:
        members = pending.selectExpr(
            "*", "explode(array_distinct(masks)) AS mask"
        ).selectExpr(
            "fingerprint", "xxhash64(bucket, mask, fingerprint & mask) AS bucket"
        )
        bucket_stats = members.groupBy("bucket").agg(
            count("*").alias("size"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS free"),
        )
        bucket_stats, metrics = stored_with_metrics(
            bucket_stats.filter("size > 1"), crowded=f"count_if({is_oversized})"
        )
        members = members.join(bucket_stats, "bucket")
        can_split = expr(f"{is_oversized} AND bit_count(free) > {radius}")
        finalized.append(members.filter(~can_split))
        if not metrics["crowded"]:
            break
        split_masks = _split_bits_round_robin("free", radius + 1).alias("masks")
        pending = stored(
            members.filter(can_split).select("fingerprint", "bucket", split_masks)
        )
    shard = expr(
        f"int(pmod(xxhash64(fingerprint), ceil(size / {shard_size}))) AS shard"
    )
    return (
        union_by_name(finalized)
        .groupBy("bucket", shard)
        .agg(collect_list("fingerprint").alias("nodes"))
    )


def _split_bits_round_robin(column: str, num_masks: int) -> Column:
    """Distribute the set bits of a column round-robin across ``num_masks`` masks."""
    bits = f"filter(transform(sequence(0, 63), i -> {column} & shiftleft(1L, i)), bit -> bit != 0)"
    mask_bits = f"filter({bits}, (bit, i) -> i % {num_masks} = hand)"
    mask = f"aggregate({mask_bits}, 0L, (mask, bit) -> mask | bit)"
    return expr(f"transform(sequence(0, {num_masks - 1}), hand -> {mask})")


def _compute_fingerprints(shingle_words: int, texts: Texts) -> pa.Array:
    words = texts.lower_ascii().split_at_spaces()
    spaced_words = words.spaced()
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_ids = offsets_to_segment_ids(lengths_to_offsets(shingle_counts))
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    starts = spaced_words.offsets[first_words]
    ends = (
        spaced_words.offsets[
            first_words + np.minimum(word_counts, shingle_words)[text_ids]
        ]
        - 1
    )
    content = spaced_words.data.tobytes()
    bit_counts = np.zeros((len(texts), 8, 8))
    for batch_start in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        spans = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes = np.array(
            [xxh64_intdigest(content[a:b], SEED) for a, b in spans], "<u8"
        )
        for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histogram = np.bincount(
                text_ids[batch] * 256 + values, minlength=len(texts) * 256
            )
            bit_counts[:, byte_index] += (
                histogram.reshape(-1, 256).astype(float) @ _BITS_OF_BYTE
            )
    is_set = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return pa.array(np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel())


def _build_bk_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches, "nodes"):
        forest = Forest.grow(*_flatten_with_offsets(batch["nodes"]))
        for name, values in (("parents", forest.parents), ("edges", forest.distances)):
            batch = batch.append_column(
                name, pa.ListArray.from_arrays(forest.offsets, values)
            )
        yield batch


def _search_bk_trees(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches, "probes"):
        forest = Forest(
            *_flatten_with_offsets(batch["nodes"]),
            *(_flatten_with_offsets(batch[c])[0] for c in ("parents", "edges")),
        )
        probes, offsets = _flatten_with_offsets(batch["probes"])
        vertices, vertex_ids = np.unique(
            np.concatenate([probes, forest.nodes]), return_inverse=True
        )
        roots = np.arange(len(vertices))
        for probe_indices, node_indices in forest.search(
            probes, offsets_to_segment_ids(offsets), radius
        ):
            _union_sets(
                roots, vertex_ids[probe_indices], vertex_ids[len(probes) + node_indices]
            )
        non_root = vertices != vertices[roots]
        yield pa.record_batch(
            {"one": vertices[non_root], "other": vertices[roots[non_root]]}
        )


def _union_sets(roots: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Union each pair's sets in place, compressing all paths to the set's minimum member."""
    while (disjoint := roots[one] != roots[other]).any():
        one = roots[one[disjoint]]
        other = roots[other[disjoint]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _flatten_with_offsets(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[rows]
            for rows in iter_batch_slices(
                _flatten_with_offsets(batch[column])[1], _NODES_PER_BATCH
            )
        )
