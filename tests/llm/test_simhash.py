"""Test SimHash fingerprints, BK-trees and near-duplicate groups against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from earnmark.llm import queries, simhash
from earnmark.llm.bk_trees import Forest, hamming_distance
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, make_df, get_sample_data_dir


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - 2, bool(words)))
    hashes = np.uint64(
        [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_duplicate_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    for index, members in find_connected_components(range(len(rows)), edges).items():
        ids = [rows[member][0] for member in members if rows[member][0] is not None]
        yield rows[index][0], f"{fingerprints[index]:016x}", min(ids, default=None)


def make_clustered_fingerprints(count):
    """Generate unique fingerprints that form long near-duplicate chains and one dense cluster."""
    rng, fingerprints = random.Random(3), []
    centre = value = rng.getrandbits(64)
    for _ in range(count // 2):
        distance = rng.choice([1, 2, 3, 3, 3, 4])
        value ^= sum(1 << bit for bit in rng.sample(range(64), distance))
        fingerprints += [
            value,
            centre ^ sum(1 << bit for bit in rng.sample(range(40, 64), 4)),
        ]
    return np.unique(np.uint64(fingerprints)).view(np.int64)


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_bk_tree_search_returns_exactly_the_nodes_within_radius(radius):
    nodes = np.random.default_rng(0).permutation(make_clustered_fingerprints(800))
    offsets = np.array([0, 1, 300, len(nodes)])
    tree_ids = np.arange(len(nodes)) % 3
    batches = Forest.grow(nodes, offsets).search(nodes, tree_ids, radius)
    in_tree = (
        np.searchsorted(offsets, np.arange(len(nodes)), "right") - 1
        == tree_ids[:, None]
    )
    expected = np.argwhere(
        in_tree & (hamming_distance(nodes[:, None], nodes) <= radius)
    )
    assert to_multiset(
        pair for batch in batches for pair in zip(*batch)
    ) == to_multiset(expected)


@pytest.mark.parametrize("count", [0, 10**8, 10**11])
def test_near_duplicate_fingerprints_match_under_at_least_one_mask(count):
    masks = simhash.block_masks(count, radius=3, bucket_size=64)
    rng = random.Random(0)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(not flipped_bits & mask for mask in masks)


@pytest.mark.parametrize(("shard_size", "broadcast_bytes"), [(1024, 1 << 20), (16, 0)])
def test_skewed_buckets_preserve_connected_components(
    spark, monkeypatch, shard_size, broadcast_bytes
):
    monkeypatch.setattr(simhash, "BROADCAST_BYTES", broadcast_bytes)
    fingerprints = make_clustered_fingerprints(600)
    df = make_df(spark, "fingerprint bigint", zip(fingerprints.tolist()))
    edges = simhash.find_spanning_edges(df, 3, shard_size).collect()
    all_edges = fingerprints[
        np.argwhere(hamming_distance(fingerprints[:, None], fingerprints) <= 3)
    ].tolist()
    assert find_connected_components(
        fingerprints.tolist(), edges
    ) == find_connected_components(fingerprints.tolist(), all_edges)


def test_groups_match_reference_on_sample_data(spark):
    expected = to_multiset(
        reference_duplicate_groups(
            read_sample_rows("documents", "doc_id", "text", size="sf0.01")
        )
    )
    assert (
        to_multiset(queries.simhash_groups(spark, get_sample_data_dir("sf0.01")))
        == expected
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    text = generate_text(1, 3000)
    rows = [
        *make_edge_case_rows(),
        (3, text),
        (None, text),
        (2, f"{text} again"),
        (4, "two Words"),
    ]
    docs = documents(spark, rows)
    expected = list(reference_duplicate_groups(rows))
    actual = simhash.group_near_duplicates(docs)
    actual = actual.selectExpr("doc_id", "printf('%016x', fingerprint)", "component_id")
    assert to_multiset(actual) == to_multiset(expected)
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = [
        2,
        4,
        9001,
        9004,
        9005,
        9006,
        None,
        9008,
        9009,
        9009,
        -(2**63),
        2**63 - 1,
    ]
    assert to_multiset(deduplicated.select("doc_id")) == to_multiset(zip(expected_ids))


def test_deduplicating_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
