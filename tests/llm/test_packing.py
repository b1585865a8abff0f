"""Test chunk contents, sequence validity and packing efficiency against sequential best fit."""

import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from earnmark.llm import packing, queries
from earnmark.llm.tokenizing import read_tokenizer
from tests.llm.corpus import documents, make_edge_case_rows, read_sample_rows
from tests.support import to_multiset, make_df, get_sample_data_dir


def reference_chunks(rows):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(token_ids), 0, -1024)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_sequences(packed, capacity):
    """Assert that each sequence is contiguous and within capacity, and return its chunk lengths."""
    sequences = defaultdict(list)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id]) <= capacity - row.length
        sequences[row.sequence_id].append(row.length)
    return sorted(sequences.values())


def run_packing(spark, lengths, capacity):
    chunks = make_df(spark, "length bigint", zip(lengths)).selectExpr(
        "*", "1 AS id", "1 AS offset"
    )
    sequences = validate_sequences(
        packing.pack_best_fit(chunks, capacity).collect(), capacity
    )
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    return sequences


def test_selects_best_fit_and_prefers_larger_chunk_on_conflict(spark):
    assert run_packing(spark, [55, 60, 70, 80, 29, 28], 100) == [
        [55],
        [60, 28],
        [70, 29],
        [80],
    ]


@pytest.mark.parametrize(
    "lengths",
    [
        random.Random(1).choices(range(1, 101), k=1500),
        random.Random(2).choices(range(1, 25), k=1500),
        [1] * 1000 + [50] * 301 + [100] * 5,
        [],
    ],
    ids=["uniform", "small", "ties", "none"],
)
def test_sequence_count_is_close_to_sequential_best_fit(spark, monkeypatch, lengths):
    monkeypatch.setattr(packing, "RANGE_ROWS", 8)
    assert len(run_packing(spark, lengths, 100)) <= 1.01 * sequential_best_fit(
        lengths, 100
    )


@pytest.mark.parametrize("length", [None, 0, 101])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 100"):
        run_packing(spark, [5, length], 100)


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        *make_edge_case_rows(30_000),
        *((n, " a" * n) for n in (1022, 1023, 1024, 2047)),
    ]
    packed = packing.pack_best_fit(packing.chunk_documents(documents(spark, rows)))
    sequence_bytes = {
        row.sequence_id: bytes(row.ids)
        for row in packing.assemble_sequences(packed).collect()
    }
    assert max(map(len, sequence_bytes.values())) == 4 * 1024
    assert to_multiset(reference_chunks(rows)) == to_multiset(
        (
            *row[:4],
            sequence_bytes[row.sequence_id][
                4 * row.offset : 4 * (row.offset + row.length)
            ],
        )
        for row in packed.collect()
    )


def test_packs_sample_documents(spark):
    packed = queries.packed_pieces(spark, get_sample_data_dir("sf0.001")).collect()
    chunks = list(reference_chunks(read_sample_rows("documents", "doc_id", "text")))
    assert to_multiset(row[:5] for row in packed) == to_multiset(
        (*c[:4], zlib.crc32(c[4])) for c in chunks
    )
    assert (
        len(validate_sequences(packed, 1024))
        <= sequential_best_fit([c[3] for c in chunks], 1024) + 1
    )
