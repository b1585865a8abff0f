"""Test suffix arrays and repeated-substring removal against brute-force references."""

import hashlib
import os.path
import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earnmark.llm import queries
from earnmark.llm.repeats import WORD_PASSAGES, RepeatSettings, remove_repeats
from earnmark.llm.suffix_arrays import (
    build_lcp_array,
    find_matching_windows,
    build_suffix_array,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, get_sample_data_dir

FRAGMENTS = [b"\0", b"a", b"\xff", b" ", b"ab" * 20]
BYTES = st.lists(st.sampled_from(FRAGMENTS), min_size=3).map(b"".join)


def reference_remove_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = bytearray([1]) * len(text)
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                keep_mask[start : start + length] = bytes(length)
        spans = tuple(match.span() for match in re.finditer(b"\0+", keep_mask))
        yield doc_id, len(text), spans, bytes(compress(text, keep_mask))


def reference_word_passages(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        list(zip(*(words[i:] for i in range(length))))
        for words in map(bytes.split, texts)
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for text, doc_windows in zip(texts, windows):
        words, repeat_mask = list(re.finditer(rb"\S+", text)), bytearray(len(text))
        for window, first, last in zip(doc_windows, words, words[length - 1 :]):
            if window_counts[window] > 1:
                repeat_mask[first.start() : last.end()] = b"\1" * (
                    last.end() - first.start()
                )
        yield tuple(match.span() for match in re.finditer(b"\1+", repeat_mask))


def assert_matches_brute_force(spark, rows, repeat_settings):
    actual = remove_repeats(documents(spark, rows), repeat_settings).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(row.spans), bytes(row.kept)) for row in actual
    ]
    assert to_multiset(actual) == to_multiset(
        reference_remove_repeats(rows, repeat_settings.length)
    )


@settings(max_examples=200, deadline=None, database=None)
@given(BYTES, st.integers(1, 60))
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(data, suffix_array, limit).tolist() == [
        0,
        *(min(n, limit) for n in lcp),
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(BYTES, BYTES)
def test_merge_finds_matching_windows_across_two_shards(left, right):
    shards = [
        sorted({t[i : i + 3]: i for i in range(len(t) - 2)}.items())
        for t in (left, right)
    ]
    starts = [np.array([start for _, start in shard]) for shard in shards]
    data = [np.frombuffer(text, np.uint8) for text in (left, right)]
    matches = find_matching_windows(data[0], starts[0], data[1], starts[1], 3)
    assert sorted(zip(*matches)) == [
        (i, j)
        for i, (a, _) in enumerate(shards[0])
        for j, (b, _) in enumerate(shards[1])
        if a == b
    ]


def test_removal_handles_length_boundary_and_edge_cases(spark):
    exact, short, inner = (
        generate_text(seed, 400).encode("ascii", "ignore").decode() for seed in range(3)
    )
    rows = [
        *make_edge_case_rows(),
        (1, f"A{exact[:400]}B"),
        (2, f"C{exact[:400]}"),
        (3, f"A{short[:399]}B"),
        (4, f"C{short[:399]}D"),
        (5, f"{inner[:450]}X{generate_text(5, 9000)}Y{inner[:450]}"),
        (6, "z" * 400),
        (7, "y" * 401),
        (8, "ab" * 40_000),
        (9, short[500:750]),
        (10, short[750:1000]),
        (11, short[500:1000]),
        (12, "é" * 200 + "è"),
    ]
    assert_matches_brute_force(spark, rows, RepeatSettings())


@pytest.mark.parametrize("pieces_per_anchor", [3, 10_000])
def test_removes_frequent_passage_across_small_shards(spark, pieces_per_anchor):
    rng = random.Random(5)
    passage = generate_text(1, 4)[:18]
    contexts = ["".join(rng.choices("abc", k=rng.randint(0, 14))) for _ in range(240)]
    rows = [(n, contexts[2 * n] + passage + contexts[2 * n + 1]) for n in range(120)]
    assert_matches_brute_force(spark, rows, RepeatSettings(24, 6000, pieces_per_anchor))


def test_repeated_passages_match_reference_on_sample_data(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    expected = zip(
        reference_remove_repeats(rows, 400), reference_word_passages(rows, 51)
    )
    assert to_multiset(
        queries.repeated_passages(spark, get_sample_data_dir("sf0.001"))
    ) == to_multiset(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        + (sum(end - start for start, end in passages), bool(passages))
        for (doc_id, size, spans, deduplicated), passages in expected
    )


def test_passage_of_51_short_words_is_reported_but_not_removed(spark, tmp_path):
    at_min, below_min = (
        " ".join(f"{c}{n:02}" for n in range(k)) for c, k in [("a", 51), ("b", 50)]
    )
    rows = [
        (1, f"A {at_min} B"),
        (2, f"C {at_min}"),
        (3, f"A {below_min} B"),
        (4, f"C {below_min} D"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.repeated_passages(spark, str(tmp_path))
    assert to_multiset(
        actual.select("doc_id", "n_removed", "n_passage_bytes", "has_repeated_passage")
    ) == (
        to_multiset(
            [(1, 0, 203, True), (2, 0, 203, True), (3, 0, 0, False), (4, 0, 0, False)]
        )
    )


def test_word_passage_reporting_does_not_affect_removal_on_edge_cases(spark):
    passage = generate_text(1, 51)
    inner = generate_text(2, 60)
    halves = [generate_text(3, 30), generate_text(4, 30)]
    rows = [
        *make_edge_case_rows(long_words=70_000),
        (1, f" é {passage}\n"),
        (2, passage.replace(" ", "\t\r\n")),
        (3, f"x{passage}"),
        (4, f"{inner} X {generate_text(5, 900)} Y {inner}"),
        (5, "z " * 51),
        (6, "y " * 52),
        (7, "a b " * 20_000),
        *enumerate([*halves, " ".join(halves)], 8),
    ]
    actual = remove_repeats(documents(spark, rows), report=WORD_PASSAGES).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(r.spans), bytes(r.kept), tuple(r.reported))
        for r in actual
    ]
    expected = zip(
        reference_remove_repeats(rows, 400), reference_word_passages(rows, 51)
    )
    assert to_multiset(actual) == to_multiset(
        (*row, passages) for row, passages in expected
    )


@pytest.mark.parametrize("pieces_per_anchor", [3, 10_000])
def test_word_mode_finds_frequent_passage_across_small_shards(spark, pieces_per_anchor):
    rng = random.Random(5)
    passage = generate_text(1, 18)
    contexts = [" ".join(rng.choices("abç", k=rng.randint(0, 14))) for _ in range(240)]
    rows = [
        (n, f"{contexts[2 * n]} {passage} {contexts[2 * n + 1]}") for n in range(120)
    ]
    repeat_settings = RepeatSettings(24, 6000, pieces_per_anchor, in_words=True)
    actual = sorted(remove_repeats(documents(spark, rows), repeat_settings).collect())
    assert [tuple(row.spans) for row in actual] == list(
        reference_word_passages(rows, 24)
    )


@pytest.mark.parametrize("rows", [[], [(1, " \n"), (2, None)]])
def test_input_without_words_reports_no_passages(spark, rows):
    actual = remove_repeats(documents(spark, rows), report=WORD_PASSAGES).collect()
    assert [row.reported for row in actual] == [[]] * len(rows)


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, None)]])
def test_removal_handles_input_shorter_than_window(spark, rows):
    assert_matches_brute_force(spark, rows, RepeatSettings())
