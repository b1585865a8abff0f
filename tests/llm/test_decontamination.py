"""Test decontamination against a reference edit distance and check recall on injected copies."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earnmark.llm import decontamination, queries
from earnmark.llm.cgk import PAD, CgkEmbedding, substring_distance
from earnmark.llm.decontamination import ItemIndex, MatchSettings
from earnmark.llm.texts import Texts
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, make_df, get_sample_data_dir

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (pattern_char != text_char),
                )
            )
    return min(row)


def build_item_index(items, **overrides):
    table = pa.table({"item_id": range(len(items)), "text": items})
    return ItemIndex(table, MatchSettings(**overrides))


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("abé", max_size=80), st.text("abéx", max_size=100))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


def test_cgk_embedding_matches_sequential_walk():
    embedding = CgkEmbedding(16, tables=1, samples=4, seed=3)
    text = generate_text(1, 40).encode()
    embedded = embedding.embed(np.frombuffer(text, np.uint8), np.arange(100))
    for start in range(100):
        window = [*text[start : start + 16], PAD]
        pointer = 0
        for step, moves in enumerate(embedding.moves):
            assert embedded[step, start] == window[pointer]
            pointer += moves[window[pointer]]


def test_meets_target_recall_at_max_edit_distance():
    rng = random.Random(7)
    items = [generate_text(n, 15 + n) for n in range(60)]
    injected_ids = [n % len(items) for n in range(600)]
    texts = []
    for n, item_id in enumerate(injected_ids):
        chars = list(items[item_id])
        for position in rng.sample(range(len(chars)), len(chars) // 10):
            chars[position] = rng.choice(["", "x", chars[position] + "y"])
        texts.append(
            f"{generate_text(1000 + n, 30)} {''.join(chars)} {generate_text(2000 + n, 30)}"
        )
    results = build_item_index(items).matches(Texts.of(pa.array(texts)))
    hits = [[match["item_id"] for match in matches] for matches in results]
    assert all(hit in ([], [item_id]) for hit, item_id in zip(hits, injected_ids))
    # Deleting a whole short word also merges two spaces, so some copies exceed the edit threshold.
    within_threshold = [
        substring_distance(items[item_id], " ".join(text.split()))
        <= len(items[item_id]) // 10
        for item_id, text in zip(injected_ids, texts)
    ]
    assert all(is_within for hit, is_within in zip(hits, within_threshold) if hit)
    assert sum(map(bool, hits)) >= 0.97 * sum(within_threshold) > 500
    for text, item_id, matches in list(zip(texts, injected_ids, results))[:20]:
        expected_edits = reference_edit_distance(items[item_id], " ".join(text.split()))
        assert [match["edits"] for match in matches] in ([], [expected_edits])


def test_finds_exact_matches_at_any_length_and_offset():
    items = [generate_text(n, 30).replace(" ", "")[:n] for n in range(16, 70)]
    texts = ["x" * offset + item for item in items for offset in range(33)]
    results = build_item_index(items, edit_share=0).matches(Texts.of(pa.array(texts)))
    assert results == [
        [{"item_id": n, "edits": 0}] for n in range(len(items)) for _ in range(33)
    ]


def test_unreachable_target_recall_raises():
    with pytest.raises(ValueError, match="recall of only"):
        build_item_index([generate_text(1, 20)], edit_share=0.5, max_walks=2)


@pytest.mark.parametrize("part_bytes", [1 << 20, 300])
def test_handles_edge_case_documents_and_items(spark, part_bytes):
    first = generate_text(1, 40)
    second = generate_text(2, 50)
    short = "who wrote this line?"
    items = [
        (1, first),
        (5, first),
        (None, second),
        (2, short),
        (3, None),
        (4, ""),
        (6, "the"),
    ]
    contaminated = [
        (1, f"{generate_text(11, 40_000)} “{first.upper().replace(' ', ',\n')}”"),
        (2, f"{second[:100]}q{second[100:]} {first}"),
        (None, f"So, {short}"),
    ]
    clean = [*make_edge_case_rows(), (3, first[:120]), (4, first[120:])]
    docs = documents(spark, [*contaminated, *clean])
    benchmark = make_df(spark, BENCHMARK_SCHEMA, items)
    match_settings = MatchSettings(part_bytes=part_bytes)
    assert to_multiset(
        decontamination.report_contamination(docs, benchmark, match_settings)
    ) == to_multiset(
        [(1, True, 1, 0), (2, True, 2, 0), (None, True, 1, 0)]
        + [(doc_id, False, 0, None) for doc_id, _ in clean]
    )
    filtered_docs = decontamination.drop_contaminated(docs, benchmark, match_settings)
    assert filtered_docs.columns == docs.columns and to_multiset(
        filtered_docs.select("doc_id", "text")
    ) == to_multiset(clean)


def test_empty_tables(spark):
    docs = documents(spark, make_edge_case_rows(10))
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(1, generate_text(1, 30))])
    assert (
        decontamination.drop_contaminated(docs, benchmark.limit(0)).count()
        == docs.count()
    )
    assert decontamination.report_contamination(docs.limit(0), benchmark).isEmpty()


def test_detects_sample_contamination_without_false_positives(spark):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(text)
        for (text,) in read_sample_rows("benchmark", "text", size="sf0.01")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_sample_rows(
            "documents", "doc_id", "text", size="sf0.01"
        )
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    report = queries.benchmark_contamination(spark, get_sample_data_dir("sf0.01"))
    contaminated = report.filter("contaminated").collect()
    assert (
        exact_match_ids
        and {row.doc_id for row in contaminated if row.min_edits == 0}
        == exact_match_ids
    )
    for row in (row for row in contaminated if row.min_edits):
        assert (
            min(substring_distance(item, texts[row.doc_id]) for item in items)
            == row.min_edits
        )
