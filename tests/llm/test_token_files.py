"""Test flat token files: separator scanning against a reference loop, and an export round trip."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earnmark.llm.texts import Texts
from earnmark.llm.token_files import (
    TokenFormat,
    count_tokens,
    list_token_files,
    write_token_files,
)
from earnmark.llm.tokenizing import Encoder, read_tokenizer
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import to_multiset, make_df

FRAGMENTS = [
    *" \t\n\r'sa1.é\u00a0\u0085\u2003😀\x00\x1c",
    "  ",
    "'ll",
    " the",
    "×",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoders():
    return Encoder(read_tokenizer()), Tokenizer.from_str(read_tokenizer())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(Texts.of(pa.array(texts)), end_id=2)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def reference_document_spans(ids, separator):
    start = ordinal = 0
    for index, token in enumerate(ids):
        if token == separator:
            yield ordinal, start, index - start, True
            start, ordinal = index + 1, ordinal + 1
    if start < len(ids):
        yield ordinal, start, len(ids) - start, False


@pytest.mark.parametrize(("width", "block_tokens"), [(2, 7), (4, 1), (2, 1000)])
def test_document_spans_are_merged_across_blocks(spark, tmp_path, width, block_tokens):
    token_format = TokenFormat(separator=0x0102, width=width)
    rng = random.Random(1)
    files = {
        "mixed 50%.bin": rng.choices([0x0102, 0x0201, 0x0200, 1], [1, 3, 3, 3], k=300),
        "one_long.bin": [5] * 100 + [0x0102],
        "only_separators.bin": [0x0102] * 15,
        "no_separator.bin": [5] * 14,
        "empty.bin": [],
    }
    for name, ids in files.items():
        partial_token = b"\x02" * (name == "one_long.bin")
        (tmp_path / name).write_bytes(
            np.array(ids, token_format.dtype).tobytes() + partial_token
        )
    files_df = list_token_files(spark, str(tmp_path))
    files_df = files_df.union(files_df).union(
        make_df(spark, "uri string, size bigint", [(None, 4)])
    )
    actual = count_tokens(files_df, token_format, block_tokens)
    actual = actual.selectExpr(
        "url_decode(substring_index(uri, '/', -1))", "* EXCEPT (uri)"
    )
    assert to_multiset(actual) == to_multiset(
        (name, *row)
        for name, ids in files.items()
        for row in reference_document_spans(ids, 0x0102)
    )


def test_exported_token_counts_match_tokenizer(spark, tmp_path):
    rows = make_edge_case_rows(30_000)
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.encode_special_tokens = True
    manifest = write_token_files(documents(spark, rows), str(tmp_path))
    counts = count_tokens(list_token_files(spark, str(tmp_path)), block_tokens=5000)
    counts = counts.selectExpr("*", "substring_index(uri, '/', -1) AS file")
    assert to_multiset(
        counts.join(manifest, ["file", "ordinal"], "full").select("doc_id", "n_tokens")
    ) == to_multiset(
        (doc_id, len(tokenizer.encode(text or "").ids)) for doc_id, text in rows
    )


def test_rejects_non_special_token_as_separator(spark, tmp_path):
    with pytest.raises(Exception, match="is an ordinary token"):
        write_token_files(
            documents(spark, [(1, "#")]), str(tmp_path), TokenFormat(separator=2)
        )


def test_empty_input_returns_no_counts(spark, tmp_path):
    assert write_token_files(documents(spark, []), str(tmp_path)).isEmpty()
    assert count_tokens(list_token_files(spark, str(tmp_path))).isEmpty()
