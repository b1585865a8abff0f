"""Test the hidden Markov model and the unigram baseline against reference implementations."""

import math
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from earnmark.llm import hmm, queries
from earnmark.llm.hmm import END, HiddenMarkovModel
from earnmark.llm.language_model import (
    TAIL_SYMBOL,
    score_documents,
    train_language_model,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import get_sample_data_dir


def reference_tokenise(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def reference_forward_backward(model, symbols):
    """Compute one text's log10 likelihood and expected counts with sequential forward-backward."""
    transitions = model.transitions
    emissions = model.emissions
    forward = [np.eye(len(transitions))[END]]
    scales = []
    for symbol in symbols:
        unscaled = forward[-1] @ transitions * emissions[:, symbol]
        scales.append(unscaled.sum())
        forward.append(unscaled / scales[-1])
    transition_counts = np.zeros_like(transitions)
    emission_counts = np.zeros_like(emissions)
    backward = 1
    for step in reversed(range(len(symbols))):
        emission_counts[:, symbols[step]] += forward[step + 1] * backward
        weighted_backward = emissions[:, symbols[step]] * backward / scales[step]
        transition_counts += np.outer(forward[step], weighted_backward) * transitions
        backward = transitions @ weighted_backward
    return np.log10(scales).sum(), transition_counts, emission_counts


def reference_baseline_score(text, counts):
    tokens = reference_tokenise(text)
    total = counts.total() + len(counts) + 1
    score = sum(math.log10((counts[token] + 1) / total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), score


def test_likelihood_equals_sum_over_all_state_paths():
    model = HiddenMarkovModel.initial(np.arange(1.0, 6) * 50, 4)
    symbols = [3, 1, 4, 4, 2, END]
    total = sum(
        model.transitions[(END, *path[:-1]), path].prod()
        * model.emissions[path, symbols].prod()
        for path in product(range(4), repeat=len(symbols))
    )
    assert model.log10_chances(np.array(symbols)).sum() == pytest.approx(
        math.log10(total)
    )


def test_batched_counts_and_likelihoods_match_reference(monkeypatch):
    monkeypatch.setattr(hmm, "_LANES_AT_ONCE", 3)
    model = HiddenMarkovModel.initial(np.arange(1.0, 9) * 50, 4)
    rng = np.random.default_rng(0)
    texts = [[*rng.integers(1, 8, length), END] for length in (0, 3000, 255, 0, 1, 700)]
    likelihoods, *expected = zip(
        *(reference_forward_backward(model, text) for text in texts)
    )
    counts = np.zeros_like(model.transitions), np.zeros_like(model.emissions)
    model.add_expected_counts(np.concatenate(texts), *counts)
    for actual, per_text_counts in zip(counts, expected):
        assert actual == pytest.approx(sum(per_text_counts), abs=1e-8)
    log_probs = np.split(
        model.log10_chances(np.concatenate(texts)), np.cumsum([*map(len, texts)])
    )
    assert [part.sum() for part in log_probs[:-1]] == pytest.approx(likelihoods)


def test_distributed_training_and_scoring_match_reference(spark):
    train_rows = [
        *make_edge_case_rows(5000),
        *((n, generate_text(n, 50)) for n in range(20)),
    ]
    model = train_language_model(
        documents(spark, train_rows), states=3, iterations=1, head_words=40
    )
    counts = Counter(
        token for _, text in train_rows for token in reference_tokenise(text)
    )
    vocab = {
        None: END,
        **{word: n for n, word in enumerate(model.head["word"].to_pylist(), 2)},
    }

    def encode(text):
        return [vocab.get(token, TAIL_SYMBOL) for token in reference_tokenise(text)]

    smoothed = [n + 1 for n in counts.values()]
    frequencies = np.bincount(
        [vocab.get(token, TAIL_SYMBOL) for token in counts], smoothed
    )
    frequencies[TAIL_SYMBOL] += 1
    initial_hmm = HiddenMarkovModel.initial(frequencies, 3)
    _, *expected_counts = map(
        sum,
        zip(
            *(
                reference_forward_backward(initial_hmm, encode(text))
                for _, text in train_rows
            )
        ),
    )
    reference_hmm = HiddenMarkovModel.from_counts(*expected_counts, frequencies)
    assert model.hmm.transitions == pytest.approx(reference_hmm.transitions)

    def reference_score(text):
        tail_probs = [
            (counts[t] + 1) / frequencies[TAIL_SYMBOL]
            for t in reference_tokenise(text)
            if t not in vocab
        ]
        return (
            reference_forward_backward(reference_hmm, encode(text))[0]
            + np.log10(tail_probs).sum()
        )

    rows = [*train_rows, (77, "never SEEN before")]
    actual = sorted(
        score_documents(documents(spark, rows), model).collect(), key=lambda r: r.score
    )
    expected = sorted(
        ((*reference_baseline_score(t, counts), reference_score(t)) for _, t in rows),
        key=lambda r: r[-1],
    )
    assert np.array([row[1:] for row in actual]) == pytest.approx(np.array(expected))
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )


def test_sample_baseline_matches_reference_and_model_beats_it_on_holdout(spark):
    texts = dict(read_sample_rows("documents", "doc_id", "text", size="sf0.01"))
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in reference_tokenise(texts[doc_id])
    )
    rows = queries.language_model_scores(spark, get_sample_data_dir("sf0.01")).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert {row.train_tokens for row in rows} == {counts.total()}
    for row in rows:
        expected = reference_baseline_score(texts[row.doc_id], counts)
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected, rel=1e-9
        )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def test_model_trained_on_empty_corpus_has_empty_vocabulary(spark):
    model = train_language_model(documents(spark, []), iterations=1)
    (row,) = score_documents(documents(spark, [(1, "two words")]), model).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -10 < row.score < 0
    assert score_documents(documents(spark, []), model).isEmpty()
