"""Test the label model on simulated votes and the quality scorer against held-out labels."""

import numpy as np
import pytest

from earnmark.llm import quality, queries
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, get_sample_data_dir


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.9, 0.5])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < accuracies
    votes = np.where(is_correct == is_good, quality.GOOD, quality.BAD)
    votes[rng.random(votes.shape) < 0.3] = quality.ABSTAIN
    model = quality.LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.prior == pytest.approx([0.3, 0.7], abs=0.02)


def test_scores_agree_with_held_out_labels(spark):
    labels = dict(read_sample_rows("labels", "doc_id", "quality", size="sf0.01"))
    rows = queries.quality_scores(spark, get_sample_data_dir("sf0.01")).collect()
    confusion_matrix = to_multiset((labels.get(row.doc_id), row.keep) for row in rows)
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    ), confusion_matrix
    assert (
        confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    ), confusion_matrix


def test_rejects_spam_and_scores_edge_case_rows(spark):
    spam_rows = [(n, f"BUY{n}$$$ " * 80) for n in range(30)]
    good_rows = [(n, generate_text(n, 60 + n)) for n in range(30, 200)]
    rows = [*spam_rows, *good_rows, *make_edge_case_rows()]
    scored_rows = quality.score_quality(documents(spark, rows)).collect()
    assert to_multiset(row[:1] for row in scored_rows) == to_multiset(
        row[:1] for row in rows
    )
    retained_ids = {row.doc_id for row in scored_rows if row.keep}
    assert retained_ids >= {9006, 9008, *dict(good_rows)} and not retained_ids & set(
        dict(spam_rows)
    )
    assert {row.score for row in scored_rows if row.doc_id in (9001, 9002, 9003)} == {0}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    assert quality.score_quality(documents(spark, rows)).collect() == [
        (1, 0, False)
    ] * len(rows)
