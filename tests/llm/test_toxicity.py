"""Test the convolutional classifier: gradients, held-out accuracy, thresholds and edge cases."""

import zlib
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from earnmark.llm import frames, queries, toxicity
from earnmark.llm.convolution import HashedTexts, Network, NetworkSettings
from earnmark.llm.frames import collect_training_sample, fit_to_sample
from earnmark.llm.texts import Texts
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, make_df, get_sample_data_dir

LABELS_SCHEMA = "doc_id bigint, toxic int"

# A made-up word that stands in for an insult.
TOXIC_TOKEN = "zorkle"


def make_texts(texts):
    return Texts.of(pa.array(texts))


def make_labelled_corpus():
    rows = [
        (
            n,
            f"{generate_text(n, 60)} {TOXIC_TOKEN * (n % 4 == 0)} {generate_text(-n, 20)}",
        )
        for n in range(1, 200)
    ]
    return rows, [(n, int(n % 4 == 0)) for n, _ in rows]


def test_gradients_match_finite_differences():
    settings = NetworkSettings(buckets=64, dimensions=3, filters=2)
    network = Network(settings)
    texts = make_texts([generate_text(n, 12) for n in range(5)])
    labels = np.array([0, 1, 1, 0, 1.0])
    network.embeddings = np.random.default_rng(0).normal(size=network.embeddings.shape)
    network.kernel = network.kernel.astype(float)

    def estimate_gradient(weights, index):
        losses = []
        for delta in (1e-6, -2e-6):
            weights[index] += delta
            losses.append(
                -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()
            )
        weights[index] += 1e-6
        return (losses[0] - losses[1]) / 2e-6

    dense_grads, buckets, bucket_grads = network.gradients(
        HashedTexts.of(texts, settings), labels
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, buckets, bucket_grads)
    assert dense_grads[0][5, 2, 1] == pytest.approx(
        estimate_gradient(network.kernel, (5, 2, 1)), abs=1e-6
    )
    expected = [
        estimate_gradient(network.embeddings, (bucket, 0)) for bucket in range(64)
    ]
    assert embedding_grads[:, 0] == pytest.approx(expected, abs=1e-6)


def test_wide_filters_learn_word_order():
    labels = np.arange(1200) % 2
    phrases = ["blue you are", "you are blue"]
    texts = [
        f"{generate_text(n, 4)} {phrases[label]} {generate_text(-n, 4)}"
        for n, label in enumerate(labels)
    ]
    network = Network(NetworkSettings())
    network.fit(make_texts(texts[:1000]), labels[:1000].astype(float))
    assert (
        (network.probabilities(make_texts(texts[1000:])) >= 0.5) == labels[1000:]
    ).mean() > 0.95


def test_held_out_recall_and_false_positive_rate_meet_targets(spark):
    labels = dict(read_sample_rows("labels", "doc_id", "toxic", size="sf0.1"))
    rows = queries.toxicity_scores(spark, get_sample_data_dir("sf0.1")).collect()
    assert len(rows) == len(read_sample_rows("documents", "doc_id", size="sf0.1"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    confusion_matrix = to_multiset(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_training_labels_exclude_held_out_documents(spark):
    training_labels = queries.toxicity_training_labels(
        spark, get_sample_data_dir("sf0.001")
    ).collect()
    assert training_labels and all(
        zlib.crc32(b"%d" % row.doc_id) % 5 for row in training_labels
    )


def test_calibrates_thresholds_per_language(spark):
    cases = [
        ("low", 0.105, 0),
        ("low", 0.305, 1),
        ("high", 0.705, 0),
        ("high", 0.9, 1),
    ] * 20
    cases += [("rare", 0.2, 1), ("clear", 0.01, 0), ("clear", 0.99, 1), (None, 0.2, 1)]
    scores = [(n, lang, str(score)) for n, (lang, score, _) in enumerate(cases)]
    scores = make_df(spark, "doc_id bigint, lang string, score string", scores)
    labels = make_df(
        spark, LABELS_SCHEMA, [(n, case[2]) for n, case in enumerate(cases)]
    )
    thresholds = toxicity.calibrate_thresholds(
        scores.withColumn("score", scores.score * 1.0), labels
    )
    assert dict(thresholds.collect()) == {
        "low": 0.3,
        "high": 0.71,
        "rare": 0.5,
        "clear": 0.5,
    }


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark):
    rows, labels = make_labelled_corpus()
    rows += [
        *make_edge_case_rows(),
        (500, f"{generate_text(1, 50_000)} «{TOXIC_TOKEN.upper()}»"),
        (None, TOXIC_TOKEN),
    ]
    docs = documents(spark, rows)
    labels = make_df(
        spark, LABELS_SCHEMA, [*labels, *labels[:5], (None, 1), (9004, None), (777, 1)]
    )
    filtered = toxicity.drop_toxic(docs, labels)
    assert filtered.columns == docs.columns
    non_toxic_rows = [row for row in rows if TOXIC_TOKEN not in (row[1] or "").lower()]
    assert to_multiset(filtered.select("doc_id")) == to_multiset(
        row[:1] for row in non_toxic_rows
    )


def test_rejects_nothing_when_labels_or_documents_are_empty(spark):
    labels = make_df(spark, LABELS_SCHEMA, [])
    classified = toxicity.classify_documents(
        documents(spark, make_edge_case_rows(10)), labels
    )
    assert to_multiset(classified.select("rejected")) == {
        (False,): len(make_edge_case_rows(10))
    }
    assert toxicity.drop_toxic(documents(spark, []), labels).isEmpty()


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows, labels = make_labelled_corpus()
    docs = documents(spark, rows)
    labels = make_df(spark, "doc_id bigint, label int", labels)
    sample = collect_training_sample(docs, labels, rows=50, size=10_000)
    assert 9_000 < len(Texts.of(sample["text"]).data) <= 10_000
    assert (
        collect_training_sample(docs.repartition(5), labels, rows=7, size=10_000)
        == sample[:7]
    )


def test_fit_runs_on_executor_and_preserves_sample_order(spark):
    def fit(texts, labels):
        return (
            TaskContext.get() is not None,
            texts.to_arrow().to_pylist(),
            labels.tolist(),
        )

    rows, labels = make_labelled_corpus()
    docs, labels = documents(spark, rows), make_df(
        spark, "doc_id bigint, label int", labels
    )
    sample = collect_training_sample(docs, labels, rows=9, size=10_000).to_pydict()
    actual = fit_to_sample(fit, docs.repartition(5), labels, rows=9, size=10_000)
    assert actual == (True, [text.encode() for text in sample["text"]], sample["label"])


def test_executors_load_trained_weights_without_broadcast(spark, monkeypatch):
    rows, labels = make_labelled_corpus()
    docs = documents(spark, rows)
    labels = make_df(spark, LABELS_SCHEMA, labels)
    network = toxicity.train_classifier(docs, labels)
    expected = to_multiset(
        toxicity.classify_documents(docs, labels, network).drop("key")
    )
    broadcast = Mock(wraps=spark.sparkContext.broadcast)
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast)
    assert (
        to_multiset(toxicity.classify_documents(docs, labels).drop("key")) == expected
    )
    assert broadcast.call_count == 0


def test_scoring_works_when_only_spark_can_read_model_storage(spark, monkeypatch):
    monkeypatch.setattr(
        frames, "open_file_system", Mock(side_effect=OSError("no access"))
    )
    rows, labels = make_labelled_corpus()
    docs = documents(spark, rows)
    network = toxicity.train_stored_classifier(
        docs, make_df(spark, LABELS_SCHEMA, labels)
    )
    scores = toxicity.score_documents(docs, network)
    assert to_multiset(scores.selectExpr("doc_id", "int(score >= 0.5)")) == to_multiset(
        labels
    )
