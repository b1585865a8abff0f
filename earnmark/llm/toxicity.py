"""Toxicity filtering with a convolutional classifier and per-language thresholds."""

from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    min_by,
    sequence,
    struct,
)

from earnmark.llm.convolution import Network, NetworkSettings
from earnmark.llm.frames import document_key, fit_and_store, fit_to_sample, stored
from earnmark.llm.frames import make_text_udf, valid_text
from earnmark.llm.texts import Texts
from earnmark.operators.frames import broadcast_if_small

DEFAULT_THRESHOLD = 0.5

# Thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 100

TRAINING_ROWS = 12_000
TRAINING_BYTES = 32 << 20


class StoredNetwork:
    """A network that lazily loads its weights from shared storage, once per scoring task."""

    def __init__(
        self, settings: NetworkSettings, loader: Callable[[], dict[str, np.ndarray]]
    ):
        self._settings, self._load = settings, loader

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return the probability of label 1 for each full text."""
        return self._network.probabilities(texts)

    @cached_property
    def _network(self) -> Network:
        return Network.from_weights(self._settings, self._load())


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = TRAINING_ROWS,
    max_bytes: int = TRAINING_BYTES,
    settings: NetworkSettings = NetworkSettings(),
) -> Network:
    """Train the network on a labelled sample capped at ``max_rows`` and ``max_bytes`` in total.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are ignored.
    Unless both classes are present, the score is constant, and below 0.5 if no example is toxic.
    """
    weights = fit_to_sample(
        partial(_fit, settings), docs, _known(labels), max_rows, max_bytes
    )
    return Network.from_weights(settings, weights)


def train_stored_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = TRAINING_ROWS,
    max_bytes: int = TRAINING_BYTES,
    settings: NetworkSettings = NetworkSettings(),
) -> StoredNetwork:
    """Like ``train_classifier``, but keep the weights in shared storage for this session only."""
    loader = fit_and_store(
        partial(_fit, settings), docs, _known(labels), max_rows, max_bytes
    )
    return StoredNetwork(settings, loader)


def score_documents(docs: DataFrame, network: Network | StoredNetwork) -> DataFrame:
    """Return ``doc_id``, ``key``, ``lang`` and ``score`` for each row. Only the text is scored."""
    score_udf = make_text_udf(
        lambda texts: pa.array(network.probabilities(texts)), "double"
    )
    return docs.select(
        "doc_id",
        document_key().alias("key"),
        "lang",
        score_udf(valid_text()).alias("score"),
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Find the ``threshold`` per ``lang`` that minimizes errors on all its labelled documents.

    Each unit of distance from 0.5 costs ``penalty`` errors, which regularizes languages with few
    labels or several equally good thresholds toward 0.5. Ties go to the lower threshold.
    """
    score_bucket = floor(col("score") * THRESHOLD_STEPS).alias("step")
    histogram = (
        scores.filter("lang IS NOT NULL")
        .join(_known(labels).distinct(), "doc_id")
        .groupBy("lang", score_bucket)
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
    )
    errors = (
        histogram.withColumn("cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1))))
        .groupBy("lang", (col("cut") / THRESHOLD_STEPS).alias("threshold"))
        .agg(expr("sum(if(step >= cut, clean, toxic))").alias("errors"))
    )
    cost = col("errors") + penalty * F.abs(col("threshold") - DEFAULT_THRESHOLD)
    best_threshold = min_by("threshold", struct(cost, "threshold"))
    return errors.groupBy("lang").agg(best_threshold.alias("threshold"))


def classify_documents(
    docs: DataFrame, labels: DataFrame, network: Network | StoredNetwork | None = None
) -> DataFrame:
    """Return the output of ``score_documents`` with ``threshold`` and ``rejected`` columns.

    Trains a network from ``labels`` unless one is given. Scores at or above the threshold are
    rejected. Null and unlabelled languages use 0.5. Rows with null or duplicate ids are preserved.
    """
    scores = stored(
        score_documents(docs, network or train_stored_classifier(docs, labels))
    )
    thresholds = broadcast_if_small(stored(calibrate_thresholds(scores, labels)))
    joined = scores.join(thresholds, "lang", "left").fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )
    return joined.select(
        *scores.columns, "threshold", expr("score >= threshold AS rejected")
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, network: Network | StoredNetwork | None = None
) -> DataFrame:
    """Drop the rows of ``docs`` that ``classify_documents`` rejects, keeping all columns."""
    rejected = (
        classify_documents(docs, labels, network).filter("rejected").select("key")
    )
    return docs.join(rejected, document_key() == rejected["key"], "left_anti")


def _fit(
    settings: NetworkSettings, texts: Texts, targets: np.ndarray
) -> dict[str, np.ndarray]:
    network = Network(settings)
    network.fit(texts, targets)
    return network.weights()


def _known(labels: DataFrame) -> DataFrame:
    return labels.selectExpr("doc_id", "double(toxic) AS label").dropna()
