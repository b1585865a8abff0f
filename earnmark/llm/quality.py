"""Document quality scoring with weak supervision.

Overlapping heuristic labeling functions vote on every document. Expectation-maximization estimates
their accuracy from their agreement, which turns a document's votes into a probability that it is
good. These soft labels train a linear model on hashed features, so inference needs no heuristics.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from earnmark.llm.arrays import (
    SpanHasher,
    run_start_mask,
    offsets_to_segment_ids,
    sum_segments,
    hash_integers,
)
from earnmark.llm.frames import (
    collect_training_sample,
    stored,
    make_text_udf,
    valid_text,
)
from earnmark.llm.optimising import Adam, sigmoid
from earnmark.llm.texts import Texts, between

# Each labeling function is a (bad, good) pair of SQL predicates over the signals, and abstains if
# neither holds. Minimum word counts avoid penalizing short texts, whose ratios are unreliable.
LABELING_FUNCTIONS = {
    "symbols": ("symbol_share > 0.06", "symbol_share < 0.02"),
    "letters": ("words >= 20 AND letter_share < 0.88", "letter_share > 0.93"),
    "plain_words": ("plain_word_share < 0.7", "plain_word_share > 0.9"),
    "shouting": ("words >= 3 AND upper_share > 0.4", "upper_share < 0.1"),
    "function_words": (
        "words >= 40 AND function_word_share < 0.08",
        "function_word_share BETWEEN 0.15 AND 0.6",
    ),
    "stutter": ("stutter_share > 0.2", "stutter_share < 0.05"),
    "repeated_phrases": ("distinct_pair_share < 0.4", "distinct_pair_share > 0.7"),
    "vocabulary": (
        "words >= 40 AND distinct_words < 2 * sqrt(words)",
        "distinct_words >= least(0.7 * words, 5 * sqrt(words))",
    ),
}
SIGNALS = (
    "words",
    "distinct_words",
    "symbol_share",
    "letter_share",
    "upper_share",
    "plain_word_share",
    "function_word_share",
    "stutter_share",
    "distinct_pair_share",
)
BAD, ABSTAIN, GOOD = range(3)

# Punctuation expected in prose. Any other non-alphanumeric ASCII character counts as a symbol.
_PROSE_PUNCTUATION = np.frombuffer(b".,;:?'\"()-", np.uint8)
_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = range(5)

# The bias and length features, which are present even for a text with no words.
_FEATURES_PER_TEXT = 2


@dataclass(frozen=True)
class LabelModel:
    """Class ``prior`` (bad, good) and vote likelihoods ``rates[function, vote, true_label]``."""

    prior: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-9
    ) -> "LabelModel":
        """Fit a Dawid-Skene model to the distinct vote patterns and their counts.

        Initialization treats each bad vote as weak evidence. EM runs until the likelihood converges.
        """
        one_hot_votes = np.eye(3)[patterns]
        prob_good = 0.99 * 0.3 ** one_hot_votes[:, :, BAD].sum(1)
        prev_objective = -np.inf
        while True:
            weights = counts[:, None] * np.stack([1 - prob_good, prob_good], 1)
            class_totals = weights.sum(0)
            rates = (np.einsum("plv,pt->lvt", one_hot_votes, weights) + 1) / (
                class_totals + 3
            )
            prior = (class_totals + 1) / (class_totals.sum() + 2)
            log_joint = np.log(prior) + np.einsum(
                "plv,lvt->pt", one_hot_votes, np.log(rates)
            )
            prob_good = sigmoid(log_joint[:, 1] - log_joint[:, 0])
            objective = (
                counts @ np.logaddexp(*log_joint.T)
                + np.log(rates).sum()
                + np.log(prior).sum()
            )
            if objective - prev_objective <= tolerance * (counts.sum() + 1):
                return cls(prior, rates)
            prev_objective = objective

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each labeling function, excluding abstentions."""
        joint = self.rates * self.prior
        return (joint[:, BAD, 0] + joint[:, GOOD, 1]) / joint[:, [BAD, GOOD]].sum(
            (1, 2)
        )

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its votes."""
        log_odds = lit(float(np.log(self.prior[1] / self.prior[0])))
        for index, log_ratios in enumerate(
            np.log(self.rates[..., 1] / self.rates[..., 0])
        ):
            log_odds += lit(log_ratios.tolist())[votes[index]]
        return 1 / (1 + exp(-log_odds))


def apply_labeling_functions(
    docs: DataFrame,
    labeling_functions: Mapping[str, tuple[str, str]] = LABELING_FUNCTIONS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``votes``. Ratio signals are 0 for a text with no words."""
    schema = f"struct<{', '.join(f'{name}: double' for name in SIGNALS)}>"
    signals = docs.select(
        "doc_id", make_text_udf(_compute_signals, schema)(valid_text()).alias("signals")
    )
    votes = [
        when(expr(bad_predicate), BAD)
        .when(expr(good_predicate), GOOD)
        .otherwise(ABSTAIN)
        for bad_predicate, good_predicate in labeling_functions.values()
    ]
    return signals.select("doc_id", "signals.*").select(
        "doc_id", array(*votes).alias("votes")
    )


def fit_label_model(
    votes: DataFrame, num_functions: int = len(LABELING_FUNCTIONS)
) -> LabelModel:
    """Fit the label model to all documents, collecting at most 3 ** num_functions pattern counts."""
    rows = sorted(votes.groupBy("votes").count().collect())
    patterns = np.array([row["votes"] for row in rows], int).reshape(
        len(rows), num_functions
    )
    return LabelModel.fit(patterns, np.array([row["count"] for row in rows], float))


def train_scorer(
    docs: DataFrame,
    soft_labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 12 << 20,
    num_buckets: int = 1 << 16,
    num_steps: int = 120,
    l2_penalty: float = 1e-5,
) -> np.ndarray:
    """Train a logistic regression on each ``doc_id``'s ``label`` in [0, 1] and return its weights.

    The training sample is limited to ``max_rows`` documents and ``max_bytes`` in total.
    """
    sample = collect_training_sample(docs, soft_labels, max_rows, max_bytes)
    weights = np.zeros(num_buckets)
    labels = sample["label"].to_numpy()
    batches = []
    for row_slice, texts in Texts.of(sample["text"]).batches():
        rows, columns, values = _extract_features(texts, num_buckets)
        flat_indices, inverse = np.unique(
            rows * num_buckets + columns, return_inverse=True
        )
        batches.append(
            (
                *np.divmod(flat_indices, num_buckets),
                np.bincount(inverse, values),
                labels[row_slice],
            )
        )
    optimizer = Adam([weights])
    for _ in range(num_steps):
        gradient = l2_penalty * weights
        for rows, columns, values, targets in batches:
            errors = sigmoid(np.bincount(rows, values * weights[columns])) - targets
            gradient += np.bincount(columns, values * errors[rows], num_buckets) / len(
                labels
            )
        optimizer.step([gradient], 0.2)
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """Return each row's ``doc_id``, quality ``score`` from 0 (worst) to 1, and ``keep`` flag.

    If ``weights`` is omitted, the scorer is trained on ``docs``. ``keep`` is true for scores of at
    least 0.5. A text with no words scores 0. Rows with null or duplicate ids are preserved.
    """
    if weights is None:
        votes = stored(apply_labeling_functions(docs))
        label = fit_label_model(votes).posterior(col("votes")).alias("label")
        weights = train_scorer(docs, votes.select("doc_id", label))

    def score_texts(texts: Texts) -> pa.Array:
        rows, columns, values = _extract_features(texts, len(weights))
        has_words = np.bincount(rows) > _FEATURES_PER_TEXT
        return pa.array(
            has_words * sigmoid(np.bincount(rows, values * weights[columns]))
        )

    scored = docs.select(
        "doc_id", make_text_udf(score_texts, "double")(valid_text()).alias("score")
    )
    return scored.withColumn("keep", col("score") >= 0.5)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return each byte's character class. Non-ASCII bytes count as lowercase letters."""
    is_lower = between(data, "a", "z") | (data >= 0x80)
    conditions = [
        is_lower,
        between(data, "A", "Z"),
        between(data, "0", "9"),
        np.isin(data, _PROSE_PUNCTUATION),
    ]
    return np.select(
        conditions, np.uint8([_LOWER, _UPPER, _DIGIT, _PUNCTUATION]), np.uint8(_SYMBOL)
    )


def _compute_signals(texts: Texts) -> pa.Array:
    words = texts.split_at_spaces()
    vocabulary, word_ids = words.numbered()
    text_indices = offsets_to_segment_ids(words.offsets)
    word_counts = np.diff(words.offsets)
    char_classes = _classify_bytes(vocabulary.data)
    word_lengths = np.diff(vocabulary.offsets)
    letter_counts, upper_counts, symbol_counts = (
        sum_segments(mask, vocabulary.offsets)
        for mask in (
            char_classes <= _UPPER,
            char_classes == _UPPER,
            char_classes == _SYMBOL,
        )
    )
    is_plain = (letter_counts > 0) & (symbol_counts == 0)
    prev_word_ids = _lag_within_text(word_ids + 1, text_indices)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return sum_segments(word_values[word_ids], words.offsets)

    def count_distinct(values: np.ndarray) -> np.ndarray:
        keys = np.sort(
            text_indices << 40 | (hash_integers(values) >> 24).view(np.int64)
        )
        return sum_segments(run_start_mask(keys), words.offsets)

    byte_denominator = np.maximum(sum_per_text(word_lengths), 1)
    word_denominator = np.maximum(word_counts, 1)
    signals = {
        "words": word_counts,
        "distinct_words": count_distinct(word_ids),
        "symbol_share": sum_per_text(symbol_counts) / byte_denominator,
        "letter_share": sum_per_text(letter_counts) / byte_denominator,
        "upper_share": sum_per_text(upper_counts) / byte_denominator,
        "plain_word_share": sum_per_text(is_plain) / word_denominator,
        "function_word_share": sum_per_text(is_plain & (letter_counts <= 3))
        / word_denominator,
        "stutter_share": sum_segments(prev_word_ids == word_ids + 1, words.offsets)
        / word_denominator,
        "distinct_pair_share": count_distinct(
            prev_word_ids.astype(np.int64) << 32 | word_ids
        )
        / word_denominator,
    }
    return pa.StructArray.from_arrays(
        [signals[name].astype(float) for name in SIGNALS], SIGNALS
    )


def _extract_features(
    texts: Texts, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features in sparse COO format: rows, columns and values.

    The features are a bias term, a log-scale length bucket, and the relative frequencies of words,
    word shapes (the character classes in a word), and shape bigrams with a repeated-word flag.
    """
    words = texts.split_at_spaces()
    vocabulary, word_ids = words.numbered()
    text_indices = offsets_to_segment_ids(words.offsets)
    word_counts = np.diff(words.offsets)
    word_hashes = SpanHasher(vocabulary.data)(
        vocabulary.offsets[:-1], vocabulary.offsets[1:]
    )
    shapes = np.bitwise_or.reduceat(
        1 << _classify_bytes(vocabulary.data), vocabulary.offsets[:-1]
    )
    shapes = shapes.astype(np.int64)[word_ids]
    shape_bigrams = (
        _lag_within_text(shapes, text_indices) << 9
        | shapes << 1
        | (_lag_within_text(word_ids + 1, text_indices) == word_ids + 1)
    )
    word_weights = 1 / word_counts[text_indices]
    all_rows = np.arange(len(texts))
    feature_groups = [
        (all_rows, np.zeros_like(all_rows), np.ones(len(texts))),
        (all_rows, np.log2(word_counts + 1).astype(int), np.ones(len(texts))),
        (text_indices, word_hashes[word_ids], word_weights),
        (text_indices, shapes, 2 * word_weights),
        (text_indices, shape_bigrams, 2 * word_weights),
    ]
    hashed_features = [
        (
            rows,
            (hash_integers(keys, group_index << 32) % num_buckets).view(np.int64),
            values,
        )
        for group_index, (rows, keys, values) in enumerate(feature_groups, 1)
    ]
    return tuple(map(np.concatenate, zip(*hashed_features)))


def _lag_within_text(values: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the previous word's value, or 0 for the first word of each text."""
    return np.where(run_start_mask(text_indices), 0, np.roll(values, 1))
