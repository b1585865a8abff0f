"""Document scoring with a hidden Markov language model and a unigram baseline.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. Word
counts for the training documents are kept in a distributed table. The most frequent words, the
*head*, each get an HMM symbol and are serialized with the tasks. All other words, the *tail*, share
one symbol, whose probability is divided among them by joining on their exact counts. This keeps
frequent words from skewing the shuffle, and the full vocabulary never has to fit in memory.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    length,
    log10,
    monotonically_increasing_id,
)

from earnmark.llm.arrays import iter_batch_slices, lengths_to_offsets, sum_segments
from earnmark.llm.frames import stored, stored_with_metrics
from earnmark.llm.hmm import END, HiddenMarkovModel
from earnmark.llm.texts import Texts

TAIL_SYMBOL = 1
_FIRST_WORD_SYMBOL = 2

# Longer words stay in the tail, which bounds the size of the head in bytes.
_HEAD_WORD_BYTES = 64
_BATCH_BYTES = 8 << 20
_SYMBOLS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM with its word ``counts`` (``word``, ``n``) and ``head`` vocabulary."""

    hmm: HiddenMarkovModel
    counts: DataFrame
    head: pa.Table
    documents: int
    words: int
    distinct_words: int

    @property
    def tokens(self) -> int:
        """Number of training tokens: all words plus one end-of-text token per document."""
        return self.words + self.documents

    @property
    def unigram_total(self) -> int:
        """Unigram denominator, add-one smoothed over the distinct tokens and the unknown token."""
        return self.tokens + self.distinct_words + (self.documents > 0) + 1


def train_language_model(
    docs: DataFrame, states: int = 9, iterations: int = 6, head_words: int = 60_000
) -> LanguageModel:
    """Train the model on all of ``docs`` with Baum-Welch. Rows are not deduplicated.

    Each iteration sums the expected counts across partitions and collects only those sums.
    One of the ``states`` is reserved for end of text.
    """
    if head_words + _FIRST_WORD_SYMBOL > 1 << 16:
        raise ValueError("symbols are stored in 16 bits")
    texts = docs.select(col("text").cast("binary"))
    counts = texts.mapInArrow(_count_words, "word binary, n bigint").groupBy("word")
    counts, word_metrics = stored_with_metrics(
        counts.agg(F.sum("n").alias("n")), words="sum(n)", kinds="count(*)"
    )
    short_words = counts.filter(length("word") <= _HEAD_WORD_BYTES)
    head = (
        short_words.orderBy(desc("n"), "word")
        .limit(head_words)
        .toArrow()
        .combine_chunks()
    )
    encoded = texts.mapInArrow(
        partial(_encode_batches, head), "documents bigint, symbols binary"
    )
    encoded, doc_metrics = stored_with_metrics(encoded, documents="sum(documents)")
    corpus_stats = (
        doc_metrics["documents"] or 0,
        word_metrics["words"] or 0,
        word_metrics["kinds"],
    )
    frequencies = _compute_smoothed_counts(head, *corpus_stats)
    hmm = HiddenMarkovModel.initial(frequencies, states)
    for _ in range(iterations):
        hmm = HiddenMarkovModel.from_counts(
            *_compute_expected_counts(encoded, hmm), frequencies
        )
    return LanguageModel(hmm, counts, head, *corpus_stats)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``n_known`` counts the tokens seen in training. ``score`` is the log10 probability of the whole
    text under the HMM, and ``base_score`` under a unigram model with add-one smoothing. All
    out-of-vocabulary words map to one unknown token. An empty text has only the end-of-text token.
    Rows with null or duplicate ids are preserved.
    """
    frequencies = _compute_smoothed_counts(
        model.head, model.documents, model.words, model.distinct_words
    )
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("binary"))
    head_scores = texts.mapInArrow(
        partial(_score_head, model.head, model.hmm, frequencies),
        "doc_id bigint, n_tokens bigint, known bigint, log_counts double, score double, "
        "tail array<binary>",
    )
    head_scores = stored(head_scores.withColumn("row", monotonically_increasing_id()))
    tail_scores = (
        head_scores.select("row", explode("tail").alias("word"))
        .join(model.counts.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(
            count("*").alias("tail_known"),
            F.sum(log10(col("n") + 1)).alias("tail_logs"),
        )
    )
    scored = head_scores.join(tail_scores, "row", "left").fillna(
        0, ["tail_known", "tail_logs"]
    )
    return scored.selectExpr(
        "doc_id",
        "n_tokens",
        "known + tail_known AS n_known",
        f"log_counts + tail_logs - n_tokens * log10({model.unigram_total}) AS base_score",
        "score + tail_logs AS score",
    )


def _compute_smoothed_counts(
    head: pa.Table, num_documents: int, num_words: int, vocab_size: int
) -> np.ndarray:
    """Return each symbol's training count, plus one for each distinct token it represents."""
    counts = head["n"].to_numpy() + 1.0
    return np.concatenate(
        [[num_documents + 1, num_words + vocab_size + 1 - counts.sum()], counts]
    )


def _compute_expected_counts(
    encoded: DataFrame, hmm: HiddenMarkovModel
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the expected transition and emission counts (the E-step).

    Both are aggregated in one table: a row per next state, followed by a row per symbol.
    """
    states, num_symbols = hmm.emissions.shape
    state_columns = [f"state_{state}" for state in range(states)]

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((states, states + num_symbols))
        for block in (block for batch in batches for block in batch["symbols"]):
            sequence = np.frombuffer(block.as_buffer(), "<u2")
            hmm.add_expected_counts(sequence, counts[:, :states], counts[:, states:])
        nonzero_indices = np.flatnonzero(counts.any(0))
        yield pa.record_batch(
            [nonzero_indices, *counts[:, nonzero_indices]], ["place", *state_columns]
        )

    schema = ", ".join(["place bigint", *(f"{name} double" for name in state_columns)])
    sums = (
        encoded.mapInArrow(count_partition, schema)
        .groupBy("place")
        .sum(*state_columns)
        .toArrow()
    )
    counts = np.zeros((states, states + num_symbols))
    counts[:, sums["place"].to_numpy()] = [
        column.to_numpy() for column in sums.columns[1:]
    ]
    return counts[:, :states], counts[:, states:]


def _texts_to_symbols(
    texts: Texts, head: pa.Table
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Encode texts and return the symbols, each text's offset into them, and the tail words."""
    words = texts.lower_ascii().split_at_spaces()
    tokens = words.tokens.to_arrow()
    head_indices = pc.index_in(tokens, head["word"].cast(tokens.type))
    symbols = (
        head_indices.fill_null(TAIL_SYMBOL - _FIRST_WORD_SYMBOL).to_numpy()
        + _FIRST_WORD_SYMBOL
    )
    offsets = words.offsets + np.arange(len(words.offsets))
    return (
        np.insert(symbols, words.offsets[1:], END),
        offsets,
        tokens.filter(head_indices.is_null()),
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_batches = Texts.of(batch["text"]).batches()
        tokens = [
            texts.lower_ascii().split_at_spaces().tokens.to_arrow()
            for _, texts in text_batches
        ]
        words, counts = pc.value_counts(
            pa.chunked_array(tokens, pa.large_binary())
        ).flatten()
        yield pa.record_batch({"word": words.cast(pa.binary()), "n": counts})


def _encode_batches(
    head: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode blocks of whole texts as symbols to avoid tokenizing again in every iteration."""
    for batch in batches:
        for _, texts in Texts.of(batch["text"]).batches(_BATCH_BYTES):
            symbols, offsets, _ = _texts_to_symbols(texts, head)
            for row_slice in iter_batch_slices(offsets, _SYMBOLS_PER_BATCH):
                block = (
                    symbols[offsets[row_slice.start] : offsets[row_slice.stop]]
                    .astype("<u2")
                    .tobytes()
                )
                yield pa.record_batch(
                    {
                        "documents": [row_slice.stop - row_slice.start],
                        "symbols": [block],
                    }
                )


def _score_head(
    head: pa.Table,
    hmm: HiddenMarkovModel,
    frequencies: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute partial scores for each text, treating its ``tail`` words as out of vocabulary."""
    log_counts = np.log10(frequencies)
    log_tail_total, log_counts[TAIL_SYMBOL] = log_counts[TAIL_SYMBOL], 0
    for batch in batches:
        for row_slice, texts in Texts.of(batch["text"]).batches(_BATCH_BYTES):
            symbols, offsets, tail_words = _texts_to_symbols(texts, head)
            tail_counts = sum_segments(symbols == TAIL_SYMBOL, offsets)
            log_likelihoods = sum_segments(hmm.log10_chances(symbols), offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_tokens": np.diff(offsets),
                    "known": sum_segments(log_counts[symbols] > 0, offsets),
                    "log_counts": sum_segments(log_counts[symbols], offsets),
                    "score": log_likelihoods - tail_counts * log_tail_total,
                    "tail": pa.ListArray.from_arrays(
                        lengths_to_offsets(tail_counts), tail_words.cast(pa.binary())
                    ),
                }
            )
