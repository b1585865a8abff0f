"""Training and inference for a convolutional text classifier over hashed word embeddings."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from earnmark.llm.arrays import SpanHasher, offsets_to_segment_ids, hash_integers
from earnmark.llm.optimising import Adam, sigmoid
from earnmark.llm.texts import Texts

# Batch size, in windows, for convolving a long text.
_WINDOWS_PER_BATCH = 4096

# Priors for embedding initialisation: few words are informative, and an informative word scales
# the probability of label 0 by _MISLEADING_FRACTION.
_INFORMATIVE_LOG_ODDS = -7.0
_MISLEADING_FRACTION = 0.15


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters.

    A word's vector is the sum of the embeddings of the word and of its prefixes, so that
    inflections of a known word are recognised. ``prefixes`` lists the prefix lengths in bytes, and
    ``filters`` is the number of filters per width.
    """

    buckets: int = 1 << 19
    dimensions: int = 8
    prefixes: tuple[int, ...] = (4, 5, 6, 7)
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 16
    epochs: int = 3
    min_steps: int = 400
    batch_rows: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 3.0
    seed: int = 1


@dataclass(frozen=True)
class HashedTexts:
    """Texts encoded as vocabulary ``ids``, with the embedding ``buckets`` of each vocabulary word."""

    buckets: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, settings: NetworkSettings) -> "HashedTexts":
        words = texts.lower().split_at_punctuation()
        vocabulary, ids = words.numbered()
        starts = vocabulary.offsets[:-1]
        ends = vocabulary.offsets[1:]
        hasher = SpanHasher(vocabulary.data)
        hashes = [hash_integers(hasher(starts, ends))] + [
            hash_integers(hasher(starts, np.minimum(starts + length, ends)), length)
            for length in settings.prefixes
        ]
        return cls(
            (np.stack(hashes, 1) % settings.buckets).astype(np.int32),
            ids,
            words.offsets,
        )


class Network:
    """A text CNN: embeddings, convolutions of several widths, ReLU, max pooling, logistic output.

    All filters share one kernel of the maximum width, with the unused taps of narrower filters
    masked to zero. Texts are padded with zero vectors, so empty texts also get a score.
    """

    def __init__(self, settings: NetworkSettings):
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters)
        shape = (len(widths), widths.max(), settings.dimensions)
        self.settings = settings
        self.taps = (np.arange(widths.max()) < widths[:, None])[:, :, None]
        self.embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
        self.kernel = (rng.normal(0, 0.3, shape) * self.taps).astype(np.float32)
        self.kernel_bias = np.zeros(len(widths), np.float32)
        self.output = np.full(len(widths), 1 / len(widths), np.float32)
        self.output_bias = np.zeros(1, np.float32)

    @classmethod
    def from_weights(
        cls, settings: NetworkSettings, weights: dict[str, np.ndarray]
    ) -> "Network":
        """Restore a network from its exported ``weights``."""
        network = cls(settings)
        vars(network).update(weights)
        return network

    def weights(self) -> dict[str, np.ndarray]:
        """Return the learned weights. Embeddings are float16 because they are sent to every task."""
        return {
            "embeddings": self.embeddings.astype(np.float16),
            "kernel": self.kernel,
            "kernel_bias": self.kernel_bias,
            "output": self.output,
            "output_bias": self.output_bias,
        }

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Predict the probability of label 1 for each text, without truncation."""
        *_, logits = self._forward(HashedTexts.of(texts, self.settings))
        return sigmoid(logits)

    def fit(self, texts: Texts, labels: np.ndarray) -> None:
        """Minimise the cross-entropy loss. If either class is missing, fit only the base rate."""
        settings = self.settings
        num_positives = labels.sum()
        self.output_bias[:] = np.log(
            (num_positives + 0.5) / (len(labels) - num_positives + 1)
        )
        if not 0 < num_positives < len(labels):
            return
        starts = range(0, len(texts), settings.batch_rows)
        batch_slices = [slice(start, start + settings.batch_rows) for start in starts]
        batches = [
            (texts[batch_slice], labels[batch_slice]) for batch_slice in batch_slices
        ]
        rng = np.random.default_rng(settings.seed)
        self._seed_embeddings(batches, labels.mean(), rng)
        optimiser = Adam([self.kernel, self.kernel_bias, self.output, self.output_bias])
        epochs = max(settings.epochs, -(-settings.min_steps // len(batches)))
        batch_order = np.concatenate(
            [rng.permutation(len(batches)) for _ in range(epochs)]
        )
        for step, (batch, targets) in enumerate(
            batches[index] for index in batch_order
        ):
            hashed = HashedTexts.of(batch, settings)
            dense_grads, buckets, bucket_grads = self.gradients(hashed, targets)
            decay = 1 - step / len(batch_order)
            optimiser.step(dense_grads, decay * settings.learning_rate)
            update = decay * settings.embedding_rate * bucket_grads
            np.subtract.at(self.embeddings, buckets, update.astype(np.float32))

    def gradients(self, texts: HashedTexts, labels: np.ndarray) -> tuple[list, ...]:
        """Backpropagate the mean loss and return (dense gradients, buckets, bucket gradients).

        Max pooling propagates a gradient only to each filter's highest-activation window.
        """
        best_windows, inputs, pooled, logits = self._forward(texts)
        logit_grads = (sigmoid(logits) - labels) / len(labels)
        conv_grads = logit_grads[:, None] * self.output * (pooled > 0)
        dense_grads = [
            np.einsum("tf,tfwd->fwd", conv_grads, inputs) * self.taps,
            conv_grads.sum(0),
            logit_grads @ pooled,
            logit_grads.sum(keepdims=True),
        ]
        word_ids, inverse = np.unique(best_windows, return_inverse=True)
        input_grads = (conv_grads[:, :, None, None] * self.kernel).reshape(
            best_windows.size, -1
        )
        word_grads = np.stack(
            [np.bincount(inverse.ravel(), column) for column in input_grads.T], 1
        )
        is_word = word_ids < len(texts.buckets)
        return dense_grads, texts.buckets[word_ids[is_word]], word_grads[is_word, None]

    def _forward(self, texts: HashedTexts) -> tuple[np.ndarray, ...]:
        vectors = np.zeros(
            (len(texts.buckets) + 1, self.settings.dimensions), self.kernel.dtype
        )
        for buckets in texts.buckets.T:
            vectors[:-1] += self.embeddings.take(buckets, axis=0)
        best_windows = self._best_windows(texts, vectors)
        inputs = vectors.take(best_windows, axis=0)
        pooled = np.maximum(
            np.einsum("tfwd,fwd->tf", inputs, self.kernel) + self.kernel_bias, 0
        )
        return (
            best_windows,
            inputs,
            pooled,
            (pooled * self.output).sum(1, np.float64) + self.output_bias,
        )

    def _best_windows(self, texts: HashedTexts, vectors: np.ndarray) -> np.ndarray:
        """Return the word ids of the highest-activation window for each text and filter."""
        num_filters, width, _ = self.kernel.shape
        kernel = self.kernel.reshape(num_filters, -1)
        padded = np.insert(
            texts.ids, np.repeat(texts.offsets[1:], width), len(vectors) - 1
        )
        windows = sliding_window_view(padded, width)

        def select_best(candidates: np.ndarray) -> np.ndarray:
            if len(candidates) > max(_WINDOWS_PER_BATCH, 2 * num_filters):
                candidates = np.vstack(
                    [select_best(half) for half in np.array_split(candidates, 2)]
                )
            inputs = vectors.take(candidates, axis=0).reshape(len(candidates), -1)
            return candidates[(kernel @ inputs.T).argmax(1)]

        starts = texts.offsets + width * np.arange(len(texts.offsets))
        return np.stack(
            [
                select_best(windows[a : b - width + 1])
                for a, b in zip(starts, starts[1:])
            ]
        )

    def _seed_embeddings(
        self, batches: list, base_rate: float, rng: np.random.Generator
    ) -> None:
        """Initialise each bucket to a random unit vector times its probability of being informative.

        With purely random initialisation, max pooling would rarely select the few informative words
        in a long text, and the network would overfit to the other words instead.
        """
        num_buckets = self.settings.buckets
        doc_counts = np.zeros(num_buckets)
        positive_counts = np.zeros(num_buckets)
        for batch, labels in batches:
            texts = HashedTexts.of(batch, self.settings)
            pair_keys = np.sort(
                offsets_to_segment_ids(texts.offsets)[:, None] * num_buckets
                + texts.buckets[texts.ids],
                None,
            )
            rows, buckets = np.divmod(
                pair_keys[np.diff(pair_keys, prepend=-1) > 0], num_buckets
            )
            np.add.at(doc_counts, buckets, 1.0)
            np.add.at(positive_counts, buckets, labels[rows])
        informative_positive_rate = 1 - _MISLEADING_FRACTION * (1 - base_rate)
        posterior = sigmoid(
            _INFORMATIVE_LOG_ODDS
            + positive_counts * np.log(informative_positive_rate / base_rate)
            + (doc_counts - positive_counts) * np.log(_MISLEADING_FRACTION)
        )
        directions = rng.standard_normal(dtype=np.float32, out=self.embeddings)
        directions *= (
            posterior / np.sqrt(np.einsum("bd,bd->b", directions, directions))
        )[:, None]
