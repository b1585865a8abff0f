"""A discrete hidden Markov model with a vectorised forward-backward algorithm.

Only state 0 emits the end symbol, so its transitions act as the initial state distribution, and
concatenated texts can be modelled exactly as one sequence. That sequence is split into equal-length
chunks, called lanes. Each lane's transfer matrix propagates the forward and backward vectors across
it, after which all lanes are processed in parallel. The cost per token is therefore no higher for
very long texts than for short ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

END = 0

_LANE_LENGTH = 256
_LANES_AT_ONCE = 1024

# Emission probabilities are far above 1e-30, so a product of this many cannot underflow.
_STEPS_PER_RESCALING = 8


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with probabilities ``transitions[state, next state]``, ``emissions[state, symbol]``."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(
        cls, frequencies: np.ndarray, states: int, seed: int = 0
    ) -> "HiddenMarkovModel":
        """Initialise with strong self-transitions and randomly perturbed frequencies per state."""
        noise = np.random.default_rng(seed).lognormal(
            0, 1.5, (states, len(frequencies))
        )
        transition_counts = 1 + 2 * states * np.diag(np.arange(states) != END)
        return cls.from_counts(transition_counts, frequencies * noise, frequencies)

    @classmethod
    def from_counts(
        cls,
        transition_counts: np.ndarray,
        emission_counts: np.ndarray,
        frequencies: np.ndarray,
    ) -> "HiddenMarkovModel":
        """Run the Baum-Welch M-step, smoothing the emission counts towards ``frequencies``."""
        emission_counts = (
            emission_counts + len(frequencies) * frequencies / frequencies.sum()
        )
        emission_counts[:, END] = emission_counts[END] = 0
        emission_counts[END, END] = 1
        transition_counts = transition_counts + 0.1
        return cls(
            *(
                counts / counts.sum(1, keepdims=True)
                for counts in (transition_counts, emission_counts)
            )
        )

    def log10_chances(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's log10 probability given the preceding symbols in its text.

        These are the forward algorithm's log scaling factors; they sum to the exact log-likelihood.
        """
        batches = self._lanes(symbols)
        scales = [
            self._forward(emission_probs, alpha)[1].T.ravel()
            for _, emission_probs, alpha, _ in batches
        ]
        return np.log10(np.concatenate(scales)[-len(symbols) :])

    def add_expected_counts(
        self,
        symbols: np.ndarray,
        transition_counts: np.ndarray,
        emission_counts: np.ndarray,
    ) -> None:
        """Run the Baum-Welch E-step, adding expected transition and emission counts in place."""
        for lanes, emission_probs, start_alpha, end_beta in self._lanes(symbols):
            posterior, scales = self._forward(emission_probs, start_alpha)
            emission_probs /= scales[:, None]
            beta = end_beta / (posterior[-1] * end_beta).sum(0)
            pair_weights = np.zeros_like(self.transitions)
            for step in reversed(range(len(lanes))):
                weighted_beta = emission_probs[step] * beta
                pair_weights += (
                    posterior[step - 1] if step else start_alpha
                ) @ weighted_beta.T
                posterior[step] *= beta
                beta = self.transitions @ weighted_beta
            transition_counts += pair_weights * self.transitions
            for state, counts in enumerate(emission_counts):
                counts += np.bincount(
                    lanes.ravel(), posterior[:, state].ravel(), len(counts)
                )
        padding = -len(symbols) % _LANE_LENGTH
        transition_counts[END, END] -= padding
        emission_counts[END, END] -= padding

    def _lanes(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of lanes as (symbols, emission probabilities, start alpha, end beta).

        Lanes are on the last axis. The sequence is left-padded with empty texts.
        """
        padded = np.concatenate([np.full(-len(symbols) % _LANE_LENGTH, END), symbols])
        rows = padded.reshape(-1, _LANE_LENGTH)
        batches = [
            slice(start, start + _LANES_AT_ONCE)
            for start in range(0, len(rows), _LANES_AT_ONCE)
        ]
        transfers = np.concatenate(
            [self._transfers(rows[batch].T) for batch in batches]
        )
        num_states = len(self.transitions)
        start_alphas = _carried(np.eye(num_states)[END], transfers)
        end_betas = _carried(np.ones(num_states), transfers[::-1].transpose(0, 2, 1))[
            ::-1
        ]
        for batch in batches:
            lanes = np.ascontiguousarray(rows[batch].T)
            emission_probs = np.stack(
                [self.emissions.take(step_symbols, axis=1) for step_symbols in lanes]
            )
            yield lanes, emission_probs, start_alphas[batch].T, end_betas[batch].T

    def _transfers(self, lanes: np.ndarray) -> np.ndarray:
        """Return each lane's transfer matrix, up to scale, indexed by [last state, preceding state]."""
        num_states = len(self.transitions)
        product = np.repeat(np.eye(num_states)[:, :, None], lanes.shape[1], 2)
        for step, symbols in enumerate(lanes, 1):
            product = (self.transitions.T @ product.reshape(num_states, -1)).reshape(
                product.shape
            )
            product *= self.emissions.take(symbols, axis=1)[:, None]
            if step % _STEPS_PER_RESCALING == 0:
                product /= product.sum((0, 1))
        return product.transpose(2, 0, 1)

    def _forward(
        self, emission_probs: np.ndarray, prev_alpha: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scaled forward vectors, indexed by [step, state, lane], and scaling factors."""
        alphas = np.empty_like(emission_probs)
        scales = np.empty((len(emission_probs), prev_alpha.shape[1]))
        for step, alpha in enumerate(alphas):
            np.multiply(
                self.transitions.T @ prev_alpha, emission_probs[step], out=alpha
            )
            alpha /= alpha.sum(0, out=scales[step])
            prev_alpha = alpha
        return alphas, scales


def _carried(vector: np.ndarray, matrices: np.ndarray) -> np.ndarray:
    """Propagate ``vector`` through ``matrices``, returning its normalised value before each one."""
    vectors = np.empty(matrices.shape[:2])
    for index, matrix in enumerate(matrices):
        vectors[index] = vector = vector / vector.sum()
        vector = matrix @ vector
    return vectors
