"""Locality-sensitive hashing for edit distance, plus an exact distance for verifying candidates.

The Chakraborty-Goldenberg-Koucky (CGK) embedding is a random walk over a string. Each step emits
the symbol under the pointer, then advances the pointer by a random bit determined by the step and
that symbol. An edit misaligns two walks, but they tend to realign, so a small edit distance gives
a small Hamming distance. Sampling the embedding then gives a hash key that similar strings are
likely to share.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from earnmark.llm.arrays import HASH_MULTIPLIER

# Padding emitted once a walk passes the end of its window. This byte never occurs in UTF-8.
PAD = 0xFF


class CgkEmbedding:
    """A random CGK embedding of ``width``-byte windows, with sampled steps for each hash table."""

    def __init__(self, width: int, tables: int, samples: int, seed: int):
        rng = np.random.default_rng([seed, width])
        self.width = width
        self.moves = rng.integers(0, 2, (2 * width, 256))
        self.moves[:, PAD] = 0
        strata = np.array_split(np.arange(2 * width), min(samples, 2 * width))
        self.samples = np.stack([rng.choice(steps, tables) for steps in strata], 1)

    def embed(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Embed the window at each start offset, returning an array of shape (steps, windows)."""
        windows = np.full((len(starts), self.width + 1), PAD, np.uint8)
        if len(starts):
            windows[:, :-1] = sliding_window_view(data, self.width)[starts]
        symbols = windows.ravel()
        pointers = np.arange(len(starts)) * (self.width + 1)
        embeddings = np.empty((len(self.moves), len(starts)), np.uint8)
        for step, moves in enumerate(self.moves):
            symbols.take(pointers, out=embeddings[step], mode="clip")
            pointers += moves.take(embeddings[step], mode="clip")
        return embeddings

    def keys(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash the sampled symbols into LSH keys, returning an array of shape (tables, windows)."""
        embeddings = self.embed(data, starts)
        keys = np.empty((len(self.samples), len(starts)), np.uint64)
        for table, (key, steps) in enumerate(zip(keys, self.samples)):
            key[:] = table << 8
            for step in steps:
                key += embeddings[step]
                key *= HASH_MULTIPLIER
        return keys


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text`` (Myers, 1999)."""
    if pattern in text:
        return 0
    char_masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for character in text:
        match_mask = char_masks.get(character, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & high_bit:
            distance += 1
        elif horiz_neg & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return min_distance
