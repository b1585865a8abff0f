"""Vectorised NumPy helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np

# An odd 64-bit multiplier: the fractional part of the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each of the contiguous segments that make up ``values``. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    nonempty_ids = np.flatnonzero(np.diff(offsets))
    sums[nonempty_ids] = np.add.reduceat(
        values, offsets[nonempty_ids], dtype=sums.dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each one that differs from its predecessor."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def iter_batch_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive segments with at most ``max_size`` elements in total.

    A segment longer than ``max_size`` gets its own batch.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def hash_integers(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each integer."""
    values = values.astype(np.uint64) + np.uint64(seed)
    for _ in range(2):
        values *= HASH_MULTIPLIER
        values ^= values >> np.uint64(32)
    return values


class SpanHasher:
    """Compute the polynomial hash of any span of a byte array in constant time."""

    def __init__(self, data: np.ndarray):
        powers = np.cumprod(np.full(len(data) + 1, HASH_MULTIPLIER))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * powers[:-1], out=self._sums[1:])
        self._inverses = powers[::-1] * np.uint64(pow(int(powers[-1]), -1, 1 << 64))

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
