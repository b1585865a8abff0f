"""Suffix arrays, longest common prefix (LCP) arrays and window search for text shards.

A shard is an array of bytes or 64-bit symbols, which are compared by their in-memory bytes.
Positions and lengths are measured in elements.
"""

import numpy as np

from earnmark.llm.arrays import run_start_mask

# Three positions are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_BYTES = (1 << _POSITION_BITS) - 1

_INITIAL_DEPTH = 4
_LANE_LENGTH = 32


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes, using Larsson-Sadakane prefix doubling.

    Suffixes sharing their first ``depth`` symbols form a group, ranked by its first index in the
    suffix array. Sorting a group by the ranks of the suffixes ``depth`` positions ahead doubles the
    depth. Singleton groups are fully sorted and are skipped in later rounds.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    keys, depth = _initial_sort_keys(data)
    suffix_array = np.empty(size, np.int32)
    ranks = np.zeros(size + 1, np.int32)
    indices = suffixes = np.arange(size, dtype=np.int32)
    while len(indices):
        keys <<= _POSITION_BITS
        keys |= suffixes
        keys.sort()
        suffixes = keys & MAX_BYTES
        is_group_start = run_start_mask(keys >> _POSITION_BITS)
        new_ranks = np.maximum.accumulate(indices * is_group_start) + 1
        suffix_array[indices], ranks[suffixes] = suffixes, new_ranks
        unsorted = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        keys = new_ranks[unsorted].astype(np.int64) << _POSITION_BITS
        keys |= ranks.take(suffixes + depth, mode="clip")
        depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit``.

    Uses Kasai's algorithm: in text order the LCP decreases by at most one per suffix, so each
    comparison resumes from there. The text is split into lanes that advance in lockstep.
    """
    size = len(data)
    words = _sliding_windows(np.concatenate([data, np.zeros(8, data.dtype)]), "<u8")
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp = np.zeros(size, np.int32)
    lane_lcp = np.zeros(size // _LANE_LENGTH + 1, np.int64)
    for step in range(_LANE_LENGTH):
        current = np.arange(step, size, _LANE_LENGTH)
        previous = predecessors[step::_LANE_LENGTH].astype(int)
        max_lcp = np.minimum(size - np.maximum(current, previous), limit)
        lane_lcp = np.clip(lane_lcp[: len(current)] - 1, 0, max_lcp)
        lanes = np.flatnonzero(lane_lcp < max_lcp)
        while len(lanes):
            matched = lane_lcp[lanes]
            differences = (
                words[current[lanes] + matched] ^ words[previous[lanes] + matched]
            )
            equal_bytes = (
                np.bitwise_count(~differences & (differences - np.uint64(1))) >> 3
            )
            lane_lcp[lanes] = matched = np.minimum(
                matched + equal_bytes // data.itemsize, max_lcp[lanes]
            )
            lanes = lanes[(differences == 0) & (matched < max_lcp[lanes])]
        lcp[step::_LANE_LENGTH] = lane_lcp
    return lcp[suffix_array]


def find_matching_windows(
    data: np.ndarray,
    starts: np.ndarray,
    other_data: np.ndarray,
    other_starts: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Intersect two shards' sorted lists of distinct windows, returning the match indices in each.

    Each window of the first list is binary-searched in the second. Midpoints are searched first, so
    their insertion points narrow the search range for the remaining windows.
    """
    if not len(starts) or not len(other_starts):
        return np.zeros(0, int), np.zeros(0, int)
    width = length * data.itemsize
    needles = _sliding_windows(data, f"S{width}")
    haystack = _sliding_windows(other_data, f"S{width}")
    stride = 1 << len(starts).bit_length()
    insertion_points = np.full(stride + 1, len(other_starts))
    insertion_points[0], matches = 0, []
    while stride := stride // 2:
        level = np.arange(stride, len(starts) + 1, 2 * stride)
        for batch in np.array_split(level, len(level) * width // (1 << 20) + 1):
            targets = needles[starts[batch - 1]]
            low = insertion_points[batch - stride]
            high = insertion_points[batch + stride]
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                is_less = haystack[other_starts[middle]] < targets[active]
                low[active[is_less]] = middle[is_less] + 1
                high[active[~is_less]] = middle[~is_less]
            insertion_points[batch] = low
            matches.append(
                batch[haystack[other_starts.take(low, mode="clip")] == targets]
            )
    matches = np.concatenate(matches)
    return matches - 1, insertion_points[matches]


def _initial_sort_keys(data: np.ndarray) -> tuple[np.ndarray, int]:
    """Return compact integer keys that sort the suffixes by prefix, and the prefix length."""
    if data.itemsize > 1:
        return np.unique(data.view(">u8").astype(np.uint64), return_inverse=True)[1], 1
    symbols = np.concatenate([data + np.int64(1), np.zeros(_INITIAL_DEPTH, np.int64)])
    keys = symbols[: len(data)].copy()
    for offset in range(1, _INITIAL_DEPTH):
        keys <<= 9
        keys |= symbols[offset : offset + len(data)]
    return keys, _INITIAL_DEPTH


def _sliding_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view of ``data`` with an overlapping ``dtype`` value at every symbol."""
    count = len(data) - np.dtype(dtype).itemsize // data.itemsize + 1
    return np.ndarray(count, dtype, data, strides=data.itemsize)
