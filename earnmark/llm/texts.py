"""Text batches stored as flat arrays, with vectorized word splitting."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earnmark.llm.arrays import iter_batch_slices, lengths_to_offsets

# Target batch size. Keeps a task's arrays small regardless of Spark's input batch size.
BATCH_BYTES = 1 << 20

# Overhead added to each text's size, which also caps the row count in batches of short texts.
_BYTES_PER_ROW = 256


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, where text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow string or binary column, treating nulls as empty strings."""
        if isinstance(column, pa.ChunkedArray):
            column = (
                column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
            )
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary())
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> "Texts":
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def batches(
        self, batch_bytes: int = BATCH_BYTES
    ) -> Iterator[tuple[slice, "Texts"]]:
        """Yield (row slice, batch) pairs of about ``batch_bytes``, never splitting a text."""
        padded_offsets = self.offsets + _BYTES_PER_ROW * np.arange(len(self.offsets))
        return (
            (rows, self[rows])
            for rows in iter_batch_slices(padded_offsets, batch_bytes)
        )

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower_ascii(self) -> "Texts":
        """Lowercase ASCII letters only."""
        return Texts(
            self.data + between(self.data, "A", "Z") * np.uint8(32), self.offsets
        )

    def lower(self) -> "Texts":
        """Lowercase all letters. The texts must be valid UTF-8."""
        return Texts.of(pc.utf8_lower(self.to_arrow().view(pa.large_string())))

    def split_at_spaces(self) -> "Words":
        """Split on ASCII whitespace (space and U+0009 to U+000D)."""
        return self._runs_of((self.data != ord(" ")) & ~between(self.data, "\t", "\r"))

    def split_at_punctuation(self) -> "Words":
        """Split into maximal runs of letters and digits.

        Non-ASCII characters count as letters, except U+0080 to U+00BF and U+2000 to U+203F.
        """
        data = self.data
        word_mask = (
            (data >= 0x80) | between(data | 0x20, "a", "z") | between(data, "0", "9")
        )
        latin1_symbol_starts = np.flatnonzero(data[:-1] == 0xC2)
        punctuation_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
        word_mask[latin1_symbol_starts[:, None] + np.arange(2)] = False
        word_mask[punctuation_starts[:, None] + np.arange(3)] = False
        return self._runs_of(word_mask)

    def _runs_of(self, word_mask: np.ndarray) -> "Words":
        is_continuation = np.zeros(len(word_mask) + 1, bool)
        is_continuation[1:-1] = word_mask[:-1] & word_mask[1:]
        is_continuation[self.offsets] = False
        starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        ends = np.flatnonzero(word_mask & ~is_continuation[1:])
        tokens = Texts(self.data[word_mask], lengths_to_offsets(ends - starts + 1))
        return Words(tokens, np.searchsorted(starts, self.offsets), starts)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, where text i has the ``tokens`` in ``offsets[i]:offsets[i + 1]``.

    ``starts`` holds each token's byte offset in the source texts' data.
    """

    tokens: Texts
    offsets: np.ndarray
    starts: np.ndarray

    def numbered(self) -> tuple[Texts, np.ndarray]:
        """Dictionary-encode the tokens, returning the vocabulary and each token's index in it."""
        encoded = self.tokens.to_arrow().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy()

    def spaced(self) -> Texts:
        """Append a space to each token so that consecutive tokens form a phrase."""
        offsets = self.tokens.offsets + np.arange(len(self.tokens) + 1)
        token_mask = np.ones(offsets[-1], bool)
        token_mask[offsets[1:] - 1] = False
        data = np.full(offsets[-1], ord(" "), np.uint8)
        data[token_mask] = self.tokens.data
        return Texts(data, offsets)


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes between ``ord(low)`` and ``ord(high)``, inclusive."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)
