"""Encode text batches as token ids with a byte-level BPE tokenizer."""

import json
import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from earnmark.llm.arrays import lengths_to_offsets
from earnmark.llm.texts import Texts, between

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each task caches token ids per word and clears the cache once it exceeds this size.
MEMORY_BYTES = 64 << 20

_BYTES_PER_WORD = 120
_WORD_ENDS = ".,;:!?\n"
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, by default from ``$TOKENIZER_DIR``.

    The content is sent to the tasks, so only the machine that submits the job needs the file.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "give the tokenizer's path, or name its folder in TOKENIZER_DIR"
        )
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


class Encoder:
    """Batch encoder whose ids match ``Tokenizer.encode(text, add_special_tokens=False)``.

    With ``plain_text``, special token literals in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, plain_text: bool = False):
        # A task has one core, so tokenizer threads would only add contention and memory use.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._learnt: dict[bytes, bytes] = {}
        self._learnt_bytes = 0
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = plain_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_into_words = _splits_into_words(self._tokenizer)
        self._model = self._tokenizer.model
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        self._byte_level = [
            pre_tokenizer.pre_tokenize_str(chr(code))[0][0] for code in range(256)
        ]

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and per-text offsets."""
        boundaries = self._cuts(texts)
        words = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        encodings = [
            self._learnt.get(word) or self._ids_of(word) for word in unique_words
        ]
        encodings.append(_pack_ids([end_id]))
        word_offsets = np.searchsorted(boundaries, texts.offsets)
        indices = np.insert(
            words.indices.to_numpy(), word_offsets[1:], len(encodings) - 1
        )
        ids = Texts.of(pa.array(encodings, pa.large_binary()).take(indices))
        return (
            ids.data.view(np.uint32),
            ids.offsets[lengths_to_offsets(np.diff(word_offsets) + 1)] // 4,
        )

    def _cuts(self, texts: Texts) -> np.ndarray:
        """Find the word boundaries where the tokenizer splits regardless of context."""
        data = texts.data
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_into_words:
            # No whitespace character starts with a visible ASCII byte or with 0xC3 to 0xDF.
            is_non_space = between(data, "!", "~") | between(data, "\xc3", "\xdf")
            is_delimiter = np.isin(data, list(_WORD_ENDS.encode()), kind="sort")
            is_boundary[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
            is_boundary[1:-1] |= between(data[:-1] | 0x20, "a", "z") & is_delimiter[1:]
            is_boundary[2:-1] |= (
                is_non_space[:-2] & (data[1:-1] == ord("\n")) & is_non_space[2:]
            )
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, word: bytes) -> bytes:
        text = word.decode()
        if self._splits_into_words and _PLAIN_WORD_PATTERN.fullmatch(text):
            # Fast path: the tokenizer would pass this to its model unsplit, at four times the cost.
            tokens = self._model.tokenize(text.translate(self._byte_level))
            ids = _pack_ids([token.id for token in tokens])
        else:
            ids = _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)
        if self._learnt_bytes > MEMORY_BYTES:
            self._learnt, self._learnt_bytes = {}, 0
        self._learnt[word] = ids
        self._learnt_bytes += len(word) + len(ids) + _BYTES_PER_WORD
        return ids


def _pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _splits_into_words(tokenizer: Tokenizer) -> bool:
    """Check whether pre-tokenization uses only the standard byte-level regex."""
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        config["type"] == "ByteLevel"
        and config["use_regex"]
        and not config["add_prefix_space"]
        and all(re.fullmatch(r"<[\w|/]+>", token.content) for token in added_tokens)
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )
