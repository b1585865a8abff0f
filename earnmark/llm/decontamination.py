"""Detect exact and fuzzy copies of benchmark items in documents, by CGK embedding and bit sampling.

Texts are normalised to lowercase words joined by single spaces. A document matches an item if one
of its substrings is within the item's edit distance threshold. Item windows are indexed at every
offset, so a document only has to be split into non-overlapping windows once per embedding. A hash
collision makes the span around the window a candidate, which is verified by exact edit distance.

There are no false positives, exact copies are always found, and embeddings are added until edited
copies are found at the target recall. The documents are never shuffled.
"""

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from earnmark.llm.arrays import (
    run_start_mask,
    merge_spans,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from earnmark.llm.cgk import CgkEmbedding, substring_distance
from earnmark.llm.frames import document_key, stored, make_text_udf, valid_text
from earnmark.llm.texts import Texts
from earnmark.operators.frames import union_by_name

_MATCHES_TYPE = "array<struct<item_id: bigint, edits: int>>"
_ITEM_BITS = np.uint64(24)
_FILTER_SHIFT = np.uint64(64 - 22)


@dataclass(frozen=True)
class MatchSettings:
    """Match thresholds and LSH index parameters.

    ``edit_share`` is the number of edits allowed per character. Items shorter than
    ``min_item_bytes`` are too short to indicate contamination and never match. CGK embeddings
    (random walks) are added until recall reaches ``target_recall`` on ``trials`` sampled items,
    each with its maximum number of edits applied at random.

    The window width is half the item length, rounded down to a power of two. It is capped at
    ``max_window`` because, over longer spans, walks misaligned by edits rarely realign.
    The benchmark is indexed in partitions of about ``part_bytes``, with one document scan for each.
    """

    edit_share: float = 0.1
    min_item_bytes: int = 16
    target_recall: float = 0.98
    trials: int = 1000
    max_window: int = 32
    tables: int = 6
    samples: int = 14
    max_walks: int = 32
    part_bytes: int = 256 << 10


class ItemIndex:
    """An LSH index over one size-bounded partition of the benchmark."""

    def __init__(self, items: pa.Table, settings: MatchSettings):
        self.settings = settings
        self.item_ids = items["item_id"].to_pylist()
        self.texts = normalize_texts(Texts.of(items["text"]))
        self.items = [item.decode() for item in self.texts.to_arrow().to_pylist()]
        self.allowed = [
            math.floor(settings.edit_share * len(item) + 1e-9) for item in self.items
        ]
        sizes = np.diff(self.texts.offsets)
        half_sizes = np.clip((sizes + 1) // 2, 1, settings.max_window)
        widths = 2 ** np.log2(half_sizes).astype(int)
        is_indexable = sizes >= max(settings.min_item_bytes, 1)
        self.tables: list[_HashTable] = []
        for width in np.unique(widths[is_indexable]):
            self._add_walks(
                np.flatnonzero(is_indexable & (widths == width)), int(width)
            )

    def matches(self, texts: Texts) -> list[list[dict]]:
        """Return the ``item_id`` and minimum ``edits`` of every item found in each text."""
        texts, matches = normalize_texts(texts), [[] for _ in range(len(texts))]
        for row, item, substrings in self._candidates(texts):
            edits = min(
                substring_distance(self.items[item], substring)
                for substring in substrings
            )
            if edits <= self.allowed[item]:
                matches[row].append({"item_id": self.item_ids[item], "edits": edits})
        return matches

    def _candidates(self, texts: Texts) -> Iterator[tuple[int, int, list[str]]]:
        """Yield (text index, item index, candidate substrings) for each colliding pair."""
        if not self.tables:
            return
        starts, items = map(
            np.concatenate, zip(*(t.collisions(texts) for t in self.tables))
        )
        pair_keys = (np.searchsorted(texts.offsets, starts, "right") - 1) * len(
            self.items
        ) + items
        order = np.argsort(pair_keys)
        run_starts = np.flatnonzero(run_start_mask(pair_keys[order]))
        for pair_key, positions in zip(
            pair_keys[order][run_starts], np.split(starts[order], run_starts[1:])
        ):
            row, item = divmod(int(pair_key), len(self.items))
            radius = len(self.items[item].encode()) + 4 * self.allowed[item]
            bounds = texts.offsets[row : row + 2]
            spans = merge_spans(
                np.clip(positions - radius, *bounds),
                np.clip(positions + radius, *bounds),
            )
            substrings = [
                texts.data[a:b].tobytes().decode(errors="ignore")
                for a, b in zip(*spans)
            ]
            yield row, item, substrings

    def _add_walks(self, items: np.ndarray, width: int) -> None:
        settings = self.settings
        rng = random.Random(width)
        trial_items = np.array(rng.choices(items, k=settings.trials))
        edited_texts = [
            _apply_random_edits(self.items[item], self.allowed[item], rng)
            for item in trial_items
        ]
        trial_texts = Texts.of(
            pa.array([" " * rng.randrange(width) + text for text in edited_texts])
        )
        is_found = np.zeros(settings.trials, bool)
        for seed in range(settings.max_walks):
            # Multiples of the golden ratio spread the embeddings' start offsets evenly over a window.
            phase = int(seed * 0.618 % 1 * width)
            embedding = CgkEmbedding(width, settings.tables, settings.samples, seed)
            self.tables.append(_HashTable(embedding, phase, self.texts, items))
            starts, hit_items = self.tables[-1].collisions(trial_texts)
            rows = np.searchsorted(trial_texts.offsets, starts, "right") - 1
            is_found[rows[trial_items[rows] == hit_items]] = True
            if is_found.mean() >= settings.target_recall:
                return
        raise ValueError(
            f"{settings.max_walks} walks reach a recall of only {is_found.mean():.2f}; "
            "allow fewer edits, or more walks or tables"
        )


class _HashTable:
    """Sorted (LSH key, item index) entries for all windows of the given items under one embedding."""

    def __init__(
        self, embedding: CgkEmbedding, phase: int, texts: Texts, items: np.ndarray
    ):
        self.walk, self.phase = embedding, phase
        window_counts = np.diff(texts.offsets)[items] - embedding.width + 1
        keys = embedding.keys(
            texts.data, concat_ranges(texts.offsets[items], window_counts)
        )
        entries = keys >> _ITEM_BITS << _ITEM_BITS | np.repeat(
            items, window_counts
        ).astype(np.uint64)
        entries = np.sort(entries, None)
        self.entries = entries[run_start_mask(entries)]
        is_used = np.zeros(1 << 64 - int(_FILTER_SHIFT), bool)
        is_used[self.entries >> _FILTER_SHIFT] = True
        self.filter = np.packbits(is_used, bitorder="little")

    def collisions(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Look up non-overlapping windows and return each collision's start offset and item index."""
        width = self.walk.width
        window_counts = np.maximum((np.diff(texts.offsets) - self.phase) // width, 0)
        starts = (
            texts.offsets[offsets_to_segment_ids(lengths_to_offsets(window_counts))]
            + self.phase
            + width * concat_ranges(0, window_counts)
        )
        keys = self.walk.keys(texts.data, starts).ravel()
        slots = (keys >> _FILTER_SHIFT).view(np.int64)
        candidates = np.flatnonzero(
            self.filter[slots >> 3] >> (slots & 7).astype(np.uint8) & 1
        )
        lookup_keys = keys[candidates] >> _ITEM_BITS << _ITEM_BITS
        item_mask = (np.uint64(1) << _ITEM_BITS) - np.uint64(1)
        low = np.searchsorted(self.entries, lookup_keys)
        hit_counts = (
            np.searchsorted(self.entries, lookup_keys | item_mask, "right") - low
        )
        items = (self.entries[concat_ranges(low, hit_counts)] & item_mask).view(
            np.int64
        )
        return starts[np.repeat(candidates, hit_counts) % max(len(starts), 1)], items


def normalize_texts(texts: Texts) -> Texts:
    """Lowercase each text and join its alphanumeric tokens with single spaces."""
    words = texts.lower().split_at_punctuation()
    spaced_words = words.spaced()
    offsets = spaced_words.offsets[words.offsets]
    has_words = np.diff(words.offsets) > 0
    trailing_spaces = offsets[1:][has_words] - 1
    return Texts(
        np.delete(spaced_words.data, trailing_spaces),
        offsets - lengths_to_offsets(has_words),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per document-item match: ``doc_id``, ``key``, ``item_id`` and ``edits``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Items are deduplicated by text, keeping the
    lowest id, and null texts match nothing. Documents with null ids and duplicates keep their rows.
    """
    match_dfs = []
    for items in _iter_benchmark_partitions(benchmark, settings.part_bytes):
        index = ItemIndex(items, settings)
        match_udf = make_text_udf(
            lambda texts, index=index: pa.array(index.matches(texts)), _MATCHES_TYPE
        )
        matches_col = match_udf(valid_text()).alias("found")
        matches_df = docs.select("doc_id", document_key().alias("key"), matches_col)
        match_dfs.append(
            stored(matches_df.selectExpr("doc_id", "key", "inline(found)"))
        )
    return union_by_name(match_dfs)


def report_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``min_edits`` for each row of ``docs``."""
    matches = find_contamination(docs, benchmark, settings).distinct().groupBy("key")
    matches = matches.agg(
        count("*").alias("n_items"), F.min("edits").alias("min_edits")
    )
    joined_df = docs.select("doc_id", document_key().alias("key")).join(
        matches, "key", "left"
    )
    return joined_df.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "min_edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark item, keeping all columns."""
    contaminated_keys = find_contamination(docs, benchmark, settings).select("key")
    return docs.join(
        contaminated_keys, document_key() == contaminated_keys["key"], "left_anti"
    )


def _iter_benchmark_partitions(
    benchmark: DataFrame, partition_bytes: int
) -> Iterator[pa.Table]:
    """Deduplicate and hash-partition the items by text, collecting one partition at a time."""
    items = benchmark.groupBy(valid_text().alias("text"))
    items = items.agg(F.min("item_id").cast("bigint").alias("item_id"))
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_partitions = math.ceil(total_bytes / partition_bytes)
    for partition_id in range(num_partitions):
        yield items.filter(
            f"pmod(xxhash64(text), {num_partitions}) = {partition_id}"
        ).toArrow().sort_by("text")


def _apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply a deletion, substitution or insertion at each of ``num_edits`` random positions."""
    characters = list(text)
    for position in rng.sample(range(len(text)), num_edits):
        characters[position] = rng.choice(["", "?", f"{text[position]}?"])
    return "".join(characters)
