"""Match benchmark items to sliding text windows using SimHash and multi-index Hamming search."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from reelfactor.kernels.arrays import run_offsets
from reelfactor.llm.kernels.texts import (
    Words,
    find_plain_words,
    find_shingles,
    mix64,
    owners,
    concat_ranges,
    chunk_by_bytes,
)

# Weight of a shingle that is unique to one item, or absent from the item being compared.
FULL_WEIGHT = 1000

_SHINGLES_PER_CHUNK = 1 << 15


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a text window to a benchmark item.

    Fingerprints may differ in up to ``radius`` of 64 bits. At least one of the ``n_blocks`` blocks
    then differs in at most ``radius // n_blocks`` bits, so probing each block within that distance
    finds every candidate.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    n_blocks: int = 6


class SortedKeyIndex:
    """Binary-search index over an array of keys that may contain duplicates."""

    def __init__(self, keys: np.ndarray) -> None:
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's index in ``queries`` and its index in the original key array."""
        starts = self._keys.searchsorted(queries)
        sizes = self._keys.searchsorted(queries, side="right") - starts
        return (
            np.repeat(np.arange(len(queries)), sizes),
            self._order[concat_ranges(starts, sizes)],
        )


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) of fingerprints, partitioned by class."""

    def __init__(
        self, fingerprints: np.ndarray, classes: np.ndarray, config: MatchConfig
    ) -> None:
        self._fingerprints = fingerprints
        self._radius = config.radius
        self._blocks = []
        for low, high in pairwise(
            64 * np.arange(config.n_blocks + 1) // config.n_blocks
        ):
            values = np.arange(1 << (high - low), dtype=np.uint64) << np.uint64(low)
            flips = values[np.bitwise_count(values) <= config.radius // config.n_blocks]
            table = SortedKeyIndex((fingerprints & values[-1]) ^ _salt(classes))
            self._blocks.append((values[-1], flips, table))

    def search(
        self, queries: np.ndarray, class_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, entry) index pairs within the Hamming radius for ``class_id``."""
        pairs, salt = [], _salt(np.array([class_id]))
        for mask, flips, table in self._blocks:
            probe, entry = table.find(
                (((queries & mask) ^ salt)[:, None] ^ flips).ravel()
            )
            query = probe // len(flips)
            in_radius = (
                np.bitwise_count(queries[query] ^ self._fingerprints[entry])
                <= self._radius
            )
            pairs.append(query[in_radius] * len(self._fingerprints) + entry[in_radius])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self._fingerprints))


class ItemIndex:
    """Index of benchmark items with one shingle width, built from distinct (item, shingle) rows."""

    def __init__(self, entries: pa.Table, config: MatchConfig) -> None:
        entries = entries.sort_by("item")
        offsets = run_offsets(entries["item"].to_numpy())
        shingles = entries["shingle"].to_numpy().view(np.uint64)
        sizes = entries["size"].to_numpy()
        self.item_ids = entries["item_id"].take(offsets[:-1]).combine_chunks()
        self._rule = config
        self._width = entries["width"][0].as_py()
        self._weights = entries["weight"].to_numpy()
        self._totals = np.add.reduceat(self._weights, offsets[:-1], dtype=np.int64)
        self._item_shingles = SortedKeyIndex(shingles ^ _salt(owners(offsets)))
        self._near = HammingIndex(
            _simhash(shingles, offsets), sizes[offsets[:-1]], config
        )

        known = entries.group_by(["shingle", "size"]).aggregate([])
        self._known = SortedKeyIndex(known["shingle"].to_numpy().view(np.uint64))
        self._known_sizes = known["size"].to_numpy()
        self._maybe_known = np.zeros(16 << len(known).bit_length(), bool)
        self._maybe_known[
            known["shingle"].to_numpy() & (len(self._maybe_known) - 1)
        ] = True

    def matches(self, words: Words) -> Iterator[dict]:
        """Yield batches of matching windows: ``text``, ``item_id``, ``similarity``, word range."""
        shingles, offsets = find_shingles(words, self._width)
        for size, texts, starts in self._windows(shingles, offsets):
            positions = np.minimum(
                starts[:, None] + np.arange(size), offsets[texts + 1, None] - 1
            )
            hashes = np.sort(shingles[positions], axis=1)
            distinct = np.insert(hashes[:, 1:] != hashes[:, :-1], 0, True, axis=1)
            hashes = hashes[distinct]
            bounds = np.append(0, distinct.sum(axis=1).cumsum())
            candidates = np.stack(self._near.search(_simhash(hashes, bounds), size))
            for windows, items in _iter_column_chunks(candidates, size):
                similarity = self._similarity(hashes, bounds, windows, items)
                is_match = similarity >= self._rule.min_similarity
                windows = windows[is_match]
                yield {
                    "text": texts[windows],
                    "item_id": self.item_ids.take(items[is_match]),
                    "similarity": similarity[is_match],
                    "first_word": starts[windows] - offsets[texts[windows]],
                    "n_words": positions[windows, -1] - starts[windows] + self._width,
                }

    def _windows(self, shingles: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield the candidate windows to fingerprint as (item size, text indices, start offsets).

        Windows that share no shingle with any item of their size have similarity 0 and are skipped.
        """
        slots = shingles.view(np.int64) & (len(self._maybe_known) - 1)
        candidates = np.flatnonzero(self._maybe_known.take(slots))
        matched, entries = self._known.find(shingles[candidates])
        sizes = self._known_sizes[entries]
        for size in np.unique(sizes).tolist():
            hits = candidates[matched[sizes == size]]
            texts = offsets.searchsorted(hits, side="right") - 1
            after_previous_hit = np.append(0, hits[:-1] + 1)
            first = np.maximum.reduce(
                [hits - size + 1, offsets[texts], after_previous_hit]
            )
            last = np.minimum(
                hits, np.maximum(offsets[texts], offsets[texts + 1] - size)
            )
            counts = np.maximum(last - first + 1, 0)
            for chunk in _iter_column_chunks(
                np.stack([np.repeat(texts, counts), concat_ranges(first, counts)]), size
            ):
                yield size, *chunk

    def _similarity(
        self,
        hashes: np.ndarray,
        bounds: np.ndarray,
        windows: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Compute the weighted Jaccard similarity of the shingles of each (window, item) pair."""
        sizes = np.diff(bounds)[windows]
        pairs = np.repeat(np.arange(len(items)), sizes)
        keys = hashes[concat_ranges(bounds[windows], sizes)] ^ _salt(items)[pairs]
        matched, entries = self._item_shingles.find(keys)
        intersection_weight = np.bincount(
            pairs[matched], self._weights[entries], len(items)
        )
        n_unmatched = sizes - np.bincount(pairs[matched], minlength=len(items))
        return intersection_weight / (self._totals[items] + FULL_WEIGHT * n_unmatched)


def shingle_items(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per item shingle, with the item's shingle ``width`` and count (``size``)."""
    for chunk in chunk_by_bytes(batches, "text"):
        words = find_plain_words(chunk["text"])
        widths = np.minimum(np.diff(words.offsets), width)
        for item_width in np.unique(widths[widths > 0]).tolist():
            shingles, offsets = find_shingles(words, item_width)
            items = owners(offsets)
            selected = np.flatnonzero(widths[items] == item_width)
            items = items[selected]
            yield pa.record_batch(
                {
                    "item": chunk["item"].take(items),
                    "item_id": chunk["item_id"].take(items),
                    "width": widths[items].astype(np.int32),
                    "size": np.diff(offsets)[items].astype(np.int32),
                    "shingle": shingles[selected].view(np.int64),
                }
            )


def index_items(entries: pa.Table, config: MatchConfig) -> list[ItemIndex]:
    """Build one index per shingle width. Only very short items use a reduced width."""
    widths = pc.unique(entries["width"])
    return [
        ItemIndex(entries.filter(pc.equal(entries["width"], width)), config)
        for width in widths
    ]


def find_items(
    batches: Iterable[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the best matching window per ``row`` and item id, breaking ties by earliest start."""
    for chunk in chunk_by_bytes(batches, "text"):
        words = find_plain_words(chunk["text"])
        matches = [
            pa.table(batch) for index in shared.value for batch in index.matches(words)
        ]
        if matches:
            sort_keys = [("similarity", "descending"), ("first_word", "ascending")]
            value_columns = ["similarity", "first_word", "n_words"]
            ranked = pa.concat_tables(matches).sort_by(sort_keys)
            groups = ranked.group_by(["text", "item_id"], use_threads=False)
            best = groups.aggregate([(name, "first") for name in value_columns])
            columns = {
                "row": chunk["row"].take(best["text"].to_numpy()),
                "item_id": best["item_id"],
            }
            columns |= {name: best[f"{name}_first"] for name in value_columns}
            yield from pa.table(columns).to_batches()


def _simhash(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the SimHash (bitwise majority) of each shingle set. Sets must be non-empty."""
    fingerprints = np.empty((len(offsets) - 1, 8), np.uint8)
    thresholds = np.diff(offsets)[:, None] // 2
    for byte_index, column in enumerate(shingles.view(np.uint8).reshape(-1, 8).T):
        bits = np.unpackbits(column[None], axis=0)
        bit_counts = np.add.reduceat(bits, offsets[:-1], axis=1, dtype=np.int32)
        fingerprints[:, byte_index] = np.packbits(bit_counts.T > thresholds, axis=1)[
            :, 0
        ]
    return fingerprints.view(np.uint64)[:, 0]


def _salt(values: np.ndarray) -> np.ndarray:
    return mix64(values.astype(np.uint64) + np.uint64(1))


def _iter_column_chunks(columns: np.ndarray, window_size: int) -> Iterator[np.ndarray]:
    step = max(1, _SHINGLES_PER_CHUNK // window_size)
    return (
        columns[:, start : start + step] for start in range(0, columns.shape[1], step)
    )
