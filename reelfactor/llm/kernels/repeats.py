"""Exact substring deduplication: segment by minimizer, find duplicates per shard, remove them."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from reelfactor.llm.kernels.induced_sort import SpillStorage, blocks, build_suffix_array
from reelfactor.llm.kernels.texts import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    concat_ranges,
    chunk_by_bytes,
)

# Windows are hashed in chunks of this size; each hash's low bits are replaced by its position.
_WINDOWS_PER_CHUNK = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


def cut_pieces(
    batches: Iterable[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments of consecutive windows sharing an anchor, yielding metadata only.

    A window is any substring of ``length`` bytes. Its anchor (minimizer) is its ``anchor_length``
    byte substring with the smallest hash. ``n_anchors`` counts anchor occurrences in the segment.
    """
    for chunk in chunk_by_bytes(batches, "data"):
        data, offsets = flatten_bytes(chunk["data"])
        if np.diff(offsets).max() < length:
            continue
        changes, anchors = _anchor_changes(data, length, anchor_length)
        starts = np.union1d(changes, offsets[offsets < len(data)])
        rows = offsets.searchsorted(starts, side="right") - 1
        in_bounds = starts + length <= offsets[rows + 1]
        starts, rows = starts[in_bounds], rows[in_bounds]
        anchors = anchors[changes.searchsorted(starts, side="right") - 1]

        # In periodic text the anchor moves but keeps its hash; merge such runs into few segments.
        keys = np.stack([rows, anchors, (starts - offsets[rows]) // length])
        run_starts = np.flatnonzero(
            np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
        )
        n_anchors = np.diff(run_starts, append=len(starts))
        starts, rows, anchors = (
            starts[run_starts],
            rows[run_starts],
            anchors[run_starts],
        )
        ends = np.minimum(
            np.append(starts[1:], len(data)) + length - 1, offsets[rows + 1]
        )
        view = data.data
        digests = [
            xxh3_128_digest(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                "row": chunk["row"].take(rows),
                "start": (starts - offsets[rows]).astype(np.int32),
                "size": (ends - starts).astype(np.int32),
                "anchor": anchors,
                "n_anchors": n_anchors.astype(np.int32),
                "digest": pa.array(digests, pa.binary()),
            }
        )


def find_repeats(
    batches: Iterable[pa.RecordBatch], length: int, spill_dir: str | None
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's byte ranges covered by windows occurring at least twice in the shard."""
    storage = SpillStorage(spill_dir)
    text, is_window_start, row_ids, segment_starts = _spill_shard(
        batches, length, storage
    )
    is_duplicate = storage.zeros(len(text), bool)
    n_groups, last_position, last_group = 0, 0, -1
    for positions, lcp in build_suffix_array(text, 256, storage):
        groups = n_groups + np.cumsum(lcp < length)
        n_groups = groups[-1]
        windows = np.flatnonzero(is_window_start.take(positions))
        positions = np.append(last_position, positions[windows])
        groups = np.append(last_group, groups[windows])
        matches = np.flatnonzero(groups[1:] == groups[:-1])
        is_duplicate[positions[matches]] = is_duplicate[positions[matches + 1]] = True
        last_position = positions[-1]
        last_group = groups[-1]

    for block in blocks(len(text)):
        bounds = block.start + np.flatnonzero(
            np.diff(is_duplicate[block], prepend=False, append=False)
        )
        if len(bounds):
            segments = segment_starts.searchsorted(bounds[::2], side="right") - 1
            starts, ends = (bounds.reshape(-1, 2).T - segment_starts[segments]).astype(
                np.int32
            )
            yield pa.record_batch(
                {"row": row_ids[segments], "start": starts, "end": ends + length - 1}
            )


def cut_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge overlapping or adjacent sorted ``spans`` and remove them from each text."""
    for chunk in chunk_by_bytes(batches, "data"):
        all_spans, deduped = [], []
        for data, raw_spans in zip(
            chunk["data"].to_pylist(), chunk["spans"].to_pylist()
        ):
            spans = []
            for span in raw_spans or []:
                if spans and span["start"] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], span["end"])
                else:
                    spans.append(span)
            bounds = [
                0,
                *(bound for span in spans for bound in span.values()),
                len(data),
            ]
            deduped.append(
                b"".join(
                    data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
            all_spans.append(spans)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "spans": pa.array(all_spans, chunk["spans"].type),
                "kept": pa.array(deduped, pa.binary()),
            }
        )


def _spill_shard(
    batches: Iterable[pa.RecordBatch], length: int, storage: SpillStorage
) -> list[np.ndarray]:
    """Spill a shard and return its bytes, window start mask, segment IDs and segment offsets."""
    files = text_file, mask_file, ids_file, starts_file = [
        storage.file() for _ in range(4)
    ]
    for chunk in chunk_by_bytes(batches, "data", 1 << 15):
        data, offsets = flatten_bytes(chunk["data"])
        is_window_start = np.zeros(len(data), bool)
        is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = (
            True
        )
        ids_file.write(chunk["row"].to_numpy())
        starts_file.write(text_file.tell() + offsets[:-1])
        mask_file.write(is_window_start)
        text_file.write(data)
    return list(map(storage.mapped, files, [np.uint8, bool, np.int64, np.int64]))


def _anchor_changes(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and the new anchor hashes."""
    changes, anchors, last = [], [], -1
    for start in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK):
        block = data[start : start + _WINDOWS_PER_CHUNK + length - 1]
        hashes = _hash_strings(block, anchor_length)
        packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minima = _sliding_reduce(packed, 1, length - anchor_length + 1, np.minimum)
        offsets = (minima & _POSITION_MASK).view(np.int64)
        changed = np.flatnonzero(
            np.append(start + offsets[0] != last, offsets[1:] != offsets[:-1])
        )
        changes.append(start + changed)
        anchors.append(hashes[offsets[changed]].view(np.int64))
        last = start + offsets[-1]
    return np.concatenate(changes), np.concatenate(anchors)


def _hash_strings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes (at least 8). Collisions affect only performance."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        hashes = left >> np.uint64(29)
        hashes ^= left
        hashes *= GOLDEN_RATIO_64
        hashes += right
        return hashes

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return _sliding_reduce(uint64_view * GOLDEN_RATIO_64, 8, length, combine_hashes)


def _sliding_reduce(
    values: np.ndarray, span: int, width: int, combine: Callable
) -> np.ndarray:
    """Reduce over sliding windows of ``width`` by doubling; each input covers ``span`` positions."""
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values
