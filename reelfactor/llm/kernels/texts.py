"""Utilities for flattening texts to byte arrays and hashing words and shingles to 64 bits."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelfactor.kernels.arrays import run_offsets

# The 64-bit golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Lookup tables for ``bytes.translate`` that flag which bytes belong to a word.
_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Tokenised texts. The words of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    lowered: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def stems(self, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` of each word, remixed to differ from whole-word hashes."""
        ends = np.minimum(self.ends, self.starts + n_bytes)
        return mix64(_hash_ranges(self.lowered, self.starts, ends))


def chunk_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks with about ``n_bytes`` of ``column``, never splitting a text."""
    for batch in batches:
        for start, end in chunk_bounds(batch[column], n_bytes):
            yield batch.slice(start, end - start)


def chunk_bounds(texts: pa.Array, n_bytes: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Return the half-open row range of each chunk of about ``n_bytes``."""
    return pairwise(run_offsets(flatten_bytes(texts)[1][:-1] // n_bytes))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-text offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def find_words(texts: pa.Array, word_byte_table: bytes = _NOT_SPACE) -> Words:
    """Tokenise texts into maximal runs of word bytes and hash them after ASCII lowercasing."""
    data, offsets = flatten_bytes(texts)
    lowered = data.tobytes().lower()
    is_word_byte = np.frombuffer(lowered.translate(word_byte_table), bool)
    is_continuation = np.zeros(len(data) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=is_continuation[1:-1])
    is_continuation[offsets] = False
    starts = np.flatnonzero(is_word_byte > is_continuation[:-1])
    ends = np.flatnonzero(is_word_byte > is_continuation[1:]) + 1
    hashes = _hash_ranges(lowered, starts, ends)
    return Words(lowered, hashes, starts, ends, starts.searchsorted(offsets))


def find_plain_words(texts: pa.Array) -> Words:
    """Tokenise texts into Unicode alphanumeric runs and hash them case-insensitively."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]", " ")
    return find_words(pc.utf8_lower(cleaned), _ALPHANUMERIC)


def find_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles in order, with per-text offsets.

    A text with fewer than ``width`` words forms a single shingle; a text with no words has none.
    """
    n_words = np.diff(words.offsets)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], width - 1), 0)
    hashes = padded.copy()
    for shift in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes[:-shift] += padded[shift:]
    sizes = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(sizes))
    return mix64(hashes[concat_ranges(starts, sizes)]), sizes_to_offsets(sizes)


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges in 8-byte blocks; most words fit in a single block."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    sizes = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    hashes += sizes.view(np.uint64)
    long_words = np.flatnonzero(sizes > 8)
    n_tail_blocks = (sizes[long_words] - 1) >> 3
    ids = np.repeat(long_words, n_tail_blocks)
    offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail = (
        uint64_view[starts[ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[ids] - offsets, 8)]
    )
    np.add.at(hashes, ids, mix64(mix64(tail) + offsets.view(np.uint64)))
    return hashes
