"""Vectorised byte-level BPE encoding and decoding."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from tokenizers.pre_tokenizers import ByteLevel

from reelfactor.llm.kernels.texts import (
    flatten_bytes,
    sizes_to_offsets,
    owners,
    concat_ranges,
    chunk_by_bytes,
    to_binary,
)

NO_MERGE = np.iinfo(np.int32).max

# Contraction suffixes that form a single word with the preceding apostrophe.
_CONTRACTIONS = [b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"]
_UNKNOWN, _LETTER, _NUMBER, _SPACE, _OTHER = range(5)

# Each distinct word is encoded once per chunk, but a chunk needs about 30x its size in memory.
# Merges are applied to cache-sized batches of words.
_CHUNK_BYTES = 1 << 20
_WORDS_PER_CHUNK = 1 << 14


@dataclass(frozen=True)
class Vocabulary:
    """Array-backed BPE vocabulary. A token pair's key is ``left * len(token_bytes) + right``."""

    byte_tokens: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_tokens: np.ndarray
    token_bytes: pa.Array
    special_tokens: dict[bytes, int]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up merge ranks by binary search. ``pair_keys`` ends with an upper-bound sentinel."""
        keys = left.astype(np.int64) * len(self.token_bytes) + right
        encoded_keys = pa.array(keys).dictionary_encode()
        keys = encoded_keys.dictionary.to_numpy()
        indices = self.pair_keys.searchsorted(keys)
        ranks = np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], NO_MERGE
        )
        return ranks.take(encoded_keys.indices.to_numpy())


def encode_batches(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, decoded: bool
) -> Iterator[pa.RecordBatch]:
    """Encode each text as ``token_ids``, optionally adding the round-tripped ``decoded`` text."""
    splitter = WordSplitter()
    for chunk in chunk_by_bytes(batches, "text", _CHUNK_BYTES):
        ids = encode(chunk["text"], shared.value, splitter)
        columns = {"doc_id": chunk["doc_id"], "token_ids": ids}
        if decoded:
            columns["decoded"] = decode(ids, shared.value)
        yield pa.record_batch(columns)


def decode_batches(
    batches: Iterable[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Decode each row's ``token_ids`` into ``text``."""
    for batch in batches:
        texts = decode(batch["token_ids"], shared.value)
        yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})


def encode(
    texts: pa.Array, vocabulary: Vocabulary, splitter: "WordSplitter"
) -> pa.Array:
    """Encode each text as a list of token ids."""
    data, offsets = flatten_bytes(texts)
    starts, ends, special_ids = _find_special_tokens(
        data, offsets, vocabulary.special_tokens
    )
    is_boundary = splitter.word_bounds(data, np.concatenate([offsets, starts, ends]))
    is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False
    word_offsets = np.flatnonzero(is_boundary)

    words = to_binary(data, word_offsets).dictionary_encode()
    unique_words = words.dictionary
    word_indices = words.indices.to_numpy().copy()
    token_lists = [
        apply_bpe_merges(
            *flatten_bytes(unique_words.slice(start, _WORDS_PER_CHUNK)), vocabulary
        )
        for start in range(0, len(unique_words), _WORDS_PER_CHUNK)
    ]
    token_lists.append(
        _to_list_array(special_ids.astype(np.int32), np.arange(len(starts) + 1))
    )
    word_indices[word_offsets.searchsorted(starts)] = len(unique_words) + np.arange(
        len(starts)
    )
    tokens = pa.concat_arrays(token_lists).take(word_indices)
    return _to_list_array(
        tokens.values, tokens.offsets.to_numpy()[word_offsets.searchsorted(offsets)]
    )


def apply_bpe_merges(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> pa.Array:
    """Apply BPE merges to non-empty words stored in a flat array and return their token ids.

    Each iteration merges all occurrences of the lowest-ranked pair in every word. Only pairs
    adjacent to a merge are looked up again, and fully merged words are removed from the array.
    """
    symbols = vocabulary.byte_tokens[data]
    sizes = np.diff(offsets)
    positions = np.arange(len(data), dtype=np.int32)
    ranks = vocabulary.ranks(symbols, np.roll(symbols, -1))
    is_word_start = np.zeros(len(data), bool)
    is_word_start[offsets[:-1]] = True
    ranks[offsets[1:] - 1] = NO_MERGE
    result = np.full(len(data), -1, np.int32)

    while len(symbols):
        word_offsets = sizes_to_offsets(sizes)
        word_indices = owners(word_offsets)
        min_ranks = np.full(len(sizes), NO_MERGE, np.int32)
        np.minimum.at(min_ranks, word_indices, ranks)
        target_ranks = min_ranks[word_indices]
        is_active = target_ranks != NO_MERGE
        finished = np.flatnonzero(~is_active)
        result[positions[finished]] = symbols[finished]

        merges = _drop_overlapping_merges(
            np.flatnonzero(is_active & (ranks == target_ranks))
        )
        symbols[merges] = vocabulary.merged_tokens[ranks[merges]]
        ranks[merges] = -1
        ranks[merges[~is_word_start[positions[merges]]] - 1] = -1
        is_active[merges + 1] = False
        sizes = (sizes - np.bincount(word_indices[merges], minlength=len(sizes)))[
            min_ranks != NO_MERGE
        ]
        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        positions = positions[active]
        ranks = ranks[active]

        stale = np.flatnonzero(ranks < 0)
        next_indices = np.where(stale + 1 < len(symbols), stale + 1, 0)
        new_ranks = vocabulary.ranks(symbols[stale], symbols[next_indices])
        ranks[stale] = np.where(
            is_word_start[positions[next_indices]], NO_MERGE, new_ranks
        )

    token_positions = np.flatnonzero(result >= 0)
    return _to_list_array(
        result[token_positions], token_positions.searchsorted(offsets)
    )


def decode(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode lists of token ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    is_unknown = (flat_ids < 0) | (flat_ids >= len(vocabulary.token_bytes))
    data, offsets = flatten_bytes(
        vocabulary.token_bytes.take(pa.array(flat_ids, mask=is_unknown))
    )
    texts = to_binary(
        data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
    )
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])


class WordSplitter:
    """Vectorised word splitter that matches the byte-level pre-tokenizer.

    A word is a contraction, a run of whitespace, or a run of one character class (letters, numbers
    or other) with an optional leading space.
    """

    def __init__(self) -> None:
        self._pre_tokenizer = ByteLevel(add_prefix_space=False)
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self._kinds[:128] = [self._kind(chr(code_point)) for code_point in range(128)]

    def word_bounds(self, data: np.ndarray, split_offsets: np.ndarray) -> np.ndarray:
        """Return a word boundary mask over byte offsets. No word spans any of ``split_offsets``."""
        is_split = np.zeros(len(data) + 3, bool)
        is_split[split_offsets] = True
        char_classes = self._byte_kinds(data)
        is_boundary = is_split[: len(data) + 1].copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        # The last whitespace character before a word prefixes it if it is a space, else splits off.
        is_space = char_classes == _SPACE
        last_spaces = np.flatnonzero(
            (is_space[:-1] > is_space[1:]) > is_split[1 : len(data)]
        )
        is_boundary[last_spaces + 1] = data[last_spaces] != ord(" ")
        for _ in range(2):
            last_spaces -= (data[last_spaces] & 0xC0) == 0x80
        is_boundary[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[~is_split[matches + offset]]
                matches = matches[data[matches + offset] == letter]
            is_boundary[matches + 1] = False
            is_boundary[matches + 1 + len(suffix)] = True
        return is_boundary

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        char_classes = np.frombuffer(
            bytearray(data).translate(self._kinds[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data > 127)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        for code_point in np.unique(code_points[self._kinds[code_points] == _UNKNOWN]):
            self._kinds[code_point] = self._kind(chr(code_point))
        char_classes[non_ascii] = np.repeat(
            self._kinds[code_points], 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
        )
        return char_classes

    def _kind(self, character: str) -> int:
        """Classify a character using the pre-tokenizer, as Python's Unicode version may differ."""
        for char_class, example in (_LETTER, "a"), (_NUMBER, "1"), (_SPACE, "\t"):
            if len(self._pre_tokenizer.pre_tokenize_str(example + character)) == 1:
                return char_class
        return _OTHER


def _find_special_tokens(
    data: np.ndarray, offsets: np.ndarray, token_to_id: dict[bytes, int]
) -> np.ndarray:
    """Return the start offsets, end offsets and ids of special tokens, using the longest match."""
    spans = []
    if token_to_id:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(token_to_id, key=len, reverse=True)))
        )
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            matches = pattern.finditer(data.data, start, end)
            spans += [
                (*match.span(), token_to_id[bytes(match[0])]) for match in matches
            ]
    return np.array(spans, np.int64).reshape(-1, 3).T


def _drop_overlapping_merges(merges: np.ndarray) -> np.ndarray:
    """Resolve overlapping merges, as in ``aaaa``, by keeping every other pair from the left."""
    is_adjacent = np.diff(merges, prepend=-2) == 1
    if not is_adjacent.any():
        return merges
    run_start = np.maximum.accumulate(np.where(is_adjacent, 0, merges))
    return merges[((merges - run_start) & 1) == 0]


def _to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
