"""Binary text classification by comparing compressed sizes under two zstandard dictionaries.

A discriminative word saves only a byte or two, which is lost in the noise of random matches. Texts
are therefore encoded first: each word becomes two 8-byte hash codes, one for the word and one for
its stem. Codes match fully or not at all, and each dictionary hit saves about five bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from reelfactor.llm.kernels.logistic import fit_dense, sigmoid
from reelfactor.llm.kernels.texts import (
    find_plain_words,
    sizes_to_offsets,
    owners,
    concat_ranges,
    chunk_bounds,
)

WINDOW_WORDS = 32
STEM_BYTES = 4
DICTIONARY_CODES = 8192

# Zero padding per window, in words. Without it zstandard stores barely compressible windows raw.
_PADDING_WORDS = 2

# Feature selection: the minimum frequency ratio between the classes, the minimum G statistic, and
# the number of selected codes at which a text counts as covered.
_MIN_RATIO = 8
_MIN_SURPRISE = 16
_CODES_PER_TEXT = 6

# Cap on a code's term frequency within one text.
_MAX_OCCURRENCES = 4

_N_FOLDS = 10
_THRESHOLDS = range(1, 13)


@dataclass(frozen=True)
class CompressionModel:
    """Per-class dictionaries, a threshold on bytes saved per window, and logistic weights."""

    ordinary: bytes
    toxic: bytes
    threshold: int
    weights: np.ndarray

    def scores(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield the probability that each text is toxic, one array per batch."""
        compressors = _build_compressor(self.ordinary), _build_compressor(self.toxic)
        for texts in batches:
            features = _build_features(
                *_compression_savings(texts, *compressors), self.threshold
            )
            yield pa.array(sigmoid(features @ self.weights))


def fit_model(
    texts: pa.Array, is_toxic: np.ndarray, toxic_rate: float
) -> CompressionModel:
    """Train both dictionaries and calibrate the model on out-of-fold compression savings.

    ``toxic_rate`` is the fraction of toxic texts in the population the sample was drawn from.
    """
    folds = np.argsort(np.argsort(is_toxic, kind="stable")) % _N_FOLDS
    term_counts = _DocumentTermCounts(texts, is_toxic)
    fold_results = []
    for fold in range(_N_FOLDS):
        compressors = map(_build_compressor, term_counts.dictionaries(folds != fold))
        fold_results.append(
            _compression_savings(texts.filter(folds == fold), *compressors)
        )
    savings, n_windows = map(np.concatenate, zip(*fold_results))

    class_rates = np.array([1 - toxic_rate, toxic_rate])
    labels = is_toxic[np.argsort(folds, kind="stable")].astype(np.int64)
    weights = (
        class_rates * len(labels) / np.maximum(np.bincount(labels, minlength=2), 1)
    )[labels]
    prior = np.array([np.log(class_rates[1] / class_rates[0]), 0, 0])
    fits = {
        threshold: fit_dense(
            _build_features(savings, n_windows, threshold), labels, weights, prior
        )
        for threshold in _THRESHOLDS
    }
    best_threshold = min(fits, key=lambda threshold: fits[threshold].loss)
    dictionaries = term_counts.dictionaries(np.ones(len(texts), bool))
    return CompressionModel(*dictionaries, best_threshold, fits[best_threshold].weights)


class _DocumentTermCounts:
    """Sparse document-term counts for the codes that occur in at least two texts."""

    def __init__(self, texts: pa.Array, is_toxic: np.ndarray) -> None:
        codes = np.concatenate(
            [np.empty(0, np.uint64), *(terms for terms, _ in _codes(texts))]
        )
        codes.sort()
        is_duplicate = np.append(False, codes[1:] == codes[:-1])
        self._codes = codes[1:][is_duplicate[1:] > is_duplicate[:-1]]
        self._is_toxic = is_toxic
        del codes

        doc_term_ids, self._mentions = [], []
        for terms, counts in _codes(texts):
            term_ids = self._codes.searchsorted(terms)
            in_vocab = term_ids < self._codes.searchsorted(terms, side="right")
            doc_term_ids.append(term_ids[in_vocab].astype(np.int32))
            self._mentions.append(
                np.minimum(counts[in_vocab], _MAX_OCCURRENCES).astype(np.uint8)
            )
        self._offsets = sizes_to_offsets(np.array(list(map(len, doc_term_ids)), int))
        self._held = np.concatenate([np.empty(0, np.int32), *doc_term_ids])

    def dictionaries(self, train_mask: np.ndarray) -> tuple[bytes, bytes]:
        """Build the ordinary and toxic dictionaries from the texts selected by ``train_mask``."""
        counts = np.zeros((2, len(self._codes)), np.int32)
        for doc_id in np.flatnonzero(train_mask):
            term_ids = self._held[self._offsets[doc_id] : self._offsets[doc_id + 1]]
            counts[int(self._is_toxic[doc_id])][term_ids] += self._mentions[doc_id]
        ordinary = train_mask & ~self._is_toxic
        toxic = train_mask & self._is_toxic
        return self._typical(ordinary, *counts), self._typical(toxic, *counts[::-1])

    def _typical(
        self, texts: np.ndarray, target: np.ndarray, other: np.ndarray
    ) -> bytes:
        """Select the target class's most discriminative codes by greedily covering its texts.

        The coverage limit excludes the many incidental words of a heavily duplicated text.
        """
        prior = (target.sum() + 1) / (target.sum() + other.sum() + 2)
        total = np.maximum(target + other, 1)
        g_stat = 2 * target * np.log(np.maximum(target, 1) / (total * prior))
        g_stat += 2 * other * np.log(np.maximum(other, 1) / (total * (1 - prior)))
        eligible = (g_stat >= _MIN_SURPRISE) & (
            target / prior >= _MIN_RATIO * other / (1 - prior)
        )
        entries = np.flatnonzero(eligible[self._held])
        entries = entries[np.argsort(self._held[entries])]
        terms = self._held[entries]
        docs = self._offsets.searchsorted(entries, side="right") - 1
        remaining_quota = texts * _CODES_PER_TEXT
        selected = []
        for term_id in np.flatnonzero(eligible)[
            np.argsort(-g_stat[eligible], kind="stable")
        ]:
            postings = docs[
                slice(*terms.searchsorted(np.int32([term_id, term_id + 1])))
            ]
            if np.count_nonzero(remaining_quota[postings] > 0) > 1:
                remaining_quota[postings] -= 1
                selected.append(term_id)
        return self._codes[selected[:DICTIONARY_CODES]].tobytes()


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as one padded row of codes per window; return the rows and per-text offsets."""
    words = find_plain_words(texts)
    n_words = np.diff(words.offsets)
    offsets = sizes_to_offsets(-(-n_words // WINDOW_WORDS))
    indices = concat_ranges(offsets[:-1] * WINDOW_WORDS, n_words)
    indices = 2 * (indices + indices // WINDOW_WORDS * _PADDING_WORDS)
    windows = np.zeros((offsets[-1], 2 * (WINDOW_WORDS + _PADDING_WORDS)), np.uint64)
    windows.put(indices, words.hashes)
    windows.put(indices + 1, words.stems(STEM_BYTES))
    return windows, offsets


def _codes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct codes and their counts."""
    for start, end in chunk_bounds(texts):
        windows, offsets = _windows(texts[start:end])
        for rows in np.split(windows, offsets[1:-1]):
            yield np.unique(rows[rows != 0], return_counts=True)


def _build_compressor(codes: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor, padding both ends of its dictionary so zstandard indexes every code."""
    params = zstandard.ZstdCompressionParameters.from_level(
        3, min_match=6, write_content_size=False, write_dict_id=False
    )
    content = bytes(16) + codes + bytes(16)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compression_savings(
    texts: pa.Array, ordinary: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor
) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes saved per window by ``toxic`` over ``ordinary``, and per-text window counts."""
    savings, n_windows = [], []
    for start, end in chunk_bounds(texts):
        windows, offsets = _windows(texts[start:end])
        rows = map(bytes, windows)
        savings += (
            len(ordinary.compress(row)) - len(toxic.compress(row)) for row in rows
        )
        n_windows += np.diff(offsets).tolist()
    return np.array(savings, int), np.array(n_windows, int)


def _build_features(
    savings: np.ndarray, n_windows: np.ndarray, threshold: int
) -> np.ndarray:
    """Build per-text features: an intercept, and ``log1p`` of the total and mean window savings.

    Savings below ``threshold`` are treated as zero.
    """
    thresholded = savings * (savings >= threshold)
    total = np.bincount(
        owners(sizes_to_offsets(n_windows)), thresholded, len(n_windows)
    )
    mean = total / np.maximum(n_windows, 1)
    return np.column_stack([np.ones(len(total)), np.log1p(total), np.log1p(mean)])
