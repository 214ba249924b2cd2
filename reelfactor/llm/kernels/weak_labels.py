"""Heuristic labelling functions for text quality, a label model, and hashed text features."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelfactor.llm.kernels.logistic import SparseRows, fit_sparse, sigmoid
from reelfactor.llm.kernels.texts import (
    find_shingles,
    find_words,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    owners,
    chunk_bounds,
    chunk_by_bytes,
)

BAD, GOOD, ABSTAIN = range(3)

# Labeller metric -> (maximum value for a GOOD vote, minimum value for a BAD vote).
LABELLER_THRESHOLDS = {
    "symbols": (0.08, 0.13),
    "capitals": (0.15, 0.4),
    "digits": (0.1, 0.3),
    "odd_words": (0.1, 0.25),
    "odd_word_length": (3.0, 4.0),
    "stutter": (0.05, 0.2),
    "echoes": (0.1, 0.25),
    "repeated_pairs": (0.35, 0.55),
    "not_prose": (0.2, 0.35),
}

N_FEATURES = 1 << 18

_SPACE, _LOWER, _UPPER, _DIGIT, _SYMBOL = range(5)
_BYTE_KINDS = np.full(256, _SYMBOL, np.uint8)
_BYTE_KINDS[[*b" \t\n\v\f\r"]] = _SPACE
_BYTE_KINDS[ord("a") : ord("z") + 1] = _BYTE_KINDS[128:] = _LOWER
_BYTE_KINDS[ord("A") : ord("Z") + 1] = _UPPER
_BYTE_KINDS[ord("0") : ord("9") + 1] = _DIGIT


@dataclass(frozen=True)
class LabelModel:
    """Class priors (``shares``) and vote likelihoods (``vote_chances[label, labeller, vote]``)."""

    shares: np.ndarray
    vote_chances: np.ndarray

    def chance_of_good(self, patterns: np.ndarray) -> np.ndarray:
        """Return P(GOOD) for each vote pattern, assuming conditionally independent labellers."""
        probs = self.vote_chances[
            :, np.arange(len(LABELLER_THRESHOLDS)), _decode_votes(patterns)
        ]
        log_joint = np.log(self.shares)[:, None] + np.log(probs).sum(axis=2)
        return sigmoid(log_joint[GOOD] - log_joint[BAD])

    def accuracies(self) -> dict[str, float]:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.shares[:, None, None] * self.vote_chances[:, :, :ABSTAIN]
        correct = joint[BAD, :, BAD] + joint[GOOD, :, GOOD]
        return dict(
            zip(LABELLER_THRESHOLDS, (correct / joint.sum(axis=(0, 2))).tolist())
        )


@dataclass(frozen=True)
class QualityModel:
    """A label model and the hashed-feature weights trained on its soft labels."""

    labels: LabelModel
    weights: np.ndarray

    def scores(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield the probability that each text is high quality. Texts without words score 0."""
        for texts in batches:
            scores = np.empty(len(texts))
            for start, end in chunk_bounds(texts):
                profile = _TextProfile(texts[start:end])
                totals = profile.per_text(self.weights[profile.features()].sum(axis=0))
                probs = sigmoid(totals / np.maximum(profile.n_words, 1))
                scores[start:end] = probs * (profile.n_words > 0)
            yield pa.array(scores)


def count_patterns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count texts per vote pattern, encoded as a base-3 integer with one digit per labeller."""
    counts = np.zeros(3 ** len(LABELLER_THRESHOLDS), np.int64)
    for chunk in chunk_by_bytes(batches, "text"):
        np.add.at(counts, _TextProfile(chunk["text"]).patterns(), 1)
    observed = np.flatnonzero(counts)
    yield pa.record_batch({"pattern": observed, "n_texts": counts[observed]})


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by expectation-maximisation (Dawid and Skene, 1979).

    No ground truth is needed. Initialisation assumes that each BAD vote divides P(GOOD) by four.
    """
    one_hot_votes = _decode_votes(patterns)[:, :, None] == np.arange(3)
    p_good = 0.25 ** one_hot_votes[:, :, BAD].sum(axis=1)
    for _ in range(500):
        expected_counts = np.stack([1 - p_good, p_good]) * counts
        n_votes = np.tensordot(expected_counts, one_hot_votes, axes=1) + 0.5
        sizes = expected_counts.sum(axis=1) + 0.5
        model = LabelModel(
            sizes / sizes.sum(), n_votes / n_votes.sum(axis=2, keepdims=True)
        )
        p_good, prev_p_good = model.chance_of_good(patterns), p_good
        if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
            break
    return model


def fit_scorer(texts: pa.Array, label_model: LabelModel) -> QualityModel:
    """Train the linear scorer, with the label model's posteriors as soft targets."""
    entries, targets = [], []
    for start, end in [(0, 0), *chunk_bounds(texts)]:
        profile = _TextProfile(texts[start:end])
        flat_indices = profile.owners * N_FEATURES + profile.features()
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, columns = np.divmod(flat_indices, N_FEATURES)
        entries.append((start + rows, columns, counts / profile.n_words[rows]))
        targets.append(label_model.chance_of_good(profile.patterns()))
    features = SparseRows(*map(np.concatenate, zip(*entries)))
    weights = fit_sparse(features, np.concatenate(targets), N_FEATURES)
    return QualityModel(label_model, weights.astype(np.float32))


class _TextProfile:
    """Word-level statistics for a batch of texts, used for labelling and feature extraction."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = words = find_words(texts)
        self._data, self._byte_offsets = flatten_bytes(texts)
        self.n_words = np.diff(words.offsets)
        self.owners = owners(words.offsets)
        self._lengths = words.ends - words.starts
        step = self._lengths > 1
        edge_positions = (
            words.starts,
            words.starts + step,
            words.ends - 1 - step,
            words.ends - 1,
        )
        self._first, self._second, self._last_but_one, self._last = (
            _BYTE_KINDS.take(self._data.take(positions)) for positions in edge_positions
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, values, len(self.n_words))

    def features(self) -> np.ndarray:
        """Return two hashed features per word: the word itself, and its shape with repeat flags."""
        shape = np.minimum(self._lengths // 4, 7)
        byte_kinds = self._first, self._second, self._last_but_one, self._last
        for feature in *byte_kinds, self._repeats(1), self._repeats(2):
            shape = shape * 5 + feature
        hashes = np.stack([self._words.hashes, mix64(shape.view(np.uint64))])
        return hashes.view(np.int64) & (N_FEATURES - 1)

    def patterns(self) -> np.ndarray:
        """Return each text's encoded vote pattern. All labellers abstain on texts without words."""
        patterns = np.zeros(len(self.n_words), np.int64)
        metrics = self._measures()
        for digit, (name, (max_good, min_bad)) in enumerate(
            LABELLER_THRESHOLDS.items()
        ):
            conditions = [
                self.n_words == 0,
                metrics[name] <= max_good,
                metrics[name] >= min_bad,
            ]
            patterns += 3**digit * np.select(conditions, [ABSTAIN, GOOD, BAD], ABSTAIN)
        return patterns

    def _measures(self) -> dict[str, np.ndarray]:
        """Compute metrics, mostly byte or word ratios, with pseudocounts to smooth short texts."""
        word_bytes = self.per_text(self._lengths)
        n_bytes = word_bytes + 20
        n_words = self.n_words + 4
        kinds = np.frombuffer(
            self._data.tobytes().translate(_BYTE_KINDS.tobytes()), np.uint8
        )

        def count_bytes(kind: int) -> np.ndarray:
            return np.diff(
                np.flatnonzero(kinds == kind).searchsorted(self._byte_offsets)
            )

        malformed = (self._last == _SYMBOL) & (self._last_but_one == _SYMBOL) | (
            self._lengths > 30
        )
        unusual_shape = (self._second > _LOWER) & (self._lengths > 2)
        repeats_previous = self._repeats(1)
        return {
            "symbols": count_bytes(_SYMBOL) / n_bytes,
            "capitals": count_bytes(_UPPER) / n_bytes,
            "digits": count_bytes(_DIGIT) / n_bytes,
            "odd_words": self.per_text(malformed) / n_words,
            "odd_word_length": np.abs(n_bytes / n_words - 6.5),
            "stutter": self.per_text(repeats_previous) / n_words,
            "echoes": self.per_text(self._repeats(2)) / n_words,
            "repeated_pairs": self._repeated_pairs() / n_words,
            "not_prose": self.per_text(malformed | unusual_shape | repeats_previous)
            / n_words,
        }

    def _repeats(self, lag: int) -> np.ndarray:
        """Flag words that equal the word ``lag`` positions earlier in the same text."""
        repeats = np.zeros(len(self.owners), bool)
        repeats[lag:] = self._words.hashes[lag:] == self._words.hashes[:-lag]
        repeats[lag:] &= self.owners[lag:] == self.owners[:-lag]
        return repeats

    def _repeated_pairs(self) -> np.ndarray:
        bigrams, offsets = find_shingles(self._words, 2)
        for start, end in pairwise(offsets.tolist()):
            bigrams[start:end].sort()
        repeated = np.zeros(len(bigrams) + 1, bool)
        repeated[1:-1] = bigrams[1:] == bigrams[:-1]
        repeated[offsets] = False
        return np.diff(sizes_to_offsets(repeated)[offsets])


def _decode_votes(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] // 3 ** np.arange(len(LABELLER_THRESHOLDS)) % 3
