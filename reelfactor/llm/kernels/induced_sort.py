"""External-memory suffix array construction by induced sorting.

This follows SA-IS (Nong et al., 2009) and also induces longest common prefix (LCP) lengths
(Bingmann, Fischer and Osipov, 2013). A suffix is *L-type* if it is greater than the next one and
*S-type* otherwise. An S-type suffix after an L-type one is a leftmost S-type (*LMS*) suffix, or
*seed*. Once the LMS suffixes are sorted recursively, an ascending pass through a priority queue
induces the L-type suffixes, and a descending pass induces the S-type ones.

All data that scales with the text is stored in memory-mapped files paged by the OS. The process
itself holds one block at a time.
"""

import io
import tempfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np

from reelfactor.kernels.arrays import run_offsets

BLOCK = 1 << 14

# Suffix start positions, and the LCP of each suffix with its predecessor.
Suffixes = tuple[np.ndarray, np.ndarray]


class SpillStorage:
    """Array storage backed by anonymous temporary files, deleted once no longer referenced.

    Data stays in memory if ``spill_dir`` is None.
    """

    def __init__(self, spill_dir: str | None) -> None:
        self._folder = spill_dir

    def file(self) -> BinaryIO:
        """Open a new spill file to append to."""
        return (
            io.BytesIO()
            if self._folder is None
            else tempfile.TemporaryFile(dir=self._folder)
        )

    def mapped(self, file: BinaryIO, dtype: np.dtype) -> np.ndarray:
        """Map the file's contents as an array."""
        if self._folder is None:
            return np.frombuffer(file.getbuffer(), dtype)
        with file:
            file.flush()
            return (
                np.asarray(np.memmap(file, dtype))
                if file.tell()
                else np.empty(0, dtype)
            )

    def zeros(self, size: int, dtype: np.dtype) -> np.ndarray:
        """Allocate a zero-filled array."""
        file = self.file()
        file.seek((int(size) + 1) * np.dtype(dtype).itemsize - 1)
        file.write(bytes(1))
        return self.mapped(file, dtype)[:size]


class SuffixQueue:
    """A disk-backed priority queue of suffix tuples, FIFO among equal keys.

    The tuple count per key is known up front, so each key has a contiguous bucket in the file.
    A push appends to a bucket, and a pop reads up to the first unfilled slot.
    """

    def __init__(
        self, capacities: np.ndarray, descending: bool, storage: SpillStorage
    ) -> None:
        starts = storage.zeros(len(capacities) + 1, capacities.dtype)
        step = -1 if descending else 1
        np.cumsum(capacities[::step], dtype=starts.dtype, out=starts[1:])
        self._free = starts[:-1][::step]
        self.positions = storage.zeros(starts[-1], starts.dtype)
        self.positions.fill(-1)
        self.common = storage.zeros(starts[-1], starts.dtype)
        self.falling = descending
        self._head, self._reach = 0, BLOCK

    def __len__(self) -> int:
        return len(self.positions) - self._head

    def push(
        self, keys: np.ndarray, positions: np.ndarray, lcp: np.ndarray | None
    ) -> None:
        """Append tuples to their buckets. Equal keys must be contiguous in the input."""
        runs = run_offsets(keys)
        run_starts = runs[:-1]
        sizes = runs[1:] - runs[:-1]
        unique_keys = keys.take(run_starts)
        next_free = self._free[unique_keys]
        self._free[unique_keys] = next_free + sizes
        slots = (next_free - run_starts).repeat(sizes) + np.arange(len(keys))
        self.positions[slots] = positions
        if lcp is not None:
            self.common[slots] = lcp

    def pop(self) -> Suffixes:
        """Pop a batch of leading tuples, stopping before any slot reserved for a later push."""
        unfilled = self.positions[self._head : self._head + self._reach] < 0
        size = int(unfilled.argmax()) or len(unfilled)
        batch = slice(self._head, self._head + size)
        self._head, self._reach = batch.stop, min(BLOCK, 4 * size + 1024)
        return self.positions[batch], self.common[batch]


def build_suffix_array(
    text: np.ndarray, n_symbols: int, storage: SpillStorage
) -> Iterator[Suffixes]:
    """Yield the suffix and LCP arrays in blocks. Symbols must be in ``[0, n_symbols)``."""
    if len(text):
        level = _RecursionLevel(text, n_symbols, storage)
        yield from level.induce(level.sorted_seeds(), with_common=True)


def blocks(size: int, backwards: bool = False) -> Iterator[slice]:
    """Iterate over slices of at most ``BLOCK`` elements covering an array of length ``size``."""
    starts = range(0, size, BLOCK)
    return (
        slice(start, min(start + BLOCK, size))
        for start in starts[:: -1 if backwards else 1]
    )


class _RecursionLevel:
    """One SA-IS recursion level. A suffix's key is twice its first symbol, plus one if S-type."""

    def __init__(self, text: np.ndarray, n_symbols: int, storage: SpillStorage) -> None:
        self._text, self._disk = text, storage
        self._index = np.int32 if max(len(text), n_symbols) < 1 << 30 else np.int64
        self._keys = storage.zeros(
            len(text), np.int16 if n_symbols < 1 << 14 else self._index
        )
        self._counts = storage.zeros(2 * n_symbols, self._index)
        self._classify()
        self._rising_counts = storage.zeros(2 * n_symbols, self._index)
        self._rising_counts[::2] = self._counts[::2]
        lms_file = storage.file()
        for block in blocks(len(text)):
            lms = self._only_seeds(
                np.arange(block.start, block.stop, dtype=self._index)
            )
            np.add.at(self._rising_counts, self._keys[lms], self._index(1))
            lms_file.write(lms)
        self._seeds = storage.mapped(lms_file, self._index)

    def sorted_seeds(self) -> Iterator[Suffixes]:
        """Yield the sorted LMS suffixes, using the suffix array of the LMS substring ranks."""
        ranks, n_ranks = self._name_seeds()
        if n_ranks < len(ranks):
            sorted_blocks = build_suffix_array(ranks, n_ranks, self._disk)
        else:
            suffix_array = self._disk.zeros(n_ranks, self._index)
            for block in blocks(n_ranks):
                suffix_array[ranks[block]] = np.arange(block.start, block.stop)
            sorted_blocks = ((suffix_array[block], 0) for block in blocks(n_ranks))

        last = len(self._text)
        for indices, reduced_lcp in sorted_blocks:
            positions = self._seeds.take(indices)
            min_lcp = self._seeds.take(indices + reduced_lcp) - positions
            previous = np.append(last, positions[:-1])
            yield positions, min_lcp + self._matching(
                previous + min_lcp, positions + min_lcp
            )
            last = positions[-1]

    def induce(
        self, lms_blocks: Iterable[Suffixes], with_common: bool
    ) -> Iterator[Suffixes]:
        """Induce the ascending order of all suffixes, as far as the LMS order determines it."""
        asc_queue = SuffixQueue(self._rising_counts, False, self._disk)
        asc_queue.push(self._keys[-1:], np.array([len(self._text) - 1]), None)
        for positions, lcp in lms_blocks:
            asc_queue.push(self._keys.take(positions), positions, lcp)
        self._drain(asc_queue, with_common)

        desc_queue = SuffixQueue(self._counts, True, self._disk)
        for positions, lcp in _iter_reversed(asc_queue, with_common):
            keys = self._keys.take(positions)
            l_type = np.flatnonzero(keys & 1 == 0)
            desc_queue.push(
                keys[l_type], positions[l_type], lcp[l_type] if with_common else None
            )
        asc_queue = positions = None
        self._drain(desc_queue, with_common)
        return _iter_reversed(desc_queue, with_common)

    def _drain(self, queue: SuffixQueue, with_common: bool) -> None:
        """Pop every suffix and push its predecessor in the text if this pass induces that type."""
        running_min = _RunningMinByKey(self._disk.zeros(len(self._counts), self._index))
        last = None
        while len(queue):
            positions, lcp = queue.pop()
            predecessors = positions - 1
            keys = self._keys.take(predecessors)
            indices = ((keys & 1 == queue.falling) & (predecessors >= 0)).nonzero()[0]
            packed = keys.take(indices) * np.int64(BLOCK) + indices
            packed.sort()
            keys = packed // BLOCK
            indices = packed & (BLOCK - 1)
            induced_lcp = None
            if with_common:
                self._mend_seams(last, positions, lcp)
                induced_lcp = running_min.advance(lcp, keys, indices) + 1
                last = positions[-1]
            queue.push(keys, predecessors.take(indices), induced_lcp)

    def _mend_seams(
        self, last: int | None, positions: np.ndarray, lcp: np.ndarray
    ) -> None:
        """Recompute LCP values in place at bucket boundaries, where they cannot be induced."""
        extended = np.concatenate(
            [positions[:1] if last is None else [last], positions]
        )
        keys = self._keys.take(extended)
        key_xor = keys[1:] ^ keys[:-1]
        lcp *= key_xor == 0
        same_symbol = (key_xor == 1).nonzero()[0]
        if len(same_symbol):
            lcp[same_symbol] = self._matching(
                extended[same_symbol], positions[same_symbol]
            )
        if last is None:
            lcp[0] = 0

    def _classify(self) -> None:
        """Compute keys and counts right to left; the end-of-text sentinel sorts first."""
        next_symbol, next_is_s_type = -1, False
        for block in blocks(len(self._text), backwards=True):
            symbols = self._text[block].astype(self._index)
            deltas = np.append(
                np.diff(symbols, append=next_symbol), 1 if next_is_s_type else -1
            )
            ties = np.flatnonzero(deltas == 0)
            runs = run_offsets(ties - np.arange(len(ties)))
            deltas[ties] = deltas[ties[runs[1:] - 1] + 1].repeat(np.diff(runs))
            keys = 2 * symbols + (deltas[:-1] > 0)
            self._keys[block] = keys
            np.add.at(self._counts, keys, self._index(1))
            next_symbol = symbols[0]
            next_is_s_type = deltas[0] > 0

    def _only_seeds(self, positions: np.ndarray) -> np.ndarray:
        s_type = self._keys.take(positions) & 1
        prev_s_type = self._keys.take(positions - 1) & 1
        return positions.compress((s_type > prev_s_type) & (positions > 0))

    def _name_seeds(self) -> tuple[np.ndarray, int]:
        """Return the dense rank of each LMS substring and the number of distinct ranks."""
        lms, end = self._seeds, len(self._text)
        lms_lookup = self._disk.zeros(end // 2 + 1, self._index)
        ranks = self._disk.zeros(len(lms), self._index)
        for block in blocks(len(lms)):
            lms_lookup[lms[block] >> 1] = np.arange(block.start, block.stop)
        lms_blocks = (
            (lms[block][self._keys[lms[block]].argsort()], None)
            for block in blocks(len(lms))
        )
        n_ranks, last, last_length = 0, end, 0
        for positions, _ in self.induce(lms_blocks, with_common=False):
            positions = self._only_seeds(positions)
            if len(positions):
                indices = lms_lookup.take(positions >> 1)
                ends = np.where(
                    indices + 1 < len(lms), lms.take(indices + 1, mode="clip"), end
                )
                lengths = ends - positions + 1
                limits = lengths * (lengths == np.append(last_length, lengths[:-1]))
                lcp = self._matching(np.append(last, positions[:-1]), positions, limits)
                n_distinct = n_ranks + np.cumsum(lcp < lengths)
                ranks[indices] = n_distinct - 1
                n_ranks = int(n_distinct[-1])
                last = positions[-1]
                last_length = lengths[-1]
        return ranks, n_ranks

    def _matching(
        self, a: np.ndarray, b: np.ndarray, caps: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LCP of the suffixes at ``a`` and ``b`` directly, up to ``caps`` if given."""
        limits = len(self._text) - np.maximum(a, b)
        if caps is not None:
            limits = np.minimum(limits, caps)
        lcp = np.zeros(len(a), self._index)
        active, offset = (limits > 0).nonzero()[0], 0
        while len(active):
            shifted = self._text[offset:]
            active = active.compress(
                shifted.take(a.take(active)) == shifted.take(b.take(active))
            )
            offset += 1
            lcp[active] = offset
            active = active.compress(limits.take(active) > offset)
        return lcp


class _RunningMinByKey:
    """Track the minimum value in a stream since each key was last queried.

    The LCP of two suffixes induced into the same bucket is one more than that of the suffixes that
    induced them, which is the minimum of the LCP values popped in between. Only values smaller
    than all later ones are retained, forming a monotonic stack.
    """

    def __init__(self, last_query_ranks: np.ndarray) -> None:
        self._last_asked = last_query_ranks
        self._top = np.array(
            [np.iinfo(last_query_ranks.dtype).max], last_query_ranks.dtype
        )
        self._ranks, self._values = np.empty(0, np.int64), self._top
        # Rank 0 is the empty suffix, which induces the last suffix of the text.
        self._n_seen = 1

    def advance(
        self, values: np.ndarray, keys: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Consume ``values`` and return the minima at ``indices`` (sorted by key, then index)."""
        runs = run_offsets(keys)
        run_starts, run_lasts = runs[:-1], runs[1:] - 1
        unique_keys = keys.take(run_starts)
        padded = np.concatenate([values, self._top])
        minima = np.empty(len(indices), values.dtype)
        minima[1:] = np.minimum.reduceat(padded, indices + 1)[:-1]
        stack_indices = self._ranks.searchsorted(
            self._last_asked.take(unique_keys), side="right"
        )
        prefix_min = np.minimum.accumulate(values).take(indices.take(run_starts))
        minima[run_starts] = np.minimum(self._values.take(stack_indices), prefix_min)
        self._last_asked[unique_keys] = self._n_seen + indices.take(run_lasts)

        suffix_min = np.minimum.accumulate(padded[::-1])[::-1]
        min_indices = (suffix_min[:-1] < suffix_min[1:]).nonzero()[0]
        n_kept = self._values.searchsorted(suffix_min[0])
        self._ranks = np.concatenate([self._ranks[:n_kept], self._n_seen + min_indices])
        self._values = np.concatenate(
            [self._values[:n_kept], values.take(min_indices), self._top]
        )
        self._n_seen += len(values)
        return minima


def _iter_reversed(queue: SuffixQueue, with_common: bool) -> Iterator[Suffixes]:
    """Yield the entries of a drained queue in reverse order, block by block."""
    for block in blocks(len(queue.positions), backwards=True):
        lcp = None
        if with_common:
            lcp = np.zeros(block.stop - block.start, queue.common.dtype)
            next_lcp = queue.common[block.start + 1 : block.stop + 1]
            lcp[len(lcp) - len(next_lcp) :] = next_lcp[::-1]
        yield queue.positions[block][::-1], lcp
