import tracemalloc
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelfactor.llm.corpus import read_table
from reelfactor.llm.kernels import induced_sort
from reelfactor.llm.kernels.induced_sort import SpillStorage, build_suffix_array
from reelfactor.llm.queries import repeated_passages
from reelfactor.llm.suffix_dedup import (
    SubstringDedupConfig,
    remove_duplicate_substrings,
)
from tests.llm.support import (
    EDGE_CASE_DOCS,
    TextGenerator,
    to_sorted_tuples,
    create_test_df,
)
from tests.support import collect_sorted_tuples


def brute_force_dedup(docs, length):
    """Yield the ID, removed spans and remaining bytes of each document."""
    texts = [(text or "").encode() for _, text in docs]
    window_hashes = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(docs, texts, window_hashes):
        duplicate_mask = np.zeros(len(text), bool)
        for start in (
            i for i, window_hash in enumerate(doc_hashes) if counts[window_hash] > 1
        ):
            duplicate_mask[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        remaining = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, list(zip(boundaries[::2], boundaries[1::2])), remaining


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.text("ab\x00ÿ", max_size=9), st.integers(1, 6))),
    st.integers(1, 9),
)
def test_suffix_and_lcp_arrays_match_naive_sort(parts, block_bits):
    text = "".join(part * repeats for part, repeats in parts).encode("latin-1")
    with patch.object(induced_sort, "BLOCK", 1 << block_bits):
        blocks = list(
            build_suffix_array(np.frombuffer(text, np.uint8), 256, SpillStorage(None))
        )
    suffix_array = sorted(range(len(text) + 1), key=lambda start: text[start:])
    expected = [
        (b, len(commonprefix([text[a:], text[b:]]))) for a, b in pairwise(suffix_array)
    ]
    assert [
        pair for positions, lcp in blocks for pair in zip(positions, lcp)
    ] == expected


def test_memory_is_bounded_and_spill_files_are_cleaned_up(tmp_path):
    def measure_peak_bytes(size):
        text = np.tile(np.random.default_rng(0).integers(0, 4, size // 2, np.uint8), 2)
        tracemalloc.start()
        max_lcp = max(
            lcp.max()
            for _, lcp in build_suffix_array(text, 4, SpillStorage(str(tmp_path)))
        )
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert max_lcp == size // 2
        return peak

    with patch.object(induced_sort, "BLOCK", 1024):
        assert measure_peak_bytes(400_000) < min(
            400_000, 2 * measure_peak_bytes(25_000)
        )
    assert not list(tmp_path.iterdir())


def test_dedup_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = collect_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    sizes = [len(text.encode()) for _, text in docs]
    assert collect_sorted_tuples(repeated_passages(spark, sample_dir)) == [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for size, (doc_id, spans, remaining) in zip(sizes, brute_force_dedup(docs, 400))
    ]


@pytest.mark.parametrize(
    "layout",
    [SubstringDedupConfig(50, 8), SubstringDedupConfig(50, 16, shard_bytes=3000)],
)
def test_frequent_substrings_overlaps_and_edge_cases_match_brute_force(spark, layout):
    text_gen = TextGenerator()
    passage = text_gen.words(15)
    long_text = text_gen.words(20_000)
    digits = "".join(map(str, range(100)))
    texts = [
        f"{text_gen.words(9)} {passage} {text_gen.words(i % 9)}" for i in range(150)
    ]
    texts += [
        long_text,
        long_text[70_000:70_300],
        "z" * 50,
        "y" * 51,
        "abc" * 3000,
        "日本" * 30 + "語",
    ]
    texts += [digits[:50], f"<{digits[:50]}>", digits[60:109], digits[60:109]]
    texts += [digits[120:180], digits[120:150], digits[150:180]]
    docs = [
        *enumerate(texts),
        *EDGE_CASE_DOCS,
        *[(500, text_gen.words(30))] * 2,
        (None, passage),
    ]
    actual = remove_duplicate_substrings(create_test_df(spark, docs), layout).collect()
    actual = [
        (doc_id, list(map(tuple, spans)), bytes(remaining))
        for doc_id, spans, remaining in actual
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force_dedup(docs, 50))


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_test_df(spark, [])).collect() == []
