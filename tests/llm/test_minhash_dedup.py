from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelfactor.llm.corpus import read_table
from reelfactor.llm.kernels.minhash import sign_texts
from reelfactor.llm.minhash_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from reelfactor.llm.queries import near_duplicate_groups
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    TextGenerator,
    find_connected_components,
    to_sorted_tuples,
    min_non_null_id,
    create_test_df,
)
from tests.support import collect_sorted_tuples


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(docs, width, threshold_pct):
    shingle_sets = [shingles(text, width) for _, text in docs]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if 100 * min(len(x), len(y)) >= threshold_pct * max(len(x), len(y), 1)
        and 100 * len(x & y) >= threshold_pct * len(x | y)
    ]
    for i, component in find_connected_components(range(len(docs)), edges).items():
        canonical_id = min_non_null_id(docs[member][0] for member in component)
        yield docs[i][0], len(shingle_sets[i]), canonical_id, docs[i][0] == canonical_id


def test_groups_match_brute_force_on_sample_data(spark, sample_dir):
    docs = collect_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_tuples(near_duplicate_groups(spark, sample_dir)) == sorted(
        brute_force_dedup(docs, 3, 85)
    )


def test_skewed_groups_chains_and_edge_cases_match_brute_force_with_small_blocks(spark):
    text_gen = TextGenerator()
    original = text_gen.words(150)
    long_text = text_gen.words(60_000)
    chain = [text_gen.words(150)]
    for _ in range(12):
        chain.append(text_gen.edited(chain[-1], 3))
    numbers = [str(n) for n in range(22)]
    texts = (
        [original] * 100
        + [text_gen.edited(original, 1 + i % 6) for i in range(120)]
        + chain
    )
    texts += [
        long_text,
        text_gen.edited(long_text, 50),
        " ".join(numbers),
        " ".join(numbers[:19]),
    ]
    texts += [" ".join(numbers[4:]), "Two\tWORDS", "two words\n"]
    texts += ["É", "é", "a\xa0b", "a b", "a\x00"]
    text_gen.random.shuffle(texts)
    docs = [*enumerate(texts), *EDGE_CASE_DOCS]
    groups_df = find_near_duplicates(
        create_test_df(spark, docs), MinHashConfig(3, 0.85, block_texts=16)
    )
    assert to_sorted_tuples(groups_df.collect()) == to_sorted_tuples(
        brute_force_dedup(docs, 3, 85)
    )


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text_gen = TextGenerator()
    text = text_gen.words(200)
    docs = [(2, text), (1, text_gen.edited(text, 1)), (None, text), *EDGE_CASE_DOCS]
    expected = [(*doc, *CONFLICTING_COLUMNS) for doc in {docs[1], *EDGE_CASE_DOCS}]
    deduplicated_df = drop_near_duplicates(create_test_df(spark, docs))
    assert to_sorted_tuples(deduplicated_df.collect()) == to_sorted_tuples(expected)


def test_half_key_collision_rate_matches_theoretical_probability():
    text_gen = TextGenerator(n_words=50_000)
    prefixes = [text_gen.words(160) for _ in range(500)]
    texts = [f"{prefix} {text_gen.words(20)}" for prefix in prefixes for _ in range(2)]
    signatures = pa.Table.from_batches(
        sign_texts([pa.record_batch({"text": texts})], 1, 20, 4, 0)
    )
    half_keys = np.array(signatures["halves"].to_pylist())
    collisions = half_keys[::2] == half_keys[1::2]
    assert collisions.mean() == pytest.approx(0.8**4, abs=0.02)
    assert collisions.sum(axis=1).var() == pytest.approx(
        20 * 0.8**4 * (1 - 0.8**4), rel=0.2
    )
    assert (
        MinHashConfig().miss_probability(0.85)
        < 1e-5
        < MinHashConfig().miss_probability(0.8)
        < 1e-3
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(create_test_df(spark, [])).collect() == []
