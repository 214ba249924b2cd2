import numpy as np
import pytest

from reelfactor.llm.embedding_dedup import find_embedding_duplicates, plan_hash_tables
from tests.llm.support import (
    find_connected_components,
    to_sorted_tuples,
    min_non_null_id,
    create_test_df,
)

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_dedup(rows):
    vectors = {
        n: np.array(row[1] or [], np.float32).astype(float)
        for n, row in enumerate(rows)
    }
    norms = {
        n: np.linalg.norm(v)
        for n, v in vectors.items()
        if np.isfinite(v).all() and v.any()
    }
    edges = [
        (a, b)
        for a in norms
        for b in norms
        if a != b
        and len(vectors[a]) == len(vectors[b])
        and vectors[a] @ vectors[b] / (norms[a] * norms[b]) >= 0.9
    ]
    degrees = np.bincount([a for a, _ in edges], minlength=len(rows)).tolist()
    for n, component in find_connected_components(range(len(rows)), edges).items():
        canonical_id = min_non_null_id(rows[member][0] for member in component)
        yield rows[n][0], degrees[n], canonical_id, rows[n][0] == canonical_id


def test_clusters_chains_and_duplicates_match_brute_force_with_small_tiles(spark):
    rng = np.random.default_rng(0)
    centroid = rng.normal(size=32)
    vectors = [*rng.normal(size=(200, 32)), *(centroid + rng.normal(0, 0.2, (80, 32)))]
    vectors += [centroid] * 150 + [3 * centroid]
    vectors += [np.pad([np.cos(n / 3), np.sin(n / 3)], (0, 30)) for n in range(9)]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), np.array(vectors).tolist()))
    actual_df = find_embedding_duplicates(
        create_test_df(spark, rows, SCHEMA), recall=1 - 1e-6, block_size=32
    )
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(
        brute_force_dedup(rows)
    )


def test_edge_case_vectors_match_brute_force(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1.0, 0.0, 0.0, 0.0]),
        (21, [9.0, 3.0, 3.0, 1.0]),
        (22, [9.0, -3.0, -3.0, -1.01]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        (30, [1e38, -0.0]),
        (31, [1e-44, 0.0]),
        (None, [-1.0, 0.0]),
    ]
    rows += [(40, [0.0, 1.0]), (40, [0.0, 1.0]), (None, None)]
    actual_df = find_embedding_duplicates(create_test_df(spark, rows, SCHEMA))
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(
        brute_force_dedup(rows)
    )


@pytest.mark.parametrize("n_vectors", [100, 10**5, 10**8])
def test_lsh_recall_at_threshold_holds_across_dataset_sizes(n_vectors):
    pairs, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(1000, 64, 2)))
    x, orthogonal = pairs[..., 0], pairs[..., 1]
    hash_keys = plan_hash_tables(n_vectors, min_cosine=0.9, recall=0.999).keys
    assert (hash_keys(x) == hash_keys(0.9 * x + 0.19**0.5 * orthogonal)).any(
        axis=1
    ).mean() > 0.99
    assert (hash_keys(x) == hash_keys(orthogonal)).mean() * n_vectors < 4096


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(create_test_df(spark, [], SCHEMA)).collect() == []
