import zlib
from collections import Counter, defaultdict

import pytest

from reelfactor.cli import main
from reelfactor.llm.__main__ import JOBS
from reelfactor.llm.queries import document_shards
from reelfactor.llm.sharding import (
    read_shard_map,
    rebalance_slots,
    shard_documents,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_DOCS,
    TextGenerator,
    to_sorted_tuples,
    create_test_df,
)
from tests.support import get_executed_plan, collect_sorted_tuples


def assert_balanced_and_contiguous(rows, n_shards, position_col="position"):
    shard_sizes = Counter()
    positions_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size
        positions_by_shard[row.shard].append(row[position_col])
    expected_size = pytest.approx(shard_sizes.total() / n_shards, rel=0.02)
    assert shard_sizes == dict.fromkeys(range(n_shards), expected_size)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_sample_shards_are_balanced_and_duplicates_are_colocated(spark, sample_dir):
    shards_df = document_shards(spark, sample_dir)
    rows = shards_df.collect()
    assert_balanced_and_contiguous(rows, 8, "slot")
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {r.text_crc32 for r in rows}
    )
    assert "Python" not in get_executed_plan(shards_df)


def test_shards_stay_balanced_with_hot_key_and_edge_cases(spark, output_dir):
    text_gen = TextGenerator()
    docs = [
        (i, "much copied " * 10 if i % 2 else text_gen.words(20)) for i in range(1500)
    ] + EDGE_CASE_DOCS
    rows = shard_documents(create_test_df(spark, docs), 8, output_dir).collect()
    assert_balanced_and_contiguous(rows, 8)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded]
    assert to_sorted_tuples(row[:3] for row in rows) == to_sorted_tuples(expected)


def test_adding_shard_updates_map_and_moves_rows_only_to_new_shard(spark, tmp_path):
    text_gen = TextGenerator()
    map_dir = str(tmp_path / "map")
    docs_df = create_test_df(
        spark, [(i, text_gen.words(20)) for i in range(1500)]
    ).drop("a.b")
    before, rerun, after = (
        shard_documents(docs_df, n_shards, map_dir).collect() for n_shards in (8, 8, 9)
    )
    assert sorted(before) == sorted(rerun)
    assert_balanced_and_contiguous(after, 9)
    moved = [
        new for old, new in zip(sorted(before), sorted(after)) if old.shard != new.shard
    ]
    assert {row.shard for row in moved} == {8}
    assert [read_shard_map(spark, map_dir, version).n_shards for version in (1, 2)] == [
        8,
        9,
    ]

    written_df = write_shards(
        docs_df, read_shard_map(spark, map_dir), str(tmp_path / "shards")
    )
    assert collect_sorted_tuples(written_df, "doc_id", "shard") == sorted(
        (row.doc_id, row.shard) for row in after
    )


def test_cli_writes_shard_map_to_map_dir(spark, sample_dir, output_dir):
    main(["document-shards", "--data-dir", sample_dir, "--map-dir", output_dir], JOBS)
    assert read_shard_map(spark, output_dir).n_shards == 8


def test_reassigns_slots_of_removed_shard_to_least_loaded_shard():
    assert rebalance_slots([0, 1, 2, 2], [5, 2, 4, 1], n_shards=2, tolerance=0) == [
        0,
        1,
        1,
        0,
    ]


def test_empty_input_returns_no_rows_and_writes_complete_shard_map(spark, output_dir):
    assert shard_documents(create_test_df(spark, []), 8, output_dir).collect() == []
    assert set(read_shard_map(spark, output_dir).shards) == set(range(8))
