from hashlib import sha256

import pyarrow as pa

import corpus_pipeline
from reelfactor.llm.bpe import decode_documents, read_vocabulary
from reelfactor.llm.corpus import SCHEMAS, materialise
from reelfactor.sources.tables import table_path
from tests.llm.support import (
    EDGE_CASE_DOCS,
    TextGenerator,
    to_sorted_tuples,
    create_test_df,
)
from tests.llm.test_toxicity import generate_toxic_text
from tests.support import session_settings


def write_tables(spark, data_dir, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            table_path(data_dir, name)
        )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    text_gen = TextGenerator()
    texts = {
        i: text_gen.words(100) if i % 5 else generate_toxic_text(text_gen, 100)
        for i in range(200)
    }
    benchmark_text = text_gen.words(30)
    texts |= {201: texts[1], 202: f"{texts[2]}\nbut also a line of its own"}
    texts |= {
        203: texts[3].replace(" ", "\n", 40),
        204: f"{text_gen.words(50)} {benchmark_text}",
    }
    labels = [(i, 1, int(i % 5 == 0)) for i in range(200)]
    data_dir = write_tables(
        spark, tmp_path, labels=labels, benchmark=[(0, benchmark_text)]
    )

    rows = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in [*texts.items(), *EDGE_CASE_DOCS]
    ]
    docs_df, removed_by_stage = create_test_df(spark, rows, SCHEMAS["documents"]), {}
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialise(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        removed_df = docs_df.select("doc_id").exceptAll(filtered_df.select("doc_id"))
        docs_df, removed_by_stage[name] = filtered_df, sorted(
            row.doc_id for row in removed_df.collect()
        )
    assert removed_by_stage == {
        "toxicity": list(range(0, 200, 5)),
        "line_dedup": [201],
        "minhash_near_dedup": [203, 9004],
        "benchmark_decontamination": [204],
    }
    [shortened] = docs_df.filter("doc_id = 202").collect()
    assert (shortened.text, shortened.n_chars) == ("but also a line of its own", 26)

    tokens_df = encode(spark, docs_df, data_dir)
    expected = [(row.doc_id, row.text or "") for row in docs_df.collect()]
    decoded = decode_documents(tokens_df, read_vocabulary(spark)).collect()
    assert to_sorted_tuples(decoded) == to_sorted_tuples(expected)
    expected_digests = [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in expected
    ]
    actual_digests = tokens_df.select("doc_id", "decoded_sha256").collect()
    assert to_sorted_tuples(actual_digests) == to_sorted_tuples(expected_digests)


def test_line_dedup_fully_removes_near_duplicates_with_every_line_edited(
    spark, tmp_path
):
    # The documents and their near-duplicates are synthetic test data.
    text_gen, texts = TextGenerator(), {}
    for doc_id in range(10):
        lines = [text_gen.words(40) for _ in range(6)]
        texts[doc_id] = "\n".join(lines)
        texts[100 + doc_id] = "\n".join(
            text_gen.edited(line, 1 + i % 2) for i, line in enumerate(lines)
        )
    stage = dict(corpus_pipeline.STAGES)["line_dedup"]
    deduplicated_df = stage(
        spark, create_test_df(spark, list(texts.items())), str(tmp_path)
    )
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == {
        i: texts[i] for i in range(10)
    }


def test_empty_input_returns_no_tokens(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_uses_small_arrow_batches_unless_session_sets_limit(spark, tmp_path):
    docs_df = spark.range(90, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('a', 100000) text"
    )

    def measure_max_batch_bytes():
        corpus_pipeline.as_tokens(spark, docs_df, str(tmp_path))
        batch_sizes_df = docs_df.mapInArrow(
            lambda batches: (
                pa.record_batch({"n": [batch.nbytes]}) for batch in batches
            ),
            "n long",
        )
        return max(row.n for row in batch_sizes_df.collect())

    with session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}):
        assert measure_max_batch_bytes() > 8 << 20
    assert measure_max_batch_bytes() < 3 << 20
