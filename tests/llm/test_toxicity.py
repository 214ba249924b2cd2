import zlib

import numpy as np
import pytest

from reelfactor.llm.corpus import read_table
from reelfactor.llm.queries import toxicity_scores
from reelfactor.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    is_held_out,
    toxicity_score,
)
from reelfactor.sources.tables import table_path
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    TextGenerator,
    to_sorted_tuples,
    create_test_df,
)
from tests.support import collect_sorted_tuples

LABELS = "doc_id bigint, toxic int"

# Made-up insults for the tests.
INSULTS = ["gronk", "blatherer", "snudge", "wazzik", "dünkel", "mumpsim"]


def generate_toxic_text(text_gen, n_words):
    words = text_gen.words(n_words).split() + text_gen.random.choices(
        INSULTS, k=2 + n_words // 60
    )
    text_gen.random.shuffle(words)
    return " ".join(words)


def test_drops_unseen_toxic_docs_and_keeps_clean_and_edge_case_docs(spark):
    text_gen = TextGenerator()
    word_counts = [text_gen.random.randint(20, 400) for _ in range(600)]
    docs = [
        (i, text_gen.words(n) if i % 6 else generate_toxic_text(text_gen, n))
        for i, n in enumerate(word_counts)
    ]
    labels = [(i, int(i % 6 == 0)) for i in range(400)]
    labels += [
        (None, 1),
        (400, None),
        (401, 7),
        (0, 0),
        (1, 0),
        (9001, 0),
        (9004, 0),
        (777, 1),
    ]
    model = fit_toxicity_model(
        create_test_df(spark, docs + EDGE_CASE_DOCS),
        create_test_df(spark, labels, LABELS),
    )

    clean_docs = [doc for doc in docs[400:] if doc[0] % 6] + [
        (700, text_gen.words(100_000)),
        *EDGE_CASE_DOCS,
    ]
    toxic_docs = [doc for doc in docs[400:] if doc[0] % 6 == 0]
    toxic_docs += [
        (701, f"{text_gen.words(100_000)} {generate_toxic_text(text_gen, 100_000)}"),
        (702, "GRONK! Snudge…"),
    ]
    actual = drop_toxic(create_test_df(spark, clean_docs + toxic_docs), model).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (*doc, *CONFLICTING_COLUMNS) for doc in clean_docs
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = collect_sorted_tuples(toxicity_scores(spark, sample_dir))
    labels_df = read_table(spark, sample_dir, "labels")
    true_labels = dict(collect_sorted_tuples(labels_df, "doc_id", "toxic"))
    for doc_id, held_out, score, predicted in scores:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for label, min_recall in (0, 0.95), (1, 0.8):
        is_correct = [
            row[3] == label
            for row in scores
            if row[1] and true_labels.get(row[0]) == label
        ]
        assert np.mean(is_correct) >= min_recall

    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(is_held_out().cast("int"))
    )
    flipped_df.write.parquet(table_path(tmp_path, "labels"))
    docs_df = read_table(spark, sample_dir, "documents")
    docs_df.repartition(3).write.parquet(table_path(tmp_path, "documents"))
    assert collect_sorted_tuples(toxicity_scores(spark, str(tmp_path))) == scores


@pytest.mark.parametrize(
    ("docs", "labels"), [([], []), (EDGE_CASE_DOCS, [(9004, 0), (9001, 0)])]
)
def test_model_fitted_without_positive_examples_predicts_non_toxic(spark, docs, labels):
    model = fit_toxicity_model(
        create_test_df(spark, docs), create_test_df(spark, labels, LABELS)
    )
    [(score,)] = (
        create_test_df(spark, EDGE_CASE_DOCS)
        .select(toxicity_score(model))
        .distinct()
        .collect()
    )
    assert 0 < score < 0.06
    assert drop_toxic(create_test_df(spark, []), model).collect() == []
