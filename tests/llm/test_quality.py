import numpy as np
import pytest

from reelfactor.llm.corpus import read_table
from reelfactor.llm.kernels.weak_labels import (
    ABSTAIN,
    GOOD,
    LABELLER_THRESHOLDS,
    fit_label_model,
)
from reelfactor.llm.quality import drop_low_quality, fit_quality_model, quality_score
from reelfactor.llm.queries import quality_scores
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    TextGenerator,
    to_sorted_tuples,
    create_test_df,
)
from tests.support import collect_sorted_tuples


def test_label_model_recovers_labeller_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    shape = (40_000, len(LABELLER_THRESHOLDS))
    accuracies = np.linspace(0.55, 0.95, len(LABELLER_THRESHOLDS))
    true_labels = rng.random((shape[0], 1)) < 0.7
    votes = np.where(
        rng.random(shape) < 0.3,
        ABSTAIN,
        true_labels == (rng.random(shape) < accuracies),
    )
    patterns = votes @ 3 ** np.arange(len(LABELLER_THRESHOLDS))
    model = fit_label_model(*np.unique(patterns, return_counts=True))
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.015)
    assert model.shares[GOOD] == pytest.approx(0.7, abs=0.015)

    majority_preds = 2 * (votes == GOOD).sum(axis=1) >= (votes != ABSTAIN).sum(axis=1)
    model_preds = model.chance_of_good(patterns) >= 0.5
    assert (model_preds == true_labels[:, 0]).mean() > (
        majority_preds == true_labels[:, 0]
    ).mean() + 0.03


def test_scores_agree_with_unseen_manual_labels(spark, sample_dir):
    predictions = dict(
        collect_sorted_tuples(quality_scores(spark, sample_dir), "doc_id", "kept")
    )
    labels = collect_sorted_tuples(
        read_table(spark, sample_dir, "labels"), "doc_id", "quality"
    )
    for label in 0, 1:
        assert (
            np.mean(
                [
                    predictions[doc_id] == label
                    for doc_id, quality in labels
                    if quality == label
                ]
            )
            > 0.95
        )


def test_drops_only_corrupted_and_blank_documents_and_preserves_columns(spark):
    text_gen = TextGenerator()
    # Synthetic test data, deliberately corrupted.
    corruptions = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} " * 5,
        "{}#$%".format,
    ]
    corrupted_texts = [
        " ".join(map(corruptions[i % 3], text_gen.words(80).split())) for i in range(45)
    ]
    clean_docs = [
        *enumerate([text_gen.words(80) for _ in range(200)] + [text_gen.words(100_000)])
    ]
    clean_docs += [(None, clean_docs[0][1]), clean_docs[1]]
    docs_df = create_test_df(
        spark,
        [
            *clean_docs,
            *enumerate(corrupted_texts, 300),
            (400, None),
            (401, ""),
            (402, " \n"),
        ],
    )
    filtered_df = drop_low_quality(
        docs_df, fit_quality_model(docs_df.union(create_test_df(spark, EDGE_CASE_DOCS)))
    )
    assert to_sorted_tuples(filtered_df.collect()) == to_sorted_tuples(
        (*doc, *CONFLICTING_COLUMNS) for doc in clean_docs
    )


def test_model_fitted_on_empty_input_is_neutral(spark):
    model = fit_quality_model(create_test_df(spark, []))
    scores = (
        create_test_df(spark, EDGE_CASE_DOCS).select(quality_score(model)).collect()
    )
    assert {score for (score,) in scores} == {0, 0.5}
    assert drop_low_quality(create_test_df(spark, []), model).collect() == []
