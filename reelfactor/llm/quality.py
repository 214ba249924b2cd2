"""Score text quality with weak supervision (data programming; Ratner et al., 2016).

Overlapping labelling functions vote on every document. Expectation-maximisation estimates their
accuracy from their agreement, and the posteriors train a linear scorer on hashed features.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reelfactor.llm.corpus import bounded_sample, valid_utf8_text
from reelfactor.llm.kernels.weak_labels import (
    QualityModel,
    count_patterns,
    fit_label_model,
    fit_scorer,
)

MIN_QUALITY_SCORE = 0.5


def fit_quality_model(
    docs: DataFrame, max_texts: int = 8000, max_bytes: int = 16 << 20
) -> QualityModel:
    """Fit the label model on all documents, and the scorer on a sample of them.

    Votes are aggregated into counts for at most 3^9 patterns. The sample is limited to
    ``max_texts`` distinct texts and ``max_bytes`` bytes. Empty input produces a model that assigns
    0.5 to every text containing words.
    """
    texts = docs.select(valid_utf8_text())
    counts = (
        texts.mapInArrow(count_patterns, "pattern bigint, n_texts bigint")
        .groupBy("pattern")
        .agg(F.sum("n_texts").alias("n_texts"))
        .toArrow()
        .sort_by("pattern")
    )
    label_model = fit_label_model(
        counts["pattern"].to_numpy(), counts["n_texts"].to_numpy()
    )
    return fit_scorer(
        bounded_sample(texts, max_texts, max_bytes)["text"].combine_chunks(),
        label_model,
    )


def quality_score(model: QualityModel) -> Column:
    """Return a column with the probability that a row's full ``text`` is high-quality prose.

    The score depends only on the text, so null ids, duplicate rows and other columns have no
    effect. A text that is null or has no words scores 0.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return model.scores(batches)

    return score(valid_utf8_text())


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_good_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep documents that score at least ``min_good_score``, preserving all columns."""
    return docs.filter(quality_score(model) >= min_good_score)
