"""Score toxicity by compression distance.

One zstandard dictionary is trained on toxic texts and one on non-toxic texts. Each text window is
compressed with both. The score is based on the windows that the toxic dictionary compresses better
by a calibrated margin.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, crc32, xxhash64

from reelfactor.llm.corpus import bounded_sample, valid_utf8_text
from reelfactor.llm.kernels.compression import CompressionModel, fit_model

MIN_TOXIC_SCORE = 0.3


def is_held_out() -> Column:
    """Return whether ``doc_id`` falls in the deterministic 25% holdout set."""
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % 4
    return bucket.eqNullSafe(2)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_texts: int = 8000, max_bytes: int = 12 << 20
) -> CompressionModel:
    """Fit the model on a labelled sample, limited to ``max_texts`` and ``max_bytes`` per class.

    ``labels`` has columns ``doc_id`` and ``toxic``. Labels other than 0 and 1 are ignored, and a
    document with both is treated as toxic. If either class has no examples, every text gets the
    same score: the smoothed fraction of toxic labels, which is 0.05 when there are no labels.
    """
    valid_labels = labels.filter(col("toxic").isin(0, 1) & col("doc_id").isNotNull())
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    samples = []
    for label in 0, 1:
        sampled = (
            valid_labels.filter(col("toxic") == label)
            .orderBy(xxhash64("doc_id"))
            .limit(max_texts)
        )
        texts = docs.join(broadcast(sampled), "doc_id", "left_semi").select(
            valid_utf8_text()
        )
        samples.append(
            bounded_sample(texts, max_texts, max_bytes)["text"].combine_chunks()
        )
    is_toxic = np.repeat([False, True], list(map(len, samples)))
    toxic_prior = (class_counts.get(1, 0) + 0.05) / (sum(class_counts.values()) + 1)
    return fit_model(pa.concat_arrays(samples), is_toxic, toxic_prior)


def toxicity_score(model: CompressionModel) -> Column:
    """Return a column with the probability that a row's full ``text`` is toxic.

    The score depends only on the text, so null ids, duplicate rows and other columns have no
    effect. A null or empty text gets the same score as any text with no toxic windows.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return model.scores(batches)

    return score(valid_utf8_text())


def drop_toxic(
    docs: DataFrame, model: CompressionModel, min_toxic_score: float = MIN_TOXIC_SCORE
) -> DataFrame:
    """Keep documents that score below ``min_toxic_score``, preserving all columns."""
    return docs.filter(toxicity_score(model) < min_toxic_score)
