"""Pipeline that filters, deduplicates, decontaminates and tokenises raw documents for training.

Each stage takes the previous stage's output and the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns. Rows with null ids,
null or empty text, or extra columns pass through; duplicate rows are reduced to one; and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, size, struct, when

from reelfactor.llm.bpe import encode_documents, read_vocabulary
from reelfactor.llm.corpus import read_table, materialise
from reelfactor.llm.decontamination import drop_contaminated
from reelfactor.llm.line_dedup import remove_repeated_lines
from reelfactor.llm.minhash_dedup import drop_near_duplicates
from reelfactor.llm.toxicity import drop_toxic, fit_toxicity_model, is_held_out

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 2 MiB unless the session already sets a limit.

    Spark defaults to 10,000 rows per batch, and each task holds several copies off-heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, 2 << 20)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the training labels and drop the documents it flags."""
    _limit_arrow_batch_size(spark)
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, fit_toxicity_model(docs, train_labels))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, recompute ``n_chars`` and drop documents left blank as a result."""
    metadata = struct("*").withField("text", lit("")).alias("doc")
    deduplicated = remove_repeated_lines(docs.select("doc_id", "text", metadata))
    is_modified = col("n_lines_removed") > 0
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", when(is_modified, length("text")).otherwise(doc.n_chars)
        )
    filtered = deduplicated.filter(~is_modified | col("text").rlike(r"\S"))
    return filtered.select(doc.alias("doc")).select("doc.*")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% five-word shingle overlap)."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    _limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and the SHA-256 of its decoded text."""
    _limit_arrow_batch_size(spark)
    return encode_documents(docs, read_vocabulary(spark), decoded=True).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("minhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_items),
    ("bpe_encoding", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    had_batch_limit = spark.conf.get(ARROW_BATCH_BYTES, None) is not None
    try:
        for _, stage in STAGES:
            docs = materialise(stage(spark, docs, sf_dir))
    finally:
        if not had_batch_limit:
            spark.conf.unset(ARROW_BATCH_BYTES)
    return docs
