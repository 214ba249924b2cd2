"""Queries that run each corpus operator with production settings on a table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    lit,
    octet_length,
    sha2,
    size,
)

from reelfactor.llm.bpe import encode_documents, read_vocabulary
from reelfactor.llm.chat import format_conversations
from reelfactor.llm.corpus import read_table
from reelfactor.llm.decontamination import flag_contamination
from reelfactor.llm.embedding_dedup import find_embedding_duplicates
from reelfactor.llm.minhash_dedup import MinHashConfig, find_near_duplicates
from reelfactor.llm.quality import MIN_QUALITY_SCORE, fit_quality_model, quality_score
from reelfactor.llm.sharding import shard_documents
from reelfactor.llm.suffix_dedup import (
    SubstringDedupConfig,
    remove_duplicate_substrings,
)
from reelfactor.llm.toxicity import (
    MIN_TOXIC_SCORE,
    fit_toxicity_model,
    is_held_out,
    toxicity_score,
)
from reelfactor.sources.workspace import new_temp_path


def document_shards(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Assign documents to eight shards balanced by bytes; ``slot`` is the position in the shard."""
    docs = read_table(spark, data_dir, "documents")
    return shard_documents(docs, 8, map_dir or new_temp_path(spark)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contamination(docs, read_table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a weakly supervised model and flag the documents to keep."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", quality_score(fit_quality_model(docs)).alias("score")
    )
    return scored.withColumn("kept", col("score") >= MIN_QUALITY_SCORE)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and group near-duplicate embeddings at a cosine similarity threshold of 0.9."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(
        docs, MinHashConfig(shingle_words=3, min_similarity=0.85)
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one training text, with the spans of the assistant's messages."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels outside the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    score = toxicity_score(model).alias("score")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= MIN_TOXIC_SCORE).cast("int"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing duplicate substrings of at least 400 bytes."""
    docs = read_table(spark, data_dir, "documents")
    zero = lit(0).cast("bigint")
    n_removed = aggregate(
        "spans", zero, lambda total, span: total + span.end - span.start
    )
    return remove_duplicate_substrings(
        docs, SubstringDedupConfig(min_bytes=400)
    ).select(
        "doc_id",
        (n_removed + octet_length("kept")).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    ids = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_documents(
        docs, read_vocabulary(spark, tokenizer), decoded=True
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
