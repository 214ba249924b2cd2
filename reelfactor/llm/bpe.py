"""Byte-level BPE encoding and decoding of documents."""

import json
import os
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelfactor.llm.corpus import valid_utf8_text
from reelfactor.llm.kernels.bpe import (
    NO_MERGE,
    Vocabulary,
    decode_batches,
    encode_batches,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Maximum vocabulary size, which limits the broadcast to about 100 MB.
MAX_TOKENS = 1 << 21

# Bytes that map to their own code point in a vocabulary file; the rest map to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids`` and optionally the ``decoded`` text.

    Token ids match the tokenizers library: no tokens are added, nothing is truncated, and special
    token strings in the text are encoded as those tokens. Rows are processed independently, so null
    ids and duplicates are preserved. Null or empty text yields no tokens, and invalid UTF-8 is
    replaced with U+FFFD. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = "doc_id bigint, token_ids array<int>" + (
        ", decoded string" if decoded else ""
    )
    texts = docs.select(col("doc_id").cast("bigint"), valid_utf8_text())
    return texts.mapInArrow(
        partial(encode_batches, shared=broadcast_vocab, decoded=decoded), schema
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, including special tokens, and return ``doc_id`` and ``text``.

    A null array is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    ids = encoded.select(
        col("doc_id").cast("bigint"), col("token_ids").cast("array<int>")
    )
    return ids.mapInArrow(
        partial(decode_batches, shared=broadcast_vocab), "doc_id bigint, text string"
    )


def read_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Read a byte-level BPE tokenizer from the tokenizers library's JSON format.

    ``path`` is a URL that Spark can read or a local file on the driver. It defaults to
    ``byte_bpe_50k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if "://" in path:
        return _build_vocabulary(
            json.loads(spark.read.text(path, wholetext=True).first().value)
        )
    with open(path, encoding="utf-8") as file:
        return _build_vocabulary(json.load(file))


def _build_vocabulary(tokenizer: dict) -> Vocabulary:
    _validate_byte_level_bpe(tokenizer)
    vocab = tokenizer["model"]["vocab"]
    merges = tokenizer["model"]["merges"]
    special_tokens = {
        token["content"].encode(): token["id"] for token in tokenizer["added_tokens"]
    }
    n_tokens = max([*vocab.values(), *special_tokens.values()]) + 1
    if max(n_tokens, len(merges)) > MAX_TOKENS:
        raise ValueError(
            f"a vocabulary may have at most {MAX_TOKENS} tokens and merges"
        )

    non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    id_to_bytes = {token_id: content for content, token_id in special_tokens.items()}
    for token, token_id in vocab.items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))

    pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
    keys = np.array(
        [vocab[left] * n_tokens + vocab[right] for left, right in pairs], np.int64
    )
    ranks = np.argsort(keys)
    return Vocabulary(
        byte_tokens=np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        ),
        pair_keys=np.append(keys[ranks], n_tokens**2),
        pair_ranks=np.append(ranks, NO_MERGE).astype(np.int32),
        merged_tokens=np.array(
            [vocab[left + right] for left, right in pairs], np.int32
        ),
        token_bytes=pa.array(map(id_to_bytes.get, range(n_tokens)), pa.large_binary()),
        special_tokens=special_tokens,
    )


def _validate_byte_level_bpe(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = "single_word", "lstrip", "rstrip"
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or tokenizer["normalizer"]
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
