import os
import tracemalloc
from hashlib import sha256
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelfactor.llm.bpe import (
    DEFAULT_TOKENIZER,
    decode_documents,
    encode_documents,
    read_vocabulary,
)
from reelfactor.llm.corpus import read_table
from reelfactor.llm.kernels.bpe import WordSplitter, decode, encode, encode_batches
from reelfactor.llm.queries import token_digests
from tests.llm.support import (
    EDGE_CASE_DOCS,
    TextGenerator,
    to_sorted_tuples,
    create_test_df,
)
from tests.support import collect_sorted_tuples

FRAGMENTS = [
    *"'stredvmlS a1.\n\t\x1c\x85\xa0　é²٣🎬",
    "'ll",
    "'re",
    "  ",
    "<|endoftext|>",
    "<|",
]
texts = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
property_test_settings = settings(
    max_examples=600,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(DEFAULT_TOKENIZER))


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark, f"file://{tokenizer_path(DEFAULT_TOKENIZER)}")


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@property_test_settings
@given(st.lists(texts, min_size=1, max_size=6))
def test_encode_matches_reference_and_round_trips(library, vocabulary, batch):
    ids = encode(pa.array(batch, pa.string()), vocabulary, WordSplitter())
    assert ids.to_pylist() == [encode_with_reference(library, text) for text in batch]
    assert decode(ids, vocabulary).to_pylist() == batch


@property_test_settings
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=8))
def test_decode_matches_reference(library, vocabulary, ids):
    [text] = decode(pa.array([ids], pa.list_(pa.int32())), vocabulary).to_pylist()
    assert text == library.decode(ids, skip_special_tokens=False)


def test_sample_digests_match_reference(spark, sample_dir, library):
    expected = []
    for doc_id, text in collect_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = encode_with_reference(library, text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_tuples(token_digests(spark, sample_dir)) == expected


def test_edge_case_and_long_documents_round_trip(spark, library, vocabulary):
    generator = TextGenerator()
    long_texts = [
        generator.words(100_000),
        "a" * 100_001,
        generator.words(2000).replace(" ", ""),
    ]
    docs = [*enumerate(long_texts), *EDGE_CASE_DOCS]
    encoded = encode_documents(create_test_df(spark, docs), vocabulary)
    expected = [(doc_id, encode_with_reference(library, text)) for doc_id, text in docs]
    assert to_sorted_tuples(encoded.collect()) == to_sorted_tuples(expected)
    decoded = decode_documents(encoded, vocabulary).collect()
    assert to_sorted_tuples(decoded) == to_sorted_tuples(
        (doc_id, text or "") for doc_id, text in docs
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode_documents(create_test_df(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(spark, tokenizer_path("word_bpe_49k.json"))


def test_large_batch_encoding_has_bounded_peak_memory(spark):
    broadcast_stub = SimpleNamespace(value=read_vocabulary(spark))
    batch = pa.record_batch(
        {"doc_id": range(2000), "text": [TextGenerator().words(500)] * 2000}
    )
    tracemalloc.start()
    try:
        assert (
            sum(map(len, encode_batches([batch], broadcast_stub, decoded=True))) == 2000
        )
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()
