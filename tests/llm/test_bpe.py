"""Test the recursive BPE encoder against tiktoken and check that decoding round-trips exactly."""

import hashlib
from contextlib import closing

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from flowscope.llm import bpe, bpe_codec, queries, word_cache
from tests.checks import assert_rows, final_plan
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_prose


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.read_vocabulary(queries.get_tokenizer_path("byte_bpe_50k.tiktoken"))


def library_encoder(vocabulary: bpe.Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, vocabulary):
    reference_encode = library_encoder(vocabulary)
    encoded_df = bpe.encode(documents(spark, EDGE_CASE_ROWS), vocabulary)
    assert_rows(encoded_df, [(n, reference_encode(text)) for n, text in EDGE_CASE_ROWS])
    decoded_df = bpe.decode(encoded_df, vocabulary)
    assert_rows(decoded_df, [(n, (text or "").encode()) for n, text in EDGE_CASE_ROWS])


def test_equal_ranks_merge_left_to_right_for_any_word_length():
    merged_tokens = [b"aa", b"ab", b"ba", b"aaa", b"bab", b"aaaa", b"abab", b"bbbb"]
    small_vocab = bpe.Vocabulary([bytes([byte]) for byte in range(256)] + merged_tokens)
    reference_encode = library_encoder(small_vocab)
    with closing(bpe_codec.BpeCodec(small_vocab.tokens, small_vocab.pattern)) as codec:

        @settings(max_examples=40, deadline=None, database=None, derandomize=True)
        @given(
            st.lists(
                st.text("ab é\n") | st.text("ab", min_size=120, max_size=140),
                min_size=1,
            )
        )
        def assert_matches_tiktoken(texts: list[str]) -> None:
            texts = [*texts, "bbbb"]
            assert codec.encode(pa.array(texts)).to_pylist() == list(
                map(reference_encode, texts)
            )

        assert_matches_tiktoken()


def test_cache_eviction_and_query_batching_preserve_results(vocabulary, monkeypatch):
    monkeypatch.setattr(word_cache, "_MAX_BYTES", 5_000)
    monkeypatch.setattr(bpe_codec, "_QUERY_ROWS", 200)
    reference_encode = library_encoder(vocabulary)
    with closing(bpe_codec.BpeCodec(vocabulary.tokens, vocabulary.pattern)) as codec:
        for text in (make_prose(length, 1) for length in (100, 50, 300, 400)):
            token_ids = codec.encode(pa.array([text]))
            assert token_ids.to_pylist() == [reference_encode(text)]
            assert codec.decode(token_ids).to_pylist() == [text.encode()]
        with pytest.raises(ValueError, match="from the vocabulary"):
            codec.decode(pa.array([b"\xff" * 4]))


def test_handles_empty_input_and_null_token_ids(spark, vocabulary):
    assert bpe.encode_and_decode(documents(spark, []), vocabulary).count() == 0
    null_tokens_df = spark.createDataFrame(
        [(1, None)], "doc_id BIGINT, token_ids BINARY"
    )
    assert_rows(bpe.decode(null_tokens_df, vocabulary), [(1, b"")])


def test_corpus_matches_tiktoken_without_shuffle(spark, small_tables, vocabulary):
    reference_encode = library_encoder(vocabulary)
    expected = []
    for row in queries.read_corpus_table(spark, small_tables).collect():
        token_ids = reference_encode(row.text)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (token_ids, row.text.encode())
        )
        expected.append((row.doc_id, len(token_ids) // 4, *digests))
    actual_df = queries.bpe_round_trip(spark, small_tables)
    assert_rows(actual_df, expected)
    assert "Exchange" not in final_plan(actual_df)
