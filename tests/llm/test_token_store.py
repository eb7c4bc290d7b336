"""Test Re-Pair range extraction and compare the token store with the tokenizers library."""

import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flowscope.llm import queries, token_store
from flowscope.llm.re_pair import compress
from flowscope.llm.text_encoder import TextEncoder
from tests.checks import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents

deterministic_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return queries.get_tokenizer_path("byte_bpe_50k.json")


def expected_documents(rows: list, tokenizer_file: str) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return row[0] is not None, row[0] or 0, zlib.crc32((row[1] or "").encode())

    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = sorted(rows, key=sort_key)
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), offset, ids in zip(rows, offsets, encoded)
    ]


@deterministic_settings
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=40),
    st.integers(1, 30),
    st.sampled_from([(4, 0), (4, 3), (4, 100), (65_435, 100), (70_000, 100)]),
    st.data(),
)
def test_grammar_extracts_original_ids_for_any_range(phrase, repeats, limits, data):
    ids = np.array(phrase * repeats)
    grammar = compress(ids, *limits)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert len(grammar.rules) <= limits[1]
    assert grammar.extract(0, len(ids)).tolist() == ids.tolist()
    assert grammar.extract(start, stop).tolist() == ids[start:stop].tolist()


def test_repeated_sequences_compress_to_nested_rules():
    ids = np.tile(np.random.default_rng(0).integers(0, 50_000, 200), 500)
    grammar = compress(ids, 50_000, 15_000)
    assert len(grammar.sequence) + grammar.rules.size < len(ids) / 20
    assert grammar.lengths.max() >= 32


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_splitting_preserves_token_ids(name):
    definition = Path(queries.get_tokenizer_path(name)).read_text("utf-8")
    tokenizer = Tokenizer.from_str(definition)
    encoder = TextEncoder(definition)
    pieces = [*"  \n\tasZé1'.@[\x1c\x7f\x85\xa0 　中", "the", "'ll", "<|endoftext|>"]

    @deterministic_settings
    @given(
        st.lists(
            st.lists(st.sampled_from(pieces), max_size=30).map("".join), min_size=1
        )
    )
    def assert_matches_tokenizer(texts: list[str]) -> None:
        offsets, ids = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected

    assert_matches_tokenizer()


def test_edge_case_rows_and_ranges_round_trip(
    spark, tmp_path, tokenizer_file, as_on_a_cluster
):
    path = str(tmp_path)
    docs = documents(spark, EDGE_CASE_ROWS)
    token_store.write_token_store(docs, path, tokenizer_file, 2, shard_bytes=500)
    expected = expected_documents(EDGE_CASE_ROWS, tokenizer_file)
    assert_rows(token_store.read_documents(spark, path), expected)
    stream = b"".join(row[-1] for row in expected)
    for start, stop in [(3, 3), (5, 9_001), (100_001, 100_002), (200_000, 10**12)]:
        parts = sorted(token_store.read_range(spark, path, start, stop).collect())
        assert (
            b"".join(part.token_ids for part in parts) == stream[4 * start : 4 * stop]
        )


def test_empty_input_produces_empty_store(spark, tmp_path, tokenizer_file):
    token_store.write_token_store(
        documents(spark, []), str(tmp_path), tokenizer_file, 2
    )
    assert token_store.read_documents(spark, str(tmp_path)).count() == 0


def test_stored_tokens_match_reference_tokenizer(spark, small_tables, tokenizer_file):
    rows = (
        queries.read_corpus_table(spark, small_tables)
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_documents(rows, tokenizer_file)
    ]
    assert_rows(queries.stored_tokens(spark, small_tables), expected)
