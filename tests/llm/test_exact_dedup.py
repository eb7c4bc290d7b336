"""Test chunk-based exact deduplication against grouping by full text."""

from collections import defaultdict

import pytest

from flowscope.llm import queries
from flowscope.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    split_into_chunks,
)
from tests.checks import assert_rows, final_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    make_prose,
)

ROWS = [
    *EDGE_CASE_ROWS,
    (60, EDGE_CASE_TEXTS[-1] + " "),
    (61, make_prose(500, 7) + make_prose(500, 8)),
    (62, make_prose(500, 8) + make_prose(500, 7)),
    *((100 + n, make_prose(300, 9)) for n in range(60)),
]


def ids_by_text(rows) -> dict[str, list]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return groups


def largest(ids: list) -> int | None:
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


def chunk_texts(spark, texts: list) -> list[list[str]]:
    rows = sorted(
        split_into_chunks(documents(spark, enumerate(texts)), "doc_id").collect()
    )
    return [[row.chunk for row in rows if row.doc_id == n] for n in range(len(texts))]


@pytest.mark.parametrize("fingerprint_bits", [64, 10, 1])
def test_groups_are_exact_even_if_fingerprints_collide(
    spark, as_on_a_cluster, fingerprint_bits
):
    groups = ids_by_text(ROWS).values()
    expected = [
        (n, largest(ids), len(ids), n == largest(ids)) for ids in groups for n in ids
    ]
    actual_df = find_exact_duplicates(documents(spark, ROWS), fingerprint_bits)
    assert_rows(actual_df.drop("text_sha256"), expected)


def test_keeps_one_row_per_text_with_all_columns(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(largest(ids), text) for text, ids in ids_by_text(ROWS).items()]
    assert_rows(deduplicated_df.selectExpr("doc_id", "coalesce(text, '')"), expected)


def test_chunks_concatenate_to_original_text(spark):
    assert list(map("".join, chunk_texts(spark, EDGE_CASE_TEXTS))) == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_insertion_leaves_most_chunks_unchanged(spark):
    text = make_prose(20_000, 1)
    before, after = map(set, chunk_texts(spark, [text, f"A new opening. {text}"]))
    assert len(before) > 100 and len(before & after) > 0.75 * len(before)


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_corpus_matches_sql_without_python_udfs(spark, medium_tables):
    actual_df = queries.exact_duplicate_groups(spark, medium_tables)
    assert_matches_sql(actual_df, medium_tables, queries.EXACT_COPIES_SQL)
    assert not any(
        keyword in final_plan(actual_df) for keyword in ("Python", "Arrow", "Pandas")
    )
