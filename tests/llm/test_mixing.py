"""Test water-filling against hand-computed allocations, and seeded sampling against its targets."""

from collections import Counter, defaultdict

import pytest

from flowscope.llm import queries
from flowscope.llm.mixing import Mixture, assign_round_robin_weights
from tests.checks import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_prose

SOURCE_COLUMN_DDL = ", source STRING"


def make_corpus(spark, **document_counts: int):
    """Build a corpus with the given number of ten-word documents per source."""
    sources = [
        source for source, count in document_counts.items() for _ in range(count)
    ]
    return documents(
        spark,
        [(n, make_prose(10, n), source) for n, source in enumerate(sources)],
        SOURCE_COLUMN_DDL,
    )


def weights(spark, **source_weights: float):
    return spark.createDataFrame(
        list(source_weights.items()), "source STRING, weight DOUBLE"
    )


def count_sampled_by_source(plan_df) -> list[tuple]:
    return sorted(
        map(tuple, plan_df.groupBy("source_size", "target").sum("taken").collect())
    )


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = [None, "\U0001f310", "～", "b", "B", "", "b"]
    docs_df = documents(
        spark, [(1, "x", source) for source in sources], SOURCE_COLUMN_DDL
    )
    expected = [
        ("", 1.0),
        ("B", 2.0),
        ("b", 3.0),
        ("～", 1.0),
        ("\U0001f310", 2.0),
        (None, 3.0),
    ]
    assert_rows(assign_round_robin_weights(docs_df, (1, 2, 3)), expected)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs_df = make_corpus(spark, tiny=1, small=7, large=40, larger=50, unweighted=2)
    plan_df = Mixture(
        docs_df, weights(spark, tiny=4.0, small=2.0, large=1.0, larger=3.0)
    ).plan()
    expected = [
        (10, 30, 30),
        (20, 0, 0),
        (70, 210, 210),
        (400, 190, 190),
        (500, 570, 570),
    ]
    assert count_sampled_by_source(plan_df) == expected
    copies = Counter(
        row.copies for row in plan_df.filter("source_size = 500").collect()
    )
    assert copies == {1: 43, 2: 7}


def test_budget_above_all_caps_samples_max_epochs(spark):
    mixture = Mixture(
        make_corpus(spark, a=1, b=3),
        weights(spark, a=1.0, b=0.1),
        budget=9,
        max_epochs=2,
    )
    assert count_sampled_by_source(mixture.plan()) == [(10, 20, 20), (30, 60, 60)]


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = make_corpus(spark, a=200)

    def sample_ids(df, seed: int) -> set[int]:
        mixed_df = Mixture(df, weights(spark, a=1.0), budget=0.5, seed=seed).documents()
        return {row.doc_id for row in mixed_df.collect()}

    baseline_ids = sample_ids(docs_df, 1)
    assert (
        sample_ids(docs_df.repartition(7), 1) == baseline_ids
        and len(baseline_ids) == 100
    )
    assert (
        35 < len(baseline_ids & sample_ids(docs_df, 2)) < 65
        and 35 < len(baseline_ids & set(range(100))) < 65
    )


def test_replicates_edge_case_rows_as_planned_with_all_columns(spark, as_on_a_cluster):
    rows = [
        (n, text, None if len(text or "") < 1_000 else "long")
        for n, text in EDGE_CASE_ROWS
    ]
    docs_df = documents(spark, [*rows, (99, None, "wordless")], SOURCE_COLUMN_DDL)
    mixture = queries.build_standard_mixture(docs_df)
    plan_rows = mixture.plan().collect()
    mixed_df = mixture.documents()
    word_counts = [
        (n, len((text or "").encode().split()))
        for n, text in [*EDGE_CASE_ROWS, (99, None)]
    ]
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(word_counts)
    assert [row.copies for row in plan_rows if row.doc_id in (51, 99) and row.size] == [
        3,
        3,
    ]
    planned_copies = Counter(row.doc_id for row in plan_rows for _ in range(row.copies))
    assert (
        Counter(row.doc_id for row in mixed_df.collect()) == planned_copies
        and 99 not in planned_copies
    )
    assert mixed_df.columns == docs_df.columns


def test_empty_input_returns_empty_mixture(spark):
    assert (
        queries.build_standard_mixture(documents(spark, [], SOURCE_COLUMN_DDL))
        .plan()
        .count()
        == 0
    )


def test_each_source_is_within_half_a_document_of_its_target(spark, medium_tables):
    docs_df = queries.read_corpus_table(spark, medium_tables).select("doc_id", "source")
    rows_by_source = defaultdict(list)
    for row in (
        queries.source_mixture(spark, medium_tables).join(docs_df, "doc_id").collect()
    ):
        rows_by_source[row.source].append(row)
    total_target = sum(rows[0].target for rows in rows_by_source.values())
    assert total_target == pytest.approx(
        sum(rows[0].source_size for rows in rows_by_source.values())
    )
    for rows in rows_by_source.values():
        error = sum(row.taken for row in rows) - rows[0].target
        assert abs(error) <= max(row.size for row in rows) / 2
        assert all(row.taken <= 3 * row.size for row in rows)
