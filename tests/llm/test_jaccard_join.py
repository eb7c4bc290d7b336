"""Test the grouped prefix join against an all-pairs comparison of shingle sets."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from flowscope.llm import jaccard_join, queries
from flowscope.llm.jaccard_join import JaccardJoin
from tests.checks import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, assert_matches_sql, documents, make_words


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def similar_pairs(sets: list[frozenset], threshold: float) -> list[tuple[int, int]]:
    def are_similar(a: frozenset, b: frozenset) -> bool:
        overlap = len(a & b)
        return 0 < overlap >= Fraction(str(threshold)) * (len(a) + len(b) - overlap)

    return [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if are_similar(sets[i], sets[j])
    ]


def expected_components(
    rows: list, threshold: float = 0.75, width: int = 5
) -> list[tuple]:
    sets = [shingles(text, width) for _, text in rows]
    components = [{n} for n in range(len(rows))]
    for i, j in similar_pairs(sets, threshold):
        merged = components[i] | components[j]
        for member in merged:
            components[member] = merged
    min_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingle_set), min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, sets, min_ids)
    ]


def make_near_duplicate_rows() -> list[tuple]:
    """Build clusters near the threshold, a long transitive chain, and texts dominated by one passage."""
    rng = random.Random(0)
    texts = []
    for cluster in range(4):
        for _ in range(40):
            variant = make_words(30 + 40 * cluster, cluster)[rng.randrange(8) :]
            for _ in range(rng.randrange(5)):
                variant[rng.randrange(len(variant))] = rng.choice("abc")
            texts.append(variant)
    texts += [make_words(400, 10)[start : start + 44] for start in range(0, 200, 5)]
    texts += [make_words(40, 11) + make_words(1 + n % 12, 100 + n) for n in range(50)]
    texts += [make_words(length, 12) for length in (7, 8)] + [
        make_words(length, 13) for length in (78, 103)
    ]
    rng.shuffle(texts)
    return [(100 + n, " ".join(text)) for n, text in enumerate(texts)]


@pytest.mark.parametrize(("threshold", "width"), [(0.75, 5), (0.9, 2)])
def test_components_match_brute_force(spark, threshold, width):
    rows = EDGE_CASE_ROWS + make_near_duplicate_rows()
    join = JaccardJoin(
        documents(spark, rows), threshold=threshold, width=width, block_bytes=50_000
    )
    assert_rows(join.components(), expected_components(rows, threshold, width))


def test_finds_all_edges_with_small_stripes_and_no_broadcasts(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_LABELS_PER_STRIPE", 5)
    rows = make_near_duplicate_rows()
    join = JaccardJoin(documents(spark, rows))
    set_id_by_doc = dict(join.membership().collect())
    pairs = similar_pairs([shingles(text, 5) for _, text in rows], 0.75)
    expected = {
        tuple(sorted(set_id_by_doc[rows[n][0]] for n in pair)) for pair in pairs
    }
    edges_df = join.links().selectExpr("least(a, b)", "greatest(a, b)")
    assert_rows(edges_df, [(a, b) for a, b in expected if a != b])
    assert_rows(join.components(), expected_components(rows))


def test_overlapping_clusters_form_components_without_pairwise_comparison(
    spark, monkeypatch
):
    shared_prefix = make_words(88, 1)
    bases = 150 * [shared_prefix + make_words(16, 2)] + 120 * [
        shared_prefix + make_words(16, 3)
    ]
    rows = [(n, " ".join([*base, f"own{n}"])) for n, base in enumerate(bases)]
    original_group_pairs = JaccardJoin._group_pairs
    pair_counts = []

    def group_pairs_spy(join, sets_df):
        pair_counts.append(original_group_pairs(join, sets_df).count())
        return original_group_pairs(join, sets_df)

    monkeypatch.setattr(JaccardJoin, "_group_pairs", group_pairs_spy)
    actual_df = JaccardJoin(documents(spark, rows)).components()
    assert_rows(actual_df.groupBy("component_id").count(), [(0, 150), (150, 120)])
    assert pair_counts == [0]


def test_keeps_one_row_per_component_with_all_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = JaccardJoin(docs_df).deduplicated()
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        row for row in EDGE_CASE_ROWS if row[0] not in (6, 50) and row != (None, "one")
    }
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().count() == 0


def test_corpus_matches_sql(spark, medium_tables):
    actual_df = queries.near_duplicate_groups(spark, medium_tables)
    assert_matches_sql(actual_df, medium_tables, queries.NEAR_COPIES_SQL)
