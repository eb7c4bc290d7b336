"""Row numbering, ranks, running sums and joins return correct results regardless of data skew."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from flowscope.functions.clock import build_time_ranges
from flowscope.operators.joins import SkewJoiner, attach_summary, join_lookup
from flowscope.operators.ordering import (
    with_running_match_count,
    with_running_sums,
    top_k_per_group,
    with_offsets,
    with_ordinal,
)
from flowscope.operators.ranks import ExactRanks, with_range_blocks
from flowscope.session import settings
from flowscope.sources.scratch import checkpoint
from tests.checks import assert_rows, final_plan

EDGE_CASE_IDS = [-(2**63), -5, *range(500), 10**9, 2**63 - 2, 2**63 - 1]


@pytest.fixture
def wild_ids(spark):
    shuffled = random.Random(0).sample(EDGE_CASE_IDS, len(EDGE_CASE_IDS))
    return spark.createDataFrame([(value,) for value in shuffled], "id BIGINT")


def test_ordinals_are_contiguous(wild_ids, as_on_a_cluster):
    numbered = with_ordinal(wild_ids, ["id"], start=2**40)
    assert numbered.row_count == len(EDGE_CASE_IDS)
    assert_rows(
        numbered.rows,
        [(value, n) for n, value in enumerate(EDGE_CASE_IDS, start=2**40)],
    )
    assert_rows(numbered.rows.filter("id = 499"), [(499, 2**40 + 501)])


def test_running_match_count_spans_partitions(wild_ids, as_on_a_cluster):
    ordered = checkpoint(wild_ids.orderBy("id"))
    matched, unmatched = with_running_match_count(
        ordered, "id IN (3, 4, 490)", "at", "marked"
    )
    running_counts = accumulate(value in (3, 4, 490) for value in EDGE_CASE_IDS)
    assert_rows(
        matched.union(unmatched),
        zip(EDGE_CASE_IDS, range(1, len(EDGE_CASE_IDS) + 1), map(int, running_counts)),
    )


def test_ranks_are_exact_over_full_bigint_range(wild_ids):
    ranks = ExactRanks(wild_ids.union(wild_ids), "id")
    sorted_ids = sorted(EDGE_CASE_IDS * 2)
    for rank in (1, 3, 900, 901, len(sorted_ids) - 2, len(sorted_ids)):
        assert ranks.value_at(rank) == sorted_ids[rank - 1]
    with pytest.raises(IndexError):
        ranks.value_at(len(sorted_ids) + 1)


def test_blocks_are_ordered_and_balanced(wild_ids):
    blocks = [row.block for row in sorted(with_range_blocks(wild_ids, "id").collect())]
    assert blocks == sorted(blocks)
    assert max(blocks.count(block) for block in set(blocks)) < len(blocks) / 3


def test_running_sums_span_blocks_and_skip_nulls(spark):
    rows = [("a", 0, 1, None), ("a", 1, 12, 5), ("a", 1, 13, None), ("a", 4, 40, None)]
    rows += [("a", 5, 50, -7), ("b", 5, 51, 1)]
    df = spark.createDataFrame(rows, "key STRING, block INT, at INT, value INT")
    summed = with_running_sums(df, ["key"], "at", {"so_far": "value"}, "block")
    assert_rows(
        summed.select("at", "next_at", "so_far"),
        [
            (1, 12, None),
            (12, 13, 5),
            (13, 40, 5),
            (40, 50, 5),
            (50, None, -2),
            (51, None, 1),
        ],
    )


@pytest.mark.parametrize("threshold", ["1000", "-1"])
def test_top_k_with_and_without_window_group_limit(spark, threshold):
    df = spark.range(100).selectExpr("id", "id < 2 AS rare")
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        top_k = top_k_per_group(df, ["rare"], [desc("id")], 3).select("id", "place")
        assert_rows(top_k, [(99, 1), (98, 2), (97, 3), (1, 1), (0, 2)])


@pytest.mark.parametrize("k", [3, 500])
def test_global_top_k_with_k_below_and_above_row_count(spark, as_on_a_cluster, k):
    top_k = top_k_per_group(spark.range(100), [], [desc("id")], k)
    assert_rows(top_k, [(100 - rank, rank) for rank in range(1, min(k, 100) + 1)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_on_a_cluster, how):
    df = spark.range(900).selectExpr(
        "id", "nullif(if(id % 3 < 2, id % 3, id), 5) AS key"
    )
    lookup = spark.range(0, 900, 2).selectExpr("int(id) AS key", "-id AS value")
    assert_rows(
        join_lookup(df, lookup, "key", how), df.join(lookup, "key", how).collect()
    )


def test_hot_key_is_spread_across_partitions(spark, as_on_a_cluster):
    df = spark.range(4_000).selectExpr("id", "if(id % 10 < 9, 0, id) AS key")
    joined = SkewJoiner(df, "key").shuffle_join(spark.range(4_000).toDF("key"))
    partition_sizes = joined.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 4_000 / 3


def test_only_a_small_lookup_is_broadcast(spark):
    df = spark.range(10).toDF("key")
    small = spark.range(10).selectExpr("id AS key", "'x' AS text")
    wide = spark.range(10).selectExpr(
        "id AS key", "repeat(string(id), 4000000) AS text"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in final_plan(join_lookup(df, small, "key").select("key"))
        assert "Broadcast" not in final_plan(join_lookup(df, wide, "key").select("key"))


@pytest.mark.parametrize("key", ["id", "least(id, 5)"])
def test_large_summary_uses_sort_merge_join(spark, as_on_a_cluster, key):
    df = spark.range(100).selectExpr("id", f"{key} AS key")
    plan = final_plan(attach_summary(df, df.groupBy("key").count(), ["key"]))
    assert "SortMergeJoin" in plan and "HashJoin" not in plan


def test_offsets_accumulate_across_partitions(wild_ids, as_on_a_cluster):
    df = wild_ids.selectExpr("id", "pmod(id, 7) AS size")
    offsets = accumulate((value % 7 for value in EDGE_CASE_IDS), initial=0)
    assert_rows(
        with_offsets(df, ["id"], "size", "start").drop("size"),
        zip(EDGE_CASE_IDS, offsets),
    )


def test_time_ranges_exclude_largest_gaps():
    assert build_time_ranges([9, -3, 0, 1, 3], 10) == [
        (-30, -21),
        (0, 19),
        (30, 39),
        (90, 99),
    ]
    assert build_time_ranges([9, -3, 0, 1, 3], 10, limit=2) == [(-30, 39), (90, 99)]
    assert build_time_ranges([], 10) == []
