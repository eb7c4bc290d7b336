"""A row duplicated across a third of the input is fully preserved and spread across tasks."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from flowscope.llm import queries, token_store
from flowscope.llm.repeats import repeat_rows, with_occurrence_number
from flowscope.llm.sharding import shuffle_into_shards
from flowscope.llm.shingles import build_ordered_shingle_sets
from tests.checks import assert_rows


@pytest.fixture
def flooded(spark) -> DataFrame:
    ids = spark.range(3_000).selectExpr("if(id % 3 = 0, NULL, id) AS doc_id")
    return ids.selectExpr("doc_id", "concat_ws(' ', 'page', doc_id) AS text")


def max_partition_rows(df: DataFrame) -> int:
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, "a"), (None, "a")],
        9 * [(None, None), (1, "a"), (1, "b")] + [(1, "c"), (2, "a")],
    ],
    ids=["no rows", "no repeats", "repeats"],
)
def test_duplicate_rows_are_numbered_from_one(spark, rows):
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    expected = [
        (*row, n + 1) for row, count in Counter(rows).items() for n in range(count)
    ]
    assert_rows(with_occurrence_number(df, "doc_id", "text"), expected)


def test_large_repeat_count_is_split_across_partitions(spark, as_on_a_cluster):
    counts = [(1, 1), (2, 10_000), (3, 10_001), (None, 400_000)]
    repeated = repeat_rows(
        spark.createDataFrame(counts, "key INT, times BIGINT"), "key", "times"
    )
    assert_rows(repeated.groupBy("key").count(), counts)
    assert max_partition_rows(repeated) < 200_000


def test_duplicate_rows_are_balanced_across_shards(flooded):
    sharded = shuffle_into_shards(flooded, 5).collect()
    counts = Counter(row.shard for row in sharded if row.doc_id is None)
    assert counts.total() == 1_000 and all(
        160 < counts[shard] < 240 for shard in range(5)
    )
    assert_rows(shuffle_into_shards(flooded.repartition(7), 5), sharded)


def test_duplicate_rows_are_shingled_across_blocks(flooded, as_on_a_cluster):
    shingle_sets = build_ordered_shingle_sets(
        flooded, 5, Fraction(3, 4), block_bytes=2_000
    )
    assert max_partition_rows(shingle_sets.filter("doc_key.doc_id IS NULL")) < 500


def test_duplicate_rows_are_encoded_across_shards(
    spark, flooded, tmp_path, as_on_a_cluster
):
    tokenizer_file = queries.get_tokenizer_path("byte_bpe_50k.json")
    token_store.write_token_store(flooded, str(tmp_path), tokenizer_file, end_id=2)
    shards = spark.read.parquet(f"{tmp_path}/shards").select("doc_ids").collect()
    duplicate_counts = [row.doc_ids.count(None) for row in shards]
    assert sum(duplicate_counts) == 1_000 and max(duplicate_counts) < 900
