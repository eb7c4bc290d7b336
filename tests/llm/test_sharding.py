"""The two-pass shuffle preserves all rows, balances shards, and is uniform and deterministic."""

import zlib
from collections import Counter

import numpy as np
import pytest

from flowscope.llm import queries
from flowscope.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from flowscope.session import settings
from tests.checks import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def assert_balanced_contiguous_shards(rows: list, shard_count: int) -> None:
    per_shard, extra = divmod(len(rows), shard_count)
    expected = [
        (s, slot) for s in range(shard_count) for slot in range(per_shard + (s < extra))
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.mark.parametrize("shard_count", [3, 100])
def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path, shard_count):
    docs = documents(spark, EDGE_CASE_ROWS)
    written = write_shards(
        docs.selectExpr("*", "'old' AS slot"), f"{tmp_path}/s", shard_count
    )
    assert_rows(written.drop("shard", "slot"), docs.collect())
    assert_balanced_contiguous_shards(
        written.select("shard", "slot").collect(), shard_count
    )


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    docs = spark.range(3_000).selectExpr(
        "id % 2500 AS doc_id", "'a copy' AS text", "id AS place"
    )

    def get_order(df, seed: int) -> list[int]:
        sharded = shuffle_into_shards(df, 7, seed=seed).select("shard", "slot", "place")
        return [position for *_, position in sorted(sharded.collect())]

    baseline = get_order(docs, 1)
    with settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        assert get_order(docs.orderBy(docs.place.desc()), 1) == baseline
    assert sorted(baseline) == list(range(3_000))
    assert abs(np.corrcoef(baseline, range(3_000))[0, 1]) < 0.07
    assert abs(np.corrcoef(baseline, get_order(docs, 2))[0, 1]) < 0.07


def test_all_permutations_are_equally_likely():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(24_000))
    assert len(counts) == 24 and all(880 < count < 1_120 for count in counts.values())


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), f"{tmp_path}/s", 3).count() == 0


def test_shard_manifest_covers_every_document(spark, small_tables):
    manifest = queries.shuffled_shards(spark, small_tables)
    texts = (
        queries.read_corpus_table(spark, small_tables)
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (n, len(text.encode()) + 8, zlib.crc32(text.encode())) for n, text in texts
    ]
    assert_rows(manifest.select("doc_id", "size", "text_crc32"), expected)
    assert_balanced_contiguous_shards(manifest.collect(), 24)
