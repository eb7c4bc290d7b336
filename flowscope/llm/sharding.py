"""A seeded shuffle of a whole corpus into equal shards, in two passes."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, to_json, xxhash64

from flowscope.functions.draws import random_key
from flowscope.llm.corpus import pack_with_doc_key
from flowscope.llm.repeats import with_occurrence_number
from flowscope.operators.joins import measure_table_bytes
from flowscope.operators.ordering import with_offsets
from flowscope.sources.scratch import write_new_parquet

# Keeps a cluster busy on a small corpus. It is fixed so that the order depends on no setting.
_MIN_BUCKETS = 256


def shuffle_into_shards(
    docs: DataFrame, shard_count: int, *, seed: int = 0, bucket_bytes: int = 32 * 2**20
) -> DataFrame:
    """Every row of ``docs`` with its ``shard``, and its ``slot`` there, gapless from 0.

    The first pass scatters the rows by a seeded hash into buckets of about ``bucket_bytes``. The
    second shuffles each bucket in memory. The buckets end to end are a uniform permutation, which
    is cut into shards whose row counts differ by one at most. The result depends only on the rows
    and the arguments, so a retried task reproduces it.

    Null, empty and very long values are carried as they are, and an empty table stays empty.
    Copies of a text and wholly repeated rows scatter like any others, and each gets a slot. Input
    columns named ``shard`` or ``slot`` are replaced.
    """
    if shard_count < 1 or bucket_bytes < 1:
        raise ValueError("shard_count and bucket_bytes must be positive")
    docs = docs.drop("shard", "slot")
    bucket_count = max(measure_table_bytes(docs) // bucket_bytes + 1, _MIN_BUCKETS)
    digest = xxhash64(
        "doc_key", isnull("doc.text"), to_json(col("doc").dropFields("text"))
    )
    digested = pack_with_doc_key(docs).select(digest.alias("digest"), "doc")
    bucket = f"{random_key('digest, occurrence', seed)} % {bucket_count} AS bucket"
    scattered = with_occurrence_number(digested, "doc.doc_id", "digest").selectExpr(
        "*", bucket
    )
    starts = with_offsets(
        scattered.groupBy("bucket").count(), ["bucket"], "count", "start"
    )
    row_count = starts.selectExpr("coalesce(sum(count), 0)").first()[0]
    per_shard, longer_shards = divmod(row_count, shard_count)
    shards = np.arange(shard_count)
    shard_starts = shards * per_shard + np.minimum(shards, longer_shards)

    schema = scattered.selectExpr(
        "doc", "int(NULL) AS shard", "bigint(NULL) AS slot"
    ).schema
    buckets = scattered.groupBy("bucket").cogroup(starts.groupBy("bucket"))
    placed = buckets.applyInArrow(partial(_shuffle_bucket, seed, shard_starts), schema)
    return placed.select("doc.*", "shard", "slot")


def write_shards(
    docs: DataFrame, path: str, shard_count: int, **options: int
) -> DataFrame:
    """Write :func:`shuffle_into_shards` to a new ``path``, a folder per shard, and read it back."""
    placed = shuffle_into_shards(docs, shard_count, **options)
    return write_new_parquet(
        placed.sortWithinPartitions("shard", "slot"), path, "shard"
    )


def fisher_yates(count: int, generator: np.random.Generator) -> list[int]:
    """A uniform permutation of ``range(count)``."""
    order = list(range(count))
    for place, other in enumerate(generator.integers(np.arange(count), count).tolist()):
        order[place], order[other] = order[other], order[place]
    return order


def _shuffle_bucket(
    seed: int, shard_starts: np.ndarray, rows: pa.Table, start: pa.Table
) -> pa.Table:
    (bucket,) = start.to_pylist()
    # Rows leave a shuffle in any order, so they are put into a fixed one before they are permuted.
    fixed = np.lexsort((rows["occurrence"].to_numpy(), rows["digest"].to_numpy()))
    permutation = fisher_yates(
        len(rows), np.random.default_rng([seed % 2**64, bucket["bucket"]])
    )
    positions = bucket["start"] + np.arange(len(rows))
    shards = np.searchsorted(shard_starts, positions, side="right") - 1
    return pa.table(
        {
            "doc": rows["doc"].take(fixed[permutation]),
            "shard": shards.astype(np.int32),
            "slot": positions - shard_starts[shards],
        }
    )
