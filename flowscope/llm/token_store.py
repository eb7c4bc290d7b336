"""Storage for a corpus as one token id stream, in grammar-compressed shards with random access.

A store is a directory with two Parquet tables. Binary columns hold little-endian unsigned integers.

- ``shards``: one row per ``shard``, with its ``doc_ids``, their ``token_counts``, and its
  :class:`~flowscope.llm.re_pair.Grammar`: ``first_rule``, ``rules`` and ``sequence``
  (``symbol_bytes`` bytes per symbol), and the rules' expansion ``lengths`` (four bytes each);
- ``index``: one row per ``shard``, with its ``token_count`` and ``start`` offset in the stream.
"""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession

from flowscope.functions.columns import aliased_exprs
from flowscope.llm.arrays import (
    lengths_to_offsets,
    pack_binary_array,
    split_batches,
    slices_by_size,
)
from flowscope.llm.corpus import TEXT
from flowscope.llm.re_pair import Grammar, compress
from flowscope.llm.repeats import with_occurrence_number
from flowscope.llm.text_encoder import TextEncoder
from flowscope.operators.ordering import with_offsets
from flowscope.sources.scratch import write_new_parquet

Batches = Iterator[pa.RecordBatch]

_SHARD_SCHEMA = (
    "shard BIGINT, doc_ids ARRAY<BIGINT>, token_counts ARRAY<BIGINT>, token_count BIGINT, "
    "first_rule BIGINT, symbol_bytes BIGINT, rules BINARY, lengths BINARY, sequence BINARY"
)
_DECODE_BATCH_TOKENS = 2**17


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    shard_bytes: int = 4 * 2**20,
    max_rules: int = 15_000,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the ids in ``doc_id`` order.

    ``tokenizer_path`` is a local ``tokenizers`` file, and ``path`` must be a new directory. Each
    shard covers about ``shard_bytes`` of text and never splits a document. The default
    ``max_rules`` keeps symbols within 16 bits for a 50k vocabulary.

    A null or empty text is stored as just ``end_id``. Null ids sort first, and rows with the same
    id are ordered by the CRC-32 of their text, so they can be split across tasks. Duplicate rows
    are all stored. Other columns are ignored, and empty input produces an empty store.
    """
    definition = Path(tokenizer_path).read_text("utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    texts = docs.select(*aliased_exprs(doc_id="bigint(doc_id)", text=TEXT))
    sort_keys = ["doc_id", "checksum", "occurrence"]
    sorted_docs = (
        with_occurrence_number(texts, "doc_id", "text")
        .selectExpr("*", "crc32(binary(text)) AS checksum")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys, "text")
    )
    compress_partition = partial(
        _compress_shards, tokenizer_broadcast, end_id, shard_bytes, max_rules
    )
    shards = write_new_parquet(
        sorted_docs.mapInArrow(compress_partition, _SHARD_SCHEMA), f"{path}/shards"
    )
    shard_sizes = shards.select("shard", "token_count")
    write_new_parquet(
        with_offsets(shard_sizes, ["shard"], "token_count", "start"), f"{path}/index"
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``token_ids``.

    The ids include the end id, and are packed as little-endian unsigned 32-bit integers.
    """
    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids BINARY"
    return _read_shards_with_offsets(spark, path, "true").mapInArrow(
        _decode_documents, schema
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as one row of ``start`` and ``token_ids`` per shard.

    Only symbols that overlap the range are expanded. Positions outside the stream are ignored.
    """
    overlap_condition = (
        f"greatest(start, {int(start)}) < least(start + token_count, {int(stop)})"
    )
    shards = _read_shards_with_offsets(spark, path, overlap_condition)
    return shards.mapInArrow(
        partial(_decode_range, start, stop), "start BIGINT, token_ids BINARY"
    )


def _read_shards_with_offsets(
    spark: SparkSession, path: str, condition: str
) -> DataFrame:
    """Read shards whose index rows match ``condition``, pushing their id range down to Parquet."""
    index = (
        spark.read.parquet(f"{path}/index").filter(condition).select("shard", "start")
    )
    min_shard, max_shard = index.selectExpr(
        "coalesce(min(shard), 0)", "coalesce(max(shard), -1)"
    ).first()
    shards = spark.read.parquet(f"{path}/shards").filter(
        f"shard BETWEEN {min_shard} AND {max_shard}"
    )
    return shards.join(index, "shard")


def _compress_shards(
    shared: Broadcast, end_id: int, shard_bytes: int, max_rules: int, batches: Batches
) -> Batches:
    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    # Workers keep broadcast values between tasks, so the encoder and its word cache are reused.
    if "encoder" not in shared.value:
        shared.value["encoder"] = TextEncoder(shared.value["definition"])
    encoder = shared.value["encoder"]
    first_rule = max(encoder.id_limit, end_id + 1)
    first_shard_id = TaskContext.get().partitionId() << 32
    for shard_id, batch in enumerate(
        split_batches(batches, "text", shard_bytes), first_shard_id
    ):
        offsets, ids = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        grammar = compress(ids, first_rule, max_rules)
        row = {
            "shard": [shard_id],
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "token_counts": [np.diff(offsets).astype(np.int64) + 1],
            "token_count": [len(ids)],
            "first_rule": [first_rule],
            "symbol_bytes": [grammar.sequence.itemsize],
            "rules": [grammar.rules.tobytes()],
            "lengths": [grammar.lengths.tobytes()],
            "sequence": [grammar.sequence.tobytes()],
        }
        yield pa.record_batch(row)


def _iter_grammars(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_idx in range(len(batch)):
            (row,) = batch.slice(row_idx, 1).to_pylist()
            symbol_dtype = f"<u{row['symbol_bytes']}"
            rules = np.frombuffer(row["rules"], symbol_dtype).reshape(-1, 2)
            lengths = np.frombuffer(row["lengths"], "<u4")
            sequence = np.frombuffer(row["sequence"], symbol_dtype)
            yield row, Grammar(row["first_rule"], rules, lengths, sequence)


def _decode_documents(batches: Batches) -> Batches:
    for row, grammar in _iter_grammars(batches):
        counts = np.array(row["token_counts"], np.int64)
        offsets = lengths_to_offsets(counts)
        for span in slices_by_size(counts, _DECODE_BATCH_TOKENS):
            ids = grammar.extract(offsets[span.start], offsets[span.stop])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(row["doc_ids"][span], pa.int64()),
                    "start": row["start"] + offsets[span],
                    "n_tokens": counts[span],
                    "token_ids": pack_binary_array(
                        lengths_to_offsets(counts[span]), ids
                    ),
                }
            )


def _decode_range(start: int, stop: int, batches: Batches) -> Batches:
    for row, grammar in _iter_grammars(batches):
        local_start = max(start - row["start"], 0)
        ids = grammar.extract(local_start, min(stop - row["start"], row["token_count"]))
        yield pa.record_batch(
            {"start": [row["start"] + local_start], "token_ids": [ids.tobytes()]}
        )
