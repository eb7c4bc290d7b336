"""Per-document word shingle sets, ordered by exact corpus frequency.

Each shingle is identified by a 64-bit hash. Counting with one row per shingle would shuffle several
times the corpus size, so documents are partitioned into blocks, and hashes into buckets by their
leading bits:

1. each block counts its shingles and emits one cell (a row of packed partial counts) per bucket;
2. each bucket sums its cells and returns the totals greater than one to the originating blocks;
3. each block sorts its documents' shingles by these totals.

A shingle that appears in every document is therefore shuffled only once per block. A cell stores
only the 32 hash bits after the bucket prefix. Hashes that collide once truncated are counted
together, which can only overestimate a frequency, and does so consistently for all documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from flowscope.functions.columns import aliased_exprs
from flowscope.llm.arrays import (
    distinct,
    pack_binary_array,
    run_starts,
    split_batches,
    unpack_binary_array,
    value_counts,
)
from flowscope.llm.corpus import DOC_KEY, TEXT
from flowscope.llm.repeats import with_occurrence_number
from flowscope.operators.joins import measure_table_bytes
from flowscope.session import task_count

_BATCH_BYTES = 4 * 2**20
_MIN_BLOCK_BYTES = 8 * 2**20
# With less text per cell, the row overhead would outweigh the packed hashes.
_TEXT_BYTES_PER_CELL = 128
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_CELL_SCHEMA = "bucket BIGINT, block BIGINT, keys BINARY, counts BINARY"
_SHINGLE_SET_SCHEMA = (
    "doc_key STRUCT<doc_id: BIGINT, text_hash: BIGINT>, occurrence BIGINT, size BIGINT, "
    "set_id BINARY, shared ARRAY<BIGINT>, typicality DOUBLE"
)


def build_ordered_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int | None
) -> DataFrame:
    """Return each row's ``doc_key``, ``occurrence`` and shingle set ``size``.

    Three more columns are null unless at least a ``threshold`` fraction of the set also occurs in
    other rows, since otherwise no row can reach that similarity. ``set_id`` is a digest of the set,
    ``shared`` lists the shingles that occur elsewhere, rarest first, and ``typicality`` is the mean
    log frequency.

    The cell count is quadratic in the block count, so if ``block_bytes`` is unset, the block size
    scales with the square root of the corpus size: 8 MB up to 0.5 TB, and about 110 MB at 100 TB.
    """
    text_bytes = measure_table_bytes(docs.select("text"))
    block_bytes = block_bytes or max(
        _MIN_BLOCK_BYTES, isqrt(text_bytes * _TEXT_BYTES_PER_CELL)
    )
    block_count = max(text_bytes // block_bytes + 1, task_count(docs.sparkSession))
    counter = _ShingleCounter(width, threshold, bucket_bits=block_count.bit_length())
    texts = docs.select(*aliased_exprs(doc_key=DOC_KEY, text=TEXT))
    block_expr = f"pmod(xxhash64(doc_key, occurrence), {block_count}) AS block"
    blocks = with_occurrence_number(
        texts, "doc_key.doc_id", "doc_key.text_hash"
    ).selectExpr("*", block_expr)
    cells = blocks.groupBy("block").applyInArrow(
        lambda rows: counter.count_block(rows), _CELL_SCHEMA
    )
    totals = cells.groupBy("bucket").applyInArrow(_sum_bucket_counts, _CELL_SCHEMA)
    cogrouped = blocks.groupBy("block").cogroup(totals.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda rows, global_counts: counter.order_block(rows, global_counts),
        _SHINGLE_SET_SCHEMA,
    )


def hash_shingles(texts: pa.StringArray, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than ``width``
    words has a single shingle, and a text with no words has none.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)
    vocabulary_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_hashes = vocabulary_hashes.take(encoded.indices.to_numpy())
    windows = _window_hashes(word_hashes, width)
    for start, stop in pairwise(words.offsets.to_pylist()):
        if stop - start >= width:
            yield distinct(windows[start : stop - width + 1])
        else:
            yield _window_hashes(word_hashes[start:stop], max(stop - start, 1))


def _window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes ^= hashes >> 29
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes


@dataclass(frozen=True)
class _ShingleCounter:
    """The two passes over a block of documents: counting shingles, then sorting by frequency."""

    width: int
    threshold: Fraction
    bucket_bits: int

    def count_block(self, rows: pa.Table) -> pa.Table:
        keys, counts = value_counts(self._keys(np.concatenate(list(self._sets(rows)))))
        buckets = (keys >> 32).astype(np.int64)
        starts = run_starts(buckets)
        blocks = np.full(len(starts), rows["block"][0].as_py())
        return _pack_cells(
            buckets[starts], blocks, np.append(starts, len(keys)), keys, counts
        )

    def order_block(self, rows: pa.Table, global_counts: pa.Table) -> pa.Table:
        global_counts = global_counts.sort_by("bucket")
        offsets, low_bits, totals = _unpack_cells(global_counts)
        buckets = np.repeat(
            global_counts["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        # Append a sentinel so that searchsorted stays in bounds for keys above every shared key.
        shared_keys = np.append(buckets << 32 | low_bits, np.uint64(2**64 - 1))
        sizes, set_ids, shared, typicalities = zip(
            *(
                self._describe(shingles, shared_keys, totals)
                for shingles in self._sets(rows)
            )
        )
        return pa.table(
            {
                "doc_key": rows["doc_key"].cast(
                    pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
                ),
                "occurrence": rows["occurrence"],
                "size": pa.array(sizes, pa.int64()),
                "set_id": pa.array(set_ids, pa.binary()),
                "shared": pa.array(shared, pa.list_(pa.int64())),
                "typicality": pa.array(typicalities, pa.float64()),
            }
        )

    def _describe(
        self, shingles: np.ndarray, shared_keys: np.ndarray, totals: np.ndarray
    ) -> tuple:
        keys = self._keys(shingles)
        positions = shared_keys.searchsorted(keys)
        is_shared = shared_keys[positions] == keys
        frequencies = totals[positions[is_shared]]
        size = len(shingles)
        if not size or len(frequencies) < self.threshold * size:
            return size, None, None, None
        rarest_first = shingles[is_shared][np.argsort(frequencies, kind="stable")]
        typicality = float(np.log(frequencies).sum()) / size
        return (
            size,
            xxhash.xxh3_128_digest(shingles),
            rarest_first.view(np.int64),
            typicality,
        )

    def _sets(self, rows: pa.Table) -> Iterator[np.ndarray]:
        for batch in split_batches(rows.to_batches(), "text", _BATCH_BYTES):
            yield from hash_shingles(batch["text"], self.width)

    def _keys(self, shingles: np.ndarray) -> np.ndarray:
        return shingles >> (32 - self.bucket_bits)


def _sum_bucket_counts(cells: pa.Table) -> pa.Table:
    offsets, keys, counts = _unpack_cells(cells)
    _, key_index = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_index, counts).clip(max=2**32 - 1)[key_index]
    shared_idx = np.flatnonzero(totals > 1)
    offsets = shared_idx.searchsorted(offsets)
    global_counts = _pack_cells(
        cells["bucket"], cells["block"], offsets, keys[shared_idx], totals[shared_idx]
    )
    return global_counts.filter(np.diff(offsets) > 0)


def _pack_cells(
    buckets: np.ndarray,
    blocks: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    keys, counts = (
        pack_binary_array(offsets, values.astype("<u4")) for values in (keys, counts)
    )
    return pa.table(
        {"bucket": buckets, "block": blocks, "keys": keys, "counts": counts}
    )


def _unpack_cells(cells: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    offsets, keys = unpack_binary_array(cells["keys"].combine_chunks())
    _, counts = unpack_binary_array(cells["counts"].combine_chunks())
    return offsets // 4, keys.view("<u4"), counts.view("<u4")
