"""Exact top-k search by inner product, with a ball tree per shard."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from flowscope.functions.columns import double_literal, aliased_exprs, not_null
from flowscope.llm.ball_tree import NO_SCORE, BallTreeNode, TopKSearch
from flowscope.operators.ordering import top_k_per_group
from flowscope.sources.scratch import materialize

_WAVE_GROWTH = 8


def quantize(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Quantize each ``embedding`` to an integer ``vector`` using ``floor(scale * x)``.

    Rows are dropped if ``vec_id`` or the embedding is null, a component is null or non-finite, or
    the norm is large enough for inner products to overflow 64 bits. Duplicate ids keep the
    lexicographically greatest vector. Other columns are ignored.
    """
    scaled = f"{double_literal(scale)} * double(x)"
    squared_norm = (
        f"aggregate(embedding, 0D, (total, x) -> total + pow(abs({scaled}) + 1, 2))"
    )
    valid = embeddings.filter(f"{not_null('vec_id')} AND {squared_norm} < 9.2E18")
    vector = f"max(transform(embedding, x -> floor({scaled})))"
    return valid.groupBy(*aliased_exprs(vec_id="bigint(vec_id)")).agg(
        *aliased_exprs(vector=vector)
    )


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    shard_rows: int = 8_192,
    block_rows: int = 8_192,
    leaf_size: int = 64,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in :func:`quantize` format and are scanned multiple times. Ranks start at 1,
    self-matches are excluded, and ties are broken by ascending id. If there are fewer than ``k``
    candidates, all are returned. Shorter vectors are zero-padded. The result is empty if either
    input is empty.

    Each task holds one shard of about ``shard_rows`` vectors and one block of about ``block_rows``
    queries. Queries probe the shards in rounds of increasing size, starting with one shard. Each
    query's current k-th score is passed to the next round as a lower bound for pruning and results.
    """
    if min(k, shard_rows, block_rows, leaf_size) < 1:
        raise ValueError("k and all sizes must be positive")
    shard_count = vectors.count() // shard_rows + 1
    query_count = queries.count()
    shard_expr = f"pmod(xxhash64(vec_id), {shard_count})"
    shards = vectors.selectExpr("vec_id", "vector", f"{shard_expr} AS shard")
    queries = queries.selectExpr(
        "vec_id AS query_id", "vector AS query", f"{shard_expr} AS home"
    )

    def search_shards(round_queries: DataFrame, offsets: range) -> DataFrame:
        """Search the shards at the given ``offsets`` from each query's ``home`` shard."""
        block_count = query_count * len(offsets) // (shard_count * block_rows) + 1
        replicas = shards.selectExpr(
            "*", f"explode(sequence(0L, {block_count - 1})) AS block"
        )
        blocks = (
            round_queries.selectExpr(
                "*", f"explode(sequence({offsets[0]}, {offsets[-1]})) AS step"
            )
            .selectExpr(
                "query_id",
                "query",
                "kth_score",
                f"(home + step) % {shard_count} AS shard",
            )
            .selectExpr("*", f"pmod(xxhash64(query_id, shard), {block_count}) AS block")
        )
        tiles = replicas.groupBy("shard", "block").cogroup(
            blocks.groupBy("shard", "block")
        )
        schema = "query_id BIGINT, vec_id BIGINT, score BIGINT"
        return tiles.applyInArrow(partial(_search_tile, k, leaf_size), schema)

    offsets = range(1)
    matches = search_shards(
        queries.selectExpr("*", "bigint(NULL) AS kth_score"), offsets
    )
    while True:
        top_k = top_k_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
        if offsets.stop == shard_count:
            return top_k.selectExpr("query_id", "place AS rank", "vec_id", "score")
        top_k = materialize(top_k, "best-matches")
        kth_scores = top_k.filter(col("place") == k).selectExpr(
            "query_id", "score AS kth_score"
        )
        offsets = range(offsets.stop, min(_WAVE_GROWTH * offsets.stop, shard_count))
        new_matches = search_shards(
            queries.join(kth_scores, "query_id", "left"), offsets
        )
        matches = top_k.drop("place").unionByName(new_matches)


def _search_tile(k: int, leaf_size: int, shard: pa.Table, block: pa.Table) -> pa.Table:
    points, queries = _to_padded_matrices(
        shard["vector"].combine_chunks(), block["query"].combine_chunks()
    )
    query_ids = block["query_id"].to_numpy()
    search = TopKSearch(
        query_ids, queries, block["kth_score"].fill_null(NO_SCORE).to_numpy(), k
    )
    if len(shard) and len(block):
        search.run(BallTreeNode(shard["vec_id"].to_numpy(), points, leaf_size))
    match_idx = np.nonzero(search.scores != NO_SCORE)
    columns = [query_ids[match_idx[0]], search.ids[match_idx], search.scores[match_idx]]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _to_padded_matrices(*columns: pa.ListArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    all_lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(lengths.max(initial=1) for lengths in all_lengths)
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, lengths in zip(matrices, columns, all_lengths):
        matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return matrices
