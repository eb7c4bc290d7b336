"""Exact deduplication based on content-defined chunking, using only DataFrame operations."""

from pyspark.sql import DataFrame

from flowscope.functions.columns import aliased_exprs
from flowscope.llm.corpus import DOC_KEY, TEXT, apply_dedup_decisions
from flowscope.llm.repeats import repeat_rows
from flowscope.operators.joins import join_lookup
from flowscope.sources.scratch import materialize

# A segment extends to the next period or newline, and is at most 1,024 characters long.
_SEGMENT = r"(?s).[^.\n]{0,1023}|\A\z"
_MEAN_SEGMENTS = 16
_MAX_SEGMENTS = 256


def split_into_chunks(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``text`` into one row per ``chunk``, with its ``position`` and ``keep_cols``.

    Chunk boundaries depend on segment hashes, so an edit leaves most chunks unchanged. Occasional
    fixed-position boundaries cap the chunk size. Concatenating the chunks in order reconstructs the
    text, and an empty text produces one empty chunk.
    """
    is_boundary = (
        f"n = size(segments) OR n % {_MAX_SEGMENTS} = 0"
        f" OR pmod(xxhash64(segments[n - 1]), {_MEAN_SEGMENTS}) = 0"
    )
    ends_expr = f"filter(sequence(1, size(segments)), n -> {is_boundary})"
    start_expr = "coalesce(get(ends, i - 1), 0)"
    chunk_expr = (
        f"array_join(slice(segments, {start_expr} + 1, stop - {start_expr}), '')"
    )
    chunks_expr = f"transform(ends, (stop, i) -> {chunk_expr})"
    return (
        df.selectExpr(
            *keep_cols, f"regexp_extract_all({TEXT}, r'{_SEGMENT}', 0) AS segments"
        )
        .selectExpr("*", f"{ends_expr} AS ends")
        .selectExpr(*keep_cols, f"posexplode_outer({chunks_expr}) AS (position, chunk)")
    )


def build_chunk_manifests(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return ``recipe`` (the manifest), ``text_sha256`` and ``repeats`` (row count) per ``doc_key``.

    A manifest lists a text's chunk ids in order. Distinct chunks are shuffled once to detect
    fingerprint collisions. When a fingerprint collides, the chunk id also includes the chunk
    itself. Equal manifests therefore guarantee equal texts, regardless of fingerprint length.
    """
    if not 1 <= fingerprint_bits <= 64:
        raise ValueError(
            f"fingerprint_bits must lie between 1 and 64, not {fingerprint_bits}"
        )
    texts = docs.select(
        *aliased_exprs(doc_key=DOC_KEY, text_sha256=f"sha2({TEXT}, 256)"), "text"
    )
    fingerprint_expr = (
        f"shiftrightunsigned(xxhash64(chunk), {64 - fingerprint_bits}) AS fingerprint"
    )
    collisions = (
        split_into_chunks(texts)
        .select("chunk")
        .distinct()
        .selectExpr(fingerprint_expr)
        .groupBy("fingerprint")
        .agg(*aliased_exprs(is_ambiguous="count(*) > 1"))
        .filter("is_ambiguous")
    )
    chunks = split_into_chunks(texts, "doc_key", "text_sha256").selectExpr(
        "*", fingerprint_expr
    )
    chunk_id_expr = "struct(fingerprint, if(is_ambiguous, chunk, NULL) AS chunk)"
    manifest_expr = (
        f"sort_array(collect_set(struct(position, {chunk_id_expr} AS id))).id"
    )
    return (
        join_lookup(chunks, collisions, "fingerprint", "left")
        .groupBy("doc_key", "text_sha256")
        .agg(*aliased_exprs(recipe=manifest_expr, repeats="count_if(position = 0)"))
    )


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts of any length match only if they are identical, and null is treated as empty. Each
    duplicate group keeps its largest id, with null ids ranked lowest. Rows with the same id and
    text all count toward ``group_size`` and get the same decision. Other columns are ignored, and
    empty input returns no rows.
    """
    row_decisions = repeat_rows(
        _compute_dedup_decisions(docs, fingerprint_bits), "doc_key", "repeats"
    )
    return row_decisions.select(
        "doc_key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per distinct text, preserving all columns; see :func:`find_exact_duplicates`."""
    return apply_dedup_decisions(docs, _compute_dedup_decisions(docs))


def _compute_dedup_decisions(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    manifests = materialize(build_chunk_manifests(docs, fingerprint_bits), "recipes")
    duplicate_groups = (
        manifests.groupBy("recipe")
        .agg(*aliased_exprs(largest_id="max(doc_key.doc_id)", row_count="sum(repeats)"))
        .filter("row_count > 1")
    )
    keep_id_expr = "coalesce(largest_id, doc_key.doc_id)"
    decision_cols = aliased_exprs(
        keep_id=keep_id_expr,
        group_size="coalesce(row_count, 1L)",
        kept=f"doc_key.doc_id <=> {keep_id_expr}",
    )
    manifests_with_groups = join_lookup(manifests, duplicate_groups, "recipe", "left")
    return manifests_with_groups.select(
        "doc_key", "repeats", "text_sha256", *decision_cols
    )
