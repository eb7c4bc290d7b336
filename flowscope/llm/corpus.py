"""Document keys and helpers for applying deduplication decisions to a corpus."""

from pyspark.sql import DataFrame

from flowscope.functions.columns import aliased_exprs
from flowscope.operators.joins import join_lookup

TEXT = "coalesce(text, '')"

# A join key that works even with null or reused ids, since null struct fields compare equal.
# Rows with the same id and text are duplicates of one document.
DOC_KEY = f"struct(bigint(doc_id) AS doc_id, xxhash64({TEXT}) AS text_hash)"


def pack_with_doc_key(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_key`` and a ``doc`` struct containing all its columns."""
    return docs.select(*aliased_exprs(doc_key=DOC_KEY, doc="struct(*)"))


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop documents whose ``kept`` flag is false, and keep one row for each where it is true.

    ``decisions`` has ``doc_key``, ``kept`` and ``repeats`` (the document's row count). Rows without
    a decision pass through. Only decisions that remove rows are joined, so the corpus text is not
    shuffled as long as those decisions are small enough to broadcast.
    """
    keyed_docs = pack_with_doc_key(docs)
    removal_decisions = decisions.filter("NOT kept OR repeats > 1")
    unaffected_docs = join_lookup(
        keyed_docs, removal_decisions.select("doc_key"), "doc_key", "left_anti"
    )
    duplicate_docs = join_lookup(
        keyed_docs, removal_decisions.filter("kept").select("doc_key"), "doc_key"
    )
    deduplicated_docs = duplicate_docs.groupBy("doc_key").agg(
        *aliased_exprs(doc="min_by(doc, to_json(doc))")
    )
    return unaffected_docs.unionByName(deduplicated_docs).select("doc.*")
