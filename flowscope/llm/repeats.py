"""Skew handling for duplicate rows that hash alike, such as a million empty texts with no id."""

from pyspark.sql import DataFrame

from flowscope.operators.joins import split_by_keys
from flowscope.operators.ordering import with_running_sums
from flowscope.sources.scratch import checkpoint, materialize

_REPEATS_PER_CHUNK = 10_000


def with_occurrence_number(
    df: DataFrame, id_column: str, *content_columns: str
) -> DataFrame:
    """Add a 1-based ``occurrence`` number within each ``id_column``, ``content_columns`` group.

    Such rows are interchangeable, so salting a hash with the number distributes them across tasks
    independently of the input partitioning. Rows are numbered within their partition, and only
    per-partition counts are combined. Detecting duplicate ids scans only the id column.
    """
    first_occurrence_exprs = [*df.columns, "1L AS occurrence"]
    keyed = df.selectExpr("*", f"xxhash64({id_column}) AS _id")
    duplicate_ids = checkpoint(
        keyed.groupBy("_id").count().filter("count > 1").select("_id")
    )
    if not duplicate_ids.count():
        return df.selectExpr(*first_occurrence_exprs)
    duplicate_candidates, unique_rows = split_by_keys(keyed, duplicate_ids)
    indexed = duplicate_candidates.selectExpr(
        "*",
        f"xxhash64(_id, {', '.join(content_columns)}) AS _row",
        "spark_partition_id() AS _task",
        "monotonically_increasing_id() AS _place",
    )
    indexed = materialize(indexed, "reused-ids")
    numbered = with_running_sums(
        indexed, ["_row"], "_place", {"occurrence": "1L"}, "_task"
    )
    return unique_rows.selectExpr(*first_occurrence_exprs).union(
        numbered.select(*df.columns, "occurrence")
    )


def repeat_rows(df: DataFrame, key: str, times: str) -> DataFrame:
    """Repeat each row by its positive ``times`` count, splitting large counts across tasks."""
    chunks = df.selectExpr(
        "*", f"explode(sequence(0L, {times} - 1, {_REPEATS_PER_CHUNK}L)) AS _made"
    )
    explode_expr = f"explode(sequence(1, least({times} - _made, {_REPEATS_PER_CHUNK})))"
    return (
        chunks.repartition(key, "_made")
        .selectExpr("*", explode_expr)
        .select(*df.columns)
    )
