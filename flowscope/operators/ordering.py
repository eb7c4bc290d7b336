"""Distributed row numbering, running sums and top-k, without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, pmod, spark_partition_id, xxhash64

from flowscope.functions.columns import nested_literal, aliased_exprs
from flowscope.operators.ranks import with_range_blocks
from flowscope.session import task_count
from flowscope.sources.scratch import checkpoint, fixed_partitions

Ordering = Sequence[Column | str]

# monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


class NumberedRows(NamedTuple):
    """A DataFrame with consecutive row numbers, and its row count."""

    rows: DataFrame
    row_count: int


def with_ordinal(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str = "ord",
    start: int = 1,
    cuts: Sequence[float] = (),
) -> NumberedRows:
    """Assign consecutive row numbers from ``start``, ordered by the unique key ``order_by``.

    ``cuts`` are optional ascending range boundaries on the key's first column. If given, each range
    is sorted by one task. Rows also get a ``range_id``, which allows grouping without another
    shuffle, and the range's row number bounds: ``range_start`` and the exclusive ``range_stop``.
    """
    if not cuts:
        return number_rows(checkpoint(df.orderBy(*order_by)), output_col, start)
    range_count = len(cuts) + 1
    partitioned = (
        with_range_blocks(df, order_by[0], cuts)
        .selectExpr("coalesce(block, 0) AS range_id", *df.columns)
        .repartitionById(range_count, "range_id")
    )
    with fixed_partitions(df.sparkSession, range_count):
        sorted_df = checkpoint(partitioned.sortWithinPartitions(*order_by))
    return number_rows(sorted_df, output_col, start, with_bounds=True)


def number_rows(
    sorted_df: DataFrame,
    output_col: str = "ord",
    start: int = 1,
    with_bounds: bool = False,
) -> NumberedRows:
    """Number the rows of a sorted, optionally filtered checkpoint.

    The sort produces balanced range partitions, so a row's position is the row count of earlier
    partitions plus its index within its own. Only one count per partition is collected.
    """
    (counts,) = _count_rows_per_partition(sorted_df, "true")
    columns = {output_col: _global_position(counts, start)}
    if with_bounds:
        columns["range_start"] = _partition_offset(counts, start, spark_partition_id())
        columns["range_stop"] = _partition_offset(
            counts, start, spark_partition_id() + 1
        )
    return NumberedRows(sorted_df.withColumns(columns), sum(counts))


def with_running_match_count(
    sorted_df: DataFrame, predicate: str, position_col: str, count_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add a row number and a running count of matching rows to a sorted checkpoint.

    ``predicate`` must never evaluate to null. Matched and unmatched rows are numbered and returned
    separately, which gives the running count without another shuffle.
    """
    negated = f"NOT ({predicate})"
    all_counts, matched_counts, unmatched_counts = _count_rows_per_partition(
        sorted_df, "true", predicate, negated
    )
    numbered = sorted_df.withColumn(position_col, _global_position(all_counts))
    matched = numbered.filter(predicate).withColumn(
        count_col, _global_position(matched_counts)
    )
    preceding_matches = col(position_col) - _global_position(unmatched_counts)
    return matched, numbered.filter(negated).withColumn(count_col, preceding_matches)


def _count_rows_per_partition(
    sorted_df: DataFrame, *predicates: str
) -> list[list[int]]:
    count_exprs = [expr(f"count_if({predicate})") for predicate in predicates]
    count_rows = sorted_df.groupBy(spark_partition_id()).agg(*count_exprs).collect()
    by_partition = {partition_id: counts for partition_id, *counts in count_rows}
    zeros = [0] * len(predicates)
    count_matrix = [
        by_partition.get(index, zeros)
        for index in range(max(by_partition, default=0) + 1)
    ]
    return [list(column) for column in zip(*count_matrix)]


def _global_position(counts: Sequence[int], start: int = 1) -> Column:
    return _partition_offset(counts, start, spark_partition_id()) + expr(
        _INDEX_IN_PARTITION
    )


def _partition_offset(
    counts: Sequence[int], start: int, partition_id: Column
) -> Column:
    return get(
        nested_literal(list(accumulate(counts, initial=start)), "ARRAY<BIGINT>"),
        partition_id,
    )


def with_offsets(
    df: DataFrame, order_by: Sequence[str], size_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``size_col``, ordered by the unique key ``order_by``.

    Sums are computed within range partitions, and only one total per partition is collected.
    """
    partitioned = checkpoint(df.orderBy(*order_by)).withColumn(
        "_range", spark_partition_id()
    )
    totals = dict(partitioned.groupBy("_range").sum(size_col).collect())
    sizes = (totals.get(index, 0) for index in range(max(totals, default=0)))
    offset = get(
        nested_literal(list(accumulate(sizes, initial=0)), "ARRAY<BIGINT>"), "_range"
    )
    running_sum = F.sum(size_col).over(Window.partitionBy("_range").orderBy(*order_by))
    return partitioned.withColumn(
        output_col, offset + running_sum - col(size_col)
    ).drop("_range")


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Mapping[str, str],
    block_expr: str,
    block_totals: DataFrame | None = None,
    range_count: int = 0,
) -> DataFrame:
    """Add running sums per group, and the next row's ``order_col`` value as ``next_<order_col>``.

    ``sum_cols`` maps output columns to source columns. As with ``sum``, results are null until the
    first non-null value. ``block_expr`` must be non-decreasing in ``order_col`` and have about one
    value per task. Sums are computed per block and offset by the totals of earlier blocks, so a
    skewed group is spread over as many tasks as it has blocks. ``block_totals`` can supply each
    block's precomputed sums and minimum ``order_col``, using the column names of ``df``.

    If ``block_expr`` is the ``range_id`` from :func:`with_ordinal`, pass ``range_count``. Rows then
    stay in their range partitions, and only the per-block totals are shuffled.
    """
    next_col = f"next_{order_col}"
    block_keys = [*group_cols, "_block"]
    with_blocks = df.selectExpr("*", f"{block_expr} AS _block")
    block_window = f"PARTITION BY {', '.join(block_keys)} ORDER BY {order_col}"
    running_window = f"OVER ({block_window} ROWS UNBOUNDED PRECEDING)"
    local_sums = with_blocks.selectExpr(
        "*",
        f"lead({order_col}) OVER ({block_window}) AS {next_col}",
        *(
            f"sum({source}) {running_window} AS {name}"
            for name, source in sum_cols.items()
        ),
    )

    group_window = f"PARTITION BY {', '.join(group_cols)} ORDER BY _block"
    preceding_window = (
        f"OVER ({group_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    if block_totals is None:
        sum_exprs = {name: f"sum({source})" for name, source in sum_cols.items()}
        block_totals = with_blocks.groupBy(*block_keys).agg(
            *aliased_exprs(_first=f"min({order_col})", **sum_exprs)
        )
    else:
        block_totals = block_totals.select(
            *group_cols, *aliased_exprs(_block=block_expr, _first=order_col, **sum_cols)
        )
    block_offsets = block_totals.selectExpr(
        *block_keys,
        f"lead(_first) OVER ({group_window}) AS _later_first",
        *(f"sum({name}) {preceding_window} AS _carry_{name}" for name in sum_cols),
    )
    if range_count:
        block_offsets = block_offsets.repartitionById(range_count, "_block")
    return local_sums.join(block_offsets.hint("merge"), block_keys, "left").selectExpr(
        *df.columns,
        f"coalesce({next_col}, _later_first) AS {next_col}",
        *(
            f"coalesce(_carry_{name} + {name}, _carry_{name}, {name}) AS {name}"
            for name in sum_cols
        ),
    )


def global_running_sums(
    df: DataFrame, order_col: str, columns: Sequence[str], block_expr: str
) -> DataFrame:
    """Replace the non-null integer ``columns`` with their global running sums.

    ``block_expr`` must be non-decreasing in ``order_col`` and yield consecutive IDs from 0. Only
    the last row of each block is collected, to compute the offsets for later blocks.
    """
    block_window = f"PARTITION BY _block ORDER BY {order_col}"
    local_sums = checkpoint(
        df.selectExpr("*", f"int({block_expr}) AS _block").selectExpr(
            order_col,
            "_block",
            f"lead({order_col}) OVER ({block_window}) IS NULL AS _is_last",
            *(
                f"sum({c}) OVER ({block_window} ROWS UNBOUNDED PRECEDING) AS {c}"
                for c in columns
            ),
        )
    )
    block_totals = sorted(local_sums.filter("_is_last").collect())
    sum_exprs = []
    for column in columns:
        offsets = list(
            accumulate((int(row[column]) for row in block_totals), initial=0)
        )
        offset_array = nested_literal(
            offsets, f"ARRAY<{dict(local_sums.dtypes)[column]}>"
        )
        sum_exprs.append((col(column) + get(offset_array, "_block")).alias(column))
    return local_sums.select(order_col, *sum_exprs)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Ordering, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, or overall if ungrouped, with their rank in ``place``.

    For small ``k``, Spark applies the limit in each task before the shuffle, so a skewed group
    shuffles only ``k`` rows per task. For larger ``k``, a salted first pass has the same effect.
    """
    if not group_cols:
        top_rows = (
            df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
        )
        return top_rows.selectExpr("*", f"int({_INDEX_IN_PARTITION}) + 1 AS place")
    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(xxhash64(*df.columns), task_count(spark))
        df = _rank_and_limit(df, [*group_cols, salt], order_by, k).drop("place")
    return _rank_and_limit(df, group_cols, order_by, k)


def _rank_and_limit(
    df: DataFrame, group_cols: Sequence[Column | str], order_by: Ordering, k: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {int(k)}")
