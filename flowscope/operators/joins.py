"""Skew-aware joins that broadcast the lookup table or salt hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from flowscope.session import get_broadcast_threshold, get_hot_key_threshold, task_count
from flowscope.sources.scratch import checkpoint

_SAMPLED_ROWS_PER_HOT_KEY = 500
_SALTS_PER_TASK = 16
_MAX_SALTS = 4_096
_BYTES_PER_FIELD = 16


def estimate_fixed_width_bytes(df: DataFrame, row_count: int) -> int:
    """Return an upper bound on the size in bytes of ``row_count`` rows of fixed-width columns."""
    return row_count * len(df.columns) * _BYTES_PER_FIELD


def measure_table_bytes(df: DataFrame) -> int:
    """Scan ``df`` and return an upper bound on its size in bytes. Zero means it is empty."""
    row_bytes = _estimate_value_bytes(struct("*"), df.schema)
    return df.select(F.sum(row_bytes)).first()[0] or 0


def _estimate_value_bytes(column: Column, data_type: DataType) -> Column:
    base_bytes = lit(_BYTES_PER_FIELD).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        return base_bytes + zeroifnull(octet_length(column))
    if isinstance(data_type, StructType):
        return sum(
            _estimate_value_bytes(column[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            column,
            base_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return coalesce(array_bytes, base_bytes)
    return base_bytes


class SkewJoiner:
    """Joins a possibly skewed DataFrame to one or more lookup tables with unique join keys."""

    def __init__(self, df: DataFrame, *join_keys: str):
        self._rows = df
        self._on = list(join_keys)
        # Cast to the left side's key types so wider or narrower lookup keys get the same hash.
        dtypes = dict(df.dtypes)
        self._key_hash = f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in join_keys)})"
        self._tasks = task_count(df.sparkSession)
        self._hot_hashes: list[int] | None = None

    def join(
        self, lookup: DataFrame, how: str = "inner", size: int | None = None
    ) -> DataFrame:
        """Use a broadcast join if the lookup is small enough, otherwise :meth:`shuffle_join`.

        ``size`` is an upper bound in bytes. If omitted, the lookup is checkpointed and measured.
        """
        if size is None:
            lookup = checkpoint(lookup)
            size = measure_table_bytes(lookup)
        if size <= get_broadcast_threshold(lookup.sparkSession):
            return self._rows.join(broadcast(lookup), self._on, how)
        return self.shuffle_join(lookup, how)

    def shuffle_join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join with hot keys salted across all tasks and their lookup rows replicated per salt.

        The salt is a hash of the whole row, so it is deterministic across task retries. Rows should
        therefore be distinct: aggregate them first, or keep their ID. Spark chooses the join
        strategy, because a forced hash join could not spill a large lookup.
        """
        if self._hot_hashes is None:
            self._hot_hashes = self._find_hot_hashes()
        if not self._hot_hashes:
            return self._rows.join(lookup, self._on, how)
        is_hot_key = f"{self._key_hash} IN ({', '.join(map(str, self._hot_hashes))})"
        salt_count = (
            f"if({is_hot_key}, {min(_SALTS_PER_TASK * self._tasks, _MAX_SALTS)}, 1)"
        )
        salted = self._rows.selectExpr(
            "*", f"int(pmod(xxhash64(*), {salt_count})) AS _salt"
        )
        replicated = lookup.selectExpr(
            "*", f"explode(sequence(0, {salt_count} - 1)) AS _salt"
        )
        return salted.join(replicated, [*self._on, "_salt"], how).drop("_salt")

    def _find_hot_hashes(self) -> list[int]:
        """Return the hashes of hot keys, detected by sampling.

        A hot key must exceed one task's share of the sample, so there are fewer of them than tasks.
        """
        min_rows = get_hot_key_threshold(self._rows.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
        sample = self._rows.selectExpr(f"{self._key_hash} AS key").sample(
            fraction, seed=0
        )
        key_counts = sample.groupBy("key").count()
        rows_per_task = key_counts.selectExpr(f"sum(count) / {self._tasks}").scalar()
        hot_keys = key_counts.filter(
            col("count") > greatest(rows_per_task, lit(min_rows * fraction))
        )
        return sorted(row.key for row in hot_keys.collect())


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join ``df`` to a single lookup table with unique join keys; see :meth:`SkewJoiner.join`."""
    return SkewJoiner(df, join_key).join(lookup, how, size)


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows, joining on all columns of ``keys``."""
    keys = checkpoint(keys)
    size_bytes = measure_table_bytes(keys)
    joiner = SkewJoiner(df, *keys.columns)
    return joiner.join(keys, "left_semi", size_bytes), joiner.join(
        keys, "left_anti", size_bytes
    )


def attach_summary(
    df: DataFrame, summary: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``summary``, which has one row per group, to the matching rows of ``df``.

    Without ``group_cols``, the single summary row is attached as a scalar subquery. Otherwise the
    summary's size is measured before the join.
    """
    if not group_cols:
        # Use a generator so Catalyst does not duplicate the subquery for every column reference.
        return df.select("*", inline(summary.selectExpr("array(struct(*))").scalar()))
    return SkewJoiner(df, *group_cols).join(summary)
