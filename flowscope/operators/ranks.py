"""Order statistics computed without sorting or shuffling the input rows."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row

from flowscope.functions.columns import aliased_exprs
from flowscope.session import estimate_partition_count, task_count
from flowscope.sources.scratch import checkpoint

_BUCKETS_PER_PASS = 4_096
_ROWS_PER_SAMPLED_ID = 100
_MIN_SAMPLED_IDS_PER_RANGE = 50

# Log-scale buckets: at most 22,400 over the 64-bit range, with one per value for small numbers.
_MAGNITUDE = "bigint(signum(value) * log1p(abs(double(value))) * 256)"


class ExactRanks:
    """Exact order statistics of an integer expression. Nulls are skipped.

    The first pass builds a log-scale histogram. Each further pass splits the bucket containing the
    target rank into 4,096, so any input needs at most six passes. Only histograms are collected.
    """

    def __init__(self, df: DataFrame, expression: str):
        self._values = df.selectExpr(f"{expression} AS value").filter(
            "value IS NOT NULL"
        )
        self._coarse = _histogram(self._values, _MAGNITUDE)
        self._finer: dict[tuple[int, int], list[Row]] = {}
        self.count = sum(bucket.size for bucket in self._coarse)

    def value_at(self, rank: int) -> int:
        """Return the ``rank``-th smallest value (1-based)."""
        bucket, rank = _find_rank_bucket(self._coarse, rank)
        while bucket.low < bucket.high:
            bucket, rank = _find_rank_bucket(
                self._refine(bucket.low, bucket.high), rank
            )
        return bucket.low

    def bound_at(self, rank: int) -> int:
        """Return an upper bound within 0.4% of :meth:`value_at`, without another pass."""
        return _find_rank_bucket(self._coarse, rank)[0].high

    def doubled_median(self) -> int:
        """Return twice the median, which unlike the median is always an integer."""
        return self.value_at((self.count + 1) // 2) + self.value_at(self.count // 2 + 1)

    def _refine(self, low: int, high: int) -> list[Row]:
        if (low, high) not in self._finer:
            width = (high - low) // _BUCKETS_PER_PASS + 1
            bucket_values = self._values.filter(f"value >= {low} AND value <= {high}")
            self._finer[low, high] = _histogram(
                bucket_values, f"(value - ({low})) div {width}"
            )
        return self._finer[low, high]


def _find_rank_bucket(buckets: list[Row], rank: int) -> tuple[Row, int]:
    """Return the bucket containing ``rank`` and the relative rank within that bucket."""
    relative_rank = rank
    for bucket in buckets:
        if 1 <= relative_rank <= bucket.size:
            return bucket, relative_rank
        relative_rank -= bucket.size
    raise IndexError(f"there is no value of rank {rank}")


def _histogram(values: DataFrame, bucket_expr: str) -> list[Row]:
    agg_exprs = aliased_exprs(low="min(value)", high="max(value)", size="count(*)")
    buckets = (
        values.groupBy(*aliased_exprs(bucket=bucket_expr)).agg(*agg_exprs).collect()
    )
    return sorted(buckets, key=lambda bucket: bucket.low)


def compute_range_boundaries(
    df: DataFrame, column: str, num_ranges: int
) -> list[float]:
    """Return sorted boundaries splitting a numeric column into up to ``num_ranges`` balanced ranges."""
    probabilities = [index / num_ranges for index in range(1, num_ranges)]
    return (
        sorted(set(df.approxQuantile(column, probabilities, 0.1 / num_ranges)))
        if probabilities
        else []
    )


def compute_partition_boundaries(
    df: DataFrame, id_column: str, weight: int
) -> list[float]:
    """Return id boundaries for task-sized range partitions, counting each row ``weight`` times.

    As in Spark's own sort, boundaries come from a sample of the ids. The list is empty if the
    partitions would be skewed: too small for the sample to resolve, or smaller than a run of
    duplicate or null ids.
    """
    ids = df.selectExpr(f"coalesce({id_column}, {-(2**63)}) AS id")
    sample = checkpoint(ids.sample(1 / _ROWS_PER_SAMPLED_ID, seed=0))
    sample_size = sample.count()
    num_partitions = estimate_partition_count(
        df.sparkSession, sample_size * _ROWS_PER_SAMPLED_ID * weight
    )
    if sample_size < _MIN_SAMPLED_IDS_PER_RANGE * num_partitions:
        return []
    boundaries = compute_range_boundaries(sample, "id", num_partitions)
    return boundaries if len(boundaries) == num_partitions - 1 else []


def with_range_blocks(
    df: DataFrame, column: str, boundaries: Sequence[float] = ()
) -> DataFrame:
    """Add ``block`` by bucketizing ``column`` at ``boundaries`` (default: one bucket per task)."""
    boundaries = (
        boundaries
        or compute_range_boundaries(df, column, task_count(df.sparkSession))
        or [0.0]
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=column, outputCol="block"
    )
    return bucketizer.transform(df).selectExpr(*df.columns, "int(block) AS block")
