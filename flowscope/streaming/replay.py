"""Replay historical data through a streaming job to backfill it or test its settings."""

from itertools import pairwise
from typing import Any, TypeVar

from pyspark.sql import DataFrame

from flowscope.operators.ranks import compute_range_boundaries
from flowscope.sources.scratch import make_scratch_folder
from flowscope.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)


def replay_in_batches(history: DataFrame, job: StreamJob, deliveries: int = 2) -> None:
    """Run the job while writing ``history`` to its input path in consecutive id ranges.

    Each range is written between batches, when the job is not polling for files. The job therefore
    reads complete ranges in order, without relying on renames or modification times.
    """
    pending = _split_by_id_range(
        history.selectExpr(*job.feed.columns), job.feed.id_column, deliveries
    )

    def write_next_batch() -> None:
        if pending:
            pending.pop(0).write.mode("append").parquet(job.input_path)

    write_next_batch()
    job.after_batch = write_next_batch
    query = job.start(every_seconds=0)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
        job.after_batch = None


def replay(
    history: DataFrame, job_type: type[Job], deliveries: int = 2, **settings: Any
) -> Job:
    """Run a new job over ``history`` in a scratch directory and return it with populated tables."""
    spark = history.sparkSession
    scratch_dir = make_scratch_folder(spark, "replay")
    job = job_type(spark, f"{scratch_dir}/input", f"{scratch_dir}/output", **settings)
    replay_in_batches(history, job, deliveries)
    return job


def _split_by_id_range(
    df: DataFrame, id_column: str, num_ranges: int
) -> list[DataFrame]:
    predicates = [
        f"{id_column} <= {int(bound)}"
        for bound in compute_range_boundaries(df, id_column, num_ranges)
    ]
    bounds = pairwise(["false", *predicates, "true"])
    return [df.filter(f"NOT ({lower}) AND {upper}") for lower, upper in bounds]
