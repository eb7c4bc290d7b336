"""Storage for intermediate results that must survive executor loss.

All results are written to the shared folder configured in ``spark.checkpoint.dir``.
"""

import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from flowscope.session import settings
from flowscope.sources.files import CreatedFileTracker, make_temporary_folder

# Without this, shuffle files remain on executor disks until the next JVM garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it on the SparkContext if needed.

    Local sessions fall back to a temporary folder. All others must configure one.
    """
    context = spark.sparkContext
    current_folder = context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_folder
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = make_temporary_folder(spark, tempfile.gettempdir(), "flowscope")
    if not current_folder:
        context.setCheckpointDir(folder)
    return folder


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder that is removed when the application ends."""
    return make_temporary_folder(
        spark, get_checkpoint_folder(spark), f"flowscope-{label}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitions and row order."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def fixed_partitions(spark: SparkSession, count: int) -> AbstractContextManager[None]:
    """Temporarily disable adaptive query execution (AQE) and use ``count`` shuffle partitions.

    Checkpoints created in the block retain their partitioning metadata, so joins and aggregations
    on the partition keys avoid another shuffle. With AQE enabled, that metadata is lost.
    """
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(count),
    }
    return settings(spark, overrides)


def write_new_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a large DataFrame as Parquet and read it back. ``path`` must not already exist."""
    spark = df.sparkSession
    with settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet. Unlike a checkpoint, the copy is compressed and columnar."""
    return write_new_parquet(df, f"{make_scratch_folder(df.sparkSession, label)}/rows")


class IterationTable:
    """A scratch table that holds the state of an iterative job.

    Versions are written as Parquet because a checkpoint inherits its plan's size estimate. Joins
    multiply that estimate in every iteration until query planning alone takes minutes.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._folder = make_scratch_folder(spark, label)
        self._files = CreatedFileTracker(spark)
        self._version = 0

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version and read it back. The previous version is deleted."""
        self._version += 1
        path = f"{self._folder}/{self._version}"
        df.write.parquet(path)
        self._files.add(path)
        self._files.keep_only([path])
        return df.sparkSession.read.schema(df.schema).parquet(path)
