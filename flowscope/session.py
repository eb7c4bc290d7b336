"""SparkSession setup for the CLI, and the settings that operators read from any session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES_SETTING = "spark.flowscope.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.flowscope.hotKeyRows"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Clean up unreferenced checkpoints, since streaming jobs create new ones in every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches repeat the same plans, whose generated classes exceed the default cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MIN_ROWS_PER_TASK = 10_000
_TARGET_ROWS_PER_TASK = 1_000_000


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set master, memory and shuffle partitions via ``spark-submit``."""
    config = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently. After all finish, raise the first error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def task_count(spark: SparkSession) -> int:
    """Return the shuffle parallelism, which bounds the useful number of splits for a hot key."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Estimate a partition count from the row count.

    Sizing by bytes would give too few partitions for compute-heavy work on narrow rows.
    """
    usable_cores = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(usable_cores, row_count // _TARGET_ROWS_PER_TASK, 1)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table to broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(32 * 2**20)))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count a key must exceed to be split, regardless of its share of rows."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, "100000"))
