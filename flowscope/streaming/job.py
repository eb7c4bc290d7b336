"""Base class for streaming jobs: file source, triggers and exactly-once batch processing.

Arrival order is file delivery order across batches, and id order within a batch.
Most jobs keep their state in tables rather than in Spark's state store, because they need
row numbers, rankings or thresholds over all keys, which a streaming plan cannot compute.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowscope.schema import FLOW_SCHEMA, MESSAGE_SCHEMA
from flowscope.sources.job_store import JobStore, Step, Table


@dataclass(frozen=True)
class Feed:
    """A job's input schema and the id column that defines arrival order."""

    schema: str
    id_column: str

    @property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return [field.split()[0] for field in self.schema.split(", ")]

    def only(self, *columns: str) -> "Feed":
        """Project the feed to its id and ``columns``; Spark does not prune micro-batch columns."""
        fields = zip(self.columns, self.schema.split(", "))
        selected_fields = [
            field for name, field in fields if name in (self.id_column, *columns)
        ]
        return Feed(", ".join(selected_fields), self.id_column)


MESSAGES = Feed(MESSAGE_SCHEMA, "msg_id")
FLOWS = Feed(FLOW_SCHEMA, "flow_id")


class StreamJob(ABC):
    """A job that streams files from ``input_path`` and updates tables under ``output_path``.

    ``settings`` are the parameters that the stored state depends on. Resuming with different values
    raises ``ValueError``. If ``after_batch`` is set, it is called after every commit, before the
    job polls for more files.

    Jobs whose results depend on arrival order set ``in_order``. A batch is then rejected, before
    any writes, unless all its ids are greater than those of earlier batches.
    """

    feed: ClassVar[Feed]
    in_order: ClassVar[bool] = False
    output_mode: ClassVar[str] = "append"

    def __init__(
        self, spark: SparkSession, input_path: str, output_path: str, **settings: Any
    ):
        self.spark = spark
        self.input_path = input_path
        self.output_path = output_path
        self.store = JobStore(
            spark, output_path, {"job": type(self).__name__, **settings}
        )
        self.after_batch: Callable[[], None] | None = None

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before :meth:`process`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, step: Step) -> None:
        """Process one batch, reading state from ``step.before`` and writing through ``step``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output as of the last committed batch."""

    def read(self, table: Table) -> DataFrame:
        """Read one of the job's tables as of the last committed batch."""
        return self.store.latest().read(table)

    def start(
        self, every_seconds: int = 60, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start a background query that polls for new files at a fixed interval."""
        interval = f"{every_seconds} seconds"
        return self._writer(files_per_batch).trigger(processingTime=interval).start()

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Process all currently available files, then stop."""
        self._writer(files_per_batch).trigger(
            availableNow=True
        ).start().awaitTermination()

    def _writer(self, files_per_batch: int | None) -> DataStreamWriter:
        reader = self.spark.readStream.schema(self.feed.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return (
            self.prepare(reader.parquet(self.input_path))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_path}/_checkpoint")
            .foreachBatch(self._run_batch)
        )

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        committed = self.store.latest().step
        if batch_id == committed:
            # The last run stopped after this job's commit but before Spark's. Consume the rows
            # anyway so that a stateful streaming plan saves its own state.
            batch.write.format("noop").mode("append").save()
        elif batch_id == committed + 1:
            with self.store.next_step() as step:
                if self.in_order:
                    self._check_order(batch, step)
                self.process(batch, step)
            if self.after_batch:
                self.after_batch()
        else:
            raise RuntimeError(
                f"{self.output_path} is at batch {committed}, but its checkpoint is at {batch_id}"
            )

    def _check_order(self, batch: DataFrame, step: Step) -> None:
        id_column = self.feed.id_column
        min_id, max_id = batch.selectExpr(
            f"min({id_column})", f"max({id_column})"
        ).first()
        if min_id is None:
            return
        if min_id <= step.counters.get("last_id", min_id - 1):
            raise ValueError(
                f"files in {self.input_path} arrived out of order: {id_column} {min_id} follows"
                f" {step.counters['last_id']}. Deliver them in id order, or take all in one batch"
            )
        step.counters["last_id"] = max_id


def require_positive(**settings: float) -> None:
    """Raise ``ValueError`` if any setting is not positive."""
    for name, value in settings.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, not {value}")
