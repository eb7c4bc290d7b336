"""Adaptive load shedding based on measured throughput and the input backlog."""

import json
from time import monotonic

from pyspark.sql import DataFrame, SparkSession

from flowscope.functions.columns import double_literal, aliased_exprs
from flowscope.functions.counters import FLOW_PACKETS
from flowscope.functions.draws import random_fraction
from flowscope.operators.messages import parse_valid_flows
from flowscope.operators.monitors import evaluate_monitors, build_monitors
from flowscope.schema import REPORT_SCHEMA
from flowscope.sources.files import CreatedFileTracker, create_text, exists, read_text
from flowscope.sources.job_store import AppendOnlyTable, Step, Table
from flowscope.sources.tables import constant_table
from flowscope.streaming.job import MESSAGES, StreamJob, require_positive


class AdaptiveShedding(StreamJob):
    """Shed just enough load to process the backlog within ``max_delay`` seconds.

    The job times each batch to estimate its *allowance*: the number of messages it can process in
    ``max_delay``, initially ``first_allowance``. Each message is sampled with probability
    allowance / backlog, but at least ``min_rate``, where the backlog is all unprocessed input.
    The rate is persisted before processing, so a retried batch drops the same messages.

    Sampled messages are weighted by ``1 / keep_rate``, so the totals used by the three monitors are
    unbiased. Each total includes an estimated ``standard_error`` (Horvitz and Thompson, 1952).
    """

    feed = MESSAGES.only("payload")
    in_order = True
    RATES = AppendOnlyTable(
        "rates",
        "batch_id BIGINT, backlog BIGINT, message_count BIGINT, keep_rate DOUBLE, seconds DOUBLE",
    )
    TOTALS = Table(
        "totals",
        "src_device STRING, kept_flows BIGINT, estimated_packets DOUBLE, variance DOUBLE",
    )
    REPORT = Table("report", REPORT_SCHEMA)

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        *,
        max_delay: float = 60,
        first_allowance: int = 10_000,
        min_rate: float = 0.01,
        seed: int = 42,
        share: float = 0.01,
        k: int = 5,
        deviations: float = 1,
    ):
        require_positive(
            max_delay=max_delay, first_allowance=first_allowance, min_rate=min_rate
        )
        self._max_delay = max_delay
        self._first_allowance = first_allowance
        self._min_rate = min_rate
        self._seed = seed
        self._decisions = CreatedFileTracker(spark)
        self._monitors = build_monitors(share, k, deviations)
        super().__init__(spark, input_path, output_path, seed=seed)

    def process(self, batch: DataFrame, step: Step) -> None:
        start_time = monotonic()
        allowance = step.counters.get("allowance", self._first_allowance)
        decision = self._decide(batch, step, allowance)
        self._monitor(batch, step, decision["keep_rate"])
        elapsed = monotonic() - start_time

        capacity = (
            decision["message_count"]
            * decision["keep_rate"]
            * self._max_delay
            / elapsed
        )
        # Overhead dominates small batches, so one that finishes on time never lowers the allowance.
        met_deadline = elapsed <= self._max_delay
        step.counters["allowance"] = (
            max(allowance, capacity) if met_deadline else capacity
        )
        rate_row = {"batch_id": step.number, "seconds": elapsed, **decision}
        step.append(
            self.RATES, constant_table(self.spark, [rate_row], self.RATES.schema)
        )

    def _decide(self, batch: DataFrame, step: Step, allowance: float) -> dict:
        """Return the batch's backlog, size and keep rate, persisting them on the first attempt."""
        path = f"{self.output_path}/_decisions/{step.number}.json"
        if not exists(self.spark, path):
            pending = self.spark.read.schema(self.feed.schema).parquet(self.input_path)
            if "last_id" in step.before.counters:
                pending = pending.filter(f"msg_id > {step.before.counters['last_id']}")
            backlog = pending.count()
            keep_rate = min(max(allowance / max(backlog, 1), self._min_rate), 1.0)
            decision = {
                "backlog": backlog,
                "message_count": batch.count(),
                "keep_rate": keep_rate,
            }
            create_text(self.spark, path, json.dumps(decision))
            self._decisions.add(path)
            self._decisions.keep_only([path])
        return json.loads(read_text(self.spark, path))

    def _monitor(self, batch: DataFrame, step: Step, keep_rate: float) -> None:
        rate = double_literal(keep_rate)
        sample = parse_valid_flows(
            batch.filter(f"{random_fraction('msg_id', self._seed)} < {rate}")
        )
        metrics = {
            "kept_flows": "1L",
            "estimated_packets": f"{FLOW_PACKETS} / {rate}",
            "variance": f"pow({FLOW_PACKETS} / {rate}, 2) * (1 - {rate})",
        }
        weighted = sample.select("src_device", *aliased_exprs(**metrics))
        grouped = (
            step.before.read(self.TOTALS).unionByName(weighted).groupBy("src_device")
        )
        sums = grouped.agg(*aliased_exprs(**{name: f"sum({name})" for name in metrics}))
        totals = step.replace(self.TOTALS, sums)
        rounded = totals.selectExpr(
            "src_device", "bigint(rint(estimated_packets)) AS total_packets"
        )
        step.replace(self.REPORT, evaluate_monitors(rounded, self._monitors))

    def result(self) -> DataFrame:
        totals = self.read(self.TOTALS)
        return totals.selectExpr(
            "* EXCEPT (variance)", "sqrt(variance) AS standard_error"
        )
