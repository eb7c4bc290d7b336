"""Load-shedding jobs with a fixed sampling rate or a fixed sample size."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.functions.clock import RECEIVED_HOUR, epoch_day
from flowscope.functions.columns import aliased_exprs
from flowscope.functions.counters import TOTAL_PACKETS
from flowscope.functions.draws import random_key
from flowscope.operators.messages import parse_valid_flows
from flowscope.operators.monitors import evaluate_monitors, build_monitors
from flowscope.operators.ordering import with_ordinal
from flowscope.operators.sampling import (
    reservoir_sample,
    sample_per_group,
    systematic_outcomes,
    systematic_sample,
)
from flowscope.operators.totals import (
    device_totals,
    preaggregate_traffic,
    totals_from_preaggregated,
    project_traffic,
)
from flowscope.schema import RECORD_SCHEMA, REPORT_SCHEMA, TRAFFIC_SCHEMA
from flowscope.session import run_concurrently
from flowscope.sources.job_store import AppendOnlyTable, Step, Table
from flowscope.streaming.job import MESSAGES, StreamJob, require_positive


class SystematicMonitor(StreamJob):
    """Sample every ``interval``-th message and run the three monitors on the cumulative sample.

    Totals are not scaled up. State is the message count and one row per device. Every message is
    counted in :meth:`outcomes`, so a broken feed can be distinguished from a low-volume one.
    """

    feed = MESSAGES.only("received_at", "payload")
    in_order = True
    OUTCOMES = AppendOnlyTable(
        "outcomes", "hour_start BIGINT, outcome STRING, message_count BIGINT"
    )
    REPORT = Table("report", REPORT_SCHEMA)
    TRAFFIC = Table("traffic", TRAFFIC_SCHEMA)

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        *,
        interval: int = 2,
        share: float = 0.01,
        k: int = 5,
        deviations: float = 1,
    ):
        require_positive(interval=interval)
        self._interval = interval
        self._monitors = build_monitors(share, k, deviations)
        super().__init__(spark, input_path, output_path, interval=interval)

    def process(self, batch: DataFrame, step: Step) -> None:
        prev_count = step.counters.get("messages", 0)
        incoming = batch.selectExpr(
            "msg_id", "payload", f"{RECEIVED_HOUR} AS hour_start"
        )
        numbered = with_ordinal(incoming, ["msg_id"], "seq", start=prev_count + 1)
        outcomes = systematic_outcomes(numbered.rows, self._interval)
        counts = outcomes.groupBy("hour_start", "outcome").agg(
            *aliased_exprs(message_count="count(*)")
        )
        sample = project_traffic(systematic_sample(numbered.rows, self._interval))
        run_concurrently(
            self.spark,
            lambda: step.append(self.OUTCOMES, counts),
            lambda: self._publish(sample, step),
        )
        step.counters["messages"] = prev_count + numbered.row_count

    def _publish(self, sample: DataFrame, step: Step) -> None:
        combined = step.before.read(self.TRAFFIC).unionByName(sample)
        traffic = step.replace(self.TRAFFIC, preaggregate_traffic(combined))
        step.replace(
            self.REPORT,
            evaluate_monitors(totals_from_preaggregated(traffic), self._monitors),
        )

    def result(self) -> DataFrame:
        return self.read(self.REPORT)

    def outcomes(self) -> DataFrame:
        """Return hourly message counts by outcome: shed, kept, or the rejection reason."""
        grouped = self.read(self.OUTCOMES).groupBy("hour_start", "outcome")
        return grouped.agg(*aliased_exprs(message_count="sum(message_count)"))


class ReservoirMonitor(StreamJob):
    """Maintain a uniform reservoir sample of valid messages and run the three monitors on it.

    The reservoir holds the messages with the smallest random keys so far and is the only state.
    Once it is full, messages whose keys exceed its maximum are dropped without being parsed.
    """

    feed = MESSAGES.only("payload")
    SAMPLE = Table("sample", f"msg_id BIGINT, {RECORD_SCHEMA}")
    REPORT = Table(
        "report",
        "src_device STRING, msg_ids ARRAY<BIGINT>, total_packets BIGINT, "
        "is_heavy_hitter BOOLEAN, is_top_k BOOLEAN, is_outlier BOOLEAN",
    )

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        *,
        sample_size: int = 10_000,
        seed: int = 42,
        share: float = 0.01,
        k: int = 5,
        deviations: float = 1,
    ):
        require_positive(sample_size=sample_size)
        self._size = sample_size
        self._seed = seed
        self._monitors = build_monitors(share, k, deviations)
        super().__init__(
            spark, input_path, output_path, sample_size=sample_size, seed=seed
        )

    def process(self, batch: DataFrame, step: Step) -> None:
        key = random_key("msg_id", self._seed)
        reservoir = step.before.read(self.SAMPLE)
        reservoir_count, max_key = reservoir.selectExpr(
            "count(*)", f"max({key})"
        ).first()
        candidates = (
            batch.filter(f"{key} <= {max_key}")
            if reservoir_count == self._size
            else batch
        )
        combined = reservoir.unionByName(parse_valid_flows(candidates).drop("payload"))
        sample = step.replace(
            self.SAMPLE, reservoir_sample(combined, self._size, self._seed, "msg_id")
        )
        step.replace(self.REPORT, self._report(sample))

    def _report(self, sample: DataFrame) -> DataFrame:
        devices = sample.groupBy("src_device").agg(
            *aliased_exprs(
                msg_ids="sort_array(collect_list(msg_id))", total_packets=TOTAL_PACKETS
            )
        )
        flags = {
            f"is_{name}": f"bool_or(monitor = '{name}')"
            for name in self._monitors.names
        }
        monitor_results = evaluate_monitors(device_totals(sample), self._monitors)
        flagged = monitor_results.groupBy("src_device").agg(*aliased_exprs(**flags))
        return devices.join(flagged, "src_device", "left").fillna(False)

    def result(self) -> DataFrame:
        return self.read(self.REPORT)


class BudgetShedding(StreamJob):
    """Maintain a uniform sample of at most ``budget`` messages per ``received_at`` hour.

    Each row has a ``weight`` that scales the sample up to that hour's total message count.
    """

    feed = MESSAGES.only("received_at", "payload")
    SAMPLE = Table(
        "sample",
        "msg_id BIGINT, hour_start BIGINT, payload STRING, weight DOUBLE, message_count BIGINT",
        period=epoch_day("hour_start"),
    )

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        *,
        budget: int = 100,
        seed: int = 42,
    ):
        require_positive(budget=budget)
        self._budget = budget
        self._seed = seed
        super().__init__(spark, input_path, output_path, budget=budget, seed=seed)

    def process(self, batch: DataFrame, step: Step) -> None:
        incoming = batch.selectExpr(
            "msg_id", f"{RECEIVED_HOUR} AS hour_start", "payload"
        )
        days = self.SAMPLE.periods_in(incoming)
        combined = step.before.read(self.SAMPLE, days).unionByName(
            incoming, allowMissingColumns=True
        )
        # Stored rows all hold their hour's running message_count; it is null for new rows.
        message_count = (
            "coalesce(max(message_count), 0) + count_if(message_count IS NULL)"
        )
        counts = combined.groupBy("hour_start").agg(
            *aliased_exprs(message_count=message_count)
        )
        sample = sample_per_group(
            combined.selectExpr(*incoming.columns),
            ["hour_start"],
            self._budget,
            self._seed,
            "msg_id",
        )
        weight = f"message_count / least(message_count, {self._budget}) AS weight"
        weighted = sample.join(counts, "hour_start").selectExpr("*", weight)
        step.replace_periods(self.SAMPLE, days, weighted)

    def result(self) -> DataFrame:
        return self.read(self.SAMPLE).drop("message_count")
