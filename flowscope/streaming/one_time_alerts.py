"""Append-only alerts, each triggered once by a specific flow."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.functions.clock import FLOW_DATE, HOUR
from flowscope.functions.columns import aliased_exprs, not_null
from flowscope.functions.counters import FLOW_PACKETS
from flowscope.operators.monitors import HeavyHitters, Monitors, evaluate_monitors
from flowscope.operators.ordering import with_running_sums
from flowscope.operators.ranks import with_range_blocks
from flowscope.operators.totals import (
    preaggregate_traffic,
    totals_from_preaggregated,
    project_traffic,
)
from flowscope.schema import FLOW_SCHEMA, TRAFFIC_FIELDS, TRAFFIC_SCHEMA
from flowscope.sources.job_store import AppendOnlyTable, Step, Table
from flowscope.sources.scratch import checkpoint
from flowscope.streaming.closing import close_periods
from flowscope.streaming.job import FLOWS, StreamJob


class ClosedHourAlerts(StreamJob):
    """Emit each hour's heavy hitters once event time reaches ``wait_hours`` past its end.

    Flows for an already closed hour go to ``late_flows``, regardless of batch boundaries.
    """

    feed = FLOWS
    in_order = True
    ALERTS = AppendOnlyTable(
        "alerts", "hour_start BIGINT, src_device STRING, total_packets BIGINT"
    )
    LATE = AppendOnlyTable("late_flows", FLOW_SCHEMA)
    OPEN_HOURS = Table("open_hours", f"hour_start BIGINT, {TRAFFIC_SCHEMA}")

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        *,
        share: float = 0.1,
        wait_hours: int = 1,
    ):
        if wait_hours < 0:
            raise ValueError(f"wait_hours must not be negative, not {wait_hours}")
        self._wait = wait_hours * HOUR
        self._monitors = Monitors(HeavyHitters(share))
        super().__init__(spark, input_path, output_path, wait_hours=wait_hours)

    def process(self, batch: DataFrame, step: Step) -> None:
        close_result = close_periods(batch, step, HOUR, self._wait)
        step.append(self.LATE, close_result.late)

        on_time = project_traffic(close_result.punctual, "period_start AS hour_start")
        pending = step.before.read(self.OPEN_HOURS).unionByName(on_time)
        traffic = checkpoint(preaggregate_traffic(pending, ["hour_start"]))
        step.replace(
            self.OPEN_HOURS, traffic.filter(f"hour_start > {close_result.closed_now}")
        )
        if close_result.closed_now > close_result.closed_before:
            closed = traffic.filter(f"hour_start <= {close_result.closed_now}")
            totals = totals_from_preaggregated(closed, ["hour_start"])
            step.append(
                self.ALERTS, evaluate_monitors(totals, self._monitors, ["hour_start"])
            )

    def result(self) -> DataFrame:
        return self.read(self.ALERTS)


class QuotaAlerts(StreamJob):
    """Alert on the first flow at which a device's packet total for a UTC date reaches ``quota``.

    State is a packet total and an alerted flag per device and date. It is unioned into the batch
    as an extra row ordered before the new flows, which avoids a skewed join on hot devices.
    """

    feed = FLOWS.only("flow_time", *TRAFFIC_FIELDS)
    in_order = True
    ALERTS = AppendOnlyTable(
        "alerts", "src_device STRING, flow_date DATE, flow_id BIGINT, packets BIGINT"
    )
    USAGE = Table(
        "usage",
        "src_device STRING, flow_date DATE, packets BIGINT, alerted BOOLEAN",
        period="unix_date(flow_date)",
    )

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        *,
        quota: int = 10_000,
    ):
        self._quota = quota
        super().__init__(spark, input_path, output_path, quota=quota)

    def process(self, batch: DataFrame, step: Step) -> None:
        group_keys = ["src_device", "flow_date"]
        incoming = batch.filter(not_null("flow_time", "src_device")).selectExpr(
            "src_device",
            f"{FLOW_DATE} AS flow_date",
            "flow_id",
            f"{FLOW_PACKETS} AS packets",
        )
        days = self.USAGE.periods_in(incoming)
        prev_usage = step.before.read(self.USAGE, days).selectExpr("*", "-1 AS block")
        combined = prev_usage.unionByName(
            with_range_blocks(incoming, "flow_id"), allowMissingColumns=True
        )
        over_quota_id = f"if(used >= {self._quota}, flow_id, NULL)"
        usage = checkpoint(
            with_running_sums(
                combined, group_keys, "flow_id", {"used": "packets"}, "block"
            )
            .groupBy(*group_keys)
            .agg(
                *aliased_exprs(
                    packets="sum(packets)",
                    alerted="bool_or(alerted) IS TRUE",
                    flow_id=f"min({over_quota_id})",
                    used=f"min_by(used, {over_quota_id})",
                )
            )
        )
        new_alerts = usage.filter("flow_id IS NOT NULL AND NOT alerted")
        step.append(
            self.ALERTS,
            new_alerts.selectExpr(*group_keys, "flow_id", "used AS packets"),
        )
        alerted = "alerted OR flow_id IS NOT NULL AS alerted"
        step.replace_periods(
            self.USAGE, days, usage.selectExpr(*group_keys, "packets", alerted)
        )

    def result(self) -> DataFrame:
        return self.read(self.ALERTS)
