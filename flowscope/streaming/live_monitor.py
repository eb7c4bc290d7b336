"""Live dashboard job that evaluates the three monitors over a count-based sliding window."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowscope.functions.columns import aliased_exprs
from flowscope.operators.dashboard import SCOPES, build_dashboard_report
from flowscope.operators.joins import split_by_keys
from flowscope.operators.messages import (
    IS_VALID,
    validate_in_arrival_order,
    count_rejections,
)
from flowscope.operators.monitors import build_monitors
from flowscope.operators.ordering import number_rows
from flowscope.operators.totals import (
    preaggregate_traffic,
    totals_from_preaggregated,
    project_traffic,
)
from flowscope.operators.windows import WindowedFlows, WindowShape
from flowscope.schema import TRAFFIC_FIELDS, TRAFFIC_SCHEMA, WINDOW_REPORT_SCHEMA
from flowscope.session import run_concurrently
from flowscope.sources.job_store import AppendOnlyTable, Step, Table
from flowscope.sources.tables import constant_table
from flowscope.streaming.job import MESSAGES, StreamJob


class LiveMonitor(StreamJob):
    """Validate the feed and report sliding and cumulative results as each window completes.

    State between batches consists of the flows that open windows still need (fewer than
    ``window_size``) and one aggregate row per device for all earlier flows. A batch may complete
    anywhere from zero to millions of windows. Only its active devices are aggregated and sorted.
    Thresholds may change between runs; :meth:`thresholds` shows which applied to which windows.
    """

    feed = MESSAGES.only("payload")
    in_order = True
    REPORT = AppendOnlyTable("report", WINDOW_REPORT_SCHEMA)
    REJECTS = AppendOnlyTable("reject_counts", "reason STRING, message_count BIGINT")
    RECENT = Table("recent_flows", f"ord BIGINT, {TRAFFIC_SCHEMA}")
    EARLIER = Table("earlier_traffic", TRAFFIC_SCHEMA)

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        *,
        window_size: int = 100,
        slide: int = 10,
        share: float = 0.1,
        k: int = 3,
        deviations: float = 2,
        scopes: Sequence[str] = SCOPES,
    ):
        if not scopes or not set(scopes) <= set(SCOPES):
            raise ValueError(f"scopes must be taken from {SCOPES}, not {scopes}")
        self._scopes = sorted(set(scopes))
        self._shape = WindowShape(window_size, slide)
        self._monitors = build_monitors(share, k, deviations, inclusive=True)
        self._thresholds = {"share": share, "k": k, "deviations": deviations}
        settings = {"window_size": window_size, "slide": slide, "scopes": self._scopes}
        super().__init__(spark, input_path, output_path, **settings)

    def process(self, batch: DataFrame, step: Step) -> None:
        validated = validate_in_arrival_order(batch, *TRAFFIC_FIELDS)
        prev_count = step.counters.get("flows", 0)
        incoming = number_rows(validated.filter(IS_VALID), start=prev_count + 1)
        flow_count = step.counters["flows"] = prev_count + incoming.row_count
        completed_windows = range(
            self._shape.window_count(prev_count), self._shape.window_count(flow_count)
        )

        flows = step.before.read(self.RECENT).unionByName(
            project_traffic(incoming.rows, "ord")
        )
        is_expired = f"ord <= {completed_windows.stop * self._shape.slide}"
        writes = [
            partial(step.append, self.REJECTS, count_rejections(validated)),
            partial(step.replace, self.RECENT, flows.filter(f"NOT ({is_expired})")),
        ]
        idle_totals = None
        if completed_windows and "cumulative" in self._scopes:
            devices = flows.select("src_device").distinct()
            active, idle = split_by_keys(step.before.read(self.EARLIER), devices)
            # Ordinal 0 includes earlier traffic in every cumulative scope but no sliding window.
            flows = flows.unionByName(project_traffic(active, "0L AS ord"))
            history = idle.unionByName(preaggregate_traffic(flows.filter(is_expired)))
            writes.append(partial(step.replace, self.EARLIER, history))
            idle_totals = totals_from_preaggregated(idle)
        if completed_windows:
            windowed = WindowedFlows(flows, self._shape, completed_windows, idle_totals)
            writes.append(partial(self._report, step, windowed))
        run_concurrently(self.spark, *writes)

    def _report(self, step: Step, windowed: WindowedFlows) -> None:
        step.append(
            self.REPORT, build_dashboard_report(windowed, self._monitors, self._scopes)
        )
        versions = step.counters.get("thresholds", [])
        if not versions or any(
            versions[-1][name] != value for name, value in self._thresholds.items()
        ):
            new_version = {
                "first_window_id": windowed.window_ids.start,
                **self._thresholds,
            }
            step.counters["thresholds"] = [*versions, new_version]

    def thresholds(self) -> DataFrame:
        """Return each version of share, k and deviations with the first window it applied to."""
        schema = "first_window_id BIGINT, share DOUBLE, k INT, deviations DOUBLE"
        versions = self.store.latest().counters.get("thresholds", [])
        return constant_table(self.spark, versions, schema)

    def result(self) -> DataFrame:
        return self.read(self.REPORT)

    def rejects(self) -> DataFrame:
        """Return the cumulative count of rejected messages by reason."""
        grouped = self.read(self.REJECTS).groupBy("reason")
        return grouped.agg(*aliased_exprs(message_count="sum(message_count)"))
