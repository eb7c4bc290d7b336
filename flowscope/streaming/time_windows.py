"""Run the three monitors over event-time windows, reporting each window once."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.functions.clock import HOUR
from flowscope.operators.monitors import evaluate_monitors, build_monitors
from flowscope.operators.timeline import window_totals_from_steps
from flowscope.operators.totals import preaggregate_traffic, project_traffic
from flowscope.schema import FLOW_SCHEMA, REPORT_SCHEMA, TRAFFIC_SCHEMA
from flowscope.sources.job_store import AppendOnlyTable, Step, Table
from flowscope.sources.scratch import checkpoint
from flowscope.streaming.closing import close_periods
from flowscope.streaming.job import FLOWS, StreamJob, require_positive


class TimeWindowMonitor(StreamJob):
    """Report each window of ``length`` seconds once event time reaches its end plus ``wait``.

    A window starts every ``slide`` seconds. A flow counts in all its windows, unless it arrives
    after one of them was closed: then it counts in none and goes to ``late_flows``. Neither table
    depends on batch boundaries. The state is each device's traffic per slide of an open window.
    """

    feed = FLOWS
    in_order = True
    REPORT = AppendOnlyTable("report", f"window_start BIGINT, {REPORT_SCHEMA}")
    LATE = AppendOnlyTable("late_flows", FLOW_SCHEMA)
    OPEN_TRAFFIC = Table("open_traffic", f"step_start BIGINT, {TRAFFIC_SCHEMA}")

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        *,
        length: int = HOUR,
        slide: int = 600,
        wait: int = HOUR,
        share: float = 0.1,
        k: int = 3,
        deviations: float = 2,
    ):
        require_positive(length=length, slide=slide)
        if length % slide or wait % slide or wait < 0:
            raise ValueError(
                f"length and wait must be whole numbers of slides of {slide} seconds"
            )
        self._length = length
        self._slide = slide
        self._wait = wait
        self._monitors = build_monitors(share, k, deviations, inclusive=True)
        super().__init__(
            spark, input_path, output_path, length=length, slide=slide, wait=wait
        )

    def process(self, batch_df: DataFrame, step: Step) -> None:
        slides = close_periods(batch_df, step, self._slide, self._wait)
        step.append(self.LATE, slides.late)

        on_time_df = project_traffic(slides.punctual, "period_start AS step_start")
        pending_df = step.before.read(self.OPEN_TRAFFIC).unionByName(on_time_df)
        traffic_df = checkpoint(preaggregate_traffic(pending_df, ["step_start"]))
        # A window closes when its last slide closes.
        last_reported_start = slides.closed_before + self._slide - self._length
        last_closed_start = slides.closed_now + self._slide - self._length
        step.replace(
            self.OPEN_TRAFFIC, traffic_df.filter(f"step_start > {last_closed_start}")
        )
        if last_closed_start > last_reported_start:
            totals_df = window_totals_from_steps(traffic_df, self._length, self._slide)
            closed_df = totals_df.filter(
                f"window_start > {last_reported_start} AND window_start <= {last_closed_start}"
            )
            step.append(
                self.REPORT,
                evaluate_monitors(closed_df, self._monitors, ["window_start"]),
            )

    def result(self) -> DataFrame:
        return self.read(self.REPORT)
