"""Tiered retention that rolls up older flows while preserving per-device totals."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.functions.clock import DAY, FLOW_DAY, HOUR, epoch_day, floor_to_period
from flowscope.functions.columns import aliased_exprs, not_null
from flowscope.schema import FLOW_SCHEMA
from flowscope.sources.job_store import AppendOnlyTable, Step, Table
from flowscope.streaming.job import FLOWS, StreamJob

_CAN_ROLL_UP = not_null("flow_time", "src_device")
_METRIC_COLUMNS = ("flow_count", "src_packets", "dst_packets")
_MIN_DAY_SENTINEL = -(2**30)


class FlowRetention(StreamJob):
    """Retain recent raw flows and roll up older ones into hourly, then daily, sums per device.

    A flow's age is the number of days from its UTC date to the latest date seen. It is replaced by
    an hourly rollup at ``hourly_age`` and a daily rollup at ``daily_age``. Flows with a null time
    or source device are kept raw indefinitely. A late flow is merged into its period's current
    tier. A batch rewrites only the day partitions that receive new sums or reach an age threshold,
    and processed input is never reread.
    """

    feed = FLOWS
    RECENT = Table("recent_flows", FLOW_SCHEMA, FLOW_DAY)
    UNFOLDABLE = AppendOnlyTable("unfoldable_flows", FLOW_SCHEMA)
    SUMS = Table(
        "sums",
        "tier STRING, period_start BIGINT, src_device STRING, flow_count BIGINT, "
        "src_packets BIGINT, dst_packets BIGINT",
        epoch_day("period_start"),
    )

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        *,
        hourly_age: int = 2,
        daily_age: int = 5,
    ):
        if not 0 <= hourly_age <= daily_age:
            raise ValueError(
                f"hourly_age must lie between 0 and {daily_age}, not {hourly_age}"
            )
        self._hourly_age = hourly_age
        self._daily_age = daily_age
        super().__init__(
            spark, input_path, output_path, hourly_age=hourly_age, daily_age=daily_age
        )

    def process(self, batch: DataFrame, step: Step) -> None:
        step.append(self.UNFOLDABLE, batch.filter(f"NOT ({_CAN_ROLL_UP})"))
        batch_days = self.RECENT.periods_in(batch.filter(not_null("flow_time")))
        prev_latest_day = step.counters.get("latest_day", _MIN_DAY_SENTINEL)
        latest_day = step.counters["latest_day"] = max([prev_latest_day, *batch_days])
        hourly_cutoff = latest_day - self._hourly_age
        daily_cutoff = latest_day - self._daily_age

        rollup_days = {
            d
            for d in {*step.before.periods(self.RECENT), *batch_days}
            if d <= hourly_cutoff
        }
        is_expired = f"{FLOW_DAY} <= {hourly_cutoff}"
        step.replace_periods(
            self.RECENT,
            rollup_days,
            batch.filter(f"{_CAN_ROLL_UP} AND NOT ({is_expired})"),
        )

        daily_rollup_days = range(
            prev_latest_day - self._daily_age + 1, daily_cutoff + 1
        )
        days = rollup_days | {
            day for day in step.before.periods(self.SUMS) if day in daily_rollup_days
        }
        late = batch.filter(f"{_CAN_ROLL_UP} AND {is_expired}")
        expired = _to_retention_entries(
            step.before.read(self.RECENT, rollup_days).unionByName(late)
        ).drop("flow_id")
        entries = step.before.read(self.SUMS, days).unionByName(expired)
        step.replace_periods(self.SUMS, days, _roll_up_entries(entries, daily_cutoff))

    def result(self) -> DataFrame:
        commit = self.store.latest()
        raw = _to_retention_entries(
            commit.read(self.RECENT).unionByName(commit.read(self.UNFOLDABLE))
        )
        return raw.unionByName(commit.read(self.SUMS), allowMissingColumns=True)


def _to_retention_entries(flows: DataFrame) -> DataFrame:
    return flows.selectExpr(
        "'flow' AS tier",
        "bigint(flow_time) AS period_start",
        "src_device",
        "flow_id",
        "1L AS flow_count",
        "bigint(src_packets) AS src_packets",
        "bigint(dst_packets) AS dst_packets",
    )


def _roll_up_entries(entries: DataFrame, daily_cutoff: int) -> DataFrame:
    is_daily = f"{epoch_day('period_start')} <= {daily_cutoff}"
    day_start, hour_start = (
        floor_to_period("period_start", length) for length in (DAY, HOUR)
    )
    period_keys = aliased_exprs(
        tier=f"if({is_daily}, 'day', 'hour')",
        period_start=f"if({is_daily}, {day_start}, {hour_start})",
    )
    sums = aliased_exprs(**{name: f"sum({name})" for name in _METRIC_COLUMNS})
    return entries.groupBy(*period_keys, "src_device").agg(*sums)
