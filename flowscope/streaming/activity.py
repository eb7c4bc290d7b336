"""Event-time tables of device activity, updated whenever late flows arrive.

Arbitrarily late flows are accepted, so there is no watermark. The stored table serves as the
state, and each batch rewrites only the affected hourly partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flowscope.functions.clock import FLOW_HOUR, HOUR, epoch_hour, build_time_ranges
from flowscope.functions.columns import aliased_exprs, not_null
from flowscope.functions.counters import TOTAL_PACKETS
from flowscope.operators.joins import split_by_keys
from flowscope.operators.runs import merge_sessions, build_session_fragments
from flowscope.operators.totals import project_traffic
from flowscope.schema import TRAFFIC_FIELDS, TRAFFIC_SCHEMA
from flowscope.sources.job_store import Commit, Step, Table
from flowscope.sources.scratch import checkpoint
from flowscope.streaming.job import FLOWS, StreamJob, require_positive

_HOURLY_KEY = ("hour_start", "src_device")


class HourlyTotals(StreamJob):
    """Incrementally maintain the hourly flow count and packet total for each device.

    Packet counts are stored per direction because a later flow can supply one that was missing.
    """

    feed = FLOWS.only("flow_time", *TRAFFIC_FIELDS)
    HOURS = Table(
        "hourly_totals",
        f"hour_start BIGINT, {TRAFFIC_SCHEMA}, flow_count BIGINT, total_packets BIGINT",
        period=epoch_hour("hour_start"),
        unit="hour",
    )

    def process(self, batch: DataFrame, step: Step) -> None:
        valid_df = batch.filter(not_null("flow_time", "src_device"))
        incoming_df = project_traffic(
            valid_df, f"{FLOW_HOUR} AS hour_start", "1L AS flow_count"
        )
        hours = self.HOURS.periods_in(incoming_df)
        existing_df = step.before.read(self.HOURS, hours)
        keys_df = incoming_df.select(*_HOURLY_KEY).distinct()
        agg_exprs = aliased_exprs(
            src_packets="sum(src_packets)",
            dst_packets="sum(dst_packets)",
            flow_count="sum(flow_count)",
            total_packets=TOTAL_PACKETS,
        )
        matched_df, unchanged_df = split_by_keys(existing_df, keys_df)
        combined_df = matched_df.drop("total_packets").unionByName(incoming_df)
        updated_df = combined_df.groupBy(*_HOURLY_KEY).agg(*agg_exprs)
        step.replace_periods(self.HOURS, hours, unchanged_df.unionByName(updated_df))

    def result(self) -> DataFrame:
        return self.read(self.HOURS).drop("src_packets", "dst_packets")


class DeviceSessions(StreamJob):
    """Incrementally sessionize each device's flows, splitting on gaps longer than ``gap`` seconds.

    Sessions are partitioned by their end hour. Each batch's time ranges are pushed down to the
    scan. Only sessions within ``gap`` of an incoming flow are merged, and only their partitions
    are rewritten. New sessions are appended to the existing data.
    """

    feed = FLOWS.only("flow_time", *TRAFFIC_FIELDS)
    SESSIONS = Table(
        "sessions",
        "src_device STRING, first_time BIGINT, last_time BIGINT, flow_count BIGINT, packets BIGINT",
        period=epoch_hour("last_time"),
        unit="hour",
    )

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        *,
        gap: int = 1_800,
    ):
        require_positive(gap=gap)
        self._gap = gap
        super().__init__(spark, input_path, output_path, gap=gap)

    def process(self, batch: DataFrame, step: Step) -> None:
        fragments_df = checkpoint(build_session_fragments(batch, self._gap))
        matched_df = checkpoint(self._sessions_near(fragments_df, step.before))
        hours = self.SESSIONS.periods_in(matched_df)
        existing_df = step.before.read(self.SESSIONS, hours)
        _, unchanged_df = split_by_keys(
            existing_df, matched_df.select("src_device", "first_time")
        )
        merged_df = merge_sessions(matched_df.unionByName(fragments_df), self._gap)
        step.replace_periods(self.SESSIONS, hours, unchanged_df.unionByName(merged_df))

    def _sessions_near(
        self, fragments_df: DataFrame, previous_commit: Commit
    ) -> DataFrame:
        def build_gap_predicate(start: int | str, end: int | str) -> str:
            return (
                f"(old.last_time >= bigint({start}) - {self._gap}"
                f" AND old.first_time <= bigint({end}) + {self._gap})"
            )

        buckets = (
            fragments_df.selectExpr(f"floor(first_time / {self._gap})")
            .distinct()
            .collect()
        )
        ranges = build_time_ranges((bucket for (bucket,) in buckets), self._gap)
        if not ranges:
            return fragments_df
        first_hour = (ranges[0][0] - self._gap) // HOUR
        hours = [
            hour
            for hour in previous_commit.periods(self.SESSIONS)
            if hour >= first_hour
        ]
        existing_df = previous_commit.read(self.SESSIONS, hours).alias("old")
        candidates_df = existing_df.filter(
            " OR ".join(build_gap_predicate(start, end) for start, end in ranges)
        )
        join_condition = f"old.src_device = new.src_device AND {build_gap_predicate('new.first_time', 'new.last_time')}"
        return candidates_df.join(
            fragments_df.alias("new"), expr(join_condition), "left_semi"
        )

    def result(self) -> DataFrame:
        return self.read(self.SESSIONS)
