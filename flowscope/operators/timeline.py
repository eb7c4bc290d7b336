"""Traffic aggregated by event time, including late arrivals. Flows without a time are excluded."""

from pyspark.sql import DataFrame

from flowscope.functions.clock import FLOW_DATE, FLOW_HOUR, HOUR, floor_to_period
from flowscope.functions.columns import double_literal, aliased_exprs, not_null
from flowscope.functions.counters import FLOW_PACKETS
from flowscope.operators.joins import attach_summary
from flowscope.operators.totals import device_totals, preaggregate_traffic
from flowscope.sources.scratch import checkpoint

_FLOW_DURATION_SECONDS = "greatest(bigint(duration), 1)"
_FLOW_END_TIME = f"(flow_time + {_FLOW_DURATION_SECONDS})"


def daily_totals(flows: DataFrame) -> DataFrame:
    """Return device totals per UTC ``flow_date``."""
    return device_totals(
        _filter_timed_flows(flows).selectExpr("*", f"{FLOW_DATE} AS flow_date"),
        ["flow_date"],
    )


def time_window_totals(
    flows: DataFrame, length: int = HOUR, step: int = 600
) -> DataFrame:
    """Return device totals per ``window_start`` for ``length``-second windows sliding by ``step``.

    Flows are pre-aggregated per step, so only those sums are replicated to overlapping windows.
    """
    if step < 1 or length < step or length % step:
        raise ValueError(
            f"the length, {length}, must be a multiple of the step, {step}"
        )
    bucketed_flows = _filter_timed_flows(flows).selectExpr(
        "*", f"{floor_to_period('flow_time', step)} AS step_start"
    )
    return window_totals_from_steps(
        preaggregate_traffic(bucketed_flows, ["step_start"]), length, step
    )


def window_totals_from_steps(traffic: DataFrame, length: int, step: int) -> DataFrame:
    """Return device totals per ``window_start`` from traffic pre-aggregated by ``step_start``."""
    explode_windows = f"explode(sequence(step_start - {length - step}, step_start, {step})) AS window_start"
    return device_totals(traffic.selectExpr("*", explode_windows), ["window_start"])


def heavy_changers(flows: DataFrame, share: float = 0.01) -> DataFrame:
    """Return devices that account for at least ``share`` of the absolute day-over-day change."""
    daily_packets = (
        _filter_timed_flows(flows)
        .groupBy("src_device", *aliased_exprs(sent_on=FLOW_DATE))
        .agg(*aliased_exprs(sent=f"sum({FLOW_PACKETS})"))
    )
    current_and_previous = daily_packets.selectExpr(
        "src_device",
        """stack(2, sent_on, sent, NULL, date_add(sent_on, 1), NULL, sent)
           AS (flow_date, today, yesterday)""",
    )
    changes = current_and_previous.groupBy("flow_date", "src_device").agg(
        *aliased_exprs(
            today="sum(today)",
            yesterday="sum(yesterday)",
            packet_change="coalesce(sum(today), 0) - coalesce(sum(yesterday), 0)",
        )
    )
    changes = checkpoint(changes)
    daily_summary = changes.groupBy("flow_date").agg(
        *aliased_exprs(
            all_changes="sum(abs(packet_change))",
            comparable="count(today) > 0 AND count(yesterday) > 0",
        )
    )
    is_heavy_changer = f"abs(packet_change) >= {double_literal(share)} * all_changes"
    return (
        attach_summary(changes, daily_summary, ["flow_date"])
        .filter(f"comparable AND packet_change <> 0 AND {is_heavy_changer}")
        .selectExpr(
            "flow_date",
            "src_device",
            "coalesce(today, 0) AS packets",
            "coalesce(yesterday, 0) AS previous_packets",
            "packet_change",
        )
    )


def hourly_load(flows: DataFrame) -> DataFrame:
    """Return open flows and packets per device and hour, prorating packets over flow duration."""
    explode_hours = (
        f"explode(sequence({FLOW_HOUR}, {_FLOW_END_TIME} - 1, {HOUR})) AS hour_start"
    )
    overlap_seconds = f"least({_FLOW_END_TIME}, hour_start + {HOUR}) - greatest(flow_time, hour_start)"
    prorated_packets = (
        f"greatest({FLOW_PACKETS}, 0) * ({overlap_seconds}) / {_FLOW_DURATION_SECONDS}"
    )
    return (
        _filter_timed_flows(flows)
        .selectExpr("*", explode_hours)
        .groupBy("src_device", "hour_start")
        .agg(*aliased_exprs(flow_count="count(*)", packets=f"sum({prorated_packets})"))
    )


def peak_open_flows(flows: DataFrame) -> DataFrame:
    """Return each device's peak number of concurrent flows and the first second it occurred.

    Runs a sweep line over per-second net opens and closes, one hour at a time. Each hour reduces to
    its net change and local peak, so no task sorts more than 3,600 seconds of a device.
    """
    deltas = (
        _filter_timed_flows(flows)
        .selectExpr(
            "src_device",
            f"stack(2, bigint(flow_time), 1, {_FLOW_END_TIME}, -1) AS (moment, change)",
        )
        .groupBy("src_device", "moment")
        .agg(*aliased_exprs(change="sum(change)"))
        .selectExpr("*", f"{floor_to_period('moment', HOUR)} AS hour_start")
    )
    hour_window = "OVER (PARTITION BY src_device, hour_start ORDER BY moment ROWS UNBOUNDED PRECEDING)"
    hourly_peaks = (
        deltas.selectExpr("*", f"sum(change) {hour_window} AS rise")
        .groupBy("src_device", "hour_start")
        .agg(
            *aliased_exprs(
                change="sum(change)",
                rise="max(rise)",
                moment=f"max_by(moment, rise * {HOUR} - (moment - hour_start))",
            )
        )
    )
    device_window = (
        "OVER (PARTITION BY src_device ORDER BY hour_start ROWS UNBOUNDED PRECEDING)"
    )
    return (
        hourly_peaks.selectExpr(
            "*", f"sum(change) {device_window} - change + rise AS peak"
        )
        .groupBy("src_device")
        .agg(
            *aliased_exprs(
                peak_flows="max(peak)",
                peak_time="max_by(moment, struct(peak, -moment))",
            )
        )
    )


def _filter_timed_flows(flows: DataFrame) -> DataFrame:
    return flows.filter(not_null("flow_time", "src_device"))
