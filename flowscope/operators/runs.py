"""Gaps-and-islands operators for consecutive alert windows and device sessionization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowscope.functions.clock import floor_to_period
from flowscope.functions.columns import aliased_exprs, not_null
from flowscope.functions.counters import FLOW_PACKETS
from flowscope.operators.cumulative import cumulative_top_k
from flowscope.operators.monitors import HeavyHitters, Monitors
from flowscope.operators.sliding import sliding_alerts
from flowscope.operators.windows import WindowedFlows
from flowscope.session import task_count


def heavy_hitter_episodes(windowed: WindowedFlows, share: float = 0.1) -> DataFrame:
    """Return each run of sliding windows where a device is a heavy hitter, with its peak total."""
    heavy_hitters = sliding_alerts(windowed, Monitors(HeavyHitters(share)))
    peaks = heavy_hitters.withColumnRenamed("total_packets", "peak_packets")
    return _find_consecutive_windows(
        peaks, ["src_device"], windowed.window_ids, peak_packets="max"
    )


def top_k_streaks(windowed: WindowedFlows, k: int = 3) -> DataFrame:
    """Return each run of windows where a device holds the same cumulative top-k rank."""
    rankings = cumulative_top_k(windowed, k)
    runs = _find_consecutive_windows(
        rankings, ["src_device", "place"], windowed.window_ids
    )
    return runs.selectExpr("place", "first_window_id", "last_window_id", "src_device")


def build_session_fragments(flows: DataFrame, gap: int) -> DataFrame:
    """Pre-aggregate each device's flows into periods of ``gap`` seconds.

    Flows in the same period always belong to the same session. The result has one row per device
    and period, regardless of flow volume.
    """
    valid_flows = flows.filter(not_null("flow_time", "src_device"))
    agg_exprs = aliased_exprs(
        first_time="bigint(min(flow_time))",
        last_time="bigint(max(flow_time))",
        flow_count="count(*)",
        packets=f"sum({FLOW_PACKETS})",
    )
    period_cols = aliased_exprs(period=floor_to_period("flow_time", gap))
    return (
        valid_flows.groupBy("src_device", *period_cols).agg(*agg_exprs).drop("period")
    )


def merge_sessions(fragments: DataFrame, gap: int) -> DataFrame:
    """Merge each device's fragments, or whole sessions, that are at most ``gap`` seconds apart."""
    return _merge_ranges(
        fragments,
        ["src_device"],
        "first_time",
        "last_time",
        gap,
        flow_count="sum",
        packets="sum",
    )


def _find_consecutive_windows(
    df: DataFrame, by: Sequence[str], window_ids: range, **aggs: str
) -> DataFrame:
    """Find runs of consecutive ``window_id`` values per group.

    Runs are first merged within blocks of windows. Only those that touch a block boundary, at most
    two per block, are then merged across the whole group.
    """
    block_size = len(window_ids) // task_count(df.sparkSession) + 1
    bounds = ("first_window_id", "last_window_id")
    unit_ranges = df.selectExpr(
        "*",
        *(f"window_id AS {bound}" for bound in bounds),
        f"window_id div {block_size} AS block",
    )
    block_runs = _merge_ranges(unit_ranges, [*by, "block"], *bounds, 1, **aggs)
    touches_boundary = (
        f"first_window_id % {block_size} = 0 OR (last_window_id + 1) % {block_size} = 0"
    )
    keyed_runs = block_runs.selectExpr(
        "*", f"if({touches_boundary}, -1, block) AS pool"
    )
    return _merge_ranges(keyed_runs, [*by, "pool"], *bounds, 1, **aggs).drop("pool")


def _merge_ranges(
    ranges: DataFrame,
    by: Sequence[str],
    start_col: str,
    end_col: str,
    gap: int,
    **aggs: str,
) -> DataFrame:
    """Merge ranges at most ``gap`` apart. ``aggs`` maps other columns to aggregate function names.

    Each group is sorted in a single task, so callers must bound the group size.
    """
    window_spec = f"PARTITION BY {', '.join(by)} ORDER BY {start_col}"
    prev_max_end = f"max({end_col}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    agg_funcs = {start_col: "min", end_col: "max", **aggs}
    return (
        ranges.selectExpr(
            "*",
            f"if({start_col} - {prev_max_end} <= {gap}, NULL, {start_col}) AS opens",
        )
        .selectExpr("*", f"max(opens) OVER ({window_spec}) AS run")
        .groupBy(*by, "run")
        .agg(
            *aliased_exprs(
                **{
                    column: f"{function}({column})"
                    for column, function in agg_funcs.items()
                }
            )
        )
        .drop("run")
    )
