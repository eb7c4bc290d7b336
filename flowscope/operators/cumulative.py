"""Cumulative totals and monitor alerts at the end of each count window.

Every device seen so far belongs to every later window, so materializing one row per window and
device is too expensive. The monitors use spans instead: window intervals over which a device's
total is constant. Each window's moments are running sums of the deltas at span boundaries, and
only candidate spans are exploded into per-window rows.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from flowscope.functions.columns import aliased_exprs, not_null
from flowscope.functions.moments import square, with_statistics
from flowscope.operators.joins import join_lookup, estimate_fixed_width_bytes
from flowscope.operators.monitors import Monitors, order_by_total, explode_alert_labels
from flowscope.operators.ordering import (
    global_running_sums,
    with_running_sums,
    top_k_per_group,
)
from flowscope.operators.shortlist import find_candidate_spans
from flowscope.operators.totals import preaggregate_traffic, project_traffic
from flowscope.operators.windows import EXPLODE_WINDOW_IDS, WindowedFlows
from flowscope.sources.scratch import checkpoint

# At this many windows, the cost of shuffling a span is negligible compared with exploding it.
_LONG_SPAN_THRESHOLD = 100


def cumulative_totals(windowed: WindowedFlows) -> DataFrame:
    """Return each device's cumulative totals as spans, one per window in which it has new flows."""
    window_ids = windowed.window_ids
    range_cols = ["range_id"] if windowed.range_count else []
    traffic = project_traffic(
        windowed.flows, *range_cols, f"{windowed.entry_window} AS window_id"
    )
    filtered = traffic.filter(f"window_id < {window_ids.stop}").filter(
        not_null("src_device")
    )
    sum_cols = {"src_sum": "src_packets", "dst_sum": "dst_packets"}
    if range_cols:
        # Pre-aggregate only the data that is shuffled: one row per device and range.
        aggregated = preaggregate_traffic(
            filtered, range_cols, window_id="min(window_id)"
        )
        running_sums = with_running_sums(
            filtered,
            ["src_device"],
            "window_id",
            sum_cols,
            "range_id",
            aggregated,
            windowed.range_count,
        )
    else:
        aggregated = preaggregate_traffic(filtered, ["window_id"])
        running_sums = with_running_sums(
            aggregated, ["src_device"], "window_id", sum_cols, windowed.window_block
        )
    spans = running_sums.selectExpr(
        "src_device",
        "window_id AS first_window_id",
        f"coalesce(next_window_id, {window_ids.stop}) - 1 AS last_window_id",
        "src_sum + dst_sum AS total_packets",
    )
    # Only the last row per device and window produces a non-empty span.
    return spans.filter("first_window_id <= last_window_id")


def cumulative_top_k(windowed: WindowedFlows, k: int) -> DataFrame:
    """Return the ``k`` largest cumulative totals per window, with their rank in ``place``."""
    spans = _with_idle_candidates(checkpoint(cumulative_totals(windowed)), windowed, k)
    candidates = find_candidate_spans(spans, windowed.window_ids, k)
    return _rank_candidates(_repartition_long_spans(candidates, windowed), k)


def cumulative_alerts(windowed: WindowedFlows, monitors: Monitors) -> DataFrame:
    """Evaluate the monitors on the cumulative scope of every window."""
    if not monitors.cutoffs:
        ranked = cumulative_top_k(windowed, monitors.depth)
        return explode_alert_labels(ranked, monitors.rank_tests, ["window_id"])

    window_ids = windowed.window_ids
    spans = checkpoint(cumulative_totals(windowed))
    statistics = with_statistics(_window_moments(spans, windowed))
    cutoffs = checkpoint(
        statistics.select("window_id", *aliased_exprs(**monitors.cutoffs))
    )
    min_cutoffs = cutoffs.selectExpr("window_id", f"{monitors.lowest_cutoff} AS cutoff")
    spans_with_idle = _with_idle_candidates(
        spans, windowed, monitors.depth, min_cutoffs
    )
    candidates = _repartition_long_spans(
        find_candidate_spans(spans_with_idle, window_ids, monitors.depth, min_cutoffs),
        windowed,
    )

    size_bytes = estimate_fixed_width_bytes(cutoffs, len(window_ids))
    with_cutoffs = join_lookup(
        _explode_spans(candidates.filter("may_pass")),
        cutoffs,
        "window_id",
        size=size_bytes,
    )
    alert_dfs = [
        explode_alert_labels(with_cutoffs, monitors.threshold_tests, ["window_id"])
    ]
    if monitors.depth:
        ranked = _rank_candidates(candidates, monitors.depth)
        alert_dfs.append(
            explode_alert_labels(ranked, monitors.rank_tests, ["window_id"])
        )
    return reduce(DataFrame.unionByName, alert_dfs)


def _with_idle_candidates(
    spans: DataFrame, windowed: WindowedFlows, k: int, cutoffs: DataFrame | None = None
) -> DataFrame:
    """Add full-length spans for idle devices that are in the idle top ``k`` or reach any cutoff."""
    idle_totals = windowed.idle_totals
    window_ids = windowed.window_ids
    if idle_totals is None:
        return spans
    candidates = idle_totals.orderBy(*order_by_total()).limit(k)
    if cutoffs is not None:
        threshold_candidates = idle_totals.filter(
            col("total_packets") >= cutoffs.select(F.min("cutoff")).scalar()
        )
        candidates = candidates.unionByName(threshold_candidates).distinct()
    span_bounds = aliased_exprs(
        first_window_id=f"{window_ids.start}L", last_window_id=f"{window_ids.stop - 1}L"
    )
    return spans.unionByName(candidates.select("*", *span_bounds))


def _window_moments(spans: DataFrame, windowed: WindowedFlows) -> DataFrame:
    """Compute the count, sum and sum of squares of the cumulative totals in each window."""
    window_ids = windowed.window_ids
    span_deltas = spans.filter(not_null("total_packets")).selectExpr(
        "stack(2, first_window_id, 1L, last_window_id + 1, -1L) AS (window_id, sign)",
        "total_packets",
    )
    all_windows = spans.sparkSession.range(window_ids.start, window_ids.stop)
    zero_deltas = all_windows.selectExpr(
        "id AS window_id", "0L AS sign", "0L AS total_packets"
    )
    deltas = span_deltas.filter(f"window_id < {window_ids.stop}").unionByName(
        zero_deltas
    )
    if windowed.idle_totals is not None:
        initial_delta_exprs = (
            f"{window_ids.start}L AS window_id",
            "1L AS sign",
            "total_packets",
        )
        idle_totals = windowed.idle_totals.filter(not_null("total_packets"))
        deltas = deltas.unionByName(idle_totals.selectExpr(*initial_delta_exprs))
    agg_exprs = {
        "value_count": "sum(sign)",
        "value_sum": "sum(sign * total_packets)",
        "square_sum": f"sum(sign * {square('total_packets')})",
    }
    window_deltas = deltas.groupBy("window_id").agg(*aliased_exprs(**agg_exprs))
    return global_running_sums(
        window_deltas, "window_id", list(agg_exprs), windowed.window_block
    )


def _repartition_long_spans(spans: DataFrame, windowed: WindowedFlows) -> DataFrame:
    """Repartition long spans, which skew one range when high-traffic devices go idle together."""
    if not windowed.range_count:
        return spans
    is_long = expr(f"last_window_id - first_window_id >= {_LONG_SPAN_THRESHOLD}")
    long_spans = spans.filter(is_long).repartition(
        windowed.range_count, "src_device", "first_window_id"
    )
    return spans.filter(~is_long).unionByName(long_spans)


def _explode_spans(spans: DataFrame) -> DataFrame:
    return spans.selectExpr(EXPLODE_WINDOW_IDS, "src_device", "total_packets")


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        _explode_spans(candidates.filter("may_rank")),
        ["window_id"],
        order_by_total(),
        k,
    )
