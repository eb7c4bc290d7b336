"""Prune spans of cumulative totals that cannot trigger any monitor.

History is split into *segments* of windows (the ``stretch`` column). Within a segment, a total
cannot pass a threshold if it is below the minimum cutoff, and cannot reach the top k if k other
devices outrank it throughout. Neither check assumes monotonic totals, so no alerts are lost.

Segments initially double in length, because totals and cutoffs grow with history and so change by
a similar proportion in each. That usually leaves a few spans per window. If too many remain, for
example after a large negative counter, the segments are subdivided and the candidates rechecked.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from flowscope.functions.columns import aliased_exprs
from flowscope.operators.joins import join_lookup
from flowscope.operators.ordering import top_k_per_group
from flowscope.sources.scratch import checkpoint

_HALVINGS_PER_PASS = 4
_SPARE_ROWS_PER_WINDOW = 32
_SPARE_ROWS_PER_ALERT = 4

_SPAN_LENGTH = "(last_window_id - first_window_id + 1)"

# Ascending order of this key matches rank order: total descending with nulls last.
_RANK_SORT_KEY = f"coalesce(-total_packets, {2**63 - 1})"


def find_candidate_spans(
    spans: DataFrame, window_ids: range, k: int, cutoffs: DataFrame | None = None
) -> DataFrame:
    """Return sub-spans that may reach the top ``k`` (``may_rank``) or a cutoff (``may_pass``).

    ``cutoffs`` holds the minimum ``cutoff`` per ``window_id``. Once exploded into windows, the
    result is at most a constant factor larger than the number of windows and alerts.
    """
    candidates = _split_by_log2_bucket(spans)
    for split_depth in count(0, _HALVINGS_PER_PASS):
        candidates = _split_into_segments(candidates, split_depth)
        flagged = _check_cutoff_bounds(
            _check_rank_bounds(candidates, window_ids, k, split_depth),
            cutoffs,
            split_depth,
        )
        retained = flagged.filter("may_rank OR may_pass")
        candidates = checkpoint(
            retained.selectExpr(*spans.columns, "may_rank", "may_pass", "passes")
        )
        confirmed_count, unconfirmed_count = candidates.selectExpr(
            f"coalesce(sum({_SPAN_LENGTH}) FILTER (WHERE passes), 0)",
            f"coalesce(sum({_SPAN_LENGTH}) FILTER (WHERE passes IS NOT TRUE), 0)",
        ).first()
        # Single-window segments leave only k unconfirmed rows each, so the loop always terminates.
        row_budget = (2 * k + _SPARE_ROWS_PER_WINDOW) * len(window_ids)
        if unconfirmed_count <= row_budget + _SPARE_ROWS_PER_ALERT * confirmed_count:
            break
    return candidates


def _log2_bucket(window_id: str) -> str:
    """Return SQL for the log2 bucket: 0 for window 0, 1 for windows 1-2, 2 for 3-6, and so on."""
    return f"(length(bin({window_id} + 1)) - 1)"


def _segment_length(window_id: str, split_depth: int) -> str:
    return f"shiftleft(1L, greatest({_log2_bucket(window_id)} - {split_depth}, 0))"


def _segment_start(window_id: str, length: str) -> str:
    return f"({window_id} - ({window_id} + 1) % {length})"


def _split_by_log2_bucket(spans: DataFrame) -> DataFrame:
    buckets_expr = (
        f"sequence({_log2_bucket('first_window_id')}, {_log2_bucket('last_window_id')})"
    )
    exploded = spans.selectExpr("*", f"explode({buckets_expr}) AS doubling")
    length = "shiftleft(1L, doubling)"
    return _clip_to_segment(
        exploded.selectExpr(
            "*", f"{length} - 1 AS stretch", f"{length} AS stretch_length"
        )
    )


def _split_into_segments(spans: DataFrame, split_depth: int) -> DataFrame:
    """Split the previous pass's spans into this pass's segments, each keyed by its first window."""
    if not split_depth:
        return spans
    length = _segment_length("first_window_id", split_depth)
    start = _segment_start("first_window_id", "stretch_length")
    segments_expr = (
        f"explode(sequence({start}, last_window_id, stretch_length)) AS stretch"
    )
    return _clip_to_segment(
        spans.selectExpr("*", f"{length} AS stretch_length").selectExpr(
            "*", segments_expr
        )
    )


def _clip_to_segment(spans: DataFrame) -> DataFrame:
    return spans.selectExpr(
        "stretch",
        "stretch_length",
        "src_device",
        "greatest(first_window_id, stretch) AS first_window_id",
        "least(last_window_id, stretch + stretch_length - 1) AS last_window_id",
        "total_packets",
    )


def _check_rank_bounds(
    spans: DataFrame, window_ids: range, k: int, split_depth: int
) -> DataFrame:
    """Add ``may_rank`` by comparing each span with its segment's k-th largest per-device minimum."""
    if not k:
        return spans.selectExpr("*", "false AS may_rank")
    segment_window_count = f"least(stretch + stretch_length, {window_ids.stop}) - greatest(stretch, {window_ids.start})"
    full_coverage_devices = (
        spans.groupBy("stretch", "stretch_length", "src_device")
        .agg(
            *aliased_exprs(
                handicap=f"max({_RANK_SORT_KEY})", window_count=f"sum({_SPAN_LENGTH})"
            )
        )
        .filter(f"window_count = {segment_window_count}")
    )
    kth_ranked = top_k_per_group(
        full_coverage_devices, ["stretch"], ["handicap", "src_device"], k
    ).filter(f"place = {k}")
    bounds = kth_ranked.selectExpr(
        "stretch", "handicap AS bar_handicap", "src_device AS bar_device"
    )
    may_rank = f"""bar_device IS NULL OR {_RANK_SORT_KEY} < bar_handicap
                   OR ({_RANK_SORT_KEY} = bar_handicap AND src_device <= bar_device)"""
    return _join_segment_bounds(spans, bounds, split_depth).selectExpr(
        "*", f"{may_rank} AS may_rank"
    )


def _check_cutoff_bounds(
    spans: DataFrame, cutoffs: DataFrame | None, split_depth: int
) -> DataFrame:
    """Flag spans that reach their segment's minimum (``may_pass``) or maximum (``passes``) cutoff."""
    if cutoffs is None:
        return spans.selectExpr("*", "false AS may_pass", "false AS passes")
    segment_expr = _segment_start(
        "window_id", _segment_length("window_id", split_depth)
    )
    bounds = cutoffs.groupBy(*aliased_exprs(stretch=segment_expr)).agg(
        *aliased_exprs(lowest="min(cutoff)", highest="max(cutoff)")
    )
    return _join_segment_bounds(spans, bounds, split_depth).selectExpr(
        "*", "total_packets >= lowest AS may_pass", "total_packets >= highest AS passes"
    )


def _join_segment_bounds(
    spans: DataFrame, bounds: DataFrame, split_depth: int
) -> DataFrame:
    if not split_depth:
        # Safe to broadcast: 64-bit window ids fall into at most 63 log2 buckets.
        return spans.join(broadcast(bounds), "stretch", "left")
    return join_lookup(spans, bounds, "stretch", "left")
