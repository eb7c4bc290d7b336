"""Backtest any number of saved dashboard settings without collecting them to the driver."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowscope.functions.columns import aliased_exprs
from flowscope.functions.moments import (
    array_moments,
    outlier_cutoff,
    share_cutoff,
    with_statistics,
)
from flowscope.operators.joins import join_lookup
from flowscope.operators.ranks import compute_partition_boundaries
from flowscope.operators.sliding import (
    SORTED_ROWS_PER_SIZE,
    block_partition_keys,
    sliding_totals_by_size,
)
from flowscope.operators.windows import (
    EXPLODE_WINDOW_IDS,
    WindowedFlows,
    WindowShape,
    number_traffic,
)

# Unpivot each setting into three rules, each with only the parameter its monitor uses. Adding
# zero normalizes a share of -0.0 to 0.0, so the two deduplicate to one rule.
_RULES = """stack(3, 'heavy_hitter', min_share + 0D, NULL, NULL,
                     'top_k', NULL, top_k, NULL,
                     'outlier', NULL, NULL, deviations) AS (monitor, share, k, deviations)"""

# Most cutoffs fall within this many top ranks, in which case the rest of the ranking is skipped.
_LEADING_RANKS = 16


def saved_settings_alerts(
    flows: DataFrame, settings: DataFrame, slide: int = 10
) -> DataFrame:
    """Return the sliding alert count and first alert window per setting, monitor and device.

    Each window of each size becomes one row with its statistics and a ranking array bounded by the
    window size. Rules shared by several settings are deduplicated and evaluated once per row.
    """
    size_count = (
        settings.filter("window_size >= 1").select("window_size").distinct().count()
    )
    boundaries = compute_partition_boundaries(
        flows, "flow_id", SORTED_ROWS_PER_SIZE * max(size_count, 1)
    )
    numbered = number_traffic(flows, boundaries)
    valid_settings = settings.filter(f"window_size BETWEEN 1 AND {numbered.row_count}")
    min_max_exprs = ("coalesce(min(window_size), 1)", "coalesce(max(window_size), 1)")
    min_shape, max_shape = (
        WindowShape(size, slide, allow_gaps=True)
        for size in valid_settings.selectExpr(*min_max_exprs).first()
    )
    window_ids = range(min_shape.window_count(numbered.row_count))
    windowed = WindowedFlows(numbered.rows, max_shape, window_ids, cuts=boundaries)
    window_sizes = valid_settings.select("window_size").distinct()
    span_dfs = sliding_totals_by_size(windowed, window_sizes, numbered.row_count)
    segments = reduce(DataFrame.unionByName, map(_rank_spans_by_segment, span_dfs))

    setting_rules = valid_settings.selectExpr(
        "setting_id", "window_size", _RULES
    ).selectExpr(
        "setting_id", "window_size", "struct(monitor, share, k, deviations) AS rule"
    )
    rules_by_size = setting_rules.groupBy("window_size").agg(
        *aliased_exprs(rules="collect_set(rule)")
    )
    windows = _rank_windows(
        join_lookup(segments, rules_by_size, "window_size"), max_shape.size
    )
    alert_counts = (
        _select_devices(windows)
        .groupBy("window_size", "rule", "src_device")
        .agg(*aliased_exprs(window_count="count(*)", first_window_id="min(window_id)"))
    )
    return alert_counts.join(setting_rules, ["window_size", "rule"]).select(
        "setting_id", "rule.monitor", "src_device", "window_count", "first_window_id"
    )


def _rank_spans_by_segment(spans: DataFrame) -> DataFrame:
    """Collect each segment's ``spans`` into a sorted array, at most three per flow in a window."""
    # Struct order matches rank order: total descending with nulls last, then device name.
    span_struct = f"""struct(coalesce(-total_packets, {2**63 - 1}) AS handicap, src_device,
                       total_packets, first_window_id, last_window_id)"""
    agg_exprs = aliased_exprs(
        spans=f"sort_array(collect_list({span_struct}))",
        first_window_id="min(first_window_id)",
        last_window_id="max(last_window_id)",
    )
    return (
        spans.groupBy("stretch", "window_size", *block_partition_keys(spans))
        .agg(*agg_exprs)
        .drop("range_id")
    )


def _rank_windows(segments: DataFrame, max_window_size: int) -> DataFrame:
    """Build each window's ``ranking`` and statistics from the presorted spans that cover it.

    Per-device, per-window totals far outnumber the flows. This avoids sorting them or retaining
    them beyond their own window.
    """
    covers_window = (
        "span -> span.first_window_id <= window_id AND span.last_window_id >= window_id"
    )
    windows = (
        segments.selectExpr("*", EXPLODE_WINDOW_IDS)
        .selectExpr("*", f"filter(spans, {covers_window}) AS ranking")
        .selectExpr("*", "array_compact(ranking.total_packets) AS totals")
    )
    return with_statistics(
        windows.select("*", *aliased_exprs(**array_moments("totals", max_window_size)))
    )


def _select_devices(windows: DataFrame) -> DataFrame:
    """Return one row per window, ``rule`` and matching ``src_device``."""
    cutoff_expr = f"""CASE rule.monitor
        WHEN 'heavy_hitter' THEN {share_cutoff("rule.share")}
        WHEN 'outlier' THEN {outlier_cutoff("rule.deviations", inclusive=True)} END"""
    candidates = f"""if(get(ranking, {_LEADING_RANKS}).total_packets >= cutoff,
                        ranking, slice(ranking, 1, {_LEADING_RANKS}))"""
    top_k_matches = "slice(ranking, 1, least(greatest(rule.k, 0), size(ranking)))"
    cutoff_matches = f"filter({candidates}, entry -> entry.total_packets >= cutoff)"
    matches = f"if(cutoff IS NULL, {top_k_matches}, {cutoff_matches})"
    return (
        windows.selectExpr("*", "explode(rules) AS rule")
        .withColumn("cutoff", expr(cutoff_expr))
        .selectExpr("*", f"explode({matches}.src_device) AS src_device")
    )
