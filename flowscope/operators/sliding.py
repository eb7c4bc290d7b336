"""Totals and monitors over count-based sliding windows.

Consecutive windows are grouped into small blocks, each holding the flows its windows cover. Totals,
statistics and rankings are all computed within a block. Block size depends only on the window
shape, so it is not affected by device skew.

A block whose flows all lie in one range partition is processed in place. The remaining blocks are
repartitioned, which is the only shuffle. These two *parts* are unioned only after their final
aggregation, because a union discards the partitioning of its inputs.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import explode, expr, row_number

from flowscope.functions.columns import aliased_exprs, not_null
from flowscope.functions.counters import FLOW_PACKETS
from flowscope.functions.moments import moment_aggregates, with_statistics
from flowscope.operators.monitors import Monitors, order_by_total, explode_alert_labels
from flowscope.operators.totals import project_traffic
from flowscope.operators.windows import EXPLODE_WINDOW_IDS, WindowedFlows, WindowShape
from flowscope.session import estimate_partition_count

# Block length as a multiple of the window size, so one flow in 32 is replicated to two blocks.
_WINDOW_SIZES_PER_BLOCK = 32
_MAX_LANES = 16
# Rows sorted per flow and window size: two deltas, then at most three span segments.
SORTED_ROWS_PER_SIZE = 5


def sliding_totals(windowed: WindowedFlows) -> DataFrame:
    """Return ``total_packets`` for each ``window_id`` and each ``src_device`` with a flow in it."""
    columns = (EXPLODE_WINDOW_IDS, "src_device", "total_packets")
    parts = [
        spans.filter(not_null("src_device")).selectExpr(*columns)
        for spans in _compute_spans(windowed)
    ]
    return reduce(DataFrame.unionByName, parts)


def sliding_alerts(windowed: WindowedFlows, monitors: Monitors) -> DataFrame:
    """Evaluate the monitors on the sliding scope of every window."""
    parts = [
        _compute_alerts_by_block(spans, windowed.shape.size, monitors)
        for spans in _compute_spans(windowed)
    ]
    return reduce(DataFrame.unionByName, parts)


def _compute_alerts_by_block(
    spans: DataFrame, window_size: int, monitors: Monitors
) -> DataFrame:
    thresholds = _compute_block_thresholds(spans, window_size, monitors)
    threshold_lookup = "bars[int(window_id - bars[0].window_id)]"
    # Flows and windows per task are bounded, so a task's thresholds fit in the join's hash table.
    candidates = (
        spans.join(thresholds.hint("shuffle_hash"), block_partition_keys(spans))
        .selectExpr("*", EXPLODE_WINDOW_IDS)
        .selectExpr(
            "*",
            *(
                f"{threshold_lookup}.{name} AS {name}"
                for name in ["bar", *monitors.cutoffs]
            ),
        )
        .filter("if(bar IS NULL, src_device IS NOT NULL, total_packets >= bar)")
    )
    if monitors.depth:
        # Rows that meet the threshold are the window's top ranks, so only they need sorting.
        rank_window = Window.partitionBy(
            "window_id", *block_partition_keys(spans)
        ).orderBy(*order_by_total())
        candidates = candidates.withColumn("place", row_number().over(rank_window))
    return explode_alert_labels(
        candidates, monitors.threshold_tests | monitors.rank_tests, ["window_id"]
    )


def sliding_totals_by_size(
    windowed: WindowedFlows, sizes: DataFrame, flow_count: int
) -> list[DataFrame]:
    """Return :func:`sliding_totals` as spans per part, for each distinct size in ``sizes``.

    ``windowed`` has the largest ``window_size`` and the window ids of the smallest. Blocks are
    assigned once and each ``block`` is evaluated at every size, so more sizes mean fewer flows per
    block and task. Spans are split at ``stretch`` boundaries; a stretch is a bucket of as many
    consecutive windows as one flow can belong to.
    """
    size_count = max(sizes.count(), 1)
    slide = windowed.shape.slide
    block_length = _windows_per_block(windowed.shape, size_count)
    explode_sizes = explode(
        sizes.selectExpr("collect_list(bigint(window_size))").scalar()
    )
    parts = _assign_to_blocks(windowed, block_length, SORTED_ROWS_PER_SIZE * size_count)
    window_count = f"({flow_count} - window_size) div {slide} + 1"
    entry_window = f"(ord - window_size + {slide - 1}) div {slide}"
    bounds = {
        "enters": expr(f"greatest({entry_window}, block * {block_length})"),
        "leaves": expr(f"least(leaves, {window_count}, (block + 1) * {block_length})"),
    }
    exploded_parts = [
        part.withColumn("window_size", explode_sizes).withColumns(bounds)
        for part in parts
    ]
    return [
        _split_spans(
            _compute_block_spans(
                part.filter("enters < leaves"), block_length, "window_size"
            ),
            slide,
        )
        for part in exploded_parts
    ]


def block_partition_keys(part: DataFrame) -> list[str]:
    """Return the keys that group a part's blocks without a shuffle."""
    return ["block", "range_id"] if "range_id" in part.columns else ["block"]


def _split_spans(spans: DataFrame, slide: int) -> DataFrame:
    windows_per_flow = f"((window_size + {slide - 1}) div {slide})"
    stretch_ids = f"sequence(first_window_id div {windows_per_flow}, last_window_id div {windows_per_flow})"
    segments = spans.filter(not_null("src_device")).selectExpr(
        "*", f"explode({stretch_ids}) AS stretch"
    )
    return segments.selectExpr(
        *block_partition_keys(spans),
        "window_size",
        "stretch",
        "src_device",
        f"greatest(first_window_id, stretch * {windows_per_flow}) AS first_window_id",
        f"least(last_window_id, (stretch + 1) * {windows_per_flow} - 1) AS last_window_id",
        "total_packets",
    )


def _windows_per_block(shape: WindowShape, size_count: int = 1) -> int:
    return math.ceil(_WINDOW_SIZES_PER_BLOCK / size_count) * math.ceil(
        shape.size / shape.slide
    )


def _assign_to_blocks(
    windowed: WindowedFlows, block_length: int, rows_per_flow: int = 1
) -> list[DataFrame]:
    """Assign each flow to its blocks and add its ``enters`` and ``leaves`` window ids.

    A block has ``block_length`` windows. Partitions are sized for each flow to expand into
    ``rows_per_flow`` rows.
    """
    bounds = (f"{windowed.entry_window} AS enters", f"{windowed.exit_window} AS leaves")
    range_cols = (
        ("range_id", "range_start", "range_stop") if windowed.range_count else ()
    )
    intervals = project_traffic(windowed.flows, "ord", *range_cols, *bounds).filter(
        "enters < leaves"
    )
    explode_blocks = f"explode(sequence(enters div {block_length}, (leaves - 1) div {block_length})) AS block"
    block_flows = intervals.selectExpr("*", explode_blocks)
    if not range_cols:
        return [_repartition_by_block(block_flows, windowed.flow_count * rows_per_flow)]

    stride = block_length * windowed.shape.slide
    flows_per_block = stride - windowed.shape.slide + windowed.shape.size
    in_range = f"block * {stride} + 1 >= range_start AND block * {stride} + {flows_per_block} < range_stop"
    # At most two blocks cross each range boundary.
    max_shuffled_flows = min(
        windowed.flow_count, 2 * flows_per_block * windowed.range_count
    )
    boundary_flows = intervals.filter(
        f"least(ord - range_start, range_stop - ord) < {flows_per_block}"
    )
    cross_range_flows = (
        boundary_flows.selectExpr("*", explode_blocks)
        .filter(f"NOT ({in_range})")
        .drop(*range_cols)
    )
    return [
        block_flows.filter(in_range),
        _repartition_by_block(cross_range_flows, max_shuffled_flows * rows_per_flow),
    ]


def _repartition_by_block(block_flows: DataFrame, row_count: int) -> DataFrame:
    return block_flows.repartition(
        estimate_partition_count(block_flows.sparkSession, row_count), "block"
    )


def _compute_spans(windowed: WindowedFlows) -> list[DataFrame]:
    block_length = _windows_per_block(windowed.shape)
    return [
        _compute_block_spans(part, block_length)
        for part in _assign_to_blocks(windowed, block_length)
    ]


def _compute_block_spans(
    block_flows: DataFrame, block_length: int, *group_cols: str
) -> DataFrame:
    """Compute spans as running sums of entry and exit deltas: two rows per flow at any window size.

    Flows with a null device are retained with a null total, so that every window has a span.
    """
    scope_cols = [*block_partition_keys(block_flows), *group_cols]
    deltas = block_flows.selectExpr(
        "*",
        f"""stack(2, greatest(enters, block * {block_length}), 1L,
                     least(leaves, (block + 1) * {block_length}), -1L) AS (first_window_id, sign)""",
    )
    # The numeric sort prefix resolves most comparisons without comparing device names.
    partition_keys = (
        f"shiftleft(block, 32) + hash(src_device), {', '.join(scope_cols)}, src_device"
    )
    window_spec = f"PARTITION BY {partition_keys} ORDER BY first_window_id"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    running_totals = deltas.selectExpr(
        *scope_cols,
        "src_device",
        "first_window_id",
        f"lead(first_window_id) OVER ({window_spec}) - 1 AS last_window_id",
        f"sum(sign) {running_window} AS flow_count",
        f"sum(if(src_packets IS NULL, 0, sign)) {running_window} AS src_count",
        f"sum(if(dst_packets IS NULL, 0, sign)) {running_window} AS dst_count",
        f"sum(sign * {FLOW_PACKETS}) {running_window} AS packets",
    )
    has_total = "src_device IS NOT NULL AND src_count > 0 AND dst_count > 0"
    return running_totals.filter(
        "flow_count > 0 AND first_window_id <= last_window_id"
    ).selectExpr(
        *scope_cols,
        "src_device",
        "first_window_id",
        "last_window_id",
        f"if({has_total}, packets, NULL) AS total_packets",
    )


def _compute_block_thresholds(
    spans: DataFrame, window_size: int, monitors: Monitors
) -> DataFrame:
    """Return one array per block with each window's cutoffs and pruning threshold, ``bar``.

    No monitor selects a total below ``bar``. For top-k, devices are hashed into buckets (``lane``).
    The maxima of k buckets belong to k distinct devices, so the k-th largest is a lower bound on
    the window's k-th largest total, found without sorting rows. With fewer than k non-empty
    buckets, ``bar`` is null. Joining on the block keys alone avoids another shuffle.
    """
    aggregates = moment_aggregates("total_packets", max_flows=window_size)
    threshold = monitors.lowest_cutoff
    bucket_count = min(monitors.depth + 3, _MAX_LANES)
    if monitors.depth:
        bucket_maxima = ", ".join(
            f"max(if(lane = {bucket}, total_packets, NULL))"
            for bucket in range(bucket_count)
        )
        aggregates["rank_bar"] = (
            f"get(sort_array(array({bucket_maxima}), false), {monitors.depth - 1})"
        )
        threshold = f"if(rank_bar IS NULL, NULL, least(rank_bar, {threshold}))"
    threshold_struct = (
        f"struct({', '.join(['window_id', f'{threshold} AS bar', *monitors.cutoffs])})"
    )
    window_aggregates = (
        spans.selectExpr("*", f"pmod(hash(src_device), {bucket_count}) AS lane")
        .selectExpr("*", EXPLODE_WINDOW_IDS)
        .groupBy("window_id", *block_partition_keys(spans))
        .agg(*aliased_exprs(**aggregates))
    )
    return (
        with_statistics(window_aggregates)
        .select("*", *aliased_exprs(**monitors.cutoffs))
        .selectExpr(*block_partition_keys(spans), f"{threshold_struct} AS entry")
        .groupBy(*block_partition_keys(spans))
        .agg(*aliased_exprs(bars="sort_array(collect_list(entry))"))
    )
