"""Parameter sweeps for tuning thresholds, windows and sampling rates."""

from collections.abc import Sequence
from dataclasses import astuple, replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from flowscope.functions.columns import int_array_literal, aliased_exprs, not_null
from flowscope.functions.draws import random_key
from flowscope.operators.monitors import (
    HeavyHitters,
    Monitor,
    Monitors,
    Outliers,
    TopK,
    evaluate_monitors,
)
from flowscope.operators.ordering import top_k_per_group
from flowscope.operators.sampling import reservoir_sample
from flowscope.operators.totals import device_totals, with_packets
from flowscope.operators.windows import number_traffic
from flowscope.sources.tables import constant_table


def threshold_sweep(totals: DataFrame) -> DataFrame:
    """Count the devices and packets that each monitor selects at each threshold setting."""
    param_grid: list[tuple[int, Monitor]] = [
        *((tenths, HeavyHitters(Fraction(tenths, 10))) for tenths in range(11)),
        *((k, TopK(k)) for k in range(1, 6)),
        *((deviations, Outliers(deviations)) for deviations in range(11)),
    ]
    setting_rows = [
        {
            "label": _format_monitor_label(monitor),
            "monitor": monitor.name,
            "setting": setting,
        }
        for setting, monitor in param_grid
    ]
    monitors = _label_monitors([monitor for _, monitor in param_grid])
    alert_summary = (
        evaluate_monitors(totals.filter(not_null("total_packets")), monitors)
        .groupBy(*aliased_exprs(label="monitor"))
        .agg(
            *aliased_exprs(
                device_count="count(*)", selected_packets="sum(total_packets)"
            )
        )
    )
    all_settings = constant_table(
        totals.sparkSession, setting_rows, "label STRING, monitor STRING, setting INT"
    )
    return (
        all_settings.join(broadcast(alert_summary), "label", "left")
        .drop("label")
        .fillna(0)
    )


def _format_monitor_label(monitor: Monitor) -> str:
    """Return a label that distinguishes monitors of the same type by their settings."""
    return "/".join(map(str, astuple(monitor)))


def _label_monitors(monitors: Sequence[Monitor]) -> Monitors:
    return Monitors(
        *(
            replace(monitor, name=_format_monitor_label(monitor))
            for monitor in dict.fromkeys(monitors)
        )
    )


def systematic_accuracy(
    flows: DataFrame, monitors: Monitors, intervals: Sequence[int] = (2, 10, 100)
) -> DataFrame:
    """Count the devices each monitor selects on all flows, on every n-th flow, and on both."""
    explode_intervals = f"explode({int_array_literal({1, *intervals})}) AS every"
    exploded_flows = number_traffic(flows).rows.selectExpr("*", explode_intervals)
    totals = device_totals(exploded_flows.filter("ord % every = 0"), ["every"])
    device_alerts = (
        evaluate_monitors(totals, monitors, ["every"])
        .groupBy("monitor", "src_device")
        .agg(*aliased_exprs(selected_at="collect_set(every)"))
    )
    monitor_placeholders = constant_table(
        flows.sparkSession,
        [{"monitor": name, "selected_at": []} for name in monitors.names],
        "monitor STRING, src_device STRING, selected_at ARRAY<INT>",
    )
    selected_in_full = "array_contains(selected_at, 1)"
    selected_in_sample = "array_contains(selected_at, sample_interval)"
    return (
        device_alerts.unionByName(monitor_placeholders)
        .selectExpr(
            "*", f"explode({int_array_literal(set(intervals))}) AS sample_interval"
        )
        .groupBy("sample_interval", "monitor")
        .agg(
            *aliased_exprs(
                full_count=f"count_if({selected_in_full})",
                sample_count=f"count_if({selected_in_sample})",
                common_count=f"count_if({selected_in_full} AND {selected_in_sample})",
            )
        )
    )


def reservoir_estimates(
    flows: DataFrame,
    sizes: Sequence[int] = (1_000, 10_000),
    share: float = 0.01,
    seed: int = 42,
) -> DataFrame:
    """Compare heavy hitters' exact packet totals with estimates from a uniform sample of each size.

    The largest sample is drawn once; the smaller samples are its prefixes in random-key order.
    """
    flow_packets = with_packets(flows).selectExpr("flow_id", "src_device", "packets")
    by_device = flow_packets.filter(not_null("src_device")).groupBy("src_device")
    heavy_hitters = evaluate_monitors(
        by_device.agg(*aliased_exprs(total_packets="sum(packets)")),
        Monitors(HeavyHitters(share)),
    )
    explode_sizes = f"explode({int_array_literal(set(sizes))}) AS sample_size"

    largest_sample = reservoir_sample(flow_packets, max(sizes), seed)
    sample_totals = (
        top_k_per_group(
            largest_sample, [], [expr(random_key("flow_id", seed))], max(sizes)
        )
        .selectExpr("*", explode_sizes)
        .filter("place <= sample_size")
        .groupBy("sample_size", "src_device")
        .agg(
            *aliased_exprs(
                flow_ids="sort_array(collect_list(flow_id))",
                drawn_packets="sum(packets)",
            )
        )
    )
    scale_factor = f"greatest({flows.count()} / sample_size, 1D)"
    return (
        heavy_hitters.selectExpr("*", explode_sizes)
        .join(broadcast(sample_totals), ["sample_size", "src_device"], "left")
        .selectExpr(
            "sample_size",
            "src_device",
            "total_packets AS packets",
            "coalesce(flow_ids, array()) AS flow_ids",
            f"coalesce(drawn_packets, 0) * {scale_factor} AS estimated_packets",
        )
    )
