"""Traffic breakdowns by service, conversation and heavy hitter."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from flowscope.functions.columns import aliased_exprs, not_null
from flowscope.operators.joins import join_lookup
from flowscope.operators.monitors import (
    HeavyHitters,
    Monitors,
    evaluate_monitors,
    order_by_total,
)
from flowscope.operators.ordering import top_k_per_group
from flowscope.operators.totals import device_totals, with_packets

_SERVICE = ("protocol", "dst_port")
_DIMENSIONS = ("dst_device", "dst_port", "protocol")


def service_top_devices(flows: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` source devices by total packets per protocol and destination port."""
    totals = device_totals(flows.filter(not_null(*_SERVICE)), _SERVICE)
    top_devices = top_k_per_group(totals, _SERVICE, order_by_total(), k)
    return top_devices.selectExpr(*_SERVICE, "place", "src_device", "total_packets")


def top_conversations(flows: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` device pairs by packets exchanged, with totals for each direction."""
    a_is_source = "src_device < dst_device"
    pair_keys = aliased_exprs(
        device_a="least(src_device, dst_device)",
        device_b="greatest(src_device, dst_device)",
    )
    agg_exprs = aliased_exprs(
        flow_count="count(*)",
        packets_a_to_b=f"sum(coalesce(if({a_is_source}, src_packets, dst_packets), 0))",
        packets_b_to_a=f"sum(coalesce(if({a_is_source}, dst_packets, src_packets), 0))",
    )
    pairs = flows.filter("src_device <> dst_device").groupBy(*pair_keys).agg(*agg_exprs)
    order = [expr("packets_a_to_b + packets_b_to_a").desc(), "device_a", "device_b"]
    return top_k_per_group(pairs, [], order, k).selectExpr("place", *pairs.columns)


def heavy_hitter_drilldown(
    flows: DataFrame, share: float = 0.1, k: int = 5
) -> DataFrame:
    """Return the top ``k`` destinations, ports and protocols for each heavy hitter.

    Negative counters can make the number of heavy hitters unbounded, so the size of that lookup
    table is checked before it is broadcast.
    """
    heavy_hitters = evaluate_monitors(
        device_totals(flows), Monitors(HeavyHitters(share))
    ).select("src_device")
    flow_packets = with_packets(flows).selectExpr(
        "flow_id", "src_device", "packets", *_DIMENSIONS
    )
    stack_args = ", ".join(f"'{name}', string({name})" for name in _DIMENSIONS)
    item_totals = (
        join_lookup(flow_packets, heavy_hitters, "src_device", "left_semi")
        .selectExpr(
            "*", f"stack({len(_DIMENSIONS)}, {stack_args}) AS (dimension, item)"
        )
        .filter(not_null("item"))
        .groupBy("src_device", "dimension", "item")
        .agg(*aliased_exprs(packets="sum(packets)"))
    )
    top_items = top_k_per_group(
        item_totals, ["src_device", "dimension"], [desc("packets"), "item"], k
    )
    return top_items.selectExpr("src_device", "dimension", "place", "item", "packets")
