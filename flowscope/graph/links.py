"""Node and edge tables used as input to the graph analyses."""

from pyspark.sql import DataFrame

from flowscope.functions.columns import aliased_exprs
from flowscope.operators.joins import join_lookup, measure_table_bytes
from flowscope.operators.totals import with_packets
from flowscope.sources.scratch import checkpoint


def build_packet_edges(flows: DataFrame) -> DataFrame:
    """Sum positive ``packets`` by source and destination device, excluding self-loops."""
    return (
        with_packets(flows)
        .filter("packets > 0 AND src_device <> dst_device")
        .groupBy("src_device", "dst_device")
        .agg(*aliased_exprs(packets="sum(packets)"))
    )


def get_edge_devices(edges: DataFrame) -> DataFrame:
    """Return each distinct ``device`` that is an endpoint of an edge."""
    return edges.selectExpr(
        "explode(array(src_device, dst_device)) AS device"
    ).distinct()


def get_replied_pairs(flows: DataFrame, *extra_columns: str) -> DataFrame:
    """Return distinct device pairs with a reply, plus ``extra_columns``, excluding self-loops."""
    replied_flows = flows.filter("dst_packets > 0 AND src_device <> dst_device")
    return replied_flows.selectExpr(
        "src_device", "dst_device", *extra_columns
    ).distinct()


def exclude_shared_services(devices: DataFrame) -> DataFrame:
    """Return each ``device`` except the shared (core) services, which all devices connect to."""
    return devices.filter("device_role IS DISTINCT FROM 'core'").selectExpr("device")


def assign_node_ids(devices: DataFrame) -> DataFrame:
    """Assign each ``device`` a unique numeric ``node`` id, a cheaper join key than its name."""
    return checkpoint(devices).selectExpr(
        "device", "monotonically_increasing_id() AS node"
    )


def map_edges_to_node_ids(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace device names with node ids ``a`` and ``b``; drop edges with an unmatched endpoint."""
    lookup_bytes = measure_table_bytes(nodes)
    for device_column, id_column in (("src_device", "a"), ("dst_device", "b")):
        edges = join_lookup(
            edges,
            nodes.toDF(device_column, id_column),
            device_column,
            size=lookup_bytes,
        ).drop(device_column)
    return edges
