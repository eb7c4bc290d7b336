"""Temporal reachability: how far an intrusion could have spread along time-ordered flows."""

from pyspark.sql import DataFrame

from flowscope.functions.columns import aliased_exprs, not_null
from flowscope.graph.links import (
    get_replied_pairs,
    map_edges_to_node_ids,
    assign_node_ids,
    exclude_shared_services,
)
from flowscope.operators.joins import SkewJoiner, estimate_fixed_width_bytes
from flowscope.sources.scratch import IterationTable


def find_exposed_devices(
    flows: DataFrame, labels: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return each reachable non-core device in ``devices`` with its earliest exposure time.

    A device is exposed when it sends a flow that an analyst labelled hostile, or replies to a flow
    from an already exposed device. Each iteration expands only the devices whose exposure time was
    just updated, until that frontier is empty.
    """
    spark = flows.sparkSession
    timestamped_flows = flows.filter(not_null("flow_time"))
    nodes = assign_node_ids(exclude_shared_services(devices))
    edges = map_edges_to_node_ids(
        get_replied_pairs(timestamped_flows, "flow_time"), nodes
    )
    edge_joiner = SkewJoiner(IterationTable(spark, "contacts").replace(edges), "a")

    table = IterationTable(spark, "reach")
    exposed = table.replace(
        timestamped_flows.join(
            labels.filter("is_hostile").select("flow_id").distinct(),
            "flow_id",
            "left_semi",
        )
        .groupBy(*aliased_exprs(device="src_device"))
        .agg(*aliased_exprs(exposed_at="bigint(min(flow_time))"))
        .join(nodes, "device")
        .selectExpr("node", "exposed_at", "true AS changed")
    )
    while True:
        frontier = exposed.filter("changed").selectExpr("node AS a", "exposed_at")
        frontier_bytes = estimate_fixed_width_bytes(frontier, frontier.count())
        if not frontier_bytes:
            return exposed.join(nodes, "node").select("device", "exposed_at")
        outgoing_edges = edge_joiner.join(frontier, size=frontier_bytes).filter(
            "flow_time >= exposed_at"
        )
        exposed = table.replace(
            _merge_earliest_exposures(
                exposed, outgoing_edges.selectExpr("b AS node", "flow_time")
            )
        )


def _merge_earliest_exposures(exposed: DataFrame, reached: DataFrame) -> DataFrame:
    earliest = "least(min(exposed_at), min(flow_time))"
    aggregates = aliased_exprs(
        exposed_at=earliest, changed=f"{earliest} IS DISTINCT FROM min(exposed_at)"
    )
    return (
        exposed.unionByName(reached, allowMissingColumns=True)
        .groupBy("node")
        .agg(*aggregates)
    )
