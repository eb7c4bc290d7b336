"""Modularity-based community detection on the packet-weighted device graph."""

from pyspark.sql import DataFrame

from flowscope.functions.columns import aliased_exprs
from flowscope.graph.contraction import Contraction
from flowscope.graph.links import (
    get_edge_devices,
    map_edges_to_node_ids,
    assign_node_ids,
    build_packet_edges,
)
from flowscope.operators.joins import join_lookup, estimate_fixed_width_bytes
from flowscope.sources.scratch import IterationTable, checkpoint


def detect_device_communities(flows: DataFrame) -> DataFrame:
    """Return the ``community`` and its size for each device that exchanges packets with another.

    Communities are merged greedily by modularity: a merge has positive gain if the two exchange more
    packets than expected from their volumes, which keeps the busiest hubs from absorbing everything.
    Each iteration selects merges for all communities in parallel, until no merge has positive gain.
    Each community is connected.
    """
    device_edges = checkpoint(build_packet_edges(flows))
    nodes = assign_node_ids(get_edge_devices(device_edges))
    node_count = nodes.count()
    total_volume = device_edges.selectExpr("coalesce(2 * sum(packets), 1)").first()[0]
    contraction = Contraction()
    table = IterationTable(flows.sparkSession, "communities")
    both_directions = "stack(2, a, b, packets, b, a, packets) AS (a, b, packets)"
    edges = map_edges_to_node_ids(device_edges, nodes).selectExpr(both_directions)
    while True:
        edges = table.replace(
            edges.groupBy("a", "b").agg(*aliased_exprs(packets="sum(packets)"))
        )
        mapping = checkpoint(_find_best_merges(edges, node_count, total_volume))
        merged_count = mapping.filter("label <> node").count()
        if not merged_count:
            return contraction.groups(nodes, "community")
        edges = contraction.merge(edges, mapping, node_count)
        node_count -= merged_count


def _find_best_merges(
    edges: DataFrame, node_count: int, total_volume: int
) -> DataFrame:
    """Map each community to its highest-gain neighbour if that is larger and has no merge target."""
    volumes = edges.groupBy("a").agg(*aliased_exprs(volume="sum(packets)"))
    lookup_bytes = estimate_fixed_width_bytes(volumes, node_count)
    for endpoint in ("a", "b"):
        edges = join_lookup(
            edges,
            volumes.toDF(endpoint, f"volume_{endpoint}"),
            endpoint,
            "left",
            lookup_bytes,
        )
    neighbour_is_larger = (
        "best.volume_b > volume_a OR (best.volume_b = volume_a AND best.b > a)"
    )
    merge_candidates = checkpoint(
        edges.selectExpr(
            "*", f"packets - double(volume_a) * volume_b / {total_volume} AS gain"
        )
        .groupBy("a", "volume_a")
        .agg(
            *aliased_exprs(
                best="max(struct(gain, volume_b, b)) FILTER (WHERE gain > 0 AND a <> b)"
            )
        )
        .selectExpr("a AS node", f"if({neighbour_is_larger}, best.b, NULL) AS wish")
    )
    valid_targets = merge_candidates.filter("wish IS NULL").selectExpr(
        "node AS wish", "true AS granted"
    )
    return join_lookup(
        merge_candidates, valid_targets, "wish", "left", lookup_bytes
    ).selectExpr("node", "if(granted, wish, node) AS label")
