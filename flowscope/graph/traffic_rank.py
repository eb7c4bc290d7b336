"""PageRank on the device graph, weighted by packet count."""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from flowscope.functions.columns import double_literal, aliased_exprs
from flowscope.graph.links import (
    get_edge_devices,
    map_edges_to_node_ids,
    assign_node_ids,
    build_packet_edges,
)
from flowscope.session import get_hot_key_threshold, estimate_partition_count
from flowscope.sources.scratch import checkpoint, fixed_partitions, materialize

_ITERATIONS_PER_CHECK = 10
# A node that is the source of more than this fraction of all edges is a hub.
_HUB_SHARE = 0.001


def device_traffic_rank(
    flows: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Return each ``device`` with its PageRank ``score``.

    Scores sum to 1, and each is within ``tolerance`` of its converged value.

    Every device starts with one unit of rank, which propagates along the edges and is scaled by
    ``damping`` at each hop. A score is the total rank that passes through the device. Rank at
    dangling nodes would be redistributed uniformly, like the initial rank, so the final
    normalisation accounts for it.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    spark = flows.sparkSession
    device_edges = checkpoint(build_packet_edges(flows))
    nodes = assign_node_ids(get_edge_devices(device_edges))
    indexed_edges = map_edges_to_node_ids(device_edges, nodes).selectExpr(
        "a AS node", "b AS target", "packets"
    )
    edges = materialize(indexed_edges, "links")
    edge_count = edges.count()
    partition_count = estimate_partition_count(spark, edge_count)
    hub_threshold = max(
        min(int(_HUB_SHARE * edge_count), get_hot_key_threshold(spark)), partition_count
    )
    with fixed_partitions(spark, partition_count):
        scores = _iterate_until_converged(
            nodes, _TransitionMatrix(edges, damping, hub_threshold), damping, tolerance
        )
    return nodes.join(scores, "node").select("device", "score")


class _TransitionMatrix:
    """Damped transition weights, partitioned once so that iterations never reshuffle them.

    Edges are partitioned by source, and only the per-target sums are shuffled. Edges from hubs
    (out-degree above ``hub_threshold``) are partitioned by target instead, and the contributions to
    the few hubs are broadcast. This spreads each hub over all tasks without adding to the shuffle.
    """

    def __init__(self, edges: DataFrame, damping: float, hub_threshold: int):
        source_stats = edges.groupBy("node").agg(
            *aliased_exprs(link_count="count(*)", sent="sum(packets)")
        )
        hubs = checkpoint(source_stats.filter(f"link_count > {hub_threshold}"))
        self._is_hub = col("node").isin([hub.node for hub in hubs.collect()])
        transition_exprs = (
            "node",
            "target",
            f"{double_literal(damping)} * packets / sent AS share",
        )
        hub_edges = edges.join(broadcast(hubs), "node")
        self._by_target = checkpoint(
            hub_edges.selectExpr(*transition_exprs).repartition("target")
        )
        packets_sent = F.sum("packets").over(Window.partitionBy("node"))
        non_hub_edges = edges.filter(~self._is_hub).withColumn("sent", packets_sent)
        self._by_source = checkpoint(non_hub_edges.selectExpr(*transition_exprs))

    def hop(self, contributions: DataFrame) -> DataFrame:
        """Propagate ``contributions`` one hop and return the rank ``arriving`` at each ``node``."""
        contribution_exprs = ("target AS node", "arriving * share AS arriving")
        hub_edges = self._by_target.join(
            broadcast(contributions.filter(self._is_hub)), "node"
        )
        non_hub_edges = self._by_source.join(contributions.hint("merge"), "node")
        non_hub_sums = _sum_by_node(non_hub_edges.selectExpr(*contribution_exprs))
        return checkpoint(
            _sum_by_node(non_hub_sums, hub_edges.selectExpr(*contribution_exprs))
        )


def _iterate_until_converged(
    nodes: DataFrame, transitions: _TransitionMatrix, damping: float, tolerance: float
) -> DataFrame:
    initial_state = nodes.selectExpr(
        "node", "1D AS arriving", "1D AS score", "1D AS aged"
    )
    state = checkpoint(initial_state.repartition("node"))
    iterations = 0
    next_iterations = _ITERATIONS_PER_CHECK
    while True:
        state = _propagate_scores(state, transitions, next_iterations)
        iterations += next_iterations
        total_score, max_growth, path_length = state.selectExpr(
            "coalesce(sum(score), 1)",
            "coalesce(max(arriving / (score - arriving)), 0)",
            f"coalesce(max({iterations + 2} - aged / score), 0)",
        ).first()
        # If no score grew by more than `max_growth` in the last iteration, all later ones together add
        # at most max_growth / (1 - max_growth * iterations) * a device's score * its mean path length.
        error_ratio = max_growth * (path_length / tolerance + iterations)
        if error_ratio <= 1:
            return state.selectExpr(
                "node", f"score / {double_literal(total_score)} AS score"
            )
        next_iterations = min(
            math.ceil(-math.log(error_ratio, damping)), _ITERATIONS_PER_CHECK
        )


def _propagate_scores(
    state: DataFrame, transitions: _TransitionMatrix, iterations: int
) -> DataFrame:
    """Run ``iterations`` propagation steps and return the updated state.

    ``aged`` accumulates the score after every step, so it measures how long ago the score arrived.
    """
    terms = [
        state.selectExpr(
            "node", "0D AS arriving", "score", f"aged + {iterations} * score AS aged"
        )
    ]
    contributions = state.select("node", "arriving")
    for age in range(iterations, 0, -1):
        contributions = transitions.hop(contributions)
        latest_contribution = "arriving" if age == 1 else "0D"
        state_columns = aliased_exprs(
            arriving=latest_contribution, score="arriving", aged=f"{age} * arriving"
        )
        terms.append(contributions.select("node", *state_columns))
    return checkpoint(_sum_by_node(*terms))


def _sum_by_node(*dfs: DataFrame) -> DataFrame:
    """Union the inputs and sum by ``node``. No shuffle is needed if all are partitioned by it."""
    combined = reduce(DataFrame.unionByName, dfs)
    sums = {name: f"sum({name})" for name in combined.columns if name != "node"}
    return combined.groupBy("node").agg(*aliased_exprs(**sums))
