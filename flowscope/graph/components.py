"""Connected components of the device graph, excluding shared services."""

from itertools import count

from pyspark.sql import DataFrame

from flowscope.functions.columns import aliased_exprs
from flowscope.functions.draws import random_key
from flowscope.graph.contraction import Contraction, relabel
from flowscope.graph.links import (
    get_replied_pairs,
    map_edges_to_node_ids,
    assign_node_ids,
    exclude_shared_services,
)
from flowscope.sources.scratch import IterationTable, checkpoint

# Reusing an ordering for a few passes fully contracts a star graph; a new ordering only halves it.
_PASSES_PER_ORDERING = 3


def find_device_components(flows: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the connected ``component`` and its size for each non-core device in ``devices``."""
    nodes = assign_node_ids(exclude_shared_services(devices))
    edges = map_edges_to_node_ids(get_replied_pairs(flows), nodes)
    return connected_components(edges).groups(nodes, "component")


def connected_components(edges: DataFrame) -> Contraction:
    """Compute connected components by contracting the edges between ``a`` and ``b``.

    In every pass, each node picks as its parent the first of itself and its neighbours in a random
    ordering, then takes its grandparent as its label. A new ordering shrinks any graph by a constant
    factor in expectation, so even a long chain takes O(log n) passes (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    contraction = Contraction()
    table = IterationTable(edges.sparkSession, "components")
    for pass_index in count():
        undirected = edges.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = table.replace(undirected.distinct())
        candidates = edges.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, choice)"
        )
        parent_expr = f"min_by(choice, {random_key('choice', pass_index // _PASSES_PER_ORDERING)})"
        parents = checkpoint(
            candidates.groupBy("node").agg(*aliased_exprs(label=parent_expr))
        )
        node_count = parents.count()
        if not node_count:
            break
        mapping = checkpoint(relabel(parents, "label", parents, node_count))
        edges = contraction.merge(edges, mapping, node_count)
    return contraction
