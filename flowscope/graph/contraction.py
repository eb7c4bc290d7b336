"""Graph contraction: merge nodes into groups and iterate on the resulting smaller graph."""

from pyspark.sql import DataFrame

from flowscope.functions.columns import aliased_exprs
from flowscope.operators.joins import join_lookup, estimate_fixed_width_bytes
from flowscope.sources.scratch import checkpoint


class Contraction:
    """Merge history for nodes with fixed-width ids. Each group is labelled by one of its nodes."""

    def __init__(self):
        self._passes: list[tuple[DataFrame, int]] = []

    def merge(
        self, edges: DataFrame, mapping: DataFrame, mapping_count: int
    ) -> DataFrame:
        """Record and apply a checkpointed mapping of each endpoint ``node`` to its ``label``."""
        self._passes.append((mapping, mapping_count))
        return relabel(
            relabel(edges, "a", mapping, mapping_count), "b", mapping, mapping_count
        )

    def label(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the node ids in ``column`` with their group labels.

        The mappings are composed in reverse pass order, so each is joined only to the next,
        which is smaller.
        """
        if not self._passes:
            return df
        composed, composed_count = self._passes[-1]
        for mapping, mapping_count in reversed(self._passes[:-1]):
            composed = relabel(mapping, "label", composed, composed_count)
            composed_count = mapping_count
        return relabel(df, column, composed, composed_count)

    def groups(self, nodes: DataFrame, name: str) -> DataFrame:
        """Return each ``device`` with its group's minimum device as ``name``, and ``<name>_size``."""
        labelled = checkpoint(
            self.label(nodes.selectExpr("device", "node AS label"), "label")
        )
        aggregates = {name: "min(device)", f"{name}_size": "count(*)"}
        summary = labelled.groupBy("label").agg(*aliased_exprs(**aggregates))
        return join_lookup(labelled, summary, "label").selectExpr("device", *aggregates)


def relabel(
    df: DataFrame, column: str, mapping: DataFrame, mapping_count: int
) -> DataFrame:
    """Replace the node ids in ``column`` with labels from ``mapping``, keeping unmatched ids."""
    lookup = mapping.selectExpr(f"node AS {column}", "label AS moved_to")
    joined = join_lookup(
        df, lookup, column, "left", estimate_fixed_width_bytes(lookup, mapping_count)
    )
    return joined.selectExpr(
        *(f"coalesce(moved_to, {c}) AS {c}" if c == column else c for c in df.columns)
    )
