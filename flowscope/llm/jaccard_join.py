"""An exact set similarity join on word shingles, using grouped prefix filtering.

Given a global shingle order, two sets can have a Jaccard similarity of at least ``t`` only if their
prefixes overlap, where a prefix is the first ``size - ceil(t * size) + 1`` shingles. Sets with the
same prefix and size pass or fail every filter together, so they are filtered as one group, and only
candidate group pairs are expanded and verified (Bouros, Ge and Mamoulis, "Spatio-textual similarity
joins", 2012). Shingles unique to one document cannot match, so prefixes that differ only in those
are treated as equal.
"""

from fractions import Fraction
from functools import reduce
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from flowscope.functions.columns import aliased_exprs, not_null
from flowscope.graph.components import connected_components
from flowscope.llm.corpus import apply_dedup_decisions
from flowscope.llm.shingles import build_ordered_shingle_sets
from flowscope.operators.joins import SkewJoiner, join_lookup
from flowscope.session import task_count
from flowscope.sources.scratch import checkpoint, materialize

_WITHIN_REACH = "a.size <= b.reach AND b.size <= a.reach"
_MEMBER = "struct(label, size, shared)"
_LABELS_PER_STRIPE = 256

# Stopping criteria for the hub search. They only affect how much work is left for the full join.
_SMALL_CROWD = 100
_LEAST_PROGRESS = 0.05
_FRUITLESS_PASSES = 2


class JaccardJoin:
    """Match documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased, and is never truncated. A text with
    fewer than ``width`` words is a single shingle; one that is null or has no words has no shingles
    and matches nothing. The threshold is inclusive. Columns other than ``doc_id`` and ``text`` are
    ignored, and empty input returns empty results.

    The corpus is shingled eagerly on construction, which takes about ten times ``block_bytes`` of
    memory per task. Larger blocks reduce shuffle size. The default is based on the corpus size.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        threshold: float = 0.75,
        width: int = 5,
        block_bytes: int | None = None,
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "threshold must lie above 0 and up to 1, and width must be positive"
            )
        ratio = Fraction(threshold).limit_denominator(10**6)
        self._docs = docs
        self._over, self._under = ratio.as_integer_ratio()
        self._rows = materialize(
            build_ordered_shingle_sets(docs, width, ratio, block_bytes), "shingle-sets"
        )

        min_overlap_expr = (
            f"(size * {self._over} + {self._under - 1}) div {self._under}"
        )
        self._prefix = f"slice(shared, 1, int(size(shared) - {min_overlap_expr} + 1))"
        group_id_expr = f"unhex(md5(to_json(struct(size, {self._prefix})))) AS group_id"
        matchable_rows = self._rows.filter(not_null("set_id")).drop(
            "doc_key", "occurrence"
        )
        sets = matchable_rows.dropDuplicates(["set_id"])
        # A label identifies sets already known to be connected. Each set starts with its own label.
        self._sets = materialize(
            sets.selectExpr("*", group_id_expr, "set_id AS label"), "prefix-groups"
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's min id) per row.

        A null id is chosen only if the component has no other. Duplicate rows get the same result.
        """
        return self._with_first_document().selectExpr(
            "doc_key.doc_id", "size AS n_shingles", "first_key.doc_id AS component_id"
        )

    def deduplicated(self) -> DataFrame:
        """Keep the row with the smallest id in each connected component, preserving all columns.

        Rows without words match nothing, so they are all kept.
        """
        grouped_docs = (
            self._with_first_document().filter(not_null("label")).groupBy("doc_key")
        )
        decisions = grouped_docs.agg(
            *aliased_exprs(kept="bool_or(doc_key = first_key)", repeats="count(*)")
        )
        return apply_dedup_decisions(
            self._docs, materialize(decisions, "near-duplicates")
        )

    def membership(self) -> DataFrame:
        """Map each row's ``doc_id`` to its ``set_id`` in :meth:`links`, null if it cannot match."""
        return self._rows.select("doc_key.doc_id", "set_id")

    def links(self) -> DataFrame:
        """Return each pair of distinct, similar sets ``a`` and ``b`` once, with its ``similarity``.

        The output is quadratic in near-duplicate cluster size; :meth:`components` avoids that.
        """
        return self._links_between_labels(self._sets)

    def _with_first_document(self) -> DataFrame:
        """Label connected components in two phases to avoid all-pairs comparison within a cluster.

        Most sets in a cluster match its most representative member (the hub), which takes one
        comparison per set. The full join then runs only between sets not yet known to be connected.
        """
        clusters = connected_components(self._links_to_hubs()).label(
            self._sets, "label"
        )
        clusters = materialize(clusters, "families")
        component_labels = connected_components(
            self._links_between_labels(clusters)
        ).label(clusters.select("set_id", "label"), "label")
        members = self._rows.select("doc_key", "occurrence", "size", "set_id")
        labeled_docs = join_lookup(members, component_labels, "set_id", "left")
        canonical_key_expr = "min_by(doc_key, struct(doc_key.doc_id IS NULL, doc_key))"
        canonical_keys = (
            labeled_docs.filter(not_null("label"))
            .groupBy("label")
            .agg(*aliased_exprs(first_key=canonical_key_expr))
        )
        return join_lookup(labeled_docs, canonical_keys, "label", "left").withColumn(
            "first_key", coalesce("first_key", "doc_key")
        )

    def _links_to_hubs(self) -> DataFrame:
        """Build edges from sets to hubs, retrying unmatched sets as they may form their own cluster.

        Retries exclude sets with too many unique shingles to match any set of the same size.
        """
        edges = []
        remaining_sets = self._sets
        stalled_passes = 0
        is_retryable = f"NOT is_similar AND {self._reach('shared_count')} >= size"
        while True:
            comparisons = checkpoint(self._compare_with_hubs(remaining_sets))
            edges.append(comparisons.filter("is_similar"))
            hub_stats = comparisons.groupBy("b").agg(
                *aliased_exprs(
                    linked="count_if(is_similar)", refused=f"count_if({is_retryable})"
                )
            )
            has_many_unmatched, is_stalled = hub_stats.selectExpr(
                f"max(refused) > {_SMALL_CROWD}",
                f"sum(linked) < {_LEAST_PROGRESS} * sum(refused)",
            ).first()
            stalled_passes += bool(is_stalled)
            if not has_many_unmatched or stalled_passes == _FRUITLESS_PASSES:
                return reduce(DataFrame.union, edges)
            retry_ids = comparisons.filter(is_retryable).selectExpr("a AS set_id")
            remaining_sets = materialize(
                join_lookup(remaining_sets, retry_ids, "set_id", "left_semi"),
                "loose-sets",
            )

    def _compare_with_hubs(self, sets: DataFrame) -> DataFrame:
        """Compare each set to its hub, the highest-``typicality`` set with an overlapping prefix."""
        representative_expr = "max(struct(typicality, set_id))"
        groups = sets.groupBy("group_id").agg(
            *aliased_exprs(prefix=f"first({self._prefix})", best=representative_expr)
        )
        postings = groups.selectExpr("group_id", "best", "explode(prefix) AS shingle")
        hubs = (
            postings.groupBy("shingle")
            .agg(*aliased_exprs(hub="max(best)", group_count="count(*)"))
            .filter("group_count > 1")
        )
        hub_assignments = (
            join_lookup(postings, hubs, "shingle", "left")
            .groupBy("group_id")
            .agg(*aliased_exprs(hub_id="max(coalesce(hub, best)).set_id"))
        )
        member_sets = join_lookup(sets, hub_assignments, "group_id").filter(
            "set_id <> hub_id"
        )
        hub_sets = sets.select(*aliased_exprs(hub_id="set_id", b=_MEMBER))
        skew_joiner = SkewJoiner(
            member_sets.select("hub_id", *aliased_exprs(a=_MEMBER)), "hub_id"
        )
        return self._verify(skew_joiner.shuffle_join(hub_sets))

    def _links_between_labels(self, sets: DataFrame) -> DataFrame:
        """Return label pairs for similar ``sets`` with different labels. Groups are split by label."""
        sets = sets.selectExpr("*", "struct(group_id, label) AS part")
        candidate_pairs = (
            self._group_pairs(sets)
            .join(sets.select(*aliased_exprs(smaller="part", a=_MEMBER)), "smaller")
            .join(sets.select(*aliased_exprs(larger="part", b=_MEMBER)), "larger")
        )
        return (
            self._verify(candidate_pairs)
            .filter("is_similar")
            .select("a", "b", "similarity")
        )

    def _group_pairs(self, sets: DataFrame) -> DataFrame:
        """Return the candidate group pairs that pass the prefix, length and positional filters.

        Each group is first joined to one summary per shingle and other label, which skips the
        potentially many groups with its own label. A shingle's labels are hashed into buckets
        (stripes), and each bucket pair is joined separately to spread skewed shingles across tasks.
        """
        postings = materialize(self._contested_postings(sets), "postings")
        summaries = postings.groupBy("shingle", "stripe_count", "label").agg(
            *aliased_exprs(size="min(size)", reach="max(reach)")
        )
        salt_cols = aliased_exprs(
            stripe="pmod(xxhash64(label), stripe_count)",
            facing="explode(sequence(0L, stripe_count - 1))",
        )
        summary_condition = (
            "a.shingle = b.shingle AND a.stripe = b.facing AND a.facing = b.stripe"
            f" AND a.label <> b.label AND {_WITHIN_REACH}"
        )
        probes = (
            postings.filter("reach >= size")
            .select("*", *salt_cols)
            .alias("a")
            .join(summaries.select("*", *salt_cols).alias("b"), expr(summary_condition))
            .selectExpr("a.*", "b.label AS other")
        )
        pair_condition = (
            f"a.shingle = b.shingle AND a.other = b.label AND {_WITHIN_REACH}"
            " AND (a.size, a.label) < (b.size, b.label)"
        )
        candidate_pairs = probes.alias("a").join(
            postings.alias("b"), expr(pair_condition)
        )
        return candidate_pairs.selectExpr(
            "a.part AS smaller", "b.part AS larger"
        ).distinct()

    def _contested_postings(self, sets: DataFrame) -> DataFrame:
        """Return one posting per group and prefix shingle that could match a different label.

        Two sets can overlap only in their first shared shingle and those after it. ``reach`` is the
        largest size the other set can have for that overlap to meet the threshold.
        """
        groups = sets.select(
            "part",
            "label",
            "size",
            *aliased_exprs(prefix=self._prefix, shared_count="size(shared)"),
        ).distinct()
        max_size_expr = self._reach("shared_count - position")
        postings = groups.selectExpr(
            "*", "posexplode(prefix) AS (position, shingle)"
        ).selectExpr("shingle", "part", "label", "size", f"{max_size_expr} AS reach")
        stats_cols = aliased_exprs(
            labels="count(DISTINCT label)", smallest="min(size)", furthest="max(reach)"
        )
        multi_label_shingles = (
            postings.groupBy("shingle").agg(*stats_cols).filter("labels > 1")
        )
        max_buckets = 2 * isqrt(task_count(sets.sparkSession))
        bucket_count_expr = f"least(labels div {_LABELS_PER_STRIPE} + 1, {max_buckets})"
        return (
            join_lookup(
                postings, multi_label_shingles.filter("smallest <= furthest"), "shingle"
            )
            .filter("size <= furthest AND smallest <= reach")
            .select(*postings.columns, *aliased_exprs(stripe_count=bucket_count_expr))
        )

    def _reach(self, overlap_expr: str) -> str:
        """Return SQL for the largest set size that matches a set of ``size`` at the given overlap."""
        return f"({overlap_expr}) * {self._over + self._under}L div {self._over} - size"

    def _verify(self, candidate_pairs: DataFrame) -> DataFrame:
        overlaps = candidate_pairs.selectExpr(
            "a.label AS a",
            "b.label AS b",
            "a.size",
            "size(a.shared) AS shared_count",
            "b.size AS partner_size",
            "size(array_intersect(a.shared, b.shared)) AS overlap",
        )
        similarity_cols = aliased_exprs(
            similarity="overlap / (size + partner_size - overlap)",
            is_similar=f"{self._reach('overlap')} >= partner_size",
        )
        return overlaps.select("*", *similarity_cols)
