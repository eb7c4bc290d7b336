"""Resample data sources to target mixture weights using capped water-filling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowscope.functions.columns import double_literal, aliased_exprs
from flowscope.functions.draws import random_fraction
from flowscope.llm.corpus import DOC_KEY, TEXT, pack_with_doc_key
from flowscope.llm.repeats import repeat_rows
from flowscope.operators.joins import join_lookup
from flowscope.operators.ordering import with_running_sums, with_ordinal
from flowscope.session import task_count
from flowscope.sources.scratch import checkpoint, materialize

_WORD_COUNT = rf"bigint(regexp_count({TEXT}, r'[^\x20\x09-\x0D]+'))"
# Wrap the source in a struct to make the join key null-safe.
_SOURCE_KEY = "struct(string(source) AS source)"


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.selectExpr("source IS NULL AS is_null", "source").distinct()
    indexed_sources = with_ordinal(sources, ["is_null", "source"], "turn", start=0).rows
    weight_expr = (
        f"array({', '.join(map(double_literal, weights))})[turn % {len(weights)}]"
    )
    return indexed_sources.select("source", *aliased_exprs(weight=weight_expr))


class Mixture:
    """Sample documents so that each source's share of the total word count follows ``weights``.

    ``weights`` has one ``weight`` per ``source``. The word budget is ``budget`` times the corpus
    word count. Each source is capped at ``max_epochs`` times its own word count, and any excess is
    redistributed to the others by weight. If all are capped, the mixture falls short of the budget.

    Each full epoch includes all of a source's documents. The final partial epoch adds documents in
    seeded random order while doing so brings the source closer to its target, so the error is at
    most half a document. The result is deterministic for the given rows and arguments.

    A null source is treated like any other. Sources with no words or no positive weight contribute
    nothing. Null text has zero words. Rows with the same id, text and source all count and are
    sampled equally often. Other columns do not affect sampling; empty input returns empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        *,
        budget: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ):
        if budget < 0 or max_epochs < 1 or max_epochs != int(max_epochs):
            raise ValueError(
                "budget must not be negative, and max_epochs a whole number from 1"
            )
        self._docs = docs
        self._max_epochs = int(max_epochs)
        self._seed = seed
        doc_sizes = docs.select(
            *aliased_exprs(source_key=_SOURCE_KEY, doc_key=DOC_KEY, size=_WORD_COUNT)
        )
        self._sizes = materialize(
            doc_sizes.groupBy(*doc_sizes.columns).agg(
                *aliased_exprs(repeats="count(*)")
            ),
            "sizes",
        )

        source_sizes = self._sizes.groupBy("source_key").agg(
            *aliased_exprs(source_size="sum(size * repeats)")
        )
        source_weights = weights.groupBy(*aliased_exprs(source_key=_SOURCE_KEY)).agg(
            *aliased_exprs(weight="max(weight)")
        )
        weighted_sources = source_sizes.join(
            source_weights, "source_key", "left"
        ).selectExpr(
            "source_key", "source_size", "greatest(double(weight), 0D) AS weight"
        )
        self._targets = self._fill(checkpoint(weighted_sources), budget)

    def plan(self) -> DataFrame:
        """Return the sampling plan, with one row per input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.
        The sizes, the source's ``target`` and the row's contribution, ``taken``, are word counts.
        """
        return repeat_rows(self._with_copies(), "doc_key", "repeats").selectExpr(
            "doc_key.doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the resampled corpus, with one row per sampled copy and all columns preserved."""
        sampled_docs = self._with_copies().filter("copies > 0")
        copy_counts = sampled_docs.selectExpr(
            "struct(doc_key, source_key.source) AS entry", "copies"
        )
        join_key_expr = "struct(doc_key, string(doc.source) AS source) AS entry"
        docs_with_counts = (
            pack_with_doc_key(self._docs)
            .selectExpr(join_key_expr, "doc")
            .join(copy_counts, "entry")
        )
        return docs_with_counts.selectExpr(
            "doc", "explode(sequence(1, copies))"
        ).select("doc.*")

    def _fill(self, sources: DataFrame, budget: float) -> DataFrame:
        """Compute source targets by raising words per unit weight until no new source is capped."""
        word_budget = (
            budget * sources.selectExpr("coalesce(sum(source_size), 0)").first()[0]
        )
        cap_expr = f"source_size * {self._max_epochs}"
        words_per_weight = 0.0
        while True:
            is_capped = f"{cap_expr} <= weight * {double_literal(words_per_weight)}"
            capped_words, uncapped_weight = sources.selectExpr(
                f"sum(if({is_capped}, {cap_expr}, 0))",
                f"sum(cast(if({is_capped}, 0, weight) AS DECIMAL(38, 18)))",
            ).first()
            next_words_per_weight = (
                (word_budget - capped_words) / float(uncapped_weight)
                if uncapped_weight
                else words_per_weight
            )
            if next_words_per_weight <= words_per_weight:
                target_expr = (
                    f"least(weight * {double_literal(words_per_weight)}, {cap_expr})"
                )
                return sources.select(
                    "source_key", "source_size", *aliased_exprs(target=target_expr)
                )
            words_per_weight = next_words_per_weight

    def _with_copies(self) -> DataFrame:
        random_expr = random_fraction("doc_key", self._seed)
        randomized_docs = self._sizes.selectExpr(
            "*",
            f"struct({random_expr} AS draw, doc_key) AS turn",
            "size * repeats AS words",
        )
        bucket_expr = f"int(turn.draw * {task_count(randomized_docs.sparkSession)})"
        running_totals = with_running_sums(
            randomized_docs, ["source_key"], "turn", {"so_far": "words"}, bucket_expr
        )
        full_epochs_expr = "floor(target / greatest(source_size, 1))"
        in_partial_epoch = (
            f"so_far - words / 2 < target - {full_epochs_expr} * source_size"
        )
        docs_with_targets = join_lookup(running_totals, self._targets, "source_key")
        return docs_with_targets.selectExpr(
            "*", f"{full_epochs_expr} + int({in_partial_epoch}) AS copies"
        )
