"""Toxicity detection via multiple-instance learning: score sentences from document labels."""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, expr

from flowscope.functions.columns import aliased_exprs, not_null
from flowscope.functions.draws import random_key
from flowscope.llm.arrays import (
    byte_lengths,
    lengths_to_offsets,
    split_batches,
    slices_by_size,
)
from flowscope.llm.corpus import TEXT
from flowscope.llm.noisy_or import (
    TrainingBags,
    NoisyOrModel,
    fit_noisy_or,
    hazard_to_probability,
)
from flowscope.llm.sentences import Sentences, sentence_spans
from flowscope.operators.joins import join_lookup
from flowscope.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

THRESHOLD = 0.3

_BATCH_BYTES = 2 * 2**20
# A candidate term's frequency ratio between toxic and clean documents must exceed this value.
_MIN_LIFT = 3
# Minimum G statistic for a candidate term: chi-squared critical value (p = 0.05, df = 1).
_MIN_LIKELIHOOD_RATIO = 3.84


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 30_000,
    sample_bytes: int = 256 * 2**20,
    max_terms: int = 5_000,
    seed: int = 0,
) -> NoisyOrModel:
    """Train a sentence-level model from document-level ``labels`` (``doc_id``, ``toxic``).

    Training uses a seeded sample of at most ``sample_size`` labelled documents and ``sample_bytes``
    of untruncated text. Spark counts terms, selects the ``max_terms`` most associated with
    toxicity, and reduces each document to the occurrences of those terms. Only this reduced form
    is collected to the driver for fitting. The model uses text features only.

    Null labels and ids are ignored, and conflicting labels resolve to toxic. Duplicate rows are
    counted separately. If the sample is empty or has no toxic examples, all text scores as clean.
    """
    sample = _sample_training_docs(docs, labels, sample_size, sample_bytes, seed)
    lexicon = _select_candidate_terms(sample, max_terms)
    schema = "draw BIGINT, toxic BOOLEAN, sentence_count BIGINT, cells ARRAY<BIGINT>"
    bags = (
        sample.mapInArrow(partial(_build_bags, lexicon), schema)
        .toArrow()
        .sort_by("draw")
    )
    cells = bags["cells"].combine_chunks()
    sentence_idx, term_idx = np.divmod(cells.flatten().to_numpy(), 2**32)
    doc_idx = cells.value_parent_indices().to_numpy()
    is_toxic = bags["toxic"].to_numpy()
    sentence_count = bags["sentence_count"].to_numpy()
    return fit_noisy_or(
        TrainingBags(is_toxic, sentence_count, doc_idx, sentence_idx, term_idx), lexicon
    )


def toxicity_score(model: NoisyOrModel) -> Column:
    """Return a column with the probability that each row's ``text`` is toxic, without a shuffle.

    Text that is null or has no words scores 0. Rows are scored independently, so identical texts
    get identical scores regardless of ids, duplicates or other columns.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for batch_slice in slices_by_size(byte_lengths(texts), _BATCH_BYTES):
            scores[batch_slice] = model.scores(texts[batch_slice])
        return pa.array(scores)

    return score(expr(TEXT))


def drop_toxic(
    docs: DataFrame, model: NoisyOrModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose :func:`toxicity_score` is below ``threshold``, preserving all columns."""
    return docs.filter(toxicity_score(model) < threshold)


def find_toxic_sentences(
    docs: DataFrame, model: NoisyOrModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each ``sentence`` with a ``score`` of at least ``threshold``, and its ``doc_id``.

    ``start`` and ``stop`` are zero-based character offsets into the text. Null and empty texts
    produce no sentences, and duplicate input rows produce duplicate output.
    """
    texts = docs.select(*aliased_exprs(doc_id="bigint(doc_id)", text=TEXT))
    schema = "doc_id BIGINT, start BIGINT, stop BIGINT, sentence STRING, score DOUBLE"
    return texts.mapInArrow(partial(_locate_toxic_sentences, model, threshold), schema)


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int, seed: int
) -> DataFrame:
    labels_by_doc = labels.filter(not_null("doc_id", "toxic")).groupBy("doc_id")
    sampled_labels = (
        labels_by_doc.agg(
            *aliased_exprs(
                toxic="bool_or(boolean(toxic))", draw=random_key("doc_id", seed)
            )
        )
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy("draw")
        .limit(max_docs)
    )
    texts = join_lookup(
        docs.select("doc_id", *aliased_exprs(text=TEXT)), sampled_labels, "doc_id"
    )
    sample = materialize(
        texts.selectExpr("*", "octet_length(text) AS bytes"), "toxicity-sample"
    )
    sizes = sorted(sample.groupBy("draw").sum("bytes").collect())
    cumulative_bytes = accumulate(text_bytes for _, text_bytes in sizes)
    keys_in_budget = (
        key for (key, _), total in zip(sizes, cumulative_bytes) if total <= max_bytes
    )
    return sample.filter(col("draw") <= max(keys_in_budget, default=-1))


def _select_candidate_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return terms associated with toxicity, by descending likelihood ratio (Dunning, 1993)."""
    total_toxic, total_clean = sample.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()

    def log_likelihood(toxic: str, clean: str) -> str:
        total = f"greatest({toxic} + {clean}, 1)"
        return f"({' + '.join(f'{n} * ln(greatest({n}, 1) / {total})' for n in (toxic, clean))})"

    ll_with_term = log_likelihood("toxic", "clean")
    ll_without_term = log_likelihood(
        f"({total_toxic} - toxic)", f"({total_clean} - clean)"
    )
    ll_pooled = log_likelihood(str(total_toxic), str(total_clean))
    ranked = (
        sample.mapInArrow(_count_terms, "term STRING, toxic BIGINT, clean BIGINT")
        .groupBy("term")
        .agg(*aliased_exprs(toxic="sum(toxic)", clean="sum(clean)"))
        .filter(f"toxic * {total_clean} > {_MIN_LIFT} * clean * {total_toxic}")
        .selectExpr(
            "term",
            f"2 * ({ll_with_term} + {ll_without_term} - {ll_pooled}) AS evidence",
        )
        .filter(f"evidence >= {_MIN_LIKELIHOOD_RATIO}")
        .orderBy(desc("evidence"), "term")
    )
    return [row.term for row in ranked.limit(max_terms).collect()]


def _count_terms(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        sentences = Sentences(batch["text"])
        doc_idx, term_idx = sentences.words_by_text()
        toxic_counts = np.bincount(
            term_idx[is_toxic[doc_idx]], minlength=len(sentences.vocabulary)
        )
        clean_counts = np.bincount(term_idx, minlength=len(toxic_counts)) - toxic_counts
        yield pa.record_batch(
            {"term": sentences.vocabulary, "toxic": toxic_counts, "clean": clean_counts}
        )


def _build_bags(lexicon: list[str], batches: Batches) -> Batches:
    """Build each document's ``cells``: sentence index in the high 32 bits, term index in the low."""
    terms = pa.array(lexicon, pa.string())
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        sentences = Sentences(batch["text"])
        counts = np.bincount(sentences.text_of, minlength=len(batch))
        sentence_idx, term_idx = sentences.find(terms)
        doc_idx = sentences.text_of[sentence_idx]
        cells = (sentence_idx - lengths_to_offsets(counts)[doc_idx]) << 32 | term_idx
        offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(batch)))
        columns = {
            "sentence_count": counts,
            "cells": pa.ListArray.from_arrays(offsets, cells),
        }
        yield pa.record_batch(
            {"draw": batch["draw"], "toxic": batch["toxic"], **columns}
        )


def _locate_toxic_sentences(
    model: NoisyOrModel, threshold: float, batches: Batches
) -> Batches:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        sentences = Sentences(batch["text"])
        scores = hazard_to_probability(model.hazards(sentences))
        is_toxic = scores >= threshold
        rows = sentences.text_of[is_toxic]
        texts = {row: batch["text"][row].as_py() for row in set(rows)}
        spans_by_row = {row: sentence_spans(text) for row, text in texts.items()}
        spans = [
            spans_by_row[row][idx] for row, idx in zip(rows, sentences.number[is_toxic])
        ]
        if spans:
            starts, stops = zip(*spans)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts,
                    "stop": stops,
                    "sentence": [
                        texts[row][start:stop]
                        for row, (start, stop) in zip(rows, spans)
                    ],
                    "score": scores[is_toxic],
                }
            )
