"""Test sentence-level toxicity scoring trained on document labels, using made-up insults."""

import os

import pytest

from flowscope.llm import queries
from flowscope.llm.noisy_or import NoisyOrModel
from flowscope.llm.toxicity import (
    drop_toxic,
    find_toxic_sentences,
    toxicity_score,
    train_toxicity_model,
)
from tests.checks import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_prose

INSULTS = ["snarglewit", "blorpface", "grümbling"]
LABELS = "doc_id BIGINT, toxic INT"


def make_labelled_corpus(spark):
    rows = list(EDGE_CASE_ROWS)
    labels = [(0, 0), (1, 1), (2, None), (None, 1), (51, 0), (9_999, 1)]
    for n in range(100, 500):
        insult = f"you {INSULTS[n % 3]}." if n % 5 == 0 else "you."
        rows.append(
            (n, f"{make_prose(20 + n % 90, n, 300)} {insult} {make_prose(30, -n, 300)}")
        )
        labels.append((n, int(n % 5 == 0)))
    return documents(spark, rows), spark.createDataFrame([*labels, (100, 0)], LABELS)


@pytest.fixture(scope="module")
def model(spark) -> NoisyOrModel:
    return train_toxicity_model(*make_labelled_corpus(spark))


def scores(spark, model: NoisyOrModel, texts: list) -> list[float]:
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", toxicity_score(model))
        .collect()
    )
    return [score for _, score in sorted(rows)]


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    toy_model = NoisyOrModel({"bad": 8 / 9}, base_odds=1 / 9)
    texts = [None, "", "?! ...", "fine", "BAD, bad.", "Bad! Fine.\nbad"]
    assert scores(spark, toy_model, texts) == pytest.approx(
        [0, 0, 0, 0.1, 0.5, 1 - 0.5 * 0.9 * 0.5]
    )


def test_detects_toxic_sentence_at_end_of_long_document(spark, model):
    prefix = f"Ünï “quoted” 句子。{make_prose(50_000, 1, 300)}."
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (77, f"{prefix} You «GRÜMBLING»! The end")]
    )
    (sentence,) = find_toxic_sentences(docs, model).collect()
    assert sentence[:4] == (77, len(prefix), len(prefix) + 17, " You «GRÜMBLING»!")
    assert_rows(
        drop_toxic(docs, model), docs.filter("doc_id IS DISTINCT FROM 77").collect()
    )


def test_training_does_not_depend_on_partitioning(spark, model, as_on_a_cluster):
    docs, labels = make_labelled_corpus(spark)
    assert train_toxicity_model(docs.repartition(3), labels.repartition(2)) == model


@pytest.mark.parametrize("bound", [{"sample_size": 3}, {"sample_bytes": 600}])
def test_tiny_training_sample_produces_no_weights(spark, bound):
    assert not train_toxicity_model(*make_labelled_corpus(spark), **bound).weights


def test_model_trained_without_labels_flags_nothing(spark):
    empty_model = train_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABELS)
    )
    assert drop_toxic(documents(spark, EDGE_CASE_ROWS), empty_model).count() == len(
        EDGE_CASE_ROWS
    )
    assert find_toxic_sentences(documents(spark, []), empty_model).count() == 0


def test_precision_and_recall_on_held_out_documents(spark, data_folder):
    tables = os.path.join(data_folder, "sf0.1")
    labels = queries.read_corpus_table(spark, tables, "labels")
    predictions = (
        queries.toxicity_scores(spark, tables).filter("held_out").join(labels, "doc_id")
    )
    true_positives, flagged_count, toxic_count = predictions.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.9 * flagged_count
        and true_positives >= 0.85 * toxic_count > 0
    )
