"""Test that each stage's output propagates through the pipeline. The toxic term is an invented word."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.checks import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_prose


def run_stages(spark, data_dir, rows: list, labels: list) -> dict[str, list]:
    docs_df = documents(spark, rows, ", source STRING")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id BIGINT, toxic INT")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    encoded_df = corpus_pipeline.run(spark, str(data_dir), str(data_dir))
    stage_dfs = {
        name: spark.read.parquet(f"{data_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    assert [df.columns for df in stage_dfs.values()][:-1] == 4 * [docs_df.columns]

    rows_by_stage = {name: df.collect() for name, df in stage_dfs.items()}
    mixed_docs = [
        (row.doc_id, (row.text or "").encode()) for row in rows_by_stage["mixing"]
    ]
    digests = [
        (doc_id, hashlib.sha256(text).hexdigest()) for doc_id, text in mixed_docs
    ]
    assert_rows(encoded_df.select("doc_id", "decoded_sha256"), digests)
    return rows_by_stage


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    toxic_ids = range(200, 240)
    rows = [(n, text, "a") for n, text in EDGE_CASE_ROWS]
    rows += [(n, make_prose(200, n), [None, "b"][n % 2]) for n in range(100, 200)]
    rows += [(n, f"{make_prose(200, n)} snarglewit", "b") for n in toxic_ids]
    rows += [
        (300, make_prose(200, 100), "b"),
        (301, f"{make_prose(200, 101)} and more", "b"),
    ]
    rows_by_stage = run_stages(
        spark, tmp_path, rows, [(n, int(n in toxic_ids)) for n in range(100, 240)]
    )

    input_ids = Counter(row[0] for row in rows)
    stage_ids = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in rows_by_stage.items()
    }
    assert input_ids - stage_ids["toxicity"] == Counter(toxic_ids)
    assert stage_ids["toxicity"] - stage_ids["exact_dedup"] == Counter(
        [-(2**63), 0, 12, 51, None, 100]
    )
    assert stage_ids["exact_dedup"] - stage_ids["jaccard_join"] == Counter([6, 301])
    assert set(stage_ids["mixing"]) <= set(stage_ids["jaccard_join"])
    assert {stage_ids["mixing"][n] for n in range(102, 200, 2)} == {3}


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)]], ids=["no rows", "only nulls"]
)
def test_empty_or_all_null_corpus_returns_no_rows(spark, tmp_path, rows):
    rows_by_stage = run_stages(spark, tmp_path, rows, [])
    assert (
        len(rows_by_stage["jaccard_join"]) == len(rows)
        and not rows_by_stage["bpe_encoding"]
    )
