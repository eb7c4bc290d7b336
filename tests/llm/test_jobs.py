"""Test the corpus CLI commands by chaining their outputs. The toxic term is an invented word."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from flowscope.llm import jobs, queries, token_store, warc
from tests.checks import assert_rows
from tests.llm.corpora import make_prose


@pytest.fixture
def run(spark, tmp_path):
    def run_job(command: str, input_dir: str, output_dir: str, *options: object) -> str:
        argv = [command, tmp_path / input_dir, tmp_path / output_dir, *options]
        args = jobs.build_parser().parse_args(list(map(str, argv)))
        args.action(spark, args)
        return args.output_path

    return run_job


def write(spark, path, rows: list, schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(path))


def test_pages_are_archived_restored_and_converted_to_documents(spark, tmp_path, run):
    pages = [
        (n, f"https://a.example/{n}", f"<nav>Home</nav><p>Page {n}</p>")
        for n in range(4)
    ]
    write(spark, tmp_path / "pages", pages, "page_id BIGINT, url STRING, html STRING")
    run("archive-pages", "pages", "archive", "--captured-at", "2025-03-07T12:00:00Z")
    run("export-warc", "archive", "files")
    restored_df = warc.read_archive(spark, run("archive-warc", "files", "again"))
    expected = [("2025-03-07T12:00:00Z", html.encode()) for *_, html in pages]
    assert_rows(restored_df.select(warc.header("WARC-Date"), "payload"), expected)

    documents_path = run("extract-text", "pages", "documents")
    with pytest.raises(AnalysisException, match="already exists"):
        run("export-warc", "archive", "documents")
    assert_rows(
        spark.read.parquet(documents_path),
        [(n, f"Page {n}", "a.example") for n in range(4)],
    )


def test_documents_are_filtered_mixed_sharded_and_encoded(spark, tmp_path, run):
    rows = [
        (n, make_prose(60, n) + " snarglewit" * (n >= 40), "ab"[n % 2])
        for n in range(60)
    ]
    rows += [(100, make_prose(60, 0), "a"), (102, f"{make_prose(60, 2)} more", "a")]
    write(spark, tmp_path / "raw", rows, "doc_id BIGINT, text STRING, source STRING")
    labels_path = tmp_path / "labels"
    weights_path = tmp_path / "weights.csv"
    write(
        spark,
        labels_path,
        [(n, n >= 40) for n in range(60)],
        "doc_id BIGINT, toxic BOOLEAN",
    )
    weights_path.write_text("source,weight\na,1\nb,0\n")

    toxic_sentences_path = f"{run('drop-toxic', 'raw', 'clean', '--labels', labels_path)}/offending_sentences"
    assert_rows(
        spark.read.parquet(toxic_sentences_path).select("doc_id"), zip(range(40, 60))
    )
    run("drop-exact-copies", "clean/documents", "distinct")
    run("drop-near-copies", "distinct", "unique")
    run("mix", "unique", "mixed", "--weights", weights_path)
    sharded_rows = spark.read.parquet(
        run("shard", "mixed", "shards", "--shards", 4)
    ).collect()
    assert Counter(row.doc_id for row in sharded_rows) == dict.fromkeys(
        [100, *range(2, 40, 2)], 2
    )
    assert Counter(row.shard for row in sharded_rows) == dict.fromkeys(range(4), 10)

    tokenizer_path = queries.get_tokenizer_path("byte_bpe_50k")
    encoded_path = run(
        "encode", "shards", "ids", "--ranks", f"{tokenizer_path}.tiktoken"
    )
    store_path = run(
        "store-tokens",
        "shards",
        "store",
        f"--tokenizer={tokenizer_path}.json",
        "--end-id=2",
    )
    expected = [
        (n, ids + b"\x02\0\0\0")
        for n, ids in spark.read.parquet(encoded_path).collect()
    ]
    assert_rows(
        token_store.read_documents(spark, store_path).select("doc_id", "token_ids"),
        expected,
    )


def test_search_reads_queries_from_separate_table(spark, tmp_path, run):
    schema = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    write(spark, tmp_path / "vectors", [(1, [1.0, 0.0]), (2, [0.0, 1.0])], schema)
    write(spark, tmp_path / "queries", [(9, [0.0, 0.5])], schema)
    results_path = run(
        "search", "vectors", "found", "--queries", tmp_path / "queries", "--k", 1
    )
    assert_rows(spark.read.parquet(results_path), [(9, 1, 2, 128 * 256)])


def test_option_without_default_is_required(capsys):
    with pytest.raises(SystemExit):
        jobs.build_parser().parse_args(["shard", "in", "out"])
    assert "required: --shards" in capsys.readouterr().err
