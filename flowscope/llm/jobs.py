"""Corpus preparation jobs and their CLI. Each job reads an input path and writes to a new path."""

import argparse

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from flowscope.cli import add_job_subcommand, run_command
from flowscope.llm import bpe, toxicity, warc
from flowscope.llm.boilerplate import remove_boilerplate, extract_visible_text
from flowscope.llm.exact_dedup import drop_exact_duplicates
from flowscope.llm.jaccard_join import JaccardJoin
from flowscope.llm.mixing import Mixture
from flowscope.llm.sharding import write_shards
from flowscope.llm.token_store import write_token_store
from flowscope.llm.vector_search import quantize, top_k_inner_products
from flowscope.sources.scratch import materialize, write_new_parquet


def archive_pages(
    spark: SparkSession,
    pages: str,
    output: str,
    *,
    captured_at: str,
    revisit_bytes: int = 1_000,
) -> None:
    """Archive pages (page_id, url, html) as WARC records, deduplicating payloads.

    The capture timestamp is in UTC, for example 2025-03-07T12:00:00Z.
    """
    captures = spark.read.parquet(pages)
    warc.archive_pages(
        captures, output, min_revisit_bytes=revisit_bytes, captured_at=captured_at
    )


def export_warc(spark: SparkSession, archive: str, output: str) -> None:
    """Restore an archive's records, byte for byte, as gzipped WARC files."""
    warc.export_warc_files(warc.read_archive(spark, archive), output)


def extract_text(
    spark: SparkSession,
    pages: str,
    output: str,
    *,
    max_share: float = 0.02,
    min_pages: int = 3,
) -> None:
    """Extract documents from pages (page_id, url, html), removing per-host boilerplate lines.

    The host becomes the document's source.
    """
    text_col = extract_visible_text(col("html")).alias("text")
    page_texts = materialize(
        spark.read.parquet(pages).select("page_id", "url", text_col), "page-texts"
    )
    cleaned = remove_boilerplate(page_texts, max_share=max_share, min_pages=min_pages)
    write_new_parquet(
        cleaned.selectExpr("page_id AS doc_id", "text", "host AS source"), output
    )


def drop_toxic(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    labels: str,
    threshold: float = toxicity.THRESHOLD,
) -> None:
    """Train a toxicity classifier on labels (doc_id, toxic) and drop the documents it flags.

    Writes the retained documents to documents/ and toxic sentences to offending_sentences/ for
    review.
    """
    docs = spark.read.parquet(documents)
    model = toxicity.train_toxicity_model(docs, spark.read.parquet(labels))
    write_new_parquet(
        toxicity.drop_toxic(docs, model, threshold), f"{output}/documents"
    )
    write_new_parquet(
        toxicity.find_toxic_sentences(docs, model, threshold),
        f"{output}/offending_sentences",
    )


def drop_exact_copies(spark: SparkSession, documents: str, output: str) -> None:
    """Remove exact duplicates, keeping the document with the largest id for each text."""
    write_new_parquet(drop_exact_duplicates(spark.read.parquet(documents)), output)


def drop_near_copies(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    threshold: float = 0.75,
    width: int = 5,
) -> None:
    """Remove near-duplicates, keeping the document with the smallest id per connected component."""
    join = JaccardJoin(spark.read.parquet(documents), threshold=threshold, width=width)
    write_new_parquet(join.deduplicated(), output)


def mix(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    weights: str,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> None:
    """Upsample or downsample sources to the weights in a CSV file with the header source,weight."""
    schema = "source STRING, weight DOUBLE"
    target_weights = spark.read.csv(
        weights, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
    docs = spark.read.parquet(documents)
    mixture = Mixture(
        docs, target_weights, budget=budget, max_epochs=max_epochs, seed=seed
    )
    write_new_parquet(mixture.documents(), output)


def shard(
    spark: SparkSession, documents: str, output: str, *, shards: int, seed: int = 0
) -> None:
    """Shuffle documents into shards with equal row counts, one directory per shard."""
    write_shards(spark.read.parquet(documents), output, shards, seed=seed)


def encode(spark: SparkSession, documents: str, output: str, *, ranks: str) -> None:
    """Encode documents as packed 32-bit token ids, using the BPE ranks in a .tiktoken file."""
    write_new_parquet(
        bpe.encode(spark.read.parquet(documents), bpe.read_vocabulary(ranks)), output
    )


def store_tokens(
    spark: SparkSession, documents: str, output: str, *, tokenizer: str, end_id: int
) -> None:
    """Tokenize documents with a tokenizer JSON file and store the ids as one compressed stream."""
    write_token_store(spark.read.parquet(documents), output, tokenizer, end_id)


def search(
    spark: SparkSession,
    vectors: str,
    output: str,
    *,
    queries: str,
    k: int = 5,
    scale: float = 256,
) -> None:
    """Find each query's top-k vectors by inner product. Both tables have vec_id and embedding."""
    candidates, query_vectors = (
        materialize(quantize(spark.read.parquet(path), scale), "vectors")
        for path in (vectors, queries)
    )
    write_new_parquet(top_k_inner_products(candidates, query_vectors, k), output)


JOBS = {
    "archive-pages": archive_pages,
    "archive-warc": warc.archive_warc_files,
    "export-warc": export_warc,
    "extract-text": extract_text,
    "drop-toxic": drop_toxic,
    "drop-exact-copies": drop_exact_copies,
    "drop-near-copies": drop_near_copies,
    "mix": mix,
    "shard": shard,
    "encode": encode,
    "store-tokens": store_tokens,
    "search": search,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "flowscope.llm", description="Corpus preparation on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        add_job_subcommand(subparsers, name, job)
    return parser


def main() -> None:
    """Parse command-line arguments and run the selected job in a new Spark session."""
    parser = build_parser()
    run_command(parser, parser.parse_args())
