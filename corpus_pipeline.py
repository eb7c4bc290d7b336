"""Convert raw documents to token ids: filter, deduplicate (exact and near), mix and encode.

Run it as ``spark-submit corpus_pipeline.py TABLES OUTPUT``. Each stage writes Parquet that the next
stage reads, so losing an executor never recomputes an earlier stage.

Each stage accepts full texts of any length and returns no rows for empty input. All but the last
preserve their input columns, regardless of name.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from flowscope.llm import queries
from flowscope.llm.exact_dedup import drop_exact_duplicates
from flowscope.llm.jaccard_join import JaccardJoin
from flowscope.llm.toxicity import drop_toxic
from flowscope.session import build_session
from flowscope.sources.scratch import make_scratch_folder, write_new_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop the documents it flags.

    Null and empty texts are non-toxic. Identical texts get the same prediction, regardless of id.
    """
    return drop_toxic(docs, queries.build_toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id.

    Null text is treated as empty, non-null ids take precedence, and duplicate rows are kept once.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates.

    Texts without words are all kept. Otherwise, non-null ids take precedence and duplicate rows
    are kept once.
    """
    return JaccardJoin(docs, threshold=0.75, width=5).deduplicated()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source has its target share of the words.

    Null counts as a separate source, and null text has no words. Duplicate rows get the same
    sampling decision.
    """
    return queries.build_standard_mixture(docs).documents()


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row of the mixture, with digests to verify that the ids decode to its text.

    Null text has no token ids. Each input row yields one output row, regardless of id or duplicates.
    """
    return queries.encode_with_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the last stage's output.

    Each stage writes a new table named after it in ``output_dir`` (default: a scratch folder).
    """
    output_dir = output_dir or make_scratch_folder(spark, "pipeline")
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_new_parquet(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder that gets one new table per stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables, arguments.output)
