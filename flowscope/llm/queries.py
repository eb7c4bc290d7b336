"""Queries that run each corpus operator on a full table, along with their reference SQL.

The data directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). Vocabularies are loaded from
the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowscope.functions.columns import aliased_exprs
from flowscope.llm import bpe, token_store, toxicity, warc
from flowscope.llm.boilerplate import remove_boilerplate, extract_visible_text
from flowscope.llm.corpus import TEXT
from flowscope.llm.exact_dedup import find_exact_duplicates
from flowscope.llm.jaccard_join import JaccardJoin
from flowscope.llm.mixing import Mixture, assign_round_robin_weights
from flowscope.llm.noisy_or import NoisyOrModel
from flowscope.llm.sharding import write_shards
from flowscope.llm.vector_search import quantize, top_k_inner_products
from flowscope.sources.scratch import make_scratch_folder, materialize
from flowscope.sources.tables import table_path

# Hold out the labels of 25% of the documents to evaluate the toxicity model.
HELD_OUT = "crc32(binary(string(doc_id))) % 4 = 2"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in ``TOKENIZER_DIR``."""
    if not os.environ.get("TOKENIZER_DIR"):
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def build_toxicity_model(docs: DataFrame, data_dir: str) -> NoisyOrModel:
    """Train a toxicity model on ``docs`` with the labels in ``data_dir`` that are not held out."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity_model(docs, labels.filter(f"NOT ({HELD_OUT})"))


def build_standard_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture with as many words as ``docs``, using at most 3 epochs.

    Sources are weighted 1, 2, 3 in round-robin order.
    """
    return Mixture(
        docs, assign_round_robin_weights(docs, (1, 2, 3)), budget=1.0, max_epochs=3
    )


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Tokenize each row with the 50k vocabulary, adding digests of the ids and decoded text."""
    vocabulary = bpe.read_vocabulary(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    digests = aliased_exprs(
        n_tokens="length(token_ids) div 4",
        ids_sha256="sha2(token_ids, 256)",
        decoded_sha256="sha2(decoded, 256)",
    )
    return bpe.encode_and_decode(docs, vocabulary).select(
        "doc_id", *digests, "token_ids"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 24 shards of equal row counts and summarise each written row."""
    path = f"{make_scratch_folder(spark, 'shards')}/documents"
    return write_shards(read_corpus_table(spark, data_dir), path, 24).selectExpr(
        "doc_id",
        f"octet_length({TEXT}) + 8L AS size",
        f"crc32(binary({TEXT})) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and flag the one to keep in each group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    docs = read_corpus_table(spark, data_dir)
    score = toxicity.toxicity_score(build_toxicity_model(docs, data_dir))
    scored = docs.select(
        "doc_id", *aliased_exprs(held_out=HELD_OUT), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


NEAR_COPIES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS word_count, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                                      lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(word_count - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * common >= 75 * (one.n_shingles + other.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with 5-word shingle Jaccard similarity >= 0.75."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir), threshold=0.75, width=5
    ).components()


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for each vector whose id is divisible by 50."""
    vectors = materialize(
        quantize(read_corpus_table(spark, data_dir, "embeddings"), 256), "vectors"
    )
    return top_k_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), 5)


ARCHIVED_PAGES_SQL = """
WITH captures AS (
    SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM captures
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC records, read them back and return each record's metadata."""
    path = make_scratch_folder(spark, "archive")
    warc.archive_pages(
        read_corpus_table(spark, data_dir, "pages"), path, min_revisit_bytes=1_000
    )
    return warc.read_archive(spark, path).select(
        warc.extract_page_id(warc.header("WARC-Record-ID")).alias("page_id"),
        *aliased_exprs(
            payload_bytes="bigint(length(payload))", payload_digest="sha1(payload)"
        ),
        warc.header("WARC-Type").alias("record_type"),
        warc.extract_page_id(warc.header("WARC-Refers-To")).alias("refers_to"),
        *aliased_exprs(record_bytes="bigint(length(record))"),
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's text, removing lines that appear on over 2% of its host's pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", extract_visible_text(col("html")).alias("text")
    )
    return remove_boilerplate(
        materialize(texts, "page-texts"), max_share=0.02, min_pages=3
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    return encode_with_digests(read_corpus_table(spark, data_dir)).drop("token_ids")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a compressed token store and checksum the ids that are read back."""
    path = make_scratch_folder(spark, "tokens")
    docs = read_corpus_table(spark, data_dir)
    token_store.write_token_store(
        docs, path, get_tokenizer_path("byte_bpe_50k.json"), end_id=2
    )
    return token_store.read_documents(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mixture samples from each document."""
    return build_standard_mixture(read_corpus_table(spark, data_dir)).plan()
