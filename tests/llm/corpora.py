"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowscope.sources.tables import table_path
from tests.checks import assert_rows

# Names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "block bucket chunk copies count doc doc_key draw entry host kept label payload repeats score "
    "set_id size start token_ids toxic vector weight a.dotted`name"
).split()


def make_words(count: int, seed: int, vocab_size: int = 5_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}x" for _ in range(count)]


def make_prose(word_count: int, seed: int, vocab_size: int = 5_000) -> str:
    suffixes = ["", "", ",", "", "", "", "."]
    return " ".join(
        word + suffixes[n % 7]
        for n, word in enumerate(make_words(word_count, seed, vocab_size))
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    ".",
    "one",
    "One  TWO\tthree",
    "one two three",
    "It's they'll 'tis I'M  two  spaces\n\n\nand a tail   ",
    "Straße ÉCOLE école 中文。句子！ 🙂🙂 é   nbsp  em　 \u0085x \x1c\x1f nul\x00l",
    "12345 3.14 ٣٤ ½ <|endoftext|> a<|endoftext|>b \\ ' \" %s",
    "a" * 30_000,
    "=" * 301 + "".join(make_words(200, 1)).replace("w", "the"),
    make_prose(60_000, 2),
]

# All edge-case texts, plus a duplicate text with a new id, a duplicate row, a reused id and null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (50, EDGE_CASE_TEXTS[-1]),
    (51, make_prose(40, 3)),
    (51, make_prose(40, 3)),
    (4, make_prose(40, 4)),
    (None, make_prose(40, 5)),
    (None, "one"),
    (-(2**63), None),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with id, text, ``extra_ddl`` and name-collision columns."""
    df = spark.createDataFrame(list(rows), f"doc_id BIGINT, text STRING{extra_ddl}")
    return with_clashing_columns(df)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def assert_matches_sql(actual_df: DataFrame, data_dir: str, statement: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        cursor = connection.execute(statement)
        assert_rows(
            actual_df.select(*(column[0] for column in cursor.description)),
            cursor.fetchall(),
        )
