"""Byte-level BPE encoding and decoding of a corpus, per partition and without a shuffle.

``token_ids`` are packed as little-endian unsigned 32-bit integers, ready for ``np.frombuffer``.
Every transform returns one row per input row, regardless of id or duplicates, so empty input
returns no rows. Nulls are treated as empty, and extra columns are ignored.
"""

import base64
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from flowscope.functions.columns import aliased_exprs
from flowscope.llm.arrays import split_batches
from flowscope.llm.bpe_codec import BpeCodec
from flowscope.llm.corpus import TEXT

# The pre-tokenization pattern published with the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: ``tokens`` in rank order and the pre-tokenization regex ``pattern``."""

    tokens: list[bytes]
    pattern: str = SPLIT_PATTERN


def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a local ``.tiktoken`` file with one base64-encoded token and its rank per line."""
    fields = Path(path).read_bytes().split()
    tokens = {
        int(rank): base64.b64decode(token)
        for token, rank in zip(fields[::2], fields[1::2])
    }
    single_byte_tokens = {token for token in tokens.values() if len(token) == 1}
    if set(tokens) != set(range(len(tokens))) or len(single_byte_tokens) < 256:
        raise ValueError(
            f"{path} must rank its tokens from 0 without gaps, and hold every byte"
        )
    return Vocabulary([tokens[rank] for rank in range(len(tokens))], pattern)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each ``doc_id`` with the ``token_ids`` of its full text, without special tokens."""
    return _apply_codec_steps(docs, TEXT, vocabulary, token_ids=BpeCodec.encode)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` to bytes, returning ``doc_id`` and ``decoded``.

    An out-of-vocabulary id raises an error.
    """
    return _apply_codec_steps(
        encoded, "coalesce(token_ids, X'')", vocabulary, decoded=BpeCodec.decode
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` and then :func:`decode` in one pass, returning both results."""
    return _apply_codec_steps(
        docs, TEXT, vocabulary, token_ids=BpeCodec.encode, decoded=BpeCodec.decode
    )


def _apply_codec_steps(
    df: DataFrame,
    input_expr: str,
    vocabulary: Vocabulary,
    **steps: Callable[[BpeCodec, pa.Array], pa.Array],
) -> DataFrame:
    """Chain ``steps`` over ``input_expr``, storing each output in a column named after its step."""
    vocabulary_broadcast = df.sparkSession.sparkContext.broadcast(
        (vocabulary.tokens, vocabulary.pattern)
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with closing(BpeCodec(*vocabulary_broadcast.value)) as codec:
            for batch in split_batches(batches, "source", _BATCH_BYTES):
                columns, values = {"doc_id": batch["doc_id"]}, batch["source"]
                for name, step in steps.items():
                    columns[name] = values = step(codec, values)
                yield pa.record_batch(columns)

    schema = ", ".join(["doc_id BIGINT", *(f"{name} BINARY" for name in steps)])
    return df.select(
        *aliased_exprs(doc_id="bigint(doc_id)", source=input_expr)
    ).mapInArrow(process_partition, schema)
