"""Byte-level BPE for a single partition, implemented as queries on an embedded DuckDB database.

A token's id is also its rank. Each word is split into bytes, and the adjacent pair that forms the
lowest-ranked token is merged, leftmost first, until no pair forms a token. A word that is already
in the vocabulary is encoded directly as that token.
"""

import heapq

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from flowscope.llm.arrays import (
    byte_lengths,
    lengths_to_offsets,
    pack_binary_array,
    run_starts,
    slices_by_size,
    unpack_binary_array,
)
from flowscope.llm.word_cache import WordCache

# The recursive CTE rescans a word's remaining tokens for every merge, which is quadratic. Longer
# words, such as separator lines or encoded data, use a heap to apply the same merge rule.
_MAX_RECURSIVE_BYTES = 128
_QUERY_ROWS = 100_000

_MERGE_TABLE_SQL = """
CREATE TABLE tokens AS SELECT id, hex(spelling) AS digits FROM vocabulary;
CREATE TABLE merges AS
SELECT head.id AS token, tail.id AS next_token, whole.id AS merged
FROM (SELECT id, digits, unnest(range(2, length(digits), 2)) AS cut FROM tokens) whole
JOIN tokens head ON head.digits = whole.digits[:cut]
JOIN tokens tail ON tail.digits = whole.digits[cut + 1:]
"""

# Each row holds a token, its position in a word and the next token. Each iteration finds a word's
# lowest-ranked pair, drops the left token's row and replaces the right token with the merged one.
# A word with no mergeable pair is marked `settled` and exits the recursion.
_ENCODE_WORDS_SQL = """
WITH RECURSIVE parts AS (
    SELECT word, place, token, next_token, false AS settled FROM letters
    UNION ALL (
        WITH best AS (
            SELECT word, min(merged::BIGINT << 8 | place) AS pair
            FROM parts JOIN merges USING (token, next_token)
            WHERE NOT settled
            GROUP BY word
        )
        SELECT
            word,
            CASE WHEN place > seam THEN place - 1 ELSE place END,
            CASE WHEN place = seam + 1 THEN merged ELSE token END,
            CASE WHEN place = seam - 1 THEN merged ELSE next_token END,
            seam IS NULL
        FROM parts
        LEFT JOIN (SELECT word, (pair >> 8)::INT AS merged, (pair & 255)::INT AS seam FROM best)
            USING (word)
        WHERE NOT settled AND place IS DISTINCT FROM seam
    )
)
SELECT word, token FROM parts WHERE settled ORDER BY word, place
"""

_DECODE_IDS_SQL = """
SELECT unhex(string_agg(digits, '' ORDER BY place)) FROM ids JOIN tokens USING (id)
"""


class BpeCodec:
    """BPE encoder and decoder for rank-ordered ``tokens`` and a pre-tokenization ``pattern``.

    Token ids are packed as little-endian unsigned 32-bit integers. Close the codec after use.
    """

    def __init__(self, tokens: list[bytes], pattern: str):
        self._pattern = regex.compile(pattern)
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._tokens = pa.array(tokens, pa.binary())
        self._cache = WordCache()
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        ids = np.arange(len(tokens), dtype=np.int32)
        self._database.register(
            "vocabulary", pa.table({"id": ids, "spelling": self._tokens})
        )
        self._database.execute(_MERGE_TABLE_SQL)

    def close(self) -> None:
        """Close the DuckDB connection."""
        self._database.close()

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Encode each text as packed token ids."""
        matches = (
            self._pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        )
        words_per_text = [pa.array(words, pa.string()) for words in matches]
        offsets, ids = unpack_binary_array(
            self._cache.encode(pa.concat_arrays(words_per_text), self._encode_words)
        )
        return pack_binary_array(
            offsets[lengths_to_offsets([len(words) for words in words_per_text])], ids
        )

    def decode(self, packed_ids: pa.BinaryArray) -> pa.BinaryArray:
        """Decode each sequence of packed token ids to bytes."""
        offsets, data = unpack_binary_array(packed_ids)
        if (offsets % 4).any() or data.view("<u4").max(initial=0) >= len(self._tokens):
            raise ValueError("token ids must be 32-bit integers from the vocabulary")
        ids = data.view("<i4")
        chunks = []
        for start in range(0, len(ids), _QUERY_ROWS):
            id_batch = ids[start : start + _QUERY_ROWS]
            positions = np.arange(len(id_batch), dtype=np.int32)
            self._database.register(
                "ids", pa.table({"place": positions, "id": id_batch})
            )
            chunks += [
                chunk for (chunk,) in self._database.execute(_DECODE_IDS_SQL).fetchall()
            ]
        output_offsets = lengths_to_offsets(byte_lengths(self._tokens).take(ids))[
            offsets // 4
        ]
        return pack_binary_array(
            output_offsets, np.frombuffer(b"".join(chunks), np.uint8)
        )

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        word_bytes = words.view(pa.binary())
        lengths = byte_lengths(words)
        is_token = pc.is_in(word_bytes, self._tokens).to_numpy(zero_copy_only=False)
        skip_sql = is_token | (lengths == 0) | (lengths > _MAX_RECURSIVE_BYTES)
        sql_words = word_bytes.filter(~skip_sql)
        encoded = [
            self._merge(sql_words[batch_slice])
            for batch_slice in slices_by_size(lengths[~skip_sql], _QUERY_ROWS)
        ]
        python_encoded = (
            [self._ranks[word]] if word in self._ranks else self._merge_long(word)
            for word in word_bytes.filter(skip_sql).to_pylist()
        )
        encoded.append(
            pa.array(
                [np.array(ids, "<u4").tobytes() for ids in python_encoded], pa.binary()
            )
        )
        return pa.concat_arrays(encoded).take(skip_sql.argsort(kind="stable").argsort())

    def _merge(self, words: pa.BinaryArray) -> pa.BinaryArray:
        offsets, data = unpack_binary_array(words)
        word_indices = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets)
        )
        positions = np.arange(len(data), dtype=np.int32) - offsets[word_indices]
        token_ids = self._byte_ids.take(data)
        next_token_ids = np.roll(token_ids, -1)
        next_token_ids[offsets[1:] - 1] = -1
        byte_tokens = {
            "word": word_indices,
            "place": positions,
            "token": token_ids,
            "next_token": next_token_ids,
        }
        self._database.register("letters", pa.table(byte_tokens))
        merged = self._database.execute(_ENCODE_WORDS_SQL).fetchnumpy()
        output_offsets = np.append(run_starts(merged["word"]), len(merged["word"]))
        return pack_binary_array(output_offsets, merged["token"].astype("<u4"))

    def _merge_long(self, word: bytes) -> list[int]:
        stop_by_start = {start: start + 1 for start in range(len(word))}
        start_by_stop = {stop: start for start, stop in stop_by_start.items()}
        merge_heap: list[tuple[int, int, int, int]] = []

        def push_candidate(boundary: int) -> None:
            if boundary in start_by_stop and boundary in stop_by_start:
                start = start_by_stop[boundary]
                stop = stop_by_start[boundary]
                if word[start:stop] in self._ranks:
                    heapq.heappush(
                        merge_heap,
                        (self._ranks[word[start:stop]], start, boundary, stop),
                    )

        for boundary in range(1, len(word)):
            push_candidate(boundary)
        while merge_heap:
            _, start, boundary, stop = heapq.heappop(merge_heap)
            if (
                stop_by_start.get(start) == boundary
                and stop_by_start.get(boundary) == stop
            ):
                del stop_by_start[boundary], start_by_stop[boundary]
                stop_by_start[start], start_by_stop[stop] = stop, start
                push_candidate(start)
                push_candidate(stop)
        return [self._ranks[word[start:stop]] for start, stop in stop_by_start.items()]
