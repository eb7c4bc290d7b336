"""A content-addressed archive of WARC records (ISO 28500).

An archive is a directory with two Parquet tables:

- ``payloads``: one row per distinct ``payload``, keyed by its SHA-256 ``address``;
- ``records``: each record's ``head`` (the raw bytes preceding the payload), the ``address`` of its
  full payload, and a ``holds_payload`` flag that is false for revisit records.
"""

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

from flowscope.functions.columns import aliased_exprs, string_literal
from flowscope.llm.repeats import with_occurrence_number
from flowscope.operators.joins import SkewJoiner, join_lookup
from flowscope.sources.scratch import materialize, write_new_parquet

# Line terminator, record terminator and revisit profile, as defined by the WARC standard.
_CRLF = "\r\n"
_RECORD_END = 2 * _CRLF
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"

_ADDRESS = "unhex(sha2(payload, 256))"
_RECORD_ID_PREFIX = "<urn:flowscope:page:"
_BATCH_BYTES = 8 * 2**20


def archive_pages(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 1_000,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new archive at ``path``.

    The payload is the UTF-8 encoded HTML, of any length; null is treated as empty. Among duplicate
    payloads of at least ``min_revisit_bytes``, rows with the largest ``page_id`` (including ties;
    nulls rank lowest) become response records and the rest become revisit records. All other rows
    become response records. Whitespace in URLs is percent-encoded, and a null URL becomes
    ``about:blank``. Duplicate rows each get their own record and record id. Other columns are
    ignored, and empty input produces an empty archive.
    """
    uri = "coalesce(url, 'about:blank')"
    for code in b" \t\r\n":
        uri = f"replace({uri}, chr({code}), '%{code:02X}')"
    captures = pages.select(
        "page_id", *aliased_exprs(uri=uri, payload="binary(coalesce(html, ''))")
    )
    _write_payloads(captures, path)

    metadata_cols = aliased_exprs(
        address=_ADDRESS, sha1="sha1(payload)", length="octet_length(payload)"
    )
    record_id = (
        f"concat('{_RECORD_ID_PREFIX}', coalesce(string(page_id), ''), ':',"
        " md5(concat(address, binary(uri))), ':', occurrence, '>') AS record_id"
    )
    metadata = materialize(
        captures.select("page_id", "uri", *metadata_cols), "captures"
    )
    metadata = with_occurrence_number(metadata, "page_id", "uri", "address").selectExpr(
        "*", record_id
    )
    originals = (
        metadata.filter(col("length") >= min_revisit_bytes)
        .groupBy("address")
        .agg(
            *aliased_exprs(
                original="max(struct(page_id, record_id, uri))", copies="count(*)"
            )
        )
        .filter("copies > 1")
    )
    flagged = join_lookup(metadata, originals, "address", "left").withColumn(
        "holds_payload", expr("original IS NULL OR original.page_id <=> page_id")
    )
    records = flagged.select(
        _build_page_header(captured_at).alias("head"), "address", "holds_payload"
    )
    write_new_parquet(records, f"{path}/records")


def archive_warc_files(spark: SparkSession, files: str, path: str) -> None:
    """Ingest plain or gzipped WARC ``files`` into a new archive at ``path``.

    Each file is loaded whole by one task and must be under 2 GB. Revisit records are resolved via
    ``WARC-Refers-To`` if the referenced record is in the input. Corrupt files raise an error.
    """
    contents = spark.read.format("binaryFile").load(files).select("content")
    parsed = materialize(
        contents.mapInArrow(_parse_files, "head BINARY, payload BINARY"), "warc"
    )
    with_payload = parsed.filter("payload IS NOT NULL")
    _write_payloads(with_payload, path)

    originals = with_payload.select(
        "head", *aliased_exprs(address=_ADDRESS, holds_payload="true")
    )
    targets = originals.groupBy(header("WARC-Record-ID").alias("target"))
    revisits = parsed.filter("payload IS NULL").withColumn(
        "target", header("WARC-Refers-To")
    )
    resolved = join_lookup(
        revisits, targets.agg(*aliased_exprs(address="max(address)")), "target", "left"
    )
    records = originals.union(resolved.selectExpr("head", "address", "false"))
    write_new_parquet(records, f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Reconstruct each ``record`` byte for byte, along with its ``head`` and full ``payload``.

    For revisit records, ``payload`` is the referenced payload, or null if it is not in the archive.
    """
    records, payloads = (
        spark.read.parquet(f"{path}/{name}") for name in ("records", "payloads")
    )
    joined = SkewJoiner(records, "address").shuffle_join(payloads, "left")
    body = when(col("holds_payload"), col("payload")).otherwise(lit(b""))
    record = concat("head", body, lit(_RECORD_END.encode()))
    return joined.select(record.alias("record"), "head", "payload")


def export_warc_files(records: DataFrame, output_dir: str) -> None:
    """Write :func:`read_archive` rows to a new ``output_dir``, one gzipped WARC file per task."""
    # Spark's text writer passes bytes through unchanged and re-appends the record terminator.
    line = f"string(substring(record, 1, length(record) - {len(_RECORD_END)}))"
    records.selectExpr(line).write.text(
        output_dir, compression="gzip", lineSep=_RECORD_END
    )


def header(name: str) -> Column:
    """Extract a WARC header field's value from ``head``, or null if it is missing."""
    fields = substring_index(col("head").cast("string"), 2 * _CRLF, 1)
    value = regexp_extract(fields, f"(?i)\\r\\n{re.escape(name)}:[ \\t]*([^\\r]*)", 1)
    return nullif(value, lit(""))


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by :func:`archive_pages`."""
    return regexp_extract(record_id, f"^{_RECORD_ID_PREFIX}(-?\\d+):", 1).try_cast(
        "bigint"
    )


def _write_payloads(df: DataFrame, path: str) -> None:
    """Write payloads deduplicated by content; a duplicate address indicates a hash collision."""
    payloads = (
        df.select("payload").distinct().selectExpr(f"{_ADDRESS} AS address", "payload")
    )
    written = write_new_parquet(payloads, f"{path}/payloads")
    if written.groupBy("address").count().filter("count > 1").count():
        raise ValueError(f"different payloads in {path} have the same SHA-256 digest")


def _build_page_header(captured_at: str) -> Column:
    def render_headers(start_line: str, fields: dict[str, str]) -> str:
        """Build the SQL expression for a header block, omitting fields with null values."""
        rendered = ", ".join(
            f"concat('{name}: ', {value})" for name, value in fields.items()
        )
        return f"concat_ws('{_CRLF}', '{start_line}', {rendered}, '{_CRLF}')"

    def if_revisit(value: str) -> str:
        return f"if(holds_payload, NULL, {value})"

    http_fields = {
        "Content-Type": "'text/html; charset=utf-8'",
        "Content-Length": "length",
    }
    http_headers = render_headers("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": "if(holds_payload, 'response', 'revisit')",
        "WARC-Record-ID": "record_id",
        "WARC-Date": string_literal(captured_at),
        "WARC-Target-URI": "uri",
        "WARC-Payload-Digest": "concat('sha1:', sha1)",
        "WARC-Profile": if_revisit(string_literal(_REVISIT_PROFILE)),
        "WARC-Refers-To": if_revisit("original.record_id"),
        "WARC-Refers-To-Target-URI": if_revisit("original.uri"),
        "WARC-Refers-To-Date": if_revisit(string_literal(captured_at)),
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": f"octet_length({http_headers}) + if(holds_payload, length, 0)",
    }
    return expr(
        f"binary(concat({render_headers('WARC/1.1', warc_fields)}, {http_headers}))"
    )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"head": pa.binary(), "payload": pa.binary()})
    buffer, buffered_bytes = [], 0
    for content in (content for batch in batches for content in batch["content"]):
        for head, payload in _split_records(content.as_py()):
            buffer.append({"head": head, "payload": payload})
            buffered_bytes += len(head) + len(payload or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _split_records(content: bytes) -> Iterator[tuple[bytes, bytes | None]]:
    """Yield ``(head, payload)`` per record. Revisits go entirely in ``head``, with no payload."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    blank_line = _RECORD_END.encode()
    while head := stream.readline():
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.partition(b":")
            fields[name.lower()] = value.strip().lower()
            head += line
        if (
            not head.startswith(b"WARC/")
            or not fields.get(b"content-length", b"").isdigit()
        ):
            raise ValueError(f"not the start of a WARC record: {head[:80]!r}")
        block = stream.read(int(fields[b"content-length"]))
        if stream.read(len(blank_line)) != blank_line:
            raise ValueError(f"a WARC record is cut short: {head[:80]!r}")
        if fields.get(b"warc-type") == b"revisit":
            yield head + line + block, None
        elif fields.get(b"content-type", b"").startswith(b"application/http"):
            http_headers, separator, payload = block.partition(blank_line)
            yield head + line + http_headers + separator, payload
        else:
            yield head + line, block
