"""WARC records round-trip through the archive byte for byte, and payloads are deduplicated."""

import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from flowscope.llm import queries, warc
from tests.checks import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_matches_sql, with_clashing_columns

LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic pages; one mimics a WARC record, and one URL attempts header injection.
PAGES = [
    *((n, f"https://a.example/{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *((n, f"https://b.example/{n}", LARGE) for n in [*range(100, 130), None]),
    (129, "https://b.example/129", LARGE),
    (-1, None, SMALL),
    (201, "https://c.example/a b\r\nWARC-Refers-To: <urn:x>", SMALL),
    (202, "https://ü.example/", "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"),
]


def round_trip_archive(spark, archive_dir, pages: list):
    df = spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING")
    warc.archive_pages(with_clashing_columns(df), str(archive_dir))
    return warc.read_archive(spark, str(archive_dir))


def record(block: bytes, *fields: str) -> bytes:
    header = "\r\n".join(
        ["WARC/1.0", *fields, f"content-length:  {len(block)}", "", ""]
    )
    return header.encode() + block + b"\r\n\r\n"


def test_large_duplicates_become_revisits_of_last_page(
    spark, tmp_path, as_on_a_cluster
):
    actual = round_trip_archive(spark, tmp_path, PAGES).select(
        warc.extract_page_id(warc.header("WARC-Record-ID")),
        "payload",
        warc.header("WARC-Payload-Digest"),
        warc.header("WARC-Type"),
        warc.extract_page_id(warc.header("WARC-Refers-To")),
    )
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 129) if html == LARGE and page_id != 129 else ("response", None)
        )
        expected.append(
            (
                page_id,
                payload,
                f"sha1:{hashlib.sha1(payload).hexdigest()}",
                *type_and_ref,
            )
        )
    assert_rows(actual, expected)
    assert spark.read.parquet(f"{tmp_path}/payloads").count() == len(
        {row[1] for row in expected}
    )


def test_records_have_distinct_ids_and_survive_export_and_import(spark, tmp_path):
    records = round_trip_archive(spark, tmp_path / "first", PAGES)
    assert records.select(warc.header("WARC-Record-ID")).distinct().count() == len(
        PAGES
    )
    warc.export_warc_files(records, f"{tmp_path}/files")
    warc.archive_warc_files(spark, f"{tmp_path}/files", f"{tmp_path}/second")
    assert_rows(warc.read_archive(spark, f"{tmp_path}/second"), records.collect())


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    image = bytes(range(256))
    http_type = "Content-Type: application/http"
    records = {
        record(b"software: x", "WARC-Type: warcinfo"): b"software: x",
        record(
            b"HTTP/1.0 200\r\n\r\n" + image, "warc-record-id: <urn:1>", http_type
        ): image,
        record(image, "WARC-Type:resource", "X-Odd:  spaced "): image,
        record(b"", "WARC-Type: revisit", "WARC-Refers-To: <urn:1>"): image,
        record(b"", "WARC-Type: revisit", "WARC-Refers-To: <urn:elsewhere>"): None,
    }
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    warc.archive_warc_files(spark, f"{tmp_path}/crawl.warc.gz", f"{tmp_path}/archive")
    restored = warc.read_archive(spark, f"{tmp_path}/archive")
    assert_rows(restored.select("record", "payload"), records.items())
    warc.export_warc_files(restored, f"{tmp_path}/files")
    written = b"".join(
        gzip.decompress(part.read_bytes()) for part in tmp_path.glob("files/part*")
    )
    assert all(rec in written for rec in records) and len(written) == sum(
        map(len, records)
    )


def test_rejects_truncated_file(spark, tmp_path):
    # The record is intentionally truncated.
    (tmp_path / "cut.warc").write_bytes(
        record(b"some payload", "WARC-Type: resource")[:-8]
    )
    with pytest.raises(PythonException, match="cut short"):
        warc.archive_warc_files(spark, f"{tmp_path}/cut.warc", f"{tmp_path}/archive")


def test_rejects_content_hash_collisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "_ADDRESS", "X'00'")
    with pytest.raises(ValueError, match="same SHA-256"):
        round_trip_archive(spark, tmp_path, PAGES)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert round_trip_archive(spark, tmp_path, []).count() == 0


def test_archived_pages_match_sql(spark, medium_tables):
    actual = queries.archived_pages(spark, medium_tables)
    assert_matches_sql(actual, medium_tables, queries.ARCHIVED_PAGES_SQL)
