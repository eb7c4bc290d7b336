"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and notices."""

import html
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from flowscope.functions.columns import double_literal, aliased_exprs, not_null
from flowscope.llm.arrays import byte_lengths, split_batches, slices_by_size
from flowscope.llm.corpus import TEXT
from flowscope.operators.joins import join_lookup

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES = 4 * 2**20
_HOST = r"nullif(lower(regexp_extract(url, r'^\s*[\w+.-]+://(?:[^/?#]*@)?(\[.*?]|[^/?#:]*)')), '')"

# The HTML elements that start a new line.
_BLOCK_ELEMENTS = (
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr li main nav ol p pre section table td th title tr ul"
).split()
# Regex replacements, applied in order: non-visible content, block-level tags, then all other tags.
_MARKUP = (
    (r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>", ""),
    (rf"(?i)(?:</?(?:{'|'.join(_BLOCK_ELEMENTS)})\b[^>]*>\s*)+", "\n"),
    (r"<[!/?a-zA-Z][^>]*>", ""),
)


def extract_visible_text(html_col: Column) -> Column:
    """Extract visible text from HTML, one line per block element. Null becomes an empty string."""

    @arrow_udf("string")
    def strip_markup(pages: pa.Array) -> pa.Array:
        chunks = [pages[:0]]
        for batch_slice in slices_by_size(byte_lengths(pages), _BATCH_BYTES):
            texts = pages[batch_slice].fill_null("")
            for pattern, replacement in _MARKUP:
                texts = pc.replace_substring_regex(texts, pattern, replacement)
            chunks.append(
                pa.array([html.unescape(text).strip() for text in texts.to_pylist()])
            )
        return pa.concat_arrays(chunks)

    return strip_markup(html_col)


def remove_boilerplate(
    pages: DataFrame, *, max_share: float = 0.02, min_pages: int = 3
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``text`` without boilerplate, and line counts.

    The host is parsed from ``url``. A line is boilerplate if it appears on more than ``max_share``
    of the host's pages and on at least ``min_pages`` of them, which protects small sites. Lines are
    trimmed for comparison and counted once per page. Blank lines and line order are preserved.
    ``line_count`` and ``dropped_lines`` count non-blank lines only.

    Null text is treated as empty. Pages without a host keep all their lines. Every row counts as a
    page, regardless of duplicates or id. Other columns are ignored; empty input returns no rows.

    Lines are counted by 128-bit hash, with map-side partial aggregation. A host has at most
    ``1 / max_share`` times as many boilerplate lines as its average page has lines, so the host's
    full list can be joined to each page, and pages are never shuffled line by line.
    """
    if not 0 < max_share <= 1:
        raise ValueError(f"max_share must lie above 0 and up to 1, not {max_share}")
    parsed_pages = pages.select(
        *aliased_exprs(page_id="bigint(page_id)", host=_HOST, text=TEXT)
    )
    pages_with_host = parsed_pages.filter(not_null("host")).drop("page_id")
    frequent_lines = (
        pages_with_host.mapInArrow(_extract_line_hashes, "host STRING, line BINARY")
        .groupBy("host", "line")
        .agg(*aliased_exprs(line_pages="count(*)"))
        .filter(col("line_pages") >= min_pages)
    )
    host_page_counts = pages_with_host.groupBy("host").agg(
        *aliased_exprs(host_pages="count(*)")
    )
    boilerplate = (
        join_lookup(frequent_lines, host_page_counts, "host")
        .filter(f"line_pages / host_pages > {double_literal(max_share)}")
        .groupBy("host")
        .agg(*aliased_exprs(boilerplate="collect_list(line)"))
    )
    schema = "page_id BIGINT, host STRING, text STRING, line_count BIGINT, dropped_lines BIGINT"
    return join_lookup(parsed_pages, boilerplate, "host", "left").mapInArrow(
        _drop_boilerplate_lines, schema
    )


def _hash_line(line: str) -> bytes | None:
    content = line.strip()
    return xxhash.xxh3_128_digest(content.encode()) if content else None


def _extract_line_hashes(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        hashes_per_page = [
            set(map(_hash_line, text.split("\n"))) - {None}
            for text in batch["text"].tolist()
        ]
        line_hashes = pa.array(hashes_per_page, pa.list_(pa.binary()))
        hosts = batch["host"].take(line_hashes.value_parent_indices())
        yield pa.record_batch({"host": hosts, "line": line_hashes.flatten()})


def _drop_boilerplate_lines(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        cleaned = map(
            _clean_page, batch["text"].tolist(), batch["boilerplate"].tolist()
        )
        columns = dict(zip(("text", "line_count", "dropped_lines"), zip(*cleaned)))
        yield pa.record_batch(
            {"page_id": batch["page_id"], "host": batch["host"], **columns}
        )


def _clean_page(text: str, boilerplate: list[bytes] | None) -> tuple[str, int, int]:
    boilerplate_hashes = set(boilerplate or ())
    lines = text.split("\n")
    line_hashes = [_hash_line(line) for line in lines]
    retained_lines = [
        line
        for line, line_hash in zip(lines, line_hashes)
        if line_hash not in boilerplate_hashes
    ]
    return (
        "\n".join(retained_lines),
        len(lines) - line_hashes.count(None),
        len(lines) - len(retained_lines),
    )
