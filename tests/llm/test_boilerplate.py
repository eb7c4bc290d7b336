"""Test per-host boilerplate removal against hand-computed results and a Python reference."""

from collections import Counter
from urllib.parse import urlsplit

from pyspark.sql.functions import col

from flowscope.llm import queries
from flowscope.llm.boilerplate import remove_boilerplate, extract_visible_text
from tests.checks import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, with_clashing_columns


def make_pages_df(spark, rows: list):
    df = spark.createDataFrame(rows, "page_id BIGINT, url STRING, text STRING")
    return with_clashing_columns(df)


def expected_cleaned_pages(rows: list, max_share: float, min_pages: int) -> list[tuple]:
    pages = [
        (n, urlsplit(url or "").hostname, (text or "").split("\n"))
        for n, url, text in rows
    ]
    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter(
        (host, line) for _, host, lines in pages for line in {*map(str.strip, lines)}
    )
    boilerplate = {
        (host, line)
        for (host, line), count in pages_per_line.items()
        if host
        and line
        and count >= min_pages
        and count / pages_per_host[host] > max_share
    }
    cleaned = []
    for page_id, host, lines in pages:
        content_lines = [
            line for line in lines if (host, line.strip()) not in boilerplate
        ]
        non_blank_count = sum(bool(line.strip()) for line in lines)
        cleaned.append(
            (
                page_id,
                host,
                "\n".join(content_lines),
                non_blank_count,
                len(lines) - len(content_lines),
            )
        )
    return cleaned


def test_removes_line_only_on_hosts_where_it_exceeds_max_share(spark):
    rows = [
        (1, "https://a.example/1", "menu\nhalf\n\nown\nown\nown\n menu\r"),
        (2, "http://user@A.EXAMPLE:8080?x", "half\nmenu"),
        (3, "https://a.example#top", "menu"),
        (4, "https://a.example/4", None),
        (5, "https://b.example/", "menu"),
        (6, None, "menu"),
        (7, "no url", "menu"),
    ]
    expected = [
        (1, "a.example", "half\n\nown\nown\nown", 6, 2),
        (2, "a.example", "half", 2, 1),
        (3, "a.example", "", 1, 1),
        (4, "a.example", "", 0, 0),
        (5, "b.example", "menu", 1, 0),
        (6, None, "menu", 1, 0),
        (7, None, "menu", 1, 0),
    ]
    assert_rows(
        remove_boilerplate(make_pages_df(spark, rows), max_share=0.5, min_pages=2),
        expected,
    )


def test_handles_edge_case_pages_and_host_skew(spark, as_on_a_cluster):
    rows = [(n, "https://odd.example/", text) for n, text in EDGE_CASE_ROWS]
    rows += [
        (n, "https://hot.example/", f"all\nthird {n % 3}\nrare {n % 50}")
        for n in range(300)
    ]
    rows += 2 * [(0, "https://long.example/", "\n".join(map(str, range(30_000))))]
    cleaned_df = remove_boilerplate(
        make_pages_df(spark, rows), max_share=0.05, min_pages=2
    )
    assert_rows(cleaned_df, expected_cleaned_pages(rows, 0.05, 2))


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_pages_df(spark, [])).count() == 0


def test_extracts_visible_text_lines_from_html(spark):
    html = (
        '<!DOCTYPE html><title>T</title><SCRIPT>a="</p>"</script><!-- <p>no</p> -->'
        "<p class=x>1 < 2 &amp; <b>bold</b><br/>next</p>\n<li>&lt;li&gt;"
    )
    df = spark.createDataFrame([(html,), (None,)], "html STRING")
    text_df = df.select(extract_visible_text(col("html")))
    assert_rows(text_df, [("T\n1 < 2 & bold\nnext\n<li>",), ("",)])


def test_corpus_pages_match_python_reference(spark, medium_tables):
    pages_df = queries.read_corpus_table(spark, medium_tables, "pages")
    rows = pages_df.select(
        "page_id", "url", extract_visible_text(col("html"))
    ).collect()
    expected = expected_cleaned_pages(rows, 0.02, 3)
    assert sum(row[-1] for row in expected) > 0
    assert_rows(queries.pages_without_boilerplate(spark, medium_tables), expected)
