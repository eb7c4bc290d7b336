"""Read and restore the archive, a folder of headerless CSV files with the eleven flow fields.

Collectors write plain files. An archive restored by Spark stores each file as a partition folder,
``file_key=<URL-encoded name>``, so that no single task has to write a full day of data.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote, unquote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_csv

from flowscope.functions.columns import aliased_exprs
from flowscope.functions.parsing import parse_strict_int
from flowscope.operators.ordering import NumberedRows, with_ordinal
from flowscope.schema import FIELDS, INTEGER_FIELDS
from flowscope.sources.files import list_names

FILE_KEY = "url_encode(file_name)"
_KEY_PREFIX = "file_key="
_EMPTY_KEY = "__HIVE_DEFAULT_PARTITION__"

# Read fields as strings and cast them later to distinguish missing values from invalid ones.
_TEXT_SCHEMA = ", ".join(f"{name} STRING" for name in FIELDS)

# Quotes are escaped by doubling, so backslashes are literal. Log text mixed into the files may
# contain enough commas to exceed Spark's default column limit.
_CSV_OPTIONS = {
    "header": "false",
    "mode": "PERMISSIVE",
    "escape": '"',
    "maxColumns": "1000000",
}


def archive_file_names(spark: SparkSession, path: str) -> list[str]:
    """Return the archive's sorted file names without reading the files."""
    return sorted(_decode_file_name(entry) for entry in list_names(spark, path))


def _decode_file_name(entry: str) -> str:
    if not entry.startswith(_KEY_PREFIX):
        return entry
    key = unquote(entry.removeprefix(_KEY_PREFIX))
    return "" if key == _EMPTY_KEY else unquote_plus(key)


def scan_text_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-blank line as ``file_name`` and the eleven flow fields, all as strings.

    A filter on ``file_name`` prunes the other files from the scan.
    """
    reader = spark.read.options(**_CSV_OPTIONS)
    if any(entry.startswith(_KEY_PREFIX) for entry in list_names(spark, path)):
        raw_df = reader.schema(f"{_TEXT_SCHEMA}, file_key STRING").csv(path)
        file_name_expr = "url_decode(coalesce(file_key, ''))"
    else:
        raw_df = reader.schema(_TEXT_SCHEMA).csv(path)
        file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return raw_df.selectExpr(f"{file_name_expr} AS file_name", *FIELDS)


def split_text_fields(lines_df: DataFrame) -> DataFrame:
    """Parse rows of ``file_name`` and ``line_text`` into the :func:`scan_text_fields` format."""
    fields = from_csv("line_text", _TEXT_SCHEMA, _CSV_OPTIONS).alias("fields")
    non_blank_df = lines_df.filter(r"line_text RLIKE r'\S'")
    return non_blank_df.select("file_name", fields).selectExpr("file_name", "fields.*")


def cast_flow_fields(raw_df: DataFrame) -> DataFrame:
    """Cast each flow field to its type. Empty or invalid values become null individually."""
    cast_exprs = {
        name: (
            parse_strict_int(name) if name in INTEGER_FIELDS else f"nullif({name}, '')"
        )
        for name in FIELDS
    }
    return raw_df.select("file_name", *aliased_exprs(**cast_exprs))


def scan_flows_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive as typed flow records with their source file names."""
    return cast_flow_fields(scan_text_fields(spark, path))


def scan_lines(
    spark: SparkSession, paths: Sequence[str], start: int = 1
) -> NumberedRows:
    """Read lines as ``line_text``, assigning ``line_id`` from ``start`` in file path order."""
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    lines_df = spark.read.text(escaped_paths, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS read_no",
        "value AS line_text",
    )
    return with_ordinal(
        lines_df, ["file_path", "file_block_start", "read_no"], "line_id", start
    )


def restore_archive(lines_df: DataFrame, path: str) -> None:
    """Write rows of ``file_name`` and ``line_text`` back to CSV files in a new folder."""
    keyed_df = lines_df.selectExpr(f"{FILE_KEY} AS file_key", "line_text")
    keyed_df.write.partitionBy("file_key").text(path)


def restore_in_line_order(lines_df: DataFrame, path: str) -> None:
    """Write ``line_text`` sorted by ``line_id`` to CSV files whose names preserve that order."""
    lines_df.orderBy("line_id").select("line_text").write.text(path)
