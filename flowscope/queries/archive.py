"""CSV archive queries. Archive lines are stored in a table and restored to files for the jobs."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators import quality
from flowscope.plans.archive_jobs import load_archive, merge_archive_totals
from flowscope.plans.replay_audit import audit_archive_replay
from flowscope.plans.reports import publish_static_report
from flowscope.queries import plain_sql as sql
from flowscope.schema import FIELDS, INTEGER_FIELDS
from flowscope.sources.archive import (
    restore_archive,
    restore_in_line_order,
    split_text_fields,
)
from flowscope.sources.scratch import make_scratch_folder
from flowscope.sources.tables import read_table

_SPLIT_LINES = r"""(
    SELECT file_name,
           [nullif(if(part LIKE '"%"', replace(part[2:-2], '""', '"'), part), '')
            FOR part IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS parts
    FROM flow_lines WHERE regexp_matches(line_text, '\S'))"""


def _parse_int_sql(text: str) -> str:
    return f"try_cast(regexp_extract({text}, '^[+-]?[0-9]+$') AS INT)"


def _prepare_archive_paths(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Restore the archive to a scratch directory and return its path and a new output path."""
    scratch_dir = make_scratch_folder(spark, "archive")
    restore_archive(read_table(spark, folder, "flow_lines"), f"{scratch_dir}/archive")
    return f"{scratch_dir}/archive", f"{scratch_dir}/output"


def scan_flows_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archive into a typed table, keeping the parseable fields of malformed lines."""
    return load_archive(spark, *_prepare_archive_paths(spark, folder))


_TYPED_FIELDS = ", ".join(
    f"{_parse_int_sql(f'parts[{index}]') if name in INTEGER_FIELDS else f'parts[{index}]'} AS {name}"
    for index, name in enumerate(FIELDS, start=1)
)
SCAN_FLOWS_CSV_SQL = f"SELECT file_name, {_TYPED_FIELDS} FROM {_SPLIT_LINES}"


def static_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the archive's heavy hitters, top devices and outliers."""
    return publish_static_report(spark, *_prepare_archive_paths(spark, folder))


STATIC_REPORT_SQL = sql.report_sql(
    sql.totals_sql(f"({SCAN_FLOWS_CSV_SQL})"), 0.1, 3, 20
)


def merge_device_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Build all-time device totals by incrementally merging the archive's files."""
    return merge_archive_totals(spark, *_prepare_archive_paths(spark, folder))


MERGE_DEVICE_TOTALS_SQL = f"""
    SELECT src_device, count(*) AS flow_count, sum(src_packets)::BIGINT AS src_packets_sum,
           sum(dst_packets)::BIGINT AS dst_packets_sum, {sql.TOTAL} AS total_packets,
           max(file_name) AS last_file
    FROM ({SCAN_FLOWS_CSV_SQL}) WHERE src_device IS NOT NULL GROUP BY src_device"""


def csv_field_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values that permissive parsing turns into nulls, per archive file and field."""
    return quality.csv_field_quality(
        split_text_fields(read_table(spark, folder, "flow_lines"))
    )


CSV_FIELD_QUALITY_SQL = f"""
    SELECT file_name, field_no::INT AS field_no, count(*) AS line_count,
           count(*) FILTER (parts[field_no] IS NULL) AS missing_count,
           count(parts[field_no])
               FILTER (field_no NOT IN (3, 4, 6, 7) AND {_parse_int_sql("parts[field_no]")} IS NULL)
               AS invalid_count
    FROM (SELECT *, unnest(range(1, 12)) AS field_no FROM {_SPLIT_LINES})
    GROUP BY file_name, field_no"""


def archive_replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the archive as the live feed, and compare each device's live and static totals."""
    scratch_dir = make_scratch_folder(spark, "audit")
    archive_path, feed_path, report_path = (
        f"{scratch_dir}/{name}" for name in ("archive", "feed", "report")
    )
    restore_in_line_order(read_table(spark, folder, "flow_lines"), archive_path)
    return audit_archive_replay(spark, archive_path, report_path, feed_path=feed_path)


_SENT_LINES = sql.parse_records_sql(
    "(SELECT line_id, ltrim(line_text, '#') AS record FROM flow_lines)"
)
ARCHIVE_REPLAY_AUDIT_SQL = f"""
    SELECT src_device, coalesce(static_flows, 0) AS static_flows,
           coalesce(live_flows, 0) AS live_flows, static_packets, live_packets, last_ord
    FROM (SELECT src_device, count(*) AS static_flows, {sql.TOTAL} AS static_packets
          FROM ({SCAN_FLOWS_CSV_SQL}) WHERE src_device IS NOT NULL GROUP BY src_device)
    FULL JOIN (
        SELECT src_device, count(*) AS live_flows, {sql.TOTAL} AS live_packets, max(ord) AS last_ord
        FROM (SELECT *, row_number() OVER (ORDER BY line_id) AS ord
              FROM {_SENT_LINES} WHERE {sql.IN_RANGE})
        GROUP BY src_device) USING (src_device)"""
