"""Jobs that incrementally ingest the CSV archive as its daily files arrive."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.functions.columns import aliased_exprs, string_literal
from flowscope.operators.totals import directional_totals
from flowscope.sources.archive import (
    FILE_KEY,
    archive_file_names,
    scan_flows_csv,
    scan_lines,
)
from flowscope.sources.files import deliver_in_order, exists, is_folder, list_names
from flowscope.sources.job_store import Commit, JobStore, AppendOnlyTable, Table
from flowscope.sources.tables import replace_partitions

TOTALS = Table(
    "totals",
    "src_device STRING, flow_count BIGINT, src_packets_sum BIGINT, dst_packets_sum BIGINT, "
    "total_packets BIGINT, last_file STRING",
)
_OUTBOX = AppendOnlyTable("outbox", "msg_id BIGINT, payload STRING")


def load_archive(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Load archive files into the typed table ``flows``, and return that table.

    The table is partitioned by source file, so reloading a file overwrites only its own rows.
    """
    flows = scan_flows_csv(spark, input_path).selectExpr("*", f"{FILE_KEY} AS file_key")
    return replace_partitions(flows, output_path, "flows", "file_key").drop("file_key")


def publish_archive_as_feed(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Publish the archive's lines to the ``messages`` table for the live monitors to consume.

    Line order and malformed lines are preserved, as if a collector had sent the files in sequence.
    A rerun publishes only new files. Messages are committed to an outbox first, so the next run
    completes an interrupted delivery.
    """
    if not exists(spark, input_path):
        raise ValueError(f"there is no archive at {input_path}")
    store = JobStore(
        spark, f"{output_path}/_sender", {"job": "publish_archive_as_feed"}
    )
    published_files = store.latest().counters.get("files", [])
    if new_files := sorted(set(list_names(spark, input_path)) - set(published_files)):
        folder = input_path if is_folder(spark, input_path) else f"{input_path}/.."
        with store.next_step() as step:
            line_count = step.counters.get("lines", 0)
            lines = scan_lines(
                spark, [f"{folder}/{name}" for name in new_files], line_count + 1
            )
            messages = lines.rows.select(
                *aliased_exprs(msg_id="line_id", payload="concat('#', line_text)")
            )
            step.append(_OUTBOX, messages)
            step.counters.update(
                files=published_files + new_files, lines=line_count + lines.row_count
            )

    feed_path = f"{output_path}/messages"
    deliver_in_order(spark, _list_outbox_files(store.latest()), feed_path)
    return spark.read.schema(_OUTBOX.schema).parquet(feed_path)


def _list_outbox_files(commit: Commit) -> list[str]:
    """List the outbox files in message id order: by step, then by task."""
    files = []
    for step in range(commit.step + 1):
        folder = f"{commit.path}/{_OUTBOX.name}/step={step}"
        part_files = sorted(
            list_names(commit.spark, folder), key=lambda name: int(name.split("-")[1])
        )
        files += [f"{folder}/{part_file}" for part_file in part_files]
    return files


def merge_archive_totals(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Merge unprocessed archive files into the stored device totals, and return the totals.

    Each file is processed in a step that reads only that file and the totals. Its name is committed
    atomically with the new totals, so it is counted exactly once even if the job is interrupted.
    """
    store = JobStore(spark, output_path, {"job": "merge_archive_totals"})
    archive = scan_flows_csv(spark, input_path)
    merged_files = set(store.latest().counters.get("files", []))
    for file_name in archive_file_names(spark, input_path):
        if file_name in merged_files:
            continue
        with store.next_step() as step:
            step.replace(
                TOTALS, _merge_file(step.before.read(TOTALS), archive, file_name)
            )
            step.counters["files"] = [*step.counters.get("files", []), file_name]
    return read_merged_totals(spark, output_path)


def read_merged_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the device totals as of the last committed file."""
    return Commit(spark, output_path).read(TOTALS)


def _merge_file(
    stored_totals: DataFrame, archive: DataFrame, file_name: str
) -> DataFrame:
    file_literal = string_literal(file_name)
    file_totals = directional_totals(archive.filter(f"file_name = {file_literal}"))
    return (
        stored_totals.unionByName(
            file_totals.selectExpr("*", f"{file_literal} AS last_file")
        )
        .groupBy("src_device")
        .agg(
            *aliased_exprs(
                flow_count="sum(flow_count)",
                src_packets_sum="sum(src_packets_sum)",
                dst_packets_sum="sum(dst_packets_sum)",
                total_packets="sum(src_packets_sum) + sum(dst_packets_sum)",
                last_file="max(last_file)",
            )
        )
    )
