"""Reconcile a streaming replay of the archive against a static batch read."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.functions.columns import aliased_exprs, not_null
from flowscope.functions.counters import TOTAL_PACKETS
from flowscope.plans.archive_jobs import publish_archive_as_feed
from flowscope.sources.archive import scan_flows_csv
from flowscope.sources.tables import replace_table
from flowscope.streaming.ingest import FlowIngest


def audit_archive_replay(
    spark: SparkSession, input_path: str, output_path: str, *, feed_path: str = ""
) -> DataFrame:
    """Replay the archive as a feed, and write each device's static and live totals as ``audit``.

    The static reader handles quoting and keeps the parseable fields of a malformed line, while the
    feed allows padding but rejects such a line entirely. The feed is published under ``feed_path``,
    which defaults to the output folder. A rerun publishes and ingests only new archive files.
    """
    feed_path = feed_path or output_path
    publish_archive_as_feed(spark, input_path, feed_path)
    ingest = FlowIngest(spark, f"{feed_path}/messages", f"{output_path}/ingest")
    ingest.catch_up()

    live_by_device = ingest.result().groupBy("src_device")
    static_by_device = (
        scan_flows_csv(spark, input_path)
        .filter(not_null("src_device"))
        .groupBy("src_device")
    )
    joined_totals = static_by_device.agg(
        *aliased_exprs(static_flows="count(*)", static_packets=TOTAL_PACKETS)
    ).join(
        live_by_device.agg(
            *aliased_exprs(
                live_flows="count(*)", live_packets=TOTAL_PACKETS, last_ord="max(ord)"
            )
        ),
        "src_device",
        "full",
    )
    count_cols = ["static_flows", "live_flows"]
    audit = joined_totals.select(
        "src_device", *count_cols, "static_packets", "live_packets", "last_ord"
    )
    return replace_table(audit.fillna(0, count_cols), output_path, "audit")
