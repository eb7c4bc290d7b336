"""Queries that replay stored data through a streaming job and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.queries import plain_sql as sql
from flowscope.sources.tables import read_table
from flowscope.streaming.activity import DeviceSessions, HourlyTotals
from flowscope.streaming.adaptive_shedding import AdaptiveShedding
from flowscope.streaming.ingest import FlowDeduplicator, FeedHealth, FlowIngest
from flowscope.streaming.leaders import ApproxHeavyHitters, DecayedTopK
from flowscope.streaming.live_monitor import LiveMonitor
from flowscope.streaming.one_time_alerts import ClosedHourAlerts, QuotaAlerts
from flowscope.streaming.replay import replay
from flowscope.streaming.retention import FlowRetention
from flowscope.streaming.shedding import (
    BudgetShedding,
    ReservoirMonitor,
    SystematicMonitor,
)
from flowscope.streaming.time_windows import TimeWindowMonitor


def _read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flow_messages")


def _read_flows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flows")


def read_flow_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed as typed, validated, numbered flows, and quarantine rejected messages."""
    return replay(_read_messages(spark, folder), FlowIngest).result()


READ_FLOW_STREAM_SQL = f"SELECT * EXCLUDE (seq) FROM {sql.VALID_MESSAGES}"


def live_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monitors every 10 valid messages, over the last 100 and over all history."""
    return replay(_read_messages(spark, folder), LiveMonitor).result()


LIVE_MONITOR_SQL = sql.dashboard_sql(sql.VALID_MESSAGES)


def stream_sliding_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live monitor over the last 100 messages only, which needs no per-device state."""
    return (
        replay(_read_messages(spark, folder), LiveMonitor, scopes=["sliding"])
        .result()
        .drop("scope")
    )


STREAM_SLIDING_MONITOR_SQL = sql.window_report_sql(sql.VALID_MESSAGES, "sliding")


def stream_cumulative_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live monitor over the cumulative scope only."""
    job = replay(_read_messages(spark, folder), LiveMonitor, scopes=["cumulative"])
    return job.result().drop("scope")


STREAM_CUMULATIVE_MONITOR_SQL = sql.window_report_sql(sql.VALID_MESSAGES, "cumulative")


def stream_time_window_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monitors over one-hour windows with a ten-minute slide and a one-hour watermark."""
    return replay(_read_flows(spark, folder), TimeWindowMonitor, deliveries=3).result()


_PUNCTUAL_FLOWS_IN_CLOSED_WINDOWS = """(
    FROM (SELECT *, step_start - 600 * unnest(range(6)) AS window_start
          FROM (SELECT *, floor(flow_time / 600)::BIGINT * 600 AS step_start FROM flows
                QUALIFY max(flow_time) OVER (ORDER BY flow_id) < step_start + 4200))
    WHERE window_start + 7200 <= (SELECT max(flow_time) FROM flows))"""

_CLOSED_TOTALS = sql.totals_sql(_PUNCTUAL_FLOWS_IN_CLOSED_WINDOWS, ["window_start"])
STREAM_TIME_WINDOW_MONITOR_SQL = sql.report_sql(
    _CLOSED_TOTALS, 0.1, 3, 2, True, ["window_start"]
)


def stream_systematic_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Sample every second message and publish the monitor report for the sample."""
    return replay(_read_messages(spark, folder), SystematicMonitor).result()


STREAM_SYSTEMATIC_MONITOR_SQL = sql.report_sql(
    sql.totals_sql(sql.EVERY_SECOND_MESSAGE), 0.01, 5, 1
)


def stream_systematic_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages the systematic monitor sheds, rejects and keeps per hour."""
    return replay(_read_messages(spark, folder), SystematicMonitor).outcomes()


STREAM_SYSTEMATIC_REJECTS_SQL = f"""
    SELECT floor(epoch(received_at) / 3600)::BIGINT * 3600 AS hour_start,
           CASE WHEN seq % 2 = 1 THEN 'shed' WHEN record IS NULL THEN 'unframed'
                WHEN NOT ({sql.WELL_FORMED}) THEN 'malformed'
                WHEN NOT ({sql.IN_RANGE}) THEN 'out_of_range' ELSE 'kept' END AS outcome,
           count(*) AS message_count
    FROM {sql.PARSED_MESSAGES} GROUP BY ALL"""


def stream_reservoir_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a reservoir sample of 10,000 valid messages and publish its monitor report."""
    return replay(_read_messages(spark, folder), ReservoirMonitor).result()


def stream_budget_shedding(spark: SparkSession, folder: str) -> DataFrame:
    """Limit the feed to 100 messages per hour, with sampling weights for estimating totals."""
    return replay(_read_messages(spark, folder), BudgetShedding).result()


def stream_adaptive_shedding(spark: SparkSession, folder: str) -> DataFrame:
    """Return weighted device totals and their errors, shedding load to keep latency within 5 s."""
    return replay(
        _read_messages(spark, folder), AdaptiveShedding, deliveries=3, max_delay=5
    ).result()


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly message volume, rejections and reporting delay per connection."""
    return replay(_read_messages(spark, folder), FeedHealth).result()


STREAM_FEED_HEALTH_SQL = f"""
    SELECT connection_id, floor(epoch(received_at) / 3600)::BIGINT * 3600 AS hour_start,
           count(*) AS message_count, count(delay) AS valid_count,
           count(*) FILTER (delay > 600) AS late_count, max(delay) AS max_delay
    FROM (SELECT *, floor(epoch(received_at))::BIGINT - flow_time - duration AS delay
          FROM flow_messages LEFT JOIN {sql.VALID_MESSAGES} USING (msg_id))
    GROUP BY connection_id, hour_start"""


def stream_drop_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate flow records that were sent more than once."""
    return replay(_read_flows(spark, folder), FlowDeduplicator).result()


STREAM_DROP_REPEATS_SQL = f"""
    SELECT min(flow_id) AS flow_id, {sql.ALL_FIELDS} FROM flows GROUP BY ALL"""


def stream_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly device totals, updating past hours when late flows arrive."""
    return replay(_read_flows(spark, folder), HourlyTotals).result()


STREAM_HOURLY_TOTALS_SQL = f"""
    SELECT hour_start, src_device, count(*) AS flow_count, {sql.TOTAL} AS total_packets
    FROM {sql.TIMED_FLOWS} GROUP BY hour_start, src_device"""


def stream_closed_hour_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit each hour's heavy hitters once, using a one-hour watermark for late flows."""
    return replay(_read_flows(spark, folder), ClosedHourAlerts).result()


_PUNCTUAL_FLOWS_OF_CLOSED_HOURS = """(
    SELECT *, floor(flow_time / 3600)::BIGINT * 3600 AS hour_start FROM flows
    QUALIFY max(flow_time) OVER (ORDER BY flow_id) < hour_start + 7200
        AND max(flow_time) OVER () >= hour_start + 7200)"""

STREAM_CLOSED_HOUR_ALERTS_SQL = f"""
    SELECT hour_start, src_device, total_packets
    FROM {sql.totals_with_stats_sql(sql.totals_sql(_PUNCTUAL_FLOWS_OF_CLOSED_HOURS, ["hour_start"]), ["hour_start"])}
    WHERE 10 * total_packets >= s"""


def stream_device_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each device's flows into sessions separated by gaps of more than 30 minutes."""
    return replay(_read_flows(spark, folder), DeviceSessions).result()


STREAM_DEVICE_SESSIONS_SQL = f"""
    SELECT src_device, min(flow_time)::BIGINT AS first_time, max(flow_time)::BIGINT AS last_time,
           count(*) AS flow_count, sum(packets)::BIGINT AS packets
    FROM (SELECT *, count(*) FILTER (pause > 1800)
                    OVER (PARTITION BY src_device ORDER BY flow_time) AS session_no
          FROM (SELECT *, flow_time::BIGINT - lag(flow_time)
                          OVER (PARTITION BY src_device ORDER BY flow_time) AS pause
                FROM {sql.TIMED_FLOWS}))
    GROUP BY src_device, session_no"""


def stream_quota_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first flow at which each device reaches its daily quota of 10,000 packets."""
    return replay(_read_flows(spark, folder), QuotaAlerts).result()


STREAM_QUOTA_ALERTS_SQL = f"""
    SELECT src_device, flow_date, min(flow_id) AS flow_id, arg_min(used, flow_id)::BIGINT AS packets
    FROM (SELECT *, sum(packets) OVER (PARTITION BY src_device, flow_date ORDER BY flow_id) AS used
          FROM {sql.TIMED_FLOWS})
    WHERE used >= 10000 GROUP BY src_device, flow_date"""


def stream_decayed_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five devices by exponentially decayed packet count (six-hour half-life)."""
    return replay(_read_flows(spark, folder), DecayedTopK).result()


STREAM_DECAYED_TOP_K_SQL = f"""
    SELECT row_number() OVER (ORDER BY score DESC, src_device)::INT AS place, *
    FROM (SELECT src_device, sum(packets * pow(0.5, age / 21600)) AS score
          FROM (SELECT *, max(flow_time) OVER () - flow_time::BIGINT AS age
                FROM {sql.TIMED_FLOWS} WHERE packets > 0)
          GROUP BY src_device)
    QUALIFY place <= 5"""


def stream_approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which devices have at least 1% of all packets, using bounded memory."""
    return replay(_read_flows(spark, folder), ApproxHeavyHitters).result()


def flow_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flow history, rolled up by hour after two days and by day after five days."""
    return replay(_read_flows(spark, folder), FlowRetention).result()


FLOW_RETENTION_SQL = """
    WITH aged AS (SELECT *, max(floor(flow_time / 86400)) OVER () - floor(flow_time / 86400) AS age
                  FROM flows),
    tiered AS (
        SELECT *, CASE WHEN age IS NULL OR age < 2 OR src_device IS NULL THEN 'flow'
                       WHEN age < 5 THEN 'hour' ELSE 'day' END AS tier,
               CASE tier WHEN 'flow' THEN 1 WHEN 'hour' THEN 3600 ELSE 86400 END AS span
        FROM aged)
    SELECT tier, floor(flow_time / span)::BIGINT * span AS period_start, src_device,
           if(tier = 'flow', flow_id, NULL) AS flow_id, count(*) AS flow_count,
           sum(src_packets)::BIGINT AS src_packets, sum(dst_packets)::BIGINT AS dst_packets
    FROM tiered GROUP BY ALL"""
