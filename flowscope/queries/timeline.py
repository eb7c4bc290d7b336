"""Time-series queries for device load, traffic changes and suspicious contact patterns."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators import probes, timeline
from flowscope.queries import plain_sql as sql
from flowscope.sources.tables import read_table

_OPEN_FLOWS = f"""(
    SELECT *, flow_time::BIGINT AS opens, flow_time::BIGINT + greatest(duration, 1) AS closes
    FROM {sql.TIMED_FLOWS})"""


def heavy_changers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the devices with the largest day-over-day changes in packet count."""
    return timeline.heavy_changers(read_table(spark, folder, "flows"))


HEAVY_CHANGERS_SQL = f"""
    WITH daily AS (
        SELECT flow_date, src_device, sum(packets)::BIGINT AS sent
        FROM {sql.TIMED_FLOWS} GROUP BY ALL)
    SELECT flow_date, src_device, coalesce(sent, 0) AS packets,
           coalesce(sent_before, 0) AS previous_packets, packets - previous_packets AS packet_change
    FROM daily
    FULL JOIN (SELECT flow_date + 1 AS flow_date, src_device, sent AS sent_before FROM daily)
         USING (flow_date, src_device)
    WHERE flow_date IN (SELECT flow_date FROM daily INTERSECT SELECT flow_date + 1 FROM daily)
    QUALIFY packet_change <> 0
        AND 100 * abs(packet_change) >= sum(abs(packet_change)) OVER (PARTITION BY flow_date)"""


def hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly load per device, prorating each flow across the hours it spans."""
    return timeline.hourly_load(read_table(spark, folder, "flows"))


HOURLY_LOAD_SQL = f"""
    SELECT src_device, open_hour AS hour_start, count(*) AS flow_count,
           sum(greatest(packets, 0) * (least(closes, open_hour + 3600) - greatest(opens, open_hour))
               / (closes - opens)) AS packets
    FROM (SELECT *, unnest(range(hour_start, closes, 3600)) AS open_hour FROM {_OPEN_FLOWS})
    GROUP BY src_device, open_hour"""


def peak_open_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's peak number of concurrent flows and when it was first reached."""
    return timeline.peak_open_flows(read_table(spark, folder, "flows"))


PEAK_OPEN_FLOWS_SQL = f"""
    SELECT src_device, open_flows::BIGINT AS peak_flows, moment AS peak_time
    FROM (SELECT *, sum(change) OVER (PARTITION BY src_device ORDER BY moment) AS open_flows
          FROM (SELECT src_device, unnest([opens, closes]) AS moment, unnest([1, -1]) AS change
                FROM {_OPEN_FLOWS}))
    QUALIFY row_number() OVER (PARTITION BY src_device ORDER BY open_flows DESC, moment) = 1"""


def fan_out_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return devices that probe many targets in an hour without getting a response."""
    return probes.fan_out_alerts(read_table(spark, folder, "flows"))


FAN_OUT_ALERTS_SQL = f"""
    SELECT src_device, hour_start, count(DISTINCT (dst_device, dst_port)) AS target_count,
           target_count - count(DISTINCT (dst_device, dst_port)) FILTER (dst_packets > 0)
               AS unanswered_count
    FROM {sql.TIMED_FLOWS}
    WHERE dst_device IS NOT NULL AND dst_port IS NOT NULL AND dst_packets IS NOT NULL
    GROUP BY src_device, hour_start
    HAVING unanswered_count >= 20 AND 2 * unanswered_count >= target_count"""


def periodic_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return source and destination pairs that communicate at regular intervals."""
    return probes.periodic_pairs(read_table(spark, folder, "flows"))


PERIODIC_PAIRS_SQL = f"""
    SELECT src_device, dst_device, count(*) AS contact_count, avg(gap) AS mean_gap,
           stddev_pop(gap) AS stddev_gap
    FROM (SELECT *, flow_time::HUGEINT - lag(flow_time)
                    OVER (PARTITION BY src_device, dst_device ORDER BY flow_time) AS gap
          FROM (SELECT DISTINCT src_device, dst_device, flow_time
                FROM {sql.TIMED_FLOWS} WHERE dst_device IS NOT NULL))
    GROUP BY src_device, dst_device
    HAVING contact_count >= 10 AND 100 * count(gap) * sum(gap * gap) <= 101 * sum(gap) * sum(gap)"""
