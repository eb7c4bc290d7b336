"""Heavy-hitter, top-k and outlier monitors over stored flows, plus other outlier detectors."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators import hit_rates, outliers, tuning
from flowscope.operators.monitors import (
    HeavyHitters,
    Monitor,
    Monitors,
    Outliers,
    TopK,
    evaluate_monitors,
    build_monitors,
)
from flowscope.operators.timeline import time_window_totals
from flowscope.operators.totals import device_totals
from flowscope.plans import reports
from flowscope.queries import plain_sql as sql
from flowscope.sources.scratch import make_scratch_folder
from flowscope.sources.tables import read_table, read_tables, table_path


def _load_device_totals(spark: SparkSession, folder: str) -> DataFrame:
    return device_totals(read_table(spark, folder, "flows"))


def _run_monitor(spark: SparkSession, folder: str, monitor: Monitor) -> DataFrame:
    return evaluate_monitors(
        _load_device_totals(spark, folder), Monitors(monitor)
    ).drop("monitor")


def write_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the heavy-hitter, top-k and outlier report for all stored flows."""
    report = evaluate_monitors(
        _load_device_totals(spark, folder),
        build_monitors(share=0.1, k=3, deviations=20),
    )
    return reports.write_report(report, make_scratch_folder(spark, "report"))


WRITE_REPORT_SQL = sql.report_sql(sql.totals_sql(), 0.1, 3, 20)


def heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Return devices that account for at least 10% of all packets."""
    return _run_monitor(spark, folder, HeavyHitters(0.1))


HEAVY_HITTERS_SQL = sql.filter_monitor_sql(WRITE_REPORT_SQL, "heavy_hitter")


def top_k_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three devices by total packets."""
    return _run_monitor(spark, folder, TopK(3))


TOP_K_DEVICES_SQL = sql.filter_monitor_sql(WRITE_REPORT_SQL, "top_k")


def outliers_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Return devices over 20 standard deviations above the mean, as in the archive report."""
    return _run_monitor(spark, folder, Outliers(20))


OUTLIERS_STRICT_SQL = sql.filter_monitor_sql(WRITE_REPORT_SQL, "outlier")


def outliers_inclusive(spark: SparkSession, folder: str) -> DataFrame:
    """Return devices at least 2 standard deviations above the mean, as on the dashboard."""
    return _run_monitor(spark, folder, Outliers(2, inclusive=True))


OUTLIERS_INCLUSIVE_SQL = sql.filter_monitor_sql(
    sql.report_sql(sql.totals_sql(), 0.1, 3, 2, True), "outlier"
)


def destination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monitors by destination to find overloaded servers and popular external hosts."""
    totals = device_totals(read_table(spark, folder, "flows"), key="dst_device")
    return evaluate_monitors(
        totals, build_monitors(share=0.01, k=5, deviations=1), key="dst_device"
    )


DESTINATION_REPORT_SQL = sql.report_sql(
    sql.totals_sql(key="dst_device"), 0.01, 5, 1, key="dst_device"
)


def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the monitor report for each day, partitioned by date."""
    output_path = make_scratch_folder(spark, "daily-report")
    return reports.publish_daily_report(spark, table_path(folder, "flows"), output_path)


DAILY_REPORT_SQL = sql.report_sql(
    sql.totals_sql(sql.TIMED_FLOWS, ["flow_date"]), 0.1, 3, 20, by=["flow_date"]
)


def time_window_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monitors over one-hour event-time windows that slide every ten minutes."""
    totals = time_window_totals(read_table(spark, folder, "flows"))
    monitors = build_monitors(share=0.1, k=3, deviations=2, inclusive=True)
    return evaluate_monitors(totals, monitors, ["window_start"])


_FLOWS_IN_TIME_WINDOWS = f"""(
    SELECT *, (floor(flow_time / 600)::BIGINT - unnest(range(6))) * 600 AS window_start
    FROM {sql.TIMED_FLOWS})"""
TIME_WINDOW_MONITOR_SQL = sql.report_sql(
    sql.totals_sql(_FLOWS_IN_TIME_WINDOWS, ["window_start"]),
    0.1,
    3,
    2,
    True,
    ["window_start"],
)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the devices and packets each monitor would select at every dashboard setting."""
    return tuning.threshold_sweep(_load_device_totals(spark, folder))


THRESHOLD_SWEEP_SQL = f"""
    SELECT monitor, setting::INT AS setting, count(total_packets) AS device_count,
           coalesce(sum(total_packets), 0)::BIGINT AS selected_packets
    FROM (SELECT 'heavy_hitter' AS monitor, unnest(range(11)) AS setting
          UNION ALL SELECT 'top_k', unnest(range(1, 6))
          UNION ALL SELECT 'outlier', unnest(range(11)))
    LEFT JOIN {sql.totals_with_stats_sql(sql.totals_sql())}
      ON CASE monitor WHEN 'heavy_hitter' THEN 10 * total_packets >= setting * s
                      WHEN 'top_k' THEN place <= setting
                      ELSE excess * abs(excess) > setting * setting * spread END
    GROUP BY monitor, setting"""


def peer_group_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers within each device role, so high-traffic roles don't mask the others."""
    devices = read_table(spark, folder, "devices")
    return outliers.peer_group_outliers(_load_device_totals(spark, folder), devices)


_PEERS = f"""(
    SELECT * FROM {sql.totals_sql()} JOIN devices ON device = src_device
    WHERE device_role IS NOT NULL)"""
PEER_GROUP_OUTLIERS_SQL = f"""
    SELECT src_device, device_role, total_packets, n AS peer_count,
           (s + 2 * sqrt(spread)) / n AS threshold
    FROM {sql.totals_with_stats_sql(_PEERS, ["device_role"])} WHERE excess * abs(excess) > 4 * spread"""


def own_history_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find hours in which a device's packet count is far above its rolling three-day baseline."""
    return outliers.own_history_outliers(read_table(spark, folder, "flows"))


OWN_HISTORY_OUTLIERS_SQL = f"""
    SELECT src_device, hour_start, packets::BIGINT AS packets, n AS baseline_hours,
           (s + 2 * sqrt(n * q - s * s)) / n AS threshold
    FROM (SELECT *, count(*) OVER past AS n, sum(packets) OVER past AS s,
                 sum(packets * packets) OVER past AS q
          FROM (SELECT src_device, hour_start, sum(packets) AS packets
                FROM {sql.TIMED_FLOWS} GROUP BY ALL)
          WINDOW past AS (PARTITION BY src_device ORDER BY hour_start
                          RANGE BETWEEN 72 * 3600 PRECEDING AND 3600 PRECEDING))
    WHERE n >= 5 AND (n * packets - s) * abs(n * packets - s) > 4 * (n * q - s * s)"""


def robust_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers by median and median absolute deviation, which are robust to extreme values."""
    return outliers.robust_outliers(_load_device_totals(spark, folder))


ROBUST_OUTLIERS_SQL = f"""
    SELECT *, median(abs(total_packets - median_total)) OVER () AS median_deviation
    FROM (SELECT *, median(total_packets::DOUBLE) OVER () AS median_total FROM {sql.totals_sql()})
    QUALIFY total_packets > median_total + 20 * median_deviation"""


def peel_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Iteratively remove outliers until none remain, to detect those masked by larger ones."""
    return outliers.iterative_outliers(_load_device_totals(spark, folder))


def monitor_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count each hourly monitor's alerts by analyst label, along with its false negatives."""
    monitors = build_monitors(share=0.1, k=3, deviations=2, inclusive=True)
    flows, labels = read_tables(spark, folder, "flows", "flow_labels")
    return hit_rates.monitor_hit_rates(flows, labels, monitors)


_HOURLY_ALERTS = sql.report_sql(
    sql.totals_sql(sql.TIMED_FLOWS, ["hour_start"]), 0.1, 3, 2, True, ["hour_start"]
)
MONITOR_HIT_RATES_SQL = f"""
    WITH cases AS (
        SELECT hour_start, src_device, max(is_hostile) AS hostile
        FROM {sql.TIMED_FLOWS} JOIN flow_labels USING (flow_id) GROUP BY ALL)
    SELECT monitor, count(*) FILTER (hostile) AS hostile_alerts,
           count(*) FILTER (NOT hostile) AS harmless_alerts,
           count(src_device) FILTER (hostile IS NULL) AS unreviewed_alerts,
           (SELECT count(*) FROM cases WHERE hostile) - hostile_alerts AS missed_hostile
    FROM (SELECT unnest(['heavy_hitter', 'top_k', 'outlier']) AS monitor)
    LEFT JOIN ({_HOURLY_ALERTS}) USING (monitor) LEFT JOIN cases USING (hour_start, src_device)
    GROUP BY monitor"""
