"""Batch replay of the dashboard over stored flows, using 100-flow windows that slide by 10."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators import cumulative, runs, saved_settings, sliding
from flowscope.operators.monitors import HeavyHitters, Monitors, Outliers, TopK
from flowscope.operators.windows import WindowedFlows, WindowShape, assign_windows
from flowscope.plans.reports import publish_monitor_report
from flowscope.queries import plain_sql as sql
from flowscope.sources.scratch import make_scratch_folder
from flowscope.sources.tables import read_table, table_path

_HEAVY_HITTERS = Monitors(HeavyHitters(0.1))
_TOP_K = Monitors(TopK(3))
_OUTLIERS = Monitors(Outliers(2, inclusive=True))

_SLIDING_REPORT = sql.window_report_sql(sql.NUMBERED_FLOWS, "sliding")
_CUMULATIVE_REPORT = sql.window_report_sql(sql.NUMBERED_FLOWS, "cumulative")


def _load_windowed_flows(spark: SparkSession, folder: str) -> WindowedFlows:
    return assign_windows(
        read_table(spark, folder, "flows"), WindowShape(size=100, slide=10)
    )


def monitor_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dashboard's six feeds (three monitors over two scopes) as one table."""
    output_path = make_scratch_folder(spark, "monitor-report")
    return publish_monitor_report(spark, table_path(folder, "flows"), output_path)


MONITOR_REPORT_SQL = sql.dashboard_sql(sql.NUMBERED_FLOWS)


def sliding_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the packet total per device and sliding window."""
    return sliding.sliding_totals(_load_windowed_flows(spark, folder))


SLIDING_TOTALS_SQL = (
    f"SELECT * FROM {sql.window_totals_sql(sql.NUMBERED_FLOWS, 'sliding')}"
)


def sliding_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the devices with at least 10% of each window's packets."""
    return sliding.sliding_alerts(
        _load_windowed_flows(spark, folder), _HEAVY_HITTERS
    ).drop("monitor")


SLIDING_HEAVY_HITTERS_SQL = sql.filter_monitor_sql(_SLIDING_REPORT, "heavy_hitter")


def sliding_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three devices by packet total in each window."""
    return sliding.sliding_alerts(_load_windowed_flows(spark, folder), _TOP_K).drop(
        "monitor"
    )


SLIDING_TOP_K_SQL = sql.filter_monitor_sql(_SLIDING_REPORT, "top_k")


def sliding_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the devices at least 2 standard deviations above each window's mean."""
    return sliding.sliding_alerts(_load_windowed_flows(spark, folder), _OUTLIERS).drop(
        "monitor"
    )


SLIDING_OUTLIERS_SQL = sql.filter_monitor_sql(_SLIDING_REPORT, "outlier")


def cumulative_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's cumulative total at every window end, encoded as window ID ranges."""
    return cumulative.cumulative_totals(_load_windowed_flows(spark, folder))


CUMULATIVE_TOTALS_SQL = f"""
    WITH entries AS (
        SELECT *, greatest(ceil((ord - 100) / 10), 0)::BIGINT AS first_window_id,
               floor((count(*) OVER () - 100) / 10)::BIGINT AS final_window_id
        FROM {sql.NUMBERED_FLOWS})
    SELECT src_device, first_window_id,
           coalesce(lead(first_window_id) OVER history - 1, final_window_id) AS last_window_id,
           (sum(sum(src_packets)) OVER history + sum(sum(dst_packets)) OVER history)::BIGINT
               AS total_packets
    FROM entries WHERE src_device IS NOT NULL AND first_window_id <= final_window_id
    GROUP BY src_device, first_window_id, final_window_id
    WINDOW history AS (PARTITION BY src_device ORDER BY first_window_id)"""


def cumulative_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the devices with at least 10% of cumulative packets at each window end."""
    return cumulative.cumulative_alerts(
        _load_windowed_flows(spark, folder), _HEAVY_HITTERS
    ).drop("monitor")


CUMULATIVE_HEAVY_HITTERS_SQL = sql.filter_monitor_sql(
    _CUMULATIVE_REPORT, "heavy_hitter"
)


def cumulative_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three devices by cumulative packet total at each window end."""
    return cumulative.cumulative_alerts(
        _load_windowed_flows(spark, folder), _TOP_K
    ).drop("monitor")


CUMULATIVE_TOP_K_SQL = sql.filter_monitor_sql(_CUMULATIVE_REPORT, "top_k")


def cumulative_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return cumulative device totals at least 2 standard deviations above the mean, per window."""
    return cumulative.cumulative_alerts(
        _load_windowed_flows(spark, folder), _OUTLIERS
    ).drop("monitor")


CUMULATIVE_OUTLIERS_SQL = sql.filter_monitor_sql(_CUMULATIVE_REPORT, "outlier")


def heavy_hitter_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each device's heavy-hitter alerts in consecutive sliding windows into episodes."""
    return runs.heavy_hitter_episodes(_load_windowed_flows(spark, folder), share=0.1)


HEAVY_HITTER_EPISODES_SQL = f"""
    SELECT src_device, min(window_id) AS first_window_id, max(window_id) AS last_window_id,
           max(total_packets) AS peak_packets
    FROM (SELECT *,
                 window_id - row_number() OVER (PARTITION BY src_device ORDER BY window_id) AS run
          FROM ({SLIDING_HEAVY_HITTERS_SQL}))
    GROUP BY src_device, run"""


def top_k_tenures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the streaks of windows in which a device held the same cumulative top-three rank."""
    return runs.top_k_streaks(_load_windowed_flows(spark, folder), k=3)


TOP_K_TENURES_SQL = f"""
    SELECT place, min(window_id) AS first_window_id, max(window_id) AS last_window_id, src_device
    FROM (SELECT *, window_id - row_number()
                    OVER (PARTITION BY place, src_device ORDER BY window_id) AS run
          FROM {sql.totals_with_stats_sql(sql.window_totals_sql(sql.NUMBERED_FLOWS, "cumulative"), ["window_id"])}
          WHERE place <= 3)
    GROUP BY place, src_device, run"""


def saved_settings_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay stored flows with each saved setting and count sliding-window alerts per device."""
    settings_df = read_table(spark, folder, "monitor_settings")
    return saved_settings.saved_settings_alerts(
        read_table(spark, folder, "flows"), settings_df
    )


_SIZED_WINDOW = ["window_size", "window_id"]
_FLOWS_IN_SIZED_WINDOWS = f"""(
    SELECT * FROM (SELECT DISTINCT window_size, (ord - window_size) // 10 AS window_id
                   FROM monitor_settings JOIN {sql.NUMBERED_FLOWS}
                     ON window_size BETWEEN 1 AND ord AND (ord - window_size) % 10 = 0)
    JOIN {sql.NUMBERED_FLOWS} ON ord > 10 * window_id AND ord <= 10 * window_id + window_size)"""

SAVED_SETTINGS_ALERTS_SQL = f"""
    SELECT setting_id, monitor, src_device, count(*) AS window_count,
           min(window_id) AS first_window_id
    FROM (SELECT *, unnest([
                 if(total_packets >= min_share * s, 'heavy_hitter', NULL),
                 if(place <= top_k, 'top_k', NULL),
                 if(excess * abs(excess) >= deviations * abs(deviations) * spread, 'outlier', NULL)
             ]) AS monitor
          FROM {sql.totals_with_stats_sql(sql.totals_sql(_FLOWS_IN_SIZED_WINDOWS, _SIZED_WINDOW), _SIZED_WINDOW)}
          JOIN monitor_settings USING (window_size))
    WHERE monitor IS NOT NULL GROUP BY setting_id, monitor, src_device"""
