"""Load shedding on stored traffic: sampling methods, monitors over samples, and their accuracy."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators import sampling, tuning
from flowscope.operators.monitors import (
    HeavyHitters,
    Monitor,
    Monitors,
    Outliers,
    TopK,
    evaluate_monitors,
)
from flowscope.operators.totals import device_totals
from flowscope.queries import plain_sql as sql
from flowscope.sources.tables import read_table

# Samples use more sensitive monitor thresholds than the full archive.
_HEAVY_HITTERS = HeavyHitters(0.01)
_TOP_K = TopK(5)
_OUTLIERS = Outliers(1)

_SYSTEMATIC_REPORT = sql.report_sql(
    sql.totals_sql(sql.EVERY_SECOND_MESSAGE), 0.01, 5, 1
)


def _run_monitor(sample: DataFrame, monitor: Monitor) -> DataFrame:
    return evaluate_monitors(device_totals(sample), Monitors(monitor)).drop("monitor")


def systematic_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample every second message and return the valid flows."""
    arrivals = sampling.with_arrival_sequence(
        read_table(spark, folder, "flow_messages")
    )
    return sampling.systematic_sample(arrivals.rows, interval=2).drop("payload")


SYSTEMATIC_SAMPLE_SQL = f"SELECT * EXCLUDE (ord) FROM {sql.EVERY_SECOND_MESSAGE}"


def systematic_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Return devices with at least 1% of the packets in the systematic sample."""
    return _run_monitor(systematic_sample(spark, folder), _HEAVY_HITTERS)


SYSTEMATIC_HEAVY_HITTERS_SQL = sql.filter_monitor_sql(
    _SYSTEMATIC_REPORT, "heavy_hitter"
)


def systematic_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five devices by packet count in the systematic sample."""
    return _run_monitor(systematic_sample(spark, folder), _TOP_K)


SYSTEMATIC_TOP_K_SQL = sql.filter_monitor_sql(_SYSTEMATIC_REPORT, "top_k")


def systematic_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return devices over one standard deviation above the mean in the systematic sample."""
    return _run_monitor(systematic_sample(spark, folder), _OUTLIERS)


SYSTEMATIC_OUTLIERS_SQL = sql.filter_monitor_sql(_SYSTEMATIC_REPORT, "outlier")


def systematic_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Measure monitor accuracy when sampling every 2nd, 10th or 100th flow."""
    monitors = Monitors(_HEAVY_HITTERS, _TOP_K, _OUTLIERS)
    return tuning.systematic_accuracy(read_table(spark, folder, "flows"), monitors)


_SAMPLED_FLOWS = f"""(
    FROM (SELECT *, unnest([1, 2, 10, 100]) AS step FROM {sql.NUMBERED_FLOWS})
    WHERE ord % step = 0)"""

SYSTEMATIC_ACCURACY_SQL = f"""
    WITH selected AS ({sql.report_sql(sql.totals_sql(_SAMPLED_FLOWS, ["step"]), 0.01, 5, 1, by=["step"])}),
    cases AS (
        SELECT *, unnest(['heavy_hitter', 'top_k', 'outlier']) AS kind
        FROM (SELECT unnest([2, 10, 100]) AS sample_interval))
    SELECT sample_interval, kind AS monitor, count(*) FILTER (step = 1) AS full_count,
           count(*) FILTER (step > 1) AS sample_count,
           count(src_device) - count(DISTINCT src_device) AS common_count
    FROM cases LEFT JOIN selected ON selected.monitor = kind AND step IN (1, sample_interval)
    GROUP BY sample_interval, kind"""


def reservoir_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a uniform, reproducible sample of 10,000 stored flows."""
    return sampling.reservoir_sample(read_table(spark, folder, "flows"), size=10_000)


def reservoir_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Return devices with at least 1% of the packets in the reservoir sample."""
    return _run_monitor(reservoir_sample(spark, folder), _HEAVY_HITTERS)


def reservoir_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five devices by packet count in the reservoir sample."""
    return _run_monitor(reservoir_sample(spark, folder), _TOP_K)


def reservoir_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return devices over one standard deviation above the mean in the reservoir sample."""
    return _run_monitor(reservoir_sample(spark, folder), _OUTLIERS)


def reservoir_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare heavy hitters' exact packet totals with sample estimates to size the reservoir."""
    return tuning.reservoir_estimates(read_table(spark, folder, "flows"))


def per_device_reservoir(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 20 flows per device, so low-traffic devices stay represented after load shedding."""
    return sampling.per_device_reservoir(read_table(spark, folder, "flows"))


def size_weighted_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample small flows and keep all large ones, so totals stay unbiased despite a heavy tail."""
    return sampling.size_weighted_sample(read_table(spark, folder, "flows"))
