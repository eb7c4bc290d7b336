"""Packet totals per device over all stored flows, and their statistics."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators import totals
from flowscope.queries import plain_sql as sql
from flowscope.sources.tables import read_table


def _load_population_stats(spark: SparkSession, folder: str) -> DataFrame:
    return totals.population_stats(
        totals.device_totals(read_table(spark, folder, "flows"))
    )


def project_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Select the flow ID and the columns the monitors use: source device and packet counters."""
    return totals.project_traffic(read_table(spark, folder, "flows"), "flow_id")


PROJECT_TRAFFIC_SQL = "SELECT flow_id, src_device, src_packets, dst_packets FROM flows"


def directional_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flow count and the sent, received and total packets per source device."""
    return totals.directional_totals(read_table(spark, folder, "flows"))


DIRECTIONAL_TOTALS_SQL = f"""
    SELECT src_device, count(*) AS flow_count, sum(src_packets)::BIGINT AS src_packets_sum,
           sum(dst_packets)::BIGINT AS dst_packets_sum, {sql.TOTAL} AS total_packets
    FROM flows WHERE src_device IS NOT NULL GROUP BY src_device"""


def device_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sent, received and total packets per source device."""
    return directional_totals(spark, folder).drop("flow_count")


DEVICE_TOTALS_SQL = f"SELECT * EXCLUDE (flow_count) FROM ({DIRECTIONAL_TOTALS_SQL})"


def src_packets_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of packets each device sent in the flows it initiated."""
    return directional_totals(spark, folder).select("src_device", "src_packets_sum")


SRC_PACKETS_BY_DEVICE_SQL = (
    f"SELECT src_device, src_packets_sum FROM ({DIRECTIONAL_TOTALS_SQL})"
)


def dst_packets_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of packets each device received in the flows it initiated."""
    return directional_totals(spark, folder).select("src_device", "dst_packets_sum")


DST_PACKETS_BY_DEVICE_SQL = (
    f"SELECT src_device, dst_packets_sum FROM ({DIRECTIONAL_TOTALS_SQL})"
)


def grand_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sum of all device totals."""
    return _load_population_stats(spark, folder).select("grand_total")


GRAND_TOTAL_SQL = (
    f"SELECT sum(total_packets)::BIGINT AS grand_total FROM {sql.totals_sql()}"
)


def mean_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean of the device totals."""
    return _load_population_stats(spark, folder).select("mean_total")


MEAN_TOTAL_SQL = f"SELECT avg(total_packets) AS mean_total FROM {sql.totals_sql()}"


def stddev_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return the population standard deviation of the device totals."""
    return _load_population_stats(spark, folder).select("stddev_total")


STDDEV_TOTAL_SQL = (
    f"SELECT stddev_pop(total_packets) AS stddev_total FROM {sql.totals_sql()}"
)


def with_population_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's total with the sum, mean and standard deviation of all totals."""
    return totals.with_population_stats(
        totals.device_totals(read_table(spark, folder, "flows"))
    )


WITH_POPULATION_STATS_SQL = f"""
    SELECT *, (sum(total_packets) OVER ())::BIGINT AS grand_total,
           avg(total_packets) OVER () AS mean_total,
           stddev_pop(total_packets) OVER () AS stddev_total
    FROM {sql.totals_sql()}"""


def limit_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return device totals for the first 10,000 flows (a preview) and the first 25 million."""
    limited_df = totals.limit_flows(
        read_table(spark, folder, "flows"), [10_000, 25_000_000]
    )
    return totals.directional_totals(limited_df, ["cap"]).drop(
        "src_packets_sum", "dst_packets_sum"
    )


LIMIT_FLOWS_SQL = f"""
    SELECT cap::BIGINT AS cap, src_device, count(*) AS flow_count, {sql.TOTAL} AS total_packets
    FROM (SELECT *, unnest([10000, 25000000]) AS cap FROM {sql.NUMBERED_FLOWS})
    WHERE ord <= cap AND src_device IS NOT NULL GROUP BY cap, src_device"""
