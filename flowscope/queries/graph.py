"""Analyses of the device communication graph."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.graph import communities, components, reach, traffic_rank
from flowscope.sources.tables import read_table, read_tables

_ORDINARY_DEVICES = (
    "(SELECT device FROM devices WHERE device_role IS DISTINCT FROM 'core')"
)
_CONTACTS = f"""(
    SELECT DISTINCT src_device, dst_device, flow_time FROM flows
    WHERE dst_packets > 0
      AND src_device IN {_ORDINARY_DEVICES} AND dst_device IN {_ORDINARY_DEVICES})"""


def device_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of internal non-core devices to check network segmentation."""
    return components.find_device_components(
        *read_tables(spark, folder, "flows", "devices")
    )


def device_traffic_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank devices by their direct and indirect inbound traffic."""
    return traffic_rank.device_traffic_rank(read_table(spark, folder, "flows"))


def hostile_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Find internal devices reachable from a hostile device, with their earliest exposure time."""
    return reach.find_exposed_devices(
        *read_tables(spark, folder, "flows", "flow_labels", "devices")
    )


HOSTILE_REACH_SQL = f"""
    WITH RECURSIVE exposures (device, moment) AS (
        SELECT src_device, flow_time FROM flows JOIN flow_labels USING (flow_id)
        WHERE is_hostile AND flow_time IS NOT NULL AND src_device IN {_ORDINARY_DEVICES}
        UNION
        SELECT dst_device, flow_time
        FROM exposures JOIN {_CONTACTS} ON src_device = device AND flow_time >= moment)
    SELECT device, min(moment)::BIGINT AS exposed_at FROM exposures GROUP BY device"""


def device_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect device communities by packets exchanged, for monitoring or segmentation."""
    return communities.detect_device_communities(read_table(spark, folder, "flows"))
