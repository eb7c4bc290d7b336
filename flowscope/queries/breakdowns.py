"""Traffic breakdowns by service, conversation, subnet, site and external usage."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators import breakdowns, inventory
from flowscope.plans.link_capacity import publish_link_capacity
from flowscope.queries import plain_sql as sql
from flowscope.sources.scratch import make_scratch_folder
from flowscope.sources.tables import read_table, read_tables


def service_top_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three source devices by packet count for each service."""
    return breakdowns.service_top_devices(read_table(spark, folder, "flows"))


_SERVICE = ["protocol", "dst_port"]
SERVICE_TOP_DEVICES_SQL = f"""
    SELECT protocol, dst_port, place, src_device, total_packets
    FROM {sql.totals_with_stats_sql(sql.totals_sql(by=_SERVICE), _SERVICE)}
    WHERE place <= 3 AND protocol IS NOT NULL AND dst_port IS NOT NULL"""


def top_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 device pairs by packets exchanged in both directions."""
    return breakdowns.top_conversations(read_table(spark, folder, "flows"))


TOP_CONVERSATIONS_SQL = """
    SELECT row_number() OVER (
               ORDER BY packets_a_to_b + packets_b_to_a DESC, device_a, device_b)::INT AS place, *
    FROM (SELECT device_a, device_b, count(*) AS flow_count,
                 coalesce(sum(forth), 0)::BIGINT AS packets_a_to_b,
                 coalesce(sum(back), 0)::BIGINT AS packets_b_to_a
          FROM (SELECT src_device, dst_device, src_packets, dst_packets FROM flows
                UNION ALL
                SELECT dst_device, src_device, dst_packets, src_packets FROM flows)
               AS both_ways (device_a, device_b, forth, back)
          WHERE device_a < device_b GROUP BY device_a, device_b)
    QUALIFY place <= 100"""


def heavy_hitter_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each heavy hitter's packets by its top destinations, ports and protocols."""
    return breakdowns.heavy_hitter_drilldown(read_table(spark, folder, "flows"))


HEAVY_HITTER_DRILLDOWN_SQL = f"""
    SELECT src_device, dimension,
           row_number() OVER (PARTITION BY src_device, dimension ORDER BY sum(size) DESC, item)::INT
               AS place,
           item, sum(size)::BIGINT AS packets
    FROM (SELECT src_device, {sql.PACKETS} AS size,
                 unnest(['dst_device', 'dst_port', 'protocol']) AS dimension,
                 unnest([dst_device, dst_port, protocol::VARCHAR]) AS item
          FROM flows JOIN {sql.totals_with_stats_sql(sql.totals_sql())} USING (src_device)
          WHERE 10 * total_packets >= s)
    WHERE item IS NOT NULL GROUP BY src_device, dimension, item QUALIFY place <= 5"""


def site_traffic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll device traffic up to subnets, sites and the whole network."""
    return inventory.site_traffic_rollup(
        *read_tables(spark, folder, "flows", "devices")
    )


SITE_TRAFFIC_ROLLUP_SQL = f"""
    WITH placed AS (
        SELECT src_device, {sql.PACKETS} AS size,
               if(device IS NULL, '(outside)', coalesce(site, '(unknown)')) AS own_site,
               if(device IS NULL, '(outside)', coalesce(subnet, '(unknown)')) AS own_subnet
        FROM flows LEFT JOIN devices ON device = src_device WHERE src_device IS NOT NULL)
    SELECT tier, site, subnet, count(DISTINCT src_device) AS device_count, count(*) AS flow_count,
           sum(size)::BIGINT AS packets
    FROM (SELECT *, unnest(['subnet', 'site', 'network']) AS tier,
                 unnest([own_site, own_site, '(all)']) AS site,
                 unnest([own_subnet, '(all)', '(all)']) AS subnet
          FROM placed)
    GROUP BY tier, site, subnet"""


def hierarchical_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter devices, subnets and sites, excluding traffic reported at a lower tier."""
    return inventory.hierarchical_heavy_hitters(
        *read_tables(spark, folder, "flows", "devices")
    )


HIERARCHICAL_HEAVY_HITTERS_SQL = f"""
    WITH by_device AS (
        SELECT 'device' AS tier, coalesce(site, '(unknown)') AS site,
               coalesce(subnet, '(unknown)') AS subnet, device, sum({sql.PACKETS}) AS residual,
               sum(sum({sql.PACKETS})) OVER () AS whole
        FROM flows JOIN devices ON device = src_device WHERE {sql.PACKETS} > 0 GROUP BY 2, 3, 4),
    by_subnet AS (
        SELECT 'subnet', site, subnet, '(all)', sum(residual) AS residual, whole
        FROM by_device WHERE 100 * residual < whole GROUP BY site, subnet, whole),
    by_site AS (
        SELECT 'site', site, '(all)', '(all)', sum(residual) AS residual, whole
        FROM by_subnet WHERE 100 * residual < whole GROUP BY site, whole)
    SELECT tier, site, subnet, device, residual::BIGINT AS residual_packets
    FROM (FROM by_device UNION ALL FROM by_subnet UNION ALL FROM by_site)
    WHERE 100 * residual >= whole"""


def external_bandwidth_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Return internal devices that use at least 10% of each hour's external bandwidth."""
    return inventory.external_bandwidth_hitters(
        *read_tables(spark, folder, "flows", "devices")
    )


EXTERNAL_BANDWIDTH_HITTERS_SQL = f"""
    SELECT *, (sum(external_bytes) OVER (PARTITION BY hour_start))::BIGINT AS hour_bytes
    FROM (SELECT hour_start, coalesce(s.device, d.device) AS device,
                 sum(coalesce(src_bytes, 0)::BIGINT + coalesce(dst_bytes, 0))::BIGINT
                     AS external_bytes
          FROM {sql.TIMED_FLOWS}
          LEFT JOIN devices s ON s.device = src_device LEFT JOIN devices d ON d.device = dst_device
          WHERE dst_device IS NOT NULL AND (s.device IS NULL) <> (d.device IS NULL) GROUP BY 1, 2)
    QUALIFY external_bytes > 0 AND 10 * external_bytes >= hour_bytes"""


def site_link_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Publish total bytes and peak and p95 five-minute loads per inter-site or external link."""
    return publish_link_capacity(spark, folder, make_scratch_folder(spark, "links"))


SITE_LINK_CAPACITY_SQL = """
    WITH sites AS (SELECT device, coalesce(site, '(unknown)') AS site FROM devices),
    used AS (
        SELECT flow_time::BIGINT AS start, start + greatest(duration, 1) AS stop, src_bytes,
               dst_bytes, coalesce(s.site, '(outside)') AS a, coalesce(d.site, '(outside)') AS b
        FROM flows LEFT JOIN sites s ON s.device = src_device
                   LEFT JOIN sites d ON d.device = dst_device
        WHERE flow_time IS NOT NULL AND src_device IS NOT NULL AND dst_device IS NOT NULL),
    sent AS (
        FROM (SELECT a AS from_site, b AS to_site, start, stop, src_bytes AS bytes FROM used
              UNION ALL SELECT b, a, start, stop, dst_bytes FROM used)
        WHERE bytes > 0 AND from_site <> to_site),
    loads AS (
        SELECT from_site, to_site, slot,
               sum(bytes * (least(stop, slot + 300) - greatest(start, slot)) / (stop - start))
                   AS load
        FROM (SELECT *, unnest(range(floor(start / 300)::BIGINT * 300, stop, 300)) AS slot
              FROM sent)
        GROUP BY ALL),
    slots AS (
        SELECT unnest(range(floor(min(start) / 300)::BIGINT * 300, max(stop), 300)) AS slot
        FROM used)
    SELECT from_site, to_site, total_bytes, max(load) AS peak_bytes,
           list_sort(list(coalesce(load, 0)))[(95 * count(*) + 99) // 100] AS p95_bytes
    FROM (SELECT from_site, to_site, sum(bytes)::BIGINT AS total_bytes FROM sent GROUP BY ALL)
    JOIN slots ON true LEFT JOIN loads USING (from_site, to_site, slot)
    GROUP BY from_site, to_site, total_bytes"""


def inventory_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Flag inactive devices, unlisted hosts, and misspelt names that split a device's total."""
    return inventory.audit_inventory(*read_tables(spark, folder, "flows", "devices"))


INVENTORY_AUDIT_SQL = """
    WITH seen AS (
        SELECT name, count(*) AS flow_count, max(flow_time)::BIGINT AS last_seen
        FROM (SELECT flow_time, unnest(list_distinct([src_device, dst_device])) AS name FROM flows)
        WHERE name IS NOT NULL GROUP BY name),
    names AS (
        SELECT name, name IN (SELECT device FROM devices) AS listed,
               (SELECT min(device) FROM devices
                WHERE lower(trim(device, ' ')) = lower(trim(name, ' '))) AS meant
        FROM (SELECT name FROM seen UNION SELECT device FROM devices))
    SELECT name,
           CASE WHEN NOT listed THEN if(meant IS NULL, 'unlisted', 'misspelt')
                WHEN name IN (SELECT src_device FROM flows) THEN 'active'
                WHEN flow_count > 0 THEN 'target_only' ELSE 'silent' END AS status,
           if(listed, name, meant) AS listed_as, coalesce(flow_count, 0) AS flow_count, last_seen
    FROM names LEFT JOIN seen USING (name)"""
