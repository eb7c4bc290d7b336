"""Subnet, site and external traffic reports based on the device inventory.

The inventory grows with the network and is never assumed to be small. Flows are either aggregated
per device before the join, or joined with salting to handle hot device keys.
"""

from pyspark.sql import DataFrame

from flowscope.functions.clock import FLOW_HOUR
from flowscope.functions.columns import double_literal, aliased_exprs, not_null
from flowscope.operators.joins import attach_summary, join_lookup, measure_table_bytes
from flowscope.operators.totals import with_packets
from flowscope.sources.scratch import checkpoint

_ALL = "'(all)'"
_OUTSIDE = "'(outside)'"
_UNKNOWN = "'(unknown)'"


def site_traffic_rollup(flows: DataFrame, devices: DataFrame) -> DataFrame:
    """Roll up device, flow and packet counts to the subnet, site and network levels."""
    device_totals = (
        with_packets(flows.filter(not_null("src_device")))
        .groupBy(*aliased_exprs(device="src_device"))
        .agg(*aliased_exprs(flow_count="count(*)", packets="sum(packets)"))
    )
    enriched = device_totals.join(
        _get_device_locations(devices), "device", "left"
    ).select(
        "flow_count",
        "packets",
        *aliased_exprs(
            site=f"coalesce(site, {_OUTSIDE})", subnet=f"coalesce(subnet, {_OUTSIDE})"
        ),
    )
    agg_exprs = {
        "device_count": "count(*)",
        "flow_count": "sum(flow_count)",
        "packets": "sum(packets)",
    }
    tier_totals = enriched.rollup("site", "subnet").agg(*aliased_exprs(**agg_exprs))
    return tier_totals.filter("device_count > 0").selectExpr(
        "if(site IS NULL, 'network', if(subnet IS NULL, 'site', 'subnet')) AS tier",
        f"coalesce(site, {_ALL}) AS site",
        f"coalesce(subnet, {_ALL}) AS subnet",
        *agg_exprs,
    )


def hierarchical_heavy_hitters(
    flows: DataFrame, devices: DataFrame, share: float = 0.01
) -> DataFrame:
    """Find listed devices, subnets and sites whose residual packets reach ``share`` of the total.

    Residual packets exclude those already reported at a lower tier.
    """
    device_totals = (
        with_packets(flows)
        .filter("packets > 0")
        .groupBy(*aliased_exprs(device="src_device"))
        .agg(*aliased_exprs(residual_packets="sum(packets)"))
    )
    by_device = checkpoint(device_totals.join(_get_device_locations(devices), "device"))
    total_packets = by_device.selectExpr("coalesce(sum(residual_packets), 0)").first()[
        0
    ]
    is_heavy_hitter = f"residual_packets >= {double_literal(share * total_packets)}"

    def aggregate_residuals(tier_df: DataFrame, *group_cols: str) -> DataFrame:
        agg_exprs = aliased_exprs(residual_packets="sum(residual_packets)")
        return (
            tier_df.filter(f"NOT ({is_heavy_hitter})")
            .groupBy(*group_cols)
            .agg(*agg_exprs)
        )

    def select_heavy_hitters(tier_df: DataFrame, tier_name: str) -> DataFrame:
        key_exprs = [
            c if c in tier_df.columns else f"{_ALL} AS {c}"
            for c in ("site", "subnet", "device")
        ]
        return tier_df.filter(is_heavy_hitter).selectExpr(
            f"'{tier_name}' AS tier", *key_exprs, "residual_packets"
        )

    by_subnet = aggregate_residuals(by_device, "site", "subnet")
    by_site = aggregate_residuals(by_subnet, "site")
    return (
        select_heavy_hitters(by_device, "device")
        .unionByName(select_heavy_hitters(by_subnet, "subnet"))
        .unionByName(select_heavy_hitters(by_site, "site"))
    )


def external_bandwidth_hitters(
    flows: DataFrame, devices: DataFrame, share: float = 0.1
) -> DataFrame:
    """Find listed devices with at least ``share`` of an hour's bytes to and from unlisted ones."""
    flow_bytes = flows.filter(
        not_null("flow_time", "src_device", "dst_device")
    ).selectExpr(
        "flow_id",
        "src_device",
        "dst_device",
        f"{FLOW_HOUR} AS hour_start",
        "coalesce(bigint(src_bytes), 0) + coalesce(dst_bytes, 0) AS bytes",
    )
    inventory = devices.selectExpr("device", "true AS listed")
    size_bytes = measure_table_bytes(inventory)
    for endpoint in ("src", "dst"):
        lookup = inventory.toDF(f"{endpoint}_device", f"{endpoint}_listed")
        flow_bytes = join_lookup(
            flow_bytes, lookup, f"{endpoint}_device", "left", size_bytes
        )
    external_usage = checkpoint(
        flow_bytes.filter("src_listed IS DISTINCT FROM dst_listed")
        .groupBy(
            "hour_start",
            *aliased_exprs(device="if(src_listed, src_device, dst_device)"),
        )
        .agg(*aliased_exprs(external_bytes="sum(bytes)"))
    )
    hourly_totals = external_usage.groupBy("hour_start").agg(
        *aliased_exprs(hour_bytes="sum(external_bytes)")
    )
    return attach_summary(external_usage, hourly_totals, ["hour_start"]).filter(
        f"external_bytes > 0 AND external_bytes >= {double_literal(share)} * hour_bytes"
    )


def audit_inventory(flows: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the ``status`` and flow activity of every device ``name`` in the inventory or traffic.

    A listed name is ``active``, ``target_only`` or ``silent``. Any other is ``misspelt`` if it
    matches a listed name (``listed_as``) after trimming and lowercasing, or ``unlisted`` if not.
    """
    endpoints = flows.selectExpr(
        "flow_time",
        "stack(2, src_device, true, nullif(dst_device, src_device), false) AS (name, is_source)",
    )
    inventory = devices.selectExpr("device AS name", "true AS is_listed")
    agg_exprs = aliased_exprs(
        is_listed="bool_or(is_listed)",
        is_source="bool_or(is_source)",
        flow_count="count(is_source)",
        last_seen="bigint(max(flow_time))",
    )
    occurrences = endpoints.unionByName(inventory, allowMissingColumns=True).filter(
        not_null("name")
    )
    normalized_key = aliased_exprs(spelling="lower(trim(name))")
    device_stats = (
        occurrences.groupBy("name").agg(*agg_exprs).select("*", *normalized_key)
    )
    canonical_names = inventory.groupBy(*normalized_key).agg(
        *aliased_exprs(meant="min(name)")
    )
    status_expr = """CASE WHEN is_listed AND is_source THEN 'active'
                     WHEN is_listed AND flow_count > 0 THEN 'target_only'
                     WHEN is_listed THEN 'silent'
                     WHEN meant IS NOT NULL THEN 'misspelt' ELSE 'unlisted' END"""
    audit_cols = aliased_exprs(
        status=status_expr, listed_as="if(is_listed, name, meant)"
    )
    joined = join_lookup(device_stats, canonical_names, "spelling", "left")
    return joined.select("name", *audit_cols, "flow_count", "last_seen")


def with_sites(flows: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``src_site`` and ``dst_site``: ``(outside)`` if unlisted, ``(unknown)`` if null."""
    sites = _get_device_locations(devices).select("device", "site")
    size_bytes = measure_table_bytes(sites)
    for endpoint in ("src", "dst"):
        lookup = sites.toDF(f"{endpoint}_device", "site")
        enriched = join_lookup(flows, lookup, f"{endpoint}_device", "left", size_bytes)
        flows = enriched.selectExpr(
            "* EXCEPT (site)", f"coalesce(site, {_OUTSIDE}) AS {endpoint}_site"
        )
    return flows


def _get_device_locations(devices: DataFrame) -> DataFrame:
    return devices.select(
        "device",
        *aliased_exprs(
            site=f"coalesce(site, {_UNKNOWN})", subnet=f"coalesce(subnet, {_UNKNOWN})"
        ),
    )
