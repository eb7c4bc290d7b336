"""Forecast each site's hourly flow count a day ahead."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count_distinct

from flowscope.functions.clock import DAY, FLOW_DAY, HOUR
from flowscope.functions.columns import aliased_exprs, not_null
from flowscope.operators.joins import attach_summary
from flowscope.sources.scratch import checkpoint
from flowscope.sources.tables import constant_table

_FORECAST_SCHEMA = (
    "site STRING, hour_start BIGINT, actual_flows BIGINT, predicted_flows DOUBLE"
)

_MIN_ACTIVE_HOURS = 12
_HALF_LIFE_DAYS = 14
_DAY_TYPE_MISMATCH_WEIGHT = 0.02

# Daily flow count at which a site's hourly profile and the network-wide profile have equal weight.
_SHRINKAGE_PRIOR_FLOWS = 2_400


def forecast_hourly_flows(flows: DataFrame, devices: DataFrame) -> DataFrame:
    """Return predicted and actual flows per site and hour for the latest day with enough coverage.

    The prediction is a weighted mean of the same hour on earlier days, favouring recent days and
    days of the same type (weekday or weekend). Hourly profiles of small sites are noisy, so they
    are shrunk towards the network-wide profile.
    """
    spark = flows.sparkSession
    counts = checkpoint(_count_flows_by_site_hour(flows, devices))
    active_hours = dict(counts.groupBy("day").agg(count_distinct("hour")).collect())
    eligible_days = [
        day for day, hours in active_hours.items() if hours >= _MIN_ACTIVE_HOURS
    ]
    if not eligible_days:
        return constant_table(spark, [], _FORECAST_SCHEMA)
    target_day = max(eligible_days)
    history = [day for day in eligible_days if day < target_day] or [
        d for d in active_hours if d < target_day
    ]
    weights = constant_table(
        spark, _compute_day_weights(history, target_day), "day INT, weight DOUBLE"
    )

    sites = counts.select("site").distinct()
    site_hour_grid = sites.selectExpr("*", "explode(sequence(0, 23)) AS hour")
    profiles = (
        counts.join(broadcast(weights), "day", "left")
        .unionByName(site_hour_grid, allowMissingColumns=True)
        .groupBy("site", "hour")
        .agg(
            *aliased_exprs(
                usual="coalesce(sum(weight * flow_count), 0)",
                actual_flows=f"sum(if(day = {target_day}, flow_count, 0))",
            )
        )
    )
    network_profile = profiles.groupBy("hour").agg(*aliased_exprs(network="sum(usual)"))
    daily_total = "sum(usual) OVER (PARTITION BY site)"
    network_share = (
        "coalesce(try_divide(network, sum(network) OVER (PARTITION BY site)), 0)"
    )
    smoothed_share = f"(usual + {_SHRINKAGE_PRIOR_FLOWS} * {network_share}) / ({daily_total} + {_SHRINKAGE_PRIOR_FLOWS})"
    return attach_summary(profiles, network_profile, ["hour"]).selectExpr(
        "site",
        f"bigint({target_day * DAY}) + hour * {HOUR} AS hour_start",
        "actual_flows",
        f"{daily_total} * {smoothed_share} AS predicted_flows",
    )


def _count_flows_by_site_hour(flows: DataFrame, devices: DataFrame) -> DataFrame:
    group_keys = aliased_exprs(
        device="src_device",
        day=FLOW_DAY,
        hour=f"int(pmod(flow_time, {DAY}) div {HOUR})",
    )
    return (
        flows.filter(not_null("flow_time"))
        .groupBy(*group_keys)
        .agg(*aliased_exprs(flow_count="count(*)"))
        .join(devices.filter(not_null("site")), "device")
        .groupBy("site", "day", "hour")
        .agg(*aliased_exprs(flow_count="sum(flow_count)"))
    )


def _compute_day_weights(history: Sequence[int], target_day: int) -> list[dict]:
    latest_day = max(history, default=target_day)
    weights = {
        day: 0.5 ** ((latest_day - day) / _HALF_LIFE_DAYS)
        * (
            1
            if _is_weekend(day) == _is_weekend(target_day)
            else _DAY_TYPE_MISMATCH_WEIGHT
        )
        for day in history
    }
    total = sum(weights.values())
    return [{"day": day, "weight": weight / total} for day, weight in weights.items()]


def _is_weekend(day: int) -> bool:
    """Return whether an epoch day falls on a weekend. Day 0 (1970-01-01) was a Thursday."""
    return day % 7 in (2, 3)
