"""Packet totals per device, and statistics over those totals.

``group_cols`` defines the scope, such as a date; without it the whole input is one scope. Partial
aggregation reduces a hot device key to one row per task before the shuffle.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from flowscope.functions.columns import aliased_exprs, not_null
from flowscope.functions.counters import FLOW_PACKETS, TOTAL_PACKETS
from flowscope.functions.moments import moment_aggregates, with_statistics
from flowscope.operators.joins import attach_summary
from flowscope.operators.ranks import ExactRanks
from flowscope.schema import TRAFFIC_FIELDS


def project_traffic(flows: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols``, the source device and its two packet counters."""
    return flows.selectExpr(*extra_cols, *TRAFFIC_FIELDS)


def with_packets(flows: DataFrame) -> DataFrame:
    """Add ``packets``, the sum of both flow directions, treating null counters as zero."""
    return flows.selectExpr("*", f"{FLOW_PACKETS} AS packets")


def device_totals(
    flows: DataFrame, group_cols: Sequence[str] = (), key: str = "src_device"
) -> DataFrame:
    """Return ``total_packets`` per scope and device, attributing both directions to ``key``."""
    return (
        flows.filter(not_null(key))
        .groupBy(*group_cols, key)
        .agg(*aliased_exprs(total_packets=TOTAL_PACKETS))
    )


def directional_totals(flows: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each source device's flow count, packets per direction and total packets."""
    aggregates = aliased_exprs(
        flow_count="count(*)",
        src_packets_sum="sum(src_packets)",
        dst_packets_sum="sum(dst_packets)",
        total_packets=TOTAL_PACKETS,
    )
    return (
        flows.filter(not_null("src_device"))
        .groupBy(*group_cols, "src_device")
        .agg(*aggregates)
    )


def preaggregate_traffic(
    flows: DataFrame, group_cols: Sequence[str] = (), **extra_aggregates: str
) -> DataFrame:
    """Pre-aggregate flows to one row per scope and device, preserving downstream totals.

    ``extra_aggregates`` maps additional output columns to aggregate expressions.
    """
    aggregates = aliased_exprs(
        src_packets="sum(src_packets)",
        dst_packets="sum(dst_packets)",
        **extra_aggregates,
    )
    return (
        flows.filter(not_null("src_device"))
        .groupBy(*group_cols, "src_device")
        .agg(*aggregates)
    )


def totals_from_preaggregated(
    traffic: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`device_totals` from pre-aggregated traffic without a shuffle."""
    return traffic.selectExpr(
        *group_cols, "src_device", "src_packets + dst_packets AS total_packets"
    )


def total_statistics(totals: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the exact moments and derived statistics of each scope's non-null totals."""
    return with_statistics(
        totals.groupBy(*group_cols).agg(
            *aliased_exprs(**moment_aggregates("total_packets"))
        )
    )


def population_stats(totals: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the sum, mean and population standard deviation of each scope's non-null totals."""
    stat_cols = aliased_exprs(
        grand_total="value_sum", mean_total="mean", stddev_total="stddev"
    )
    return total_statistics(totals, group_cols).select(*group_cols, *stat_cols)


def with_population_stats(
    totals: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join each total with the :func:`population_stats` of its scope."""
    return attach_summary(totals, population_stats(totals, group_cols), group_cols)


def limit_flows(flows: DataFrame, caps: Sequence[int]) -> DataFrame:
    """For each N in ``caps``, return the N flows with the smallest ids, with ``cap`` set to N.

    Each cap becomes a ``flow_id`` predicate that can be pushed down to skip later files; ``limit``
    would move all selected flows to a single partition.
    """
    if not caps or min(caps) < 1:
        raise ValueError(f"caps must be positive, not {caps}")
    id_ranks = ExactRanks(flows, "flow_id")
    parts = []
    for cap in sorted(set(caps)):
        limited_flows = (
            flows
            if cap >= id_ranks.count
            else flows.filter(f"flow_id <= {id_ranks.value_at(cap)}")
        )
        parts.append(limited_flows.selectExpr(f"bigint({cap}) AS cap", "*"))
    return reduce(DataFrame.unionByName, parts)
