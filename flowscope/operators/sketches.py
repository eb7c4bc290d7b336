"""Approximate aggregations using mergeable sketches whose size is independent of traffic volume."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from flowscope.functions.clock import DAY, FLOW_DATE, FLOW_HOUR, HOUR
from flowscope.functions.columns import (
    double_literal,
    int_array_literal,
    aliased_exprs,
    not_null,
)
from flowscope.functions.counters import FLOW_PACKETS
from flowscope.operators.joins import (
    attach_summary,
    join_lookup,
    estimate_fixed_width_bytes,
)
from flowscope.operators.totals import with_packets


def approx_active_devices(flows: DataFrame) -> DataFrame:
    """Estimate distinct source devices for each hour and for the 24 hours ending with it.

    Each hour has one HyperLogLog sketch with a standard error of 0.8%; the 24-hour estimate uses
    their union. Device names are hashed first because the sketches ignore empty strings.
    """
    hourly_sketches = (
        flows.filter(not_null("flow_time", "src_device"))
        .groupBy(*aliased_exprs(sketched_hour=FLOW_HOUR))
        .agg(
            *aliased_exprs(
                flow_count="count(*)", sketch="hll_sketch_agg(xxhash64(src_device), 14)"
            )
        )
    )
    rolling_hours_expr = (
        f"explode(sequence(sketched_hour, sketched_hour + {DAY - HOUR}, {HOUR}))"
    )
    current_hour_filter = "FILTER (WHERE sketched_hour = hour_start)"
    return (
        hourly_sketches.selectExpr("*", "hll_sketch_estimate(sketch) AS estimate")
        .selectExpr("*", f"{rolling_hours_expr} AS hour_start")
        .groupBy("hour_start")
        .agg(
            *aliased_exprs(
                flow_count=f"max(flow_count) {current_hour_filter}",
                hour_devices=f"max(estimate) {current_hour_filter}",
                day_devices="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .filter(not_null("flow_count"))
    )


def approx_device_peers(flows: DataFrame) -> DataFrame:
    """Estimate distinct destinations per source: exact up to 4,096, then 1.6% standard error.

    A Theta sketch keeps the smallest hashes, so duplicates and row order do not affect the result.
    """
    peer_count_expr = (
        "theta_sketch_estimate(theta_sketch_agg(xxhash64(dst_device), 12))"
    )
    return (
        flows.filter(not_null("src_device", "dst_device"))
        .groupBy("src_device")
        .agg(*aliased_exprs(flow_count="count(*)", peer_count=peer_count_expr))
    )


def approx_flow_size_quantiles(
    flows: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 4_000
) -> DataFrame:
    """Estimate packets-per-flow percentiles by protocol, with rank error below ``1 / accuracy``."""
    probabilities_sql = ", ".join(
        double_literal(percentile / 100) for percentile in percentiles
    )
    quantiles_expr = (
        f"percentile_approx({FLOW_PACKETS}, array({probabilities_sql}), {accuracy})"
    )
    return (
        flows.filter(not_null("protocol"))
        .groupBy("protocol")
        .agg(*aliased_exprs(flow_count="count(*)", quantiles=quantiles_expr))
        .selectExpr("*", "posexplode(quantiles) AS (index, packets)")
        .selectExpr(
            "protocol",
            f"{int_array_literal(percentiles)}[index] AS pct",
            "flow_count",
            "packets",
        )
    )


@dataclass(frozen=True)
class CountMinSketch:
    """A Count-Min sketch of packets per device (Cormode and Muthukrishnan, 2005), stored as rows.

    It never underestimates. The error exceeds ``e / width`` of the total packet count with
    probability at most ``exp(-depth)``.
    """

    width: int = 65_536
    depth: int = 5

    def summarise_days(self, flows: DataFrame) -> DataFrame:
        """Build a sketch per ``flow_date``: up to ``width * depth`` (``cell``, ``packets``) rows."""
        agg_exprs = aliased_exprs(packets="sum(packets)")
        return (
            with_packets(flows.filter(not_null("flow_time", "src_device")))
            .filter("packets > 0")
            .groupBy(*aliased_exprs(flow_date=FLOW_DATE, device="src_device"))
            .agg(*agg_exprs)
            .selectExpr("*", self._each_cell)
            .groupBy("flow_date", "cell")
            .agg(*agg_exprs)
        )

    def estimate(self, sketches: DataFrame, devices: DataFrame) -> DataFrame:
        """Return ``estimated_packets`` for each ``device`` across all days in ``sketches``."""
        merged = sketches.groupBy("cell").agg(*aliased_exprs(packets="sum(packets)"))
        size_bytes = estimate_fixed_width_bytes(merged, self.width * self.depth)
        return (
            join_lookup(
                devices.selectExpr("device", self._each_cell),
                merged,
                "cell",
                "left",
                size_bytes,
            )
            .groupBy("device")
            .agg(*aliased_exprs(estimated_packets="min(coalesce(packets, 0))"))
        )

    @property
    def _each_cell(self) -> str:
        cell_exprs = (
            f"{row * self.width} + pmod(xxhash64({row}, device), {self.width})"
            for row in range(self.depth)
        )
        return f"explode(array({', '.join(cell_exprs)})) AS cell"


def frequent_devices(counts: DataFrame, capacity: int) -> DataFrame:
    """Reduce rows of ``src_device`` and positive ``packets`` to a Misra-Gries summary.

    At most ``capacity`` devices are kept, each decremented by the largest excluded count. Merging a
    summary with more rows preserves the error bound: no count is underestimated by more than
    ``1 / (capacity + 1)`` of all packets (Agarwal et al., "Mergeable summaries", 2012).
    """
    device_totals = counts.groupBy("src_device").agg(
        *aliased_exprs(packets="sum(packets)")
    )
    top_devices = device_totals.orderBy(desc("packets"), "src_device").limit(
        capacity + 1
    )
    decrement = top_devices.selectExpr(
        f"if(count(*) > {capacity}, min(packets), 0) AS overflow"
    )
    retained = attach_summary(top_devices, decrement).filter("packets > overflow")
    return retained.selectExpr("src_device", "packets - overflow AS packets")
