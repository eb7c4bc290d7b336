"""Detection of outliers the basic monitor misses when extreme totals inflate its threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, size

from flowscope.functions.clock import FLOW_HOUR, HOUR
from flowscope.functions.columns import (
    nested_literal,
    double_literal,
    aliased_exprs,
    not_null,
)
from flowscope.functions.counters import FLOW_PACKETS
from flowscope.functions.moments import (
    is_outlier,
    moment_aggregates,
    outlier_cutoff,
    outlier_threshold,
    square,
    with_statistics,
)
from flowscope.operators.joins import attach_summary
from flowscope.operators.ranks import ExactRanks
from flowscope.operators.totals import total_statistics
from flowscope.sources.scratch import checkpoint


def peer_group_outliers(
    totals: DataFrame, devices: DataFrame, deviations: float = 2
) -> DataFrame:
    """Find devices whose total is an outlier among listed devices with the same role."""
    roles = devices.filter(not_null("device_role")).selectExpr(
        "device AS src_device", "device_role"
    )
    peers = checkpoint(
        roles.join(totals.filter(not_null("total_packets")), "src_device")
    )
    role_stats = total_statistics(peers, ["device_role"]).select(
        "device_role",
        *aliased_exprs(
            peer_count="value_count",
            threshold=outlier_threshold(deviations),
            cutoff=outlier_cutoff(deviations),
        ),
    )
    outliers = attach_summary(peers, role_stats, ["device_role"]).filter(
        "total_packets >= cutoff"
    )
    return outliers.selectExpr(*peers.columns, "peer_count", "threshold")


def own_history_outliers(
    flows: DataFrame,
    deviations: float = 2,
    lookback_hours: int = 72,
    min_hours: int = 5,
) -> DataFrame:
    """Find hours in which a device is an outlier against a rolling baseline of its active hours.

    Flows are aggregated to one row per device and hour, regardless of volume. The baseline is the
    difference of two running sums, because Spark would recompute a sliding frame for every row.
    """
    hourly = (
        flows.filter(not_null("flow_time", "src_device"))
        .groupBy("src_device", *aliased_exprs(hour_start=FLOW_HOUR))
        .agg(*aliased_exprs(packets=f"sum({FLOW_PACKETS})"))
    )

    def build_over_clause(hours_ago: int) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {hours_ago * HOUR} PRECEDING"
        return f"OVER (PARTITION BY src_device ORDER BY hour_start {frame})"

    baseline_exprs = {
        name: f"{moment} {build_over_clause(1)} - coalesce({moment} {build_over_clause(lookback_hours + 1)}, 0)"
        for name, moment in {
            **moment_aggregates("packets"),
            "square_sum": "sum(squared)",
        }.items()
    }
    with_squares = hourly.selectExpr("*", f"{square('packets')} AS squared")
    above_mean = with_squares.select("*", *aliased_exprs(**baseline_exprs)).filter(
        f"value_count >= {min_hours} AND packets * value_count > value_sum"
    )
    metric_cols = aliased_exprs(
        baseline_hours="value_count", threshold=outlier_threshold(deviations)
    )
    outliers = with_statistics(above_mean).filter(is_outlier("packets", deviations))
    return outliers.select(*hourly.columns, *metric_cols)


def robust_outliers(totals: DataFrame, deviations: float = 20) -> DataFrame:
    """Find totals more than ``deviations`` median absolute deviations (MAD) above the median.

    Both the median and the MAD are exact.
    """
    non_null_totals = checkpoint(totals.filter(not_null("total_packets")))
    median = mad = 0.0
    ranks = ExactRanks(non_null_totals, "total_packets")
    if ranks.count:
        doubled_median = ranks.doubled_median()
        median = doubled_median / 2
        mad = (
            ExactRanks(
                non_null_totals, f"abs(2 * total_packets - ({doubled_median}))"
            ).doubled_median()
            / 4
        )
    threshold = double_literal(median + deviations * mad)
    metric_cols = aliased_exprs(
        median_total=double_literal(median), median_deviation=double_literal(mad)
    )
    return non_null_totals.filter(f"total_packets > {threshold}").select(
        "*", *metric_cols
    )


def iterative_outliers(totals: DataFrame, deviations: float = 5) -> DataFrame:
    """Iteratively remove outliers until none remain, and return each with its ``round_no``.

    The remaining totals are always those below the latest cutoff, so each iteration is a single
    aggregation over the same checkpoint and no data is rewritten between iterations.
    """
    non_null_totals = checkpoint(totals.filter(not_null("total_packets")))
    agg_exprs = aliased_exprs(
        largest="max(total_packets)", **moment_aggregates("total_packets")
    )
    threshold_cols = aliased_exprs(
        cutoff=outlier_cutoff(deviations), threshold=outlier_threshold(deviations)
    )
    cutoffs: list[int] = []
    thresholds: list[float] = []
    remaining = non_null_totals
    while True:
        stats = (
            with_statistics(remaining.agg(*agg_exprs))
            .select("largest", *threshold_cols)
            .collect()[0]
        )
        if stats.cutoff is None or stats.largest < stats.cutoff:
            break
        cutoffs.append(stats.cutoff)
        thresholds.append(stats.threshold)
        remaining = non_null_totals.filter(f"total_packets < {stats.cutoff}")

    # Cutoffs strictly decrease, so the number above a total is the rounds before its removal.
    higher_cutoffs = F.filter(
        nested_literal(cutoffs, "ARRAY<BIGINT>"),
        lambda cutoff: cutoff > col("total_packets"),
    )
    return (
        non_null_totals.filter(
            f"total_packets >= {cutoffs[-1]}" if cutoffs else "false"
        )
        .withColumn("round_no", size(higher_cutoffs) + 1)
        .withColumn(
            "threshold",
            get(nested_literal(thresholds, "ARRAY<DOUBLE>"), size(higher_cutoffs)),
        )
    )
