"""Detect port scans and beaconing, whose flows are too small to show up in packet totals."""

from fractions import Fraction

from pyspark.sql import DataFrame

from flowscope.functions.clock import FLOW_DAY, FLOW_HOUR
from flowscope.functions.columns import double_literal, aliased_exprs, not_null
from flowscope.functions.moments import square, with_statistics

_PAIR_KEYS = ("src_device", "dst_device")


def fan_out_alerts(
    flows: DataFrame, min_unanswered: int = 20, min_share: float = 0.5
) -> DataFrame:
    """Return the hours in which many of a source's (device, port) targets did not respond."""
    targets = (
        flows.filter(not_null("flow_time", *_PAIR_KEYS, "dst_port", "dst_packets"))
        .groupBy(*_PAIR_KEYS, "dst_port", *aliased_exprs(hour_start=FLOW_HOUR))
        .agg(*aliased_exprs(answered="max(dst_packets) > 0"))
    )
    return (
        targets.groupBy("src_device", "hour_start")
        .agg(
            *aliased_exprs(
                target_count="count(*)", unanswered_count="count_if(NOT answered)"
            )
        )
        .filter(f"unanswered_count >= {min_unanswered}")
        .filter(f"unanswered_count >= {double_literal(min_share)} * target_count")
    )


def periodic_pairs(
    flows: DataFrame, min_contacts: int = 10, max_jitter: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Return device pairs whose contact intervals have a stddev/mean of at most ``max_jitter``.

    The sort is partitioned by pair and day, which limits a window partition to 86,400 rows.
    Intervals that cross midnight are computed from each day's first and last contact.
    """
    pair_keys_sql = ", ".join(_PAIR_KEYS)
    contacts = (
        flows.filter(not_null("flow_time", *_PAIR_KEYS))
        .select(*_PAIR_KEYS, "flow_time")
        .distinct()
    )
    prev_contact_time = (
        f"lag(flow_time) OVER (PARTITION BY {pair_keys_sql}, day ORDER BY flow_time)"
    )
    daily_stats = (
        contacts.selectExpr("*", f"{FLOW_DAY} AS day")
        .selectExpr("*", f"coalesce(bigint(flow_time) - {prev_contact_time}, 0) AS gap")
        .groupBy(*_PAIR_KEYS, "day")
        .agg(
            *aliased_exprs(
                contact_count="count(*)",
                first_time="bigint(min(flow_time))",
                last_time="bigint(max(flow_time))",
                squares="sum(gap * gap)",
            )
        )
    )
    prev_day_last_time = (
        f"lag(last_time) OVER (PARTITION BY {pair_keys_sql} ORDER BY day)"
    )
    gap_moments = (
        daily_stats.selectExpr(
            "*", f"coalesce(first_time - {prev_day_last_time}, 0) AS gap"
        )
        .groupBy(*_PAIR_KEYS)
        .agg(
            *aliased_exprs(
                value_count="sum(contact_count) - 1",
                value_sum="max(last_time) - min(first_time)",
                square_sum=f"sum(squares) + sum({square('gap')})",
            )
        )
    )
    max_jitter_sq = max_jitter**2
    is_periodic = f"spread * {max_jitter_sq.denominator} <= {square('value_sum')} * {max_jitter_sq.numerator}"
    frequent_pairs = with_statistics(
        gap_moments.filter(f"value_count + 1 >= {min_contacts}")
    )
    output_cols = aliased_exprs(
        contact_count="value_count + 1", mean_gap="mean", stddev_gap="stddev"
    )
    return frequent_pairs.filter(is_periodic).select(*_PAIR_KEYS, *output_cols)
