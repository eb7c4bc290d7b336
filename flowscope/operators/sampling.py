"""Sampling for load shedding, deterministic for a given seed regardless of data layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowscope.functions.columns import aliased_exprs, not_null
from flowscope.functions.draws import random_fraction, random_key
from flowscope.operators.messages import validate_messages, parse_valid_flows
from flowscope.operators.ordering import NumberedRows, top_k_per_group, with_ordinal
from flowscope.operators.ranks import ExactRanks
from flowscope.operators.totals import with_packets


def with_arrival_sequence(messages: DataFrame, start: int = 1) -> NumberedRows:
    """Return each ``msg_id`` and unparsed ``payload`` with its arrival sequence number, ``seq``."""
    return with_ordinal(
        messages.selectExpr("msg_id", "payload"), ["msg_id"], "seq", start
    )


def systematic_sample(arrivals: DataFrame, interval: int = 2) -> DataFrame:
    """Sample every ``interval``-th numbered message and return the valid flows.

    Sampling happens before parsing, so invalid messages also consume sequence numbers.
    """
    return parse_valid_flows(arrivals.filter(f"seq % {int(interval)} = 0"))


def systematic_outcomes(arrivals: DataFrame, interval: int = 2) -> DataFrame:
    """Add an ``outcome`` to each numbered message: ``shed``, a rejection reason, or ``kept``."""
    is_sampled = f"seq % {int(interval)} = 0"
    masked_messages = arrivals.withColumn(
        "payload", expr(f"if({is_sampled}, payload, NULL)")
    )
    outcome_expr = f"if({is_sampled}, coalesce(reason, 'kept'), 'shed') AS outcome"
    return validate_messages(masked_messages).selectExpr(
        *arrivals.columns, outcome_expr
    )


def reservoir_sample(
    rows: DataFrame, size: int = 10_000, seed: int = 42, id_column: str = "flow_id"
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement by taking the smallest random keys.

    Rows are pre-filtered with a tight upper bound from a histogram of the keys. Without that
    filter, the final limit would receive ``size`` rows from every task.
    """
    key_expr = random_key(id_column, seed)
    key_ranks = ExactRanks(rows, key_expr)
    candidates = (
        rows.filter(f"{key_expr} <= {key_ranks.bound_at(size)}")
        if key_ranks.count > size
        else rows
    )
    return candidates.orderBy(expr(key_expr), id_column).limit(size)


def sample_per_group(
    rows: DataFrame, by: Sequence[str], size: int, seed: int, id_column: str
) -> DataFrame:
    """Sample ``size`` rows from each group uniformly without replacement.

    Samples are mergeable: resampling their union is equivalent to sampling the combined input.
    """
    sort_keys = [expr(random_key(id_column, seed)), id_column]
    return top_k_per_group(rows, by, sort_keys, size).drop("place")


def per_device_reservoir(flows: DataFrame, size: int = 20, seed: int = 42) -> DataFrame:
    """Sample ``size`` flows per device and add each flow's inverse-probability ``weight``."""
    flow_packets = with_packets(flows.filter(not_null("src_device")))
    flow_packets = flow_packets.selectExpr("flow_id", "src_device", "packets")
    weight_agg = aliased_exprs(weight=f"count(*) / least(count(*), {size})")
    sampled = sample_per_group(flow_packets, ["src_device"], size, seed, "flow_id")
    weighted = sampled.join(
        flow_packets.groupBy("src_device").agg(*weight_agg), "src_device"
    )
    return weighted.selectExpr(*flow_packets.columns, "weight")


def size_weighted_sample(
    flows: DataFrame, threshold: int = 10_000, seed: int = 42
) -> DataFrame:
    """Sample flows with probability ``packets / threshold``, flooring estimates at ``threshold``.

    This is threshold sampling (Duffield, Lund and Thorup, 2005). Any sum of ``estimated_packets``
    is unbiased, and the largest flows add no variance because they are always kept.
    """
    flow_packets = with_packets(flows.filter(not_null("src_device")))
    sampled = flow_packets.filter(
        f"{random_fraction('flow_id', seed)} * {threshold} < packets"
    )
    estimate_expr = f"greatest(packets, {threshold}) AS estimated_packets"
    return sampled.selectExpr("flow_id", "src_device", "packets", estimate_expr)
