"""Close event-time periods using a per-record watermark.

Spark's watermark advances only between batches, so lateness would depend on batch boundaries.
"""

from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from flowscope.functions.clock import floor_to_period
from flowscope.functions.columns import not_null
from flowscope.operators.joins import join_lookup, estimate_fixed_width_bytes
from flowscope.sources.job_store import Step
from flowscope.sources.tables import constant_table

_MIN_PERIOD_SENTINEL = -(2**62)


class PeriodCloseResult(NamedTuple):
    """On-time and late flows with ``period_start``, and the previous and new last closed period."""

    punctual: DataFrame
    late: DataFrame
    closed_before: int
    closed_now: int


def close_periods(
    batch: DataFrame, step: Step, length: int, grace_period: int
) -> PeriodCloseResult:
    """Close each period at the first flow timestamped ``grace_period`` or more past its end.

    ``grace_period`` is in seconds and must be a multiple of the period ``length``. A flow is late
    if it arrives after the flow that closed its period. Flows with a null ``flow_time`` are
    dropped. Only one id per period is collected to the driver.
    """
    period_expr = f"{floor_to_period('flow_time', length)} AS period_start"
    flows = batch.filter(not_null("flow_time")).selectExpr("*", period_expr)
    first_ids = dict(flows.groupBy("period_start").min("flow_id").collect())
    periods = sorted(first_ids)
    delay = length + grace_period
    prev_last_closed = step.counters.get("last_closed_period", _MIN_PERIOD_SENTINEL)
    last_closed = max([prev_last_closed, *(period - delay for period in periods)])
    step.counters["last_closed_period"] = last_closed

    reversed_min_ids = accumulate(
        (first_ids[period] for period in reversed(periods)), min
    )
    suffix_min_ids = [*reversed(list(reversed_min_ids)), None]
    rows = [
        {
            "period_start": period,
            "closing_id": suffix_min_ids[bisect_left(periods, period + delay)],
        }
        for period in periods
    ]
    closing_ids = constant_table(
        batch.sparkSession, rows, "period_start BIGINT, closing_id BIGINT"
    )
    joined = join_lookup(
        flows,
        closing_ids,
        "period_start",
        size=estimate_fixed_width_bytes(closing_ids, len(rows)),
    )
    is_late = f"(period_start <= {prev_last_closed} OR flow_id > closing_id)"
    on_time = joined.filter(f"{is_late} IS NOT TRUE")
    return PeriodCloseResult(
        on_time, joined.filter(is_late), prev_last_closed, last_closed
    )
