"""Site-to-site traffic volume over time, for link capacity planning and billing."""

from pyspark.sql import DataFrame

from flowscope.functions.clock import floor_to_period
from flowscope.functions.columns import aliased_exprs, not_null
from flowscope.operators.inventory import with_sites
from flowscope.operators.joins import attach_summary

SLOT_SECONDS = 300

_LINK_KEYS = ("from_site", "to_site")
_PARTITION_BY_LINK = f"PARTITION BY {', '.join(_LINK_KEYS)}"


def site_transfers(flows: DataFrame, devices: DataFrame) -> DataFrame:
    """Sum ``bytes`` by directed site pair, ``start`` and ``seconds``, including intra-site traffic.

    Most flows fit within one time slot. These are widened to the full slot so that they aggregate
    into one row.
    """
    required_cols = ("flow_time", "src_device", "dst_device")
    projected = flows.select(
        "flow_id", *required_cols, "duration", "src_bytes", "dst_bytes"
    )
    valid_flows = projected.filter(not_null(*required_cols))
    seconds = "greatest(bigint(duration), 1)"
    in_one_slot = f"pmod(flow_time, {SLOT_SECONDS}) + {seconds} <= {SLOT_SECONDS}"
    transfers = with_sites(valid_flows, devices).selectExpr(
        f"if({in_one_slot}, {floor_to_period('flow_time', SLOT_SECONDS)}, flow_time) AS start",
        f"if({in_one_slot}, {SLOT_SECONDS}, {seconds}) AS seconds",
        """stack(2, src_site, dst_site, src_bytes, dst_site, src_site, dst_bytes)
           AS (from_site, to_site, bytes)""",
    )
    return transfers.groupBy(*_LINK_KEYS, "start", "seconds").agg(
        *aliased_exprs(bytes="sum(greatest(bytes, 0))")
    )


def link_loads(transfers: DataFrame) -> DataFrame:
    """Compute ``load_bytes`` per directed link and ``slot_start``, omitting idle slots.

    Each transfer emits a positive rate delta at its start and a negative one at its end, so its
    cost is independent of its duration. Rates are decimals, so the deltas cancel exactly. Deltas
    are summed per slot, so the sort for each link grows only with the length of the period.
    """
    rate = "cast(cast(bytes AS DECIMAL(27, 9)) / cast(seconds AS DECIMAL(10)) AS DECIMAL(34, 20))"
    rate_deltas = _filter_cross_site_transfers(transfers).selectExpr(
        *_LINK_KEYS,
        f"stack(2, start, {rate}, start + seconds, -{rate}) AS (moment, rate)",
    )
    slot = floor_to_period("moment", SLOT_SECONDS)
    elapsed = f"pmod(moment, {SLOT_SECONDS})"
    load_deltas = rate_deltas.selectExpr(
        *_LINK_KEYS,
        f"""stack(2, {slot}, rate * cast({SLOT_SECONDS} - {elapsed} AS DECIMAL(3)),
                     {slot} + {SLOT_SECONDS}, rate * cast({elapsed} AS DECIMAL(3))) AS (slot, change)""",
    )
    over_clause = f"OVER ({_PARTITION_BY_LINK} ORDER BY slot)"
    slots_expr = f"explode(sequence(slot, next_slot - {SLOT_SECONDS}, {SLOT_SECONDS})) AS slot_start"
    return (
        load_deltas.groupBy(*_LINK_KEYS, "slot")
        .agg(*aliased_exprs(change="sum(change)"))
        .selectExpr(
            "*",
            f"sum(change) {over_clause} AS load",
            f"lead(slot) {over_clause} AS next_slot",
        )
        .filter("load > 0")
        .selectExpr(*_LINK_KEYS, slots_expr, "double(load) AS load_bytes")
    )


def link_capacity(transfers: DataFrame, loads: DataFrame) -> DataFrame:
    """Compute ``total_bytes`` and the peak and 95th-percentile slot load per directed link.

    The percentile is taken over all slots from the first transfer to the last, idle ones included.
    """
    first_slot = floor_to_period("min(start)", SLOT_SECONDS)
    last_slot = floor_to_period("max(start + seconds) - 1", SLOT_SECONDS)
    period = transfers.selectExpr(
        f"({last_slot} - {first_slot}) div {SLOT_SECONDS} + 1 AS slot_count"
    )
    rank_expr = (
        f"row_number() OVER ({_PARTITION_BY_LINK} ORDER BY load_bytes DESC) AS place"
    )
    is_p95_rank = "place = slot_count - (95 * slot_count + 99) div 100 + 1"
    load_stats = (
        attach_summary(loads.selectExpr("*", rank_expr), period)
        .groupBy(*_LINK_KEYS)
        .agg(
            *aliased_exprs(
                peak_bytes="max(load_bytes)",
                p95_bytes=f"max(if({is_p95_rank}, load_bytes, 0D))",
            )
        )
    )
    totals = (
        _filter_cross_site_transfers(transfers)
        .groupBy(*_LINK_KEYS)
        .agg(*aliased_exprs(total_bytes="sum(bytes)"))
    )
    return totals.join(load_stats, list(_LINK_KEYS))


def _filter_cross_site_transfers(transfers: DataFrame) -> DataFrame:
    return transfers.filter("from_site <> to_site AND bytes > 0")
