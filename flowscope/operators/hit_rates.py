"""Evaluation of monitor alerts against analyst labels of hostile traffic."""

from pyspark.sql import DataFrame

from flowscope.functions.clock import FLOW_HOUR
from flowscope.functions.columns import aliased_exprs, not_null
from flowscope.functions.counters import TOTAL_PACKETS
from flowscope.operators.joins import attach_summary, join_lookup
from flowscope.operators.monitors import Monitors, evaluate_monitors
from flowscope.operators.totals import project_traffic
from flowscope.sources.scratch import checkpoint
from flowscope.sources.tables import constant_table

_CASE_KEYS = ["hour_start", "src_device"]


def monitor_hit_rates(
    flows: DataFrame, labels: DataFrame, monitors: Monitors
) -> DataFrame:
    """Count each monitor's hourly alerts by label, along with the hostile cases it missed.

    A case is a device's flows in one hour. It is hostile if any flow is labeled hostile, harmless
    if it has only harmless labels, and unreviewed otherwise.
    """
    any_hostile = "bool_or(is_hostile)"
    flow_labels = labels.groupBy("flow_id").agg(*aliased_exprs(is_hostile=any_hostile))
    valid_flows = flows.filter(not_null("flow_time", "src_device"))
    traffic = project_traffic(valid_flows, "flow_id", f"{FLOW_HOUR} AS hour_start")
    cases = checkpoint(
        join_lookup(traffic, flow_labels, "flow_id", "left")
        .groupBy(*_CASE_KEYS)
        .agg(*aliased_exprs(total_packets=TOTAL_PACKETS, is_hostile=any_hostile))
    )
    agg_exprs = aliased_exprs(
        hostile_alerts="count_if(is_hostile)",
        harmless_alerts="count_if(NOT is_hostile)",
        unreviewed_alerts="count_if(is_hostile IS NULL)",
    )
    reviewed = cases.filter(not_null("is_hostile")).drop("total_packets")
    alerts = evaluate_monitors(cases.drop("is_hostile"), monitors, ["hour_start"])
    alert_counts = (
        alerts.join(reviewed, _CASE_KEYS, "left").groupBy("monitor").agg(*agg_exprs)
    )

    monitor_rows = [{"monitor": name} for name in monitors.names]
    all_monitors = constant_table(flows.sparkSession, monitor_rows, "monitor STRING")
    hostile_summary = reviewed.selectExpr("count_if(is_hostile) AS hostile_cases")
    return attach_summary(
        all_monitors.join(alert_counts, "monitor", "left").fillna(0), hostile_summary
    ).selectExpr(
        "* EXCEPT (hostile_cases)", "hostile_cases - hostile_alerts AS missed_hostile"
    )
