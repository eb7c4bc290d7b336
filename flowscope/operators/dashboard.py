"""Dashboard report combining sliding and cumulative alerts for every count window."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from flowscope.operators.cumulative import cumulative_alerts
from flowscope.operators.monitors import Monitors
from flowscope.operators.sliding import sliding_alerts
from flowscope.operators.windows import WindowedFlows

_ALERTS_BY_SCOPE = {"sliding": sliding_alerts, "cumulative": cumulative_alerts}
SCOPES = tuple(_ALERTS_BY_SCOPE)


def build_dashboard_report(
    windowed: WindowedFlows, monitors: Monitors, scopes: Sequence[str] = SCOPES
) -> DataFrame:
    """Return one row per ``scope``, ``window_id``, ``monitor`` and flagged device."""
    alert_dfs = [
        _ALERTS_BY_SCOPE[scope](windowed, monitors).selectExpr(
            f"'{scope}' AS scope", "*"
        )
        for scope in scopes
    ]
    return reduce(DataFrame.unionByName, alert_dfs)
