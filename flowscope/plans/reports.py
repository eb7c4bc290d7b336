"""Jobs that publish the three monitors' results, each to a ``report`` table in its output path."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flowscope.functions.clock import DAY
from flowscope.operators.dashboard import build_dashboard_report
from flowscope.operators.monitors import evaluate_monitors, build_monitors
from flowscope.operators.timeline import daily_totals
from flowscope.operators.totals import device_totals
from flowscope.operators.windows import WindowShape, assign_windows
from flowscope.sources.archive import scan_flows_csv
from flowscope.sources.scratch import checkpoint
from flowscope.sources.tables import read_flows, replace_partitions, replace_table

REPORT = "report"


def write_report(report: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the report table and return the written data."""
    return replace_table(report, output_path, REPORT)


def publish_static_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    share: float = 0.1,
    k: int = 3,
    deviations: float = 20,
) -> DataFrame:
    """Run the three monitors over an entire CSV archive."""
    monitors = build_monitors(share, k, deviations)
    totals = device_totals(scan_flows_csv(spark, input_path))
    return write_report(evaluate_monitors(totals, monitors), output_path)


def publish_monitor_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    window_size: int = 100,
    slide: int = 10,
    share: float = 0.1,
    k: int = 3,
    deviations: float = 2,
) -> DataFrame:
    """Rebuild the dashboard's sliding and cumulative feeds from stored flows."""
    shape = WindowShape(window_size, slide)
    monitors = build_monitors(share, k, deviations, inclusive=True)
    windowed = assign_windows(read_flows(spark, input_path), shape)
    return write_report(build_dashboard_report(windowed, monitors), output_path)


def publish_daily_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    dates: Sequence[date] = (),
    share: float = 0.1,
    k: int = 3,
    deviations: float = 20,
) -> DataFrame:
    """Run the three monitors on each UTC date of stored flows, writing one partition per date.

    Only the given ``dates`` are read and overwritten; the default is every date that has flows.
    """
    monitors = build_monitors(share, k, deviations)
    flows = read_flows(spark, input_path)
    if dates:
        flows = flows.filter(" OR ".join(_day_predicate(day) for day in dates))
    report = evaluate_monitors(daily_totals(flows), monitors, ["flow_date"])
    if dates:
        # Dynamic partition overwrite skips dates with no rows, so clear those explicitly.
        report = checkpoint(report)
        reported_dates = {
            row.flow_date for row in report.select("flow_date").distinct().collect()
        }
        empty_report = report.drop("flow_date").limit(0)
        for day in set(dates) - reported_dates:
            replace_table(empty_report, output_path, f"{REPORT}/flow_date={day}")
    return replace_partitions(report, output_path, REPORT, "flow_date")


def _day_predicate(day: date) -> str:
    day_start = (day - date(1970, 1, 1)).days * DAY
    return f"(flow_time >= {day_start} AND flow_time < {day_start + DAY})"
