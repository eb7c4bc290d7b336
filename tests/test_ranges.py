"""Tests that range-partitioned rows are not reshuffled and boundaries do not affect results."""

import pytest

from flowscope.operators.cumulative import cumulative_alerts, cumulative_totals
from flowscope.operators.dashboard import build_dashboard_report
from flowscope.operators.monitors import HeavyHitters, Monitors, build_monitors
from flowscope.operators.ordering import with_ordinal
from flowscope.operators.ranks import compute_partition_boundaries
from flowscope.operators.sliding import sliding_alerts
from flowscope.operators.windows import (
    WindowedFlows,
    WindowShape,
    assign_windows,
    number_traffic,
)
from tests import brute_force
from tests.builders import make_flow, make_dataframe, make_edge_case_flows
from tests.checks import assert_rows, final_plan_nodes, get_metric_values


def test_ordinals_follow_sort_order_for_null_duplicate_and_extreme_ids(spark):
    ids = [None, None, -(2**63), -1, 5, 5, 5, 2**60, 2**60 + 1, 2**63 - 1]
    df = spark.createDataFrame([(value,) for value in reversed(ids)], "id BIGINT")
    numbered = with_ordinal(df, ["id"], cuts=[-(2.0**63), 5, 6, 7, 2.0**60, 2.0**64])
    assert numbered.row_count == len(ids)
    assert_rows(numbered.rows.select("ord", "id"), enumerate(ids, start=1))


def test_partitions_scale_with_weight_and_are_balanced(spark):
    df = spark.range(400_000).selectExpr("id * id AS id")
    boundaries = compute_partition_boundaries(df, "id", weight=30)
    assert len(compute_partition_boundaries(df, "id", weight=1)) < len(boundaries)
    sizes = with_ordinal(df, ["id"], cuts=boundaries).rows.groupBy("range_id").count()
    assert max(size for _, size in sizes.collect()) < 1.5 * 400_000 / (
        len(boundaries) + 1
    )


@pytest.mark.parametrize(
    ("row_count", "ids"),
    [(0, "id"), (90_000, "if(id % 3 = 0, id, NULL)"), (90_000, "7L")],
)
def test_empty_or_skewed_input_has_no_partition_boundaries(spark, row_count, ids):
    assert (
        compute_partition_boundaries(
            spark.range(row_count).selectExpr(f"{ids} AS id"), "id", weight=1
        )
        == []
    )


@pytest.mark.parametrize(("size", "slide"), [(1, 1), (3, 2), (97, 13), (561, 10)])
def test_windows_span_small_and_empty_partitions(spark, size, slide):
    flows = make_edge_case_flows(560, seed=size)
    shape = WindowShape(size, slide)
    # Place partition boundaries before, at and after block ends, and in the middle of a slide.
    boundaries = [
        flows[n]["flow_id"] for n in (0, 32, 129, 255, 256, 257, 384, 512, 559)
    ]
    boundaries = sorted([*boundaries, boundaries[2] - 0.5])
    numbered = number_traffic(
        make_dataframe(spark, "flows", reversed(flows)), boundaries
    )
    windowed = WindowedFlows(
        numbered.rows, shape, range(shape.window_count(560)), cuts=boundaries
    )
    report = build_dashboard_report(windowed, build_monitors(0.2, 2, 1, inclusive=True))
    assert_rows(report, brute_force.dashboard(flows, size, slide, 0.2, 2, 1))


@pytest.mark.parametrize(
    "scope",
    [
        cumulative_totals,
        lambda windowed: sliding_alerts(windowed, build_monitors(0.1, 3, 2)),
    ],
    ids=["cumulative", "sliding"],
)
def test_cumulative_and_sliding_scopes_do_not_reshuffle_numbered_flows(spark, scope):
    rows = make_edge_case_flows(45_000)
    shape = WindowShape(20, 10)
    flows = make_dataframe(
        spark, "flows", rows + rows[::9] + [make_flow(None, "no id")] * 3
    )
    result = scope(assign_windows(flows, shape))
    assert (
        sum(get_metric_values(final_plan_nodes(result), "shuffleRecordsWritten"))
        < len(rows) / 5
    )
    assert_rows(result, scope(WindowedFlows.of(number_traffic(flows), shape)).collect())


def test_alerts_for_inactive_heavy_hitters_are_distributed_across_tasks(spark):
    burst = [make_flow(n, f"burst{n}", 10**6) for n in range(20)]
    flows = make_dataframe(
        spark, "flows", burst + [make_flow(n, "quiet") for n in range(20, 45_000)]
    )
    report = cumulative_alerts(
        assign_windows(flows, WindowShape()), Monitors(HeavyHitters(0.04))
    )
    rows_per_task = (
        report.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    sizes = [size for _, size in rows_per_task.collect()]
    assert sum(sizes) == 20 * 4_491 and max(sizes) < sum(sizes) / 2
