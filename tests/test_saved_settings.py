"""Tests for replaying saved monitor settings with long windows and multiple window sizes."""

import pytest

from flowscope.functions.columns import aliased_exprs
from flowscope.functions.moments import array_moments
from flowscope.queries.windows import SAVED_SETTINGS_ALERTS_SQL, saved_settings_alerts
from tests.builders import make_flow, make_edge_case_flows, write_tables
from tests.checks import (
    assert_matches_sql,
    final_plan_nodes,
    get_metric_values,
    walk_plan,
)


def make_saved_settings(*settings: tuple) -> list[dict]:
    columns = ("setting_id", "window_size", "min_share", "top_k", "deviations")
    return [dict(zip(columns, (n, *setting))) for n, setting in enumerate(settings)]


def test_long_windows_sort_at_most_three_rows_per_flow(spark, tmp_path):
    flows = [make_flow(n, f"pc{n % 700}", n % 97, n % 13) for n in range(2_000)]
    folder = write_tables(
        tmp_path, flows=flows, monitor_settings=make_saved_settings((500, 0.003, 20, 1))
    )
    counts = saved_settings_alerts(spark, folder)
    sort_input_counts = [
        get_metric_values(walk_plan(node.child()), "numOutputRows")[0]
        for node in final_plan_nodes(counts)
        if node.nodeName() in ("Sort", "ObjectHashAggregate")
    ]
    assert len(flows) <= max(sort_input_counts) <= 3 * len(flows)
    assert_matches_sql(counts, folder, SAVED_SETTINGS_ALERTS_SQL)


def test_multiple_window_sizes_sharing_small_blocks_match_sql(
    spark, tmp_path, as_on_a_cluster
):
    settings = make_saved_settings(
        *((1 + 3 * n, n % 4 / 20, n % 20 - 1, n % 5 - 2) for n in range(40))
    )
    folder = write_tables(
        tmp_path, flows=make_edge_case_flows(600), monitor_settings=settings
    )
    assert_matches_sql(
        saved_settings_alerts(spark, folder), folder, SAVED_SETTINGS_ALERTS_SQL
    )


def test_numbered_flows_are_shuffled_only_at_partition_boundaries(spark, tmp_path):
    flows = make_edge_case_flows(30_000)
    settings = make_saved_settings(
        (7, 0.0, 1, 0), (30, 0.1, 3, 2), (0, 0.1, 3, 2), (10**9, 0.1, 3, 2)
    )
    folder = write_tables(tmp_path, flows=flows + flows[::9], monitor_settings=settings)
    counts = saved_settings_alerts(spark, folder)
    assert (
        sum(get_metric_values(final_plan_nodes(counts), "shuffleRecordsWritten"))
        < len(flows) / 5
    )
    assert_matches_sql(counts, folder, SAVED_SETTINGS_ALERTS_SQL)


@pytest.mark.parametrize("max_flows", [None, 1_000])
def test_array_moments_are_exact(spark, max_flows):
    totals = [2**40 + 1, -(2**39) - 3, 0, 7]
    df = spark.sql(
        f"SELECT array({', '.join(f'{total}L' for total in totals)}) AS totals"
    )
    moments = df.select(*aliased_exprs(**array_moments("totals", max_flows))).first()
    assert tuple(moments) == (4, sum(totals), sum(total**2 for total in totals))
