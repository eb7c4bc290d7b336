"""Tests for count-based windows of various sizes and slides against a brute-force reference."""

import pytest

from flowscope.operators.cumulative import cumulative_totals
from flowscope.operators.dashboard import build_dashboard_report
from flowscope.operators.monitors import build_monitors
from flowscope.operators.runs import top_k_streaks
from flowscope.operators.shortlist import find_candidate_spans
from flowscope.operators.windows import EXPLODE_WINDOW_IDS, WindowShape, assign_windows
from flowscope.sources.scratch import checkpoint
from tests import brute_force
from tests.builders import (
    INT_MAX,
    INT_MIN,
    make_flow,
    make_dataframe,
    make_edge_case_flows,
)
from tests.checks import assert_rows


@pytest.mark.parametrize(
    ("size", "slide", "settings"),
    [
        (1, 1, (1.0, 1, 0)),
        (5, 2, (0.2, 2, 2)),
        (97, 13, (0.0, 20, 1.5)),
        (40, 40, (0.1, 3, 1)),
        (560, 10, (0.1, 3, 2)),
        (561, 10, (0.1, 3, 2)),
    ],
)
def test_sliding_and_cumulative_scopes_match_brute_force(spark, size, slide, settings):
    flows = make_edge_case_flows(560, seed=size)
    windowed = assign_windows(
        make_dataframe(spark, "flows", flows), WindowShape(size, slide)
    )
    report_df = build_dashboard_report(
        windowed, build_monitors(*settings, inclusive=True)
    )
    assert_rows(report_df, brute_force.dashboard(flows, size, slide, *settings))


@pytest.mark.parametrize(("size", "slide"), [(0, 1), (10, 0), (10, 11)])
def test_invalid_window_size_or_slide_raises(size, slide):
    with pytest.raises(ValueError):
        WindowShape(size, slide)


def test_idle_device_enters_top_k_when_top_device_total_drops(spark):
    packet_counts = [("a", 9), ("b", 5), ("c", 1), ("a", -7), ("c", 1), ("a", 4)]
    flows_df = make_dataframe(
        spark, "flows", [make_flow(n, *args) for n, args in enumerate(packet_counts)]
    )
    streaks_df = top_k_streaks(assign_windows(flows_df, WindowShape(2, 1)), k=1)
    assert_rows(streaks_df, [(1, 0, 1, "a"), (1, 2, 3, "b"), (1, 4, 4, "a")])


def test_window_with_negative_total_selects_every_device(spark):
    flows = [make_flow(n, f"pc{n % 400}", 2 if n % 400 else 900) for n in range(1_000)]
    flows[700:702] = [
        make_flow(700, "broken", INT_MIN),
        make_flow(701, "broken", INT_MAX),
    ]
    windowed = assign_windows(make_dataframe(spark, "flows", flows), WindowShape(1, 1))
    report_df = build_dashboard_report(
        windowed, build_monitors(0.1, 3, 2, inclusive=True)
    )
    assert_rows(report_df, brute_force.dashboard(flows, 1, 1, 0.1, 3, 2))


def test_candidate_count_stays_bounded_despite_ties_and_cutoff_drop(spark):
    window_count = 4_000
    flows_df = make_dataframe(
        spark, "flows", [make_flow(n, f"pc{n}") for n in range(window_count)]
    )
    windowed = assign_windows(flows_df, WindowShape(1, 1))
    cutoff_expr = "if(id = 3000, 0L, 9L) AS cutoff"
    cutoffs_df = spark.range(window_count).selectExpr("id AS window_id", cutoff_expr)
    spans_df = checkpoint(cumulative_totals(windowed))
    candidates_df = find_candidate_spans(spans_df, windowed.window_ids, 3, cutoffs_df)
    exploded_df = candidates_df.selectExpr("may_pass", EXPLODE_WINDOW_IDS)
    assert exploded_df.filter("may_pass AND window_id = 3000").count() == 3_001
    assert exploded_df.count() < 50 * window_count
