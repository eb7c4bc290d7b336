"""Tests for totals and the three monitors on small inputs, focusing on threshold boundaries."""

import math
import random
from fractions import Fraction

import pytest

from flowscope.operators.monitors import (
    HeavyHitters,
    Monitors,
    Outliers,
    TopK,
    evaluate_monitors,
    build_monitors,
)
from flowscope.operators.outliers import iterative_outliers, robust_outliers
from flowscope.operators.totals import device_totals, limit_flows, with_population_stats
from tests import brute_force
from tests.builders import INT_MAX, make_flow, make_dataframe
from tests.checks import assert_rows

LARGE_TOTAL = 2**40 + 1


def make_totals_df(spark, totals: dict):
    return spark.createDataFrame(
        list(totals.items()), "src_device STRING, total_packets BIGINT"
    )


def test_device_totals_sum_each_direction_separately(spark):
    flows = [
        make_flow(1, "a", 10, 5),
        make_flow(2, "a", None, 7),
        make_flow(3, "one-way", None, 4),
        make_flow(4, None, 100, 100),
        make_flow(5, "", INT_MAX, INT_MAX),
    ]
    totals = device_totals(make_dataframe(spark, "flows", flows))
    assert_rows(totals, [("a", 22), ("one-way", None), ("", 2 * INT_MAX)])


def test_population_stats_ignore_nulls_and_are_added_to_every_row(spark):
    with_stats = with_population_stats(
        make_totals_df(spark, {"a": 10, "b": 30, "c": None})
    )
    expected = [("a", 10), ("b", 30), ("c", None)]
    assert_rows(with_stats, [(*row, 40, 20.0, 10.0) for row in expected])


@pytest.mark.parametrize(
    ("totals", "monitor", "selected"),
    [
        ({"a": 50, "b": 20, "c": 20, "d": 10}, HeavyHitters(0.2), "abc"),
        ({"a": 0, "b": 0, "c": None}, HeavyHitters(1.0), "ab"),
        ({"a": 7, "b": 93}, HeavyHitters(0.07), "b"),
        ({"a": 7, "b": 93}, HeavyHitters(Fraction(7, 100)), "ab"),
        ({"a": -3, "b": -4, "c": -28}, HeavyHitters(Fraction(1, 10)), "a"),
        ({"c": 20, "b": 20, "a": 50}, TopK(2), "ab"),
        ({"a": None, "b": -5, "c": None}, TopK(2), "ab"),
        ({"a": LARGE_TOTAL, "b": LARGE_TOTAL, "c": LARGE_TOTAL}, Outliers(2), ""),
        (
            {"a": LARGE_TOTAL, "b": LARGE_TOTAL, "c": LARGE_TOTAL},
            Outliers(2, inclusive=True),
            "abc",
        ),
        ({"a": 3, "b": 3, "c": 3, "d": 3, "e": LARGE_TOTAL}, Outliers(2), ""),
        (
            {"a": 3, "b": 3, "c": 3, "d": 3, "e": LARGE_TOTAL},
            Outliers(2, inclusive=True),
            "e",
        ),
        (
            {"a": 3, "b": 3, "c": 3, "d": 4, "e": LARGE_TOTAL},
            Outliers(2, inclusive=True),
            "",
        ),
        (
            {"a": 0, "b": 7, "c": 7, "d": 7, "e": 7},
            Outliers(0.5, inclusive=True),
            "bcde",
        ),
        ({"a": 0, "b": 7, "c": 7, "d": 7, "e": 7}, Outliers(0.5), ""),
        ({"a": 9 * 10**18, "b": 0, "c": 0, "d": 0}, Outliers(1), "a"),
    ],
)
def test_selection_is_exact_at_the_threshold(spark, totals, monitor, selected):
    report = evaluate_monitors(make_totals_df(spark, totals), Monitors(monitor))
    assert_rows(report, [(monitor.name, name, totals[name]) for name in selected])


def test_scopes_are_evaluated_independently(spark, as_on_a_cluster):
    rng = random.Random(0)
    scopes = {
        scope: {f"pc{n}": int(rng.paretovariate(1)) for n in range(size)}
        for scope, size in (("large", 300), ("small", 5), ("single", 1))
    }
    rows = [
        (scope, *item) for scope, totals in scopes.items() for item in totals.items()
    ]
    totals = spark.createDataFrame(
        rows, "site STRING, src_device STRING, total_packets BIGINT"
    )
    assert_rows(
        evaluate_monitors(totals, build_monitors(0.1, 3, 1), ["site"]),
        [
            (s, *row)
            for s in scopes
            for row in brute_force.report(scopes[s], 0.1, 3, 1, False)
        ],
    )


@pytest.mark.parametrize(
    "settings", [(1.5, 3, 2), (math.nan, 3, 2), (0.1, 0, 2), (0.1, 3, -1)]
)
def test_invalid_settings_raise_value_error(settings):
    with pytest.raises(ValueError):
        build_monitors(*settings)


def test_limit_flows_keeps_smallest_ids(spark):
    flows = make_dataframe(
        spark, "flows", [make_flow(flow_id, None) for flow_id in (90, -4, 10**15, 7)]
    )
    limited_flows = limit_flows(flows, [2, 9]).select("cap", "flow_id")
    assert_rows(limited_flows, [(2, -4), (2, 7), (9, -4), (9, 7), (9, 90), (9, 10**15)])


def test_robust_outliers_handle_even_count_and_zero_mad(spark):
    varied_totals = make_totals_df(spark, {"a": 1, "b": 2, "c": 5, "d": 100, "e": None})
    assert_rows(robust_outliers(varied_totals), [("d", 100, 3.5, 2.0)])
    zero_mad_totals = make_totals_df(spark, {"a": 4, "b": 4, "c": 5})
    assert_rows(robust_outliers(zero_mad_totals), [("c", 5, 4.0, 0.0)])


def test_iterative_outlier_removal_runs_until_convergence(spark):
    totals = {f"pc{n}": n % 7 - 1 for n in range(200)}
    totals |= {f"giant{n}{suffix}": 9**n for n in range(3, 12) for suffix in "ab"}
    remaining, expected = dict(totals), []
    for iteration in range(1, len(totals)):
        mean, variance = brute_force.mean_and_variance(list(remaining.values()))
        threshold = mean + 5 * math.sqrt(variance)
        outliers = [name for name, total in remaining.items() if total > threshold]
        expected += [
            (name, remaining.pop(name), iteration, threshold) for name in outliers
        ]
    assert expected[-1][2] == 9
    assert_rows(
        iterative_outliers(make_totals_df(spark, totals | {"one-way": None})), expected
    )
