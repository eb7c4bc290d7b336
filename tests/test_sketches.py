"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from flowscope.operators.sketches import (
    CountMinSketch,
    approx_active_devices,
    approx_device_peers,
)
from flowscope.queries import plain_sql as sql
from flowscope.queries import sketches
from tests.checks import assert_rows, run_sql


@pytest.fixture(params=["medium_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def crowd(spark):
    """Return flows with far more distinct devices than any sketch can track exactly."""
    return spark.range(200_000).selectExpr(
        "int(id % 2 * 3600) AS flow_time",
        "concat('pc', id) AS src_device",
        "'hub' AS dst_device",
        "1 AS src_packets",
        "0 AS dst_packets",
    )


def test_active_device_estimates_are_within_tolerance(spark, folder):
    exact_sql = f"""
        SELECT hour, count(*) FILTER (hour_start = hour),
               count(DISTINCT src_device) FILTER (hour_start = hour), count(DISTINCT src_device)
        FROM (SELECT *, hour_start + 3600 * unnest(range(24)) AS hour FROM {sql.TIMED_FLOWS})
        GROUP BY hour HAVING max(hour_start) = hour ORDER BY hour"""
    estimates = sorted(sketches.approx_active_devices(spark, folder).collect())
    for estimate, expected in zip(estimates, run_sql(folder, exact_sql), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03, abs=1)


def test_active_device_estimates_are_within_tolerance_at_high_cardinality(crowd):
    counts = [row[2:] for row in sorted(approx_active_devices(crowd).collect())]
    assert counts == [
        pytest.approx(pair, rel=0.03) for pair in ((1e5, 1e5), (1e5, 2e5))
    ]


def test_peer_counts_are_exact_at_low_cardinality(spark, folder):
    exact_sql = """SELECT src_device, count(*), count(DISTINCT dst_device) FROM flows
               WHERE src_device IS NOT NULL AND dst_device IS NOT NULL GROUP BY src_device"""
    assert_rows(sketches.approx_device_peers(spark, folder), run_sql(folder, exact_sql))


def test_peer_estimates_ignore_duplicates_at_high_cardinality(crowd):
    fan_out = crowd.selectExpr("dst_device AS src_device", "src_device AS dst_device")
    estimate = approx_device_peers(fan_out).first().peer_count
    assert estimate == pytest.approx(200_000, rel=0.06)
    assert (
        approx_device_peers(fan_out.union(fan_out).repartition(3)).first().peer_count
        == estimate
    )


def test_quantiles_are_within_rank_error_bound(spark, folder):
    sizes_sql = f"""SELECT protocol, list_sort(list({sql.PACKETS})) FROM flows
                      WHERE protocol IS NOT NULL GROUP BY protocol"""
    sizes = dict(run_sql(folder, sizes_sql))
    quantiles = sketches.approx_flow_size_quantiles(spark, folder).collect()
    assert {row[:2] for row in quantiles} == {
        (p, pct) for p in sizes for pct in (50, 90, 99)
    }
    for protocol, pct, flow_count, packets in quantiles:
        lower_rank = bisect_left(sizes[protocol], packets)
        upper_rank = bisect_right(sizes[protocol], packets)
        assert flow_count == len(sizes[protocol]) and lower_rank < upper_rank
        assert (
            100 * lower_rank / flow_count <= pct + 0.1
            and 100 * upper_rank / flow_count >= pct - 0.1
        )


def test_stored_count_min_sketches_never_underestimate(spark, folder):
    totals_sql = f"SELECT src_device, sum(packets) FROM {sql.TIMED_FLOWS} WHERE packets > 0 GROUP BY 1"
    exact_totals = dict(run_sql(folder, totals_sql))
    estimates = dict(sketches.approx_device_packets(spark, folder).collect())
    assert set(estimates) == {
        name for (name,) in run_sql(folder, "SELECT device FROM devices")
    }
    max_error = 0.0001 * sum(exact_totals.values())
    assert all(
        0 <= estimates[name] - exact_totals.get(name, 0) <= max_error
        for name in estimates
    )


def test_count_min_sketch_has_fixed_size_and_bounded_error_at_high_cardinality(crowd):
    sketch = CountMinSketch(width=512, depth=4)
    summary = sketch.summarise_days(crowd)
    assert summary.count() == 512 * 4
    estimates = sketch.estimate(summary, crowd.selectExpr("src_device AS device"))
    min_estimate, max_estimate = estimates.selectExpr(
        "min(estimated_packets)", "max(estimated_packets)"
    ).first()
    assert 1 <= min_estimate <= max_estimate <= 1 + 2.72 * 200_000 / 512
