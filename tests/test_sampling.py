"""Tests that samples are uniform, deterministic per seed, and weighted for unbiased estimates."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from flowscope.operators.sampling import (
    per_device_reservoir,
    reservoir_sample,
    size_weighted_sample,
)
from flowscope.queries import sampling
from flowscope.sources.tables import read_table
from tests import brute_force
from tests.checks import assert_rows


@pytest.fixture(scope="module", params=["medium_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def flows(spark, folder):
    return read_table(spark, folder, "flows")


@pytest.fixture(scope="module")
def by_id(flows):
    return {row.flow_id: row for row in flows.orderBy("flow_id").collect()}


@pytest.fixture(scope="module")
def ids_by_device(by_id):
    grouped = defaultdict(list)
    for flow_id, row in by_id.items():
        grouped[row.src_device].append(flow_id)
    return {name: ids for name, ids in grouped.items() if name is not None}


def test_reservoir_is_uniform_across_devices_and_arrival_order(
    spark, folder, by_id, ids_by_device
):
    sample = sampling.reservoir_sample(spark, folder).collect()
    sampled_ids = {row.flow_id for row in sample}
    assert len(sample) == len(sampled_ids) == min(10_000, len(by_id))
    assert all(row == by_id[row.flow_id] for row in sample)
    ids = list(by_id)
    deciles = [ids[len(ids) * i // 10 : len(ids) * (i + 1) // 10] for i in range(10)]
    for group in [*deciles, *ids_by_device.values()]:
        share = len(sampled_ids.intersection(group)) / len(sampled_ids)
        assert share == pytest.approx(len(group) / len(ids), abs=0.015)


def test_reservoir_monitors_match_reference(spark, folder):
    totals = brute_force.totals(sampling.reservoir_sample(spark, folder).collect())
    report = list(brute_force.report(totals, 0.01, 5, 1, inclusive=False))
    for monitor, analysis in (
        ("heavy_hitter", sampling.reservoir_heavy_hitters),
        ("top_k", sampling.reservoir_top_k),
        ("outlier", sampling.reservoir_outliers),
    ):
        assert_rows(
            analysis(spark, folder), [row[1:] for row in report if row[0] == monitor]
        )


@pytest.mark.parametrize(
    ("sampler", "size"),
    [
        (reservoir_sample, 100),
        (per_device_reservoir, 5),
        (size_weighted_sample, 10_000),
    ],
)
def test_sample_depends_on_seed_but_not_partitioning(flows, sampler, size):
    def sample_ids(df, seed):
        return {row.flow_id for row in sampler(df, size, seed).collect()}

    assert (
        sample_ids(flows.repartition(7), seed=1)
        == sample_ids(flows, seed=1)
        != sample_ids(flows, seed=2)
    )


def test_overlap_between_seeds_matches_independent_sampling(flows, by_id):
    size = len(by_id) // 4
    first, second = (
        set(reservoir_sample(flows, size, seed).collect()) for seed in (1, 2)
    )
    assert len(first & second) == pytest.approx(size / 4, abs=4 * math.sqrt(size / 4))


def test_per_device_reservoir_is_uniform_and_weighted(
    spark, folder, by_id, ids_by_device
):
    sample = sampling.per_device_reservoir(spark, folder).collect()
    sample_counts = Counter(row.src_device for row in sample)
    assert sample_counts == {
        name: min(20, len(ids)) for name, ids in ids_by_device.items()
    }
    positions = []
    for row in sample:
        ids = ids_by_device[row.src_device]
        assert row.weight == len(ids) / sample_counts[row.src_device]
        assert row.packets == brute_force.packets(by_id[row.flow_id])
        if len(ids) > 20:
            positions.append((ids.index(row.flow_id) + 0.5) / len(ids))
    assert fmean(positions) == pytest.approx(0.5, abs=1.2 / math.sqrt(len(positions)))


def test_size_weighted_sample_keeps_all_large_flows_and_is_unbiased(
    spark, folder, by_id
):
    sizes = {
        i: brute_force.packets(row)
        for i, row in by_id.items()
        if row.src_device is not None
    }
    sample = sampling.size_weighted_sample(spark, folder).collect()
    assert all(0 < row.packets == sizes[row.flow_id] for row in sample)
    assert {row.flow_id for row in sample} >= {
        i for i, size in sizes.items() if size >= 10_000
    }
    small_flow_total = sum(size for size in sizes.values() if 0 < size < 10_000)
    exact_total = sum(size for size in sizes.values() if size > 0)
    estimate = sum(row.estimated_packets for row in sample)
    assert estimate == pytest.approx(
        exact_total, abs=4 * math.sqrt(10_000 * small_flow_total)
    )


def test_estimates_scale_by_inverse_sampling_fraction(
    spark, folder, by_id, ids_by_device
):
    def sum_packets(ids):
        return sum(brute_force.packets(by_id[flow_id]) for flow_id in ids)

    totals = {name: sum_packets(ids) for name, ids in ids_by_device.items()}
    heavy_hitters = [
        (name, total)
        for name, total in totals.items()
        if 100 * total >= sum(totals.values())
    ]
    estimates = sampling.reservoir_estimates(spark, folder).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (size, *device) for size in (1_000, 10_000) for device in heavy_hitters
    )
    for row in estimates:
        fraction = min(1, row.sample_size / len(by_id))
        device_flow_ids = ids_by_device[row.src_device]
        expected = len(device_flow_ids) * fraction
        assert row.flow_ids == sorted(set(row.flow_ids) & set(device_flow_ids))
        assert len(row.flow_ids) == pytest.approx(
            expected, abs=4 * math.sqrt(expected) + 3
        )
        assert row.estimated_packets == pytest.approx(
            sum_packets(row.flow_ids) / fraction
        )
