"""Tests for graph analyses against reference implementations and on high-diameter graphs."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from flowscope.graph.communities import detect_device_communities
from flowscope.graph.components import find_device_components
from flowscope.graph.reach import find_exposed_devices
from flowscope.graph.traffic_rank import device_traffic_rank
from flowscope.sources.tables import read_table, read_tables
from tests import brute_force
from tests.builders import device, make_flow, make_dataframe, make_edge_case_flows
from tests.checks import assert_rows, final_plan_nodes, get_metric_values


def make_bidirectional_flows(*pairs: tuple) -> list[dict]:
    return [
        make_flow(n, a, 5, 5, dst_device=b, flow_time=n)
        for n, (a, b) in enumerate(pairs)
    ]


def weighted_edges(flows) -> Counter:
    edges = Counter()
    for row in flows:
        edge = (row["src_device"], row["dst_device"])
        if None not in edge and edge[0] != edge[1] and brute_force.packets(row) > 0:
            edges[edge] += brute_force.packets(row)
    return edges


def expected_components(flows, devices) -> list[tuple]:
    components = {
        row["device"]: {row["device"]}
        for row in devices
        if row["device_role"] != "core"
    }
    for row in flows:
        a = components.get(row["src_device"])
        b = components.get(row["dst_device"])
        if a and b and a is not b and (row["dst_packets"] or 0) > 0:
            a |= b
            components.update(dict.fromkeys(b, a))
    return [
        (name, min(component), len(component)) for name, component in components.items()
    ]


def expected_ranks(flows) -> dict[str, float]:
    edges = weighted_edges(flows)
    index = {
        name: n for n, name in enumerate({name for edge in edges for name in edge})
    }
    transitions = np.zeros((len(index), len(index)))
    for (source, target), weight in edges.items():
        transitions[index[target], index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    system = np.eye(len(index)) - 0.85 * transitions / transitions.sum(axis=0)
    return dict(
        zip(index, np.linalg.solve(system, np.full(len(index), 0.15 / len(index))))
    )


@pytest.fixture
def shuffled_rows(spark, monkeypatch) -> list[int]:
    """Record the row count of each shuffle upstream of a checkpoint or table write."""
    df_class, counts = type(spark.range(0)), []
    checkpoint = df_class.checkpoint

    def record_shuffles(df):
        counts.extend(get_metric_values(final_plan_nodes(df), "shuffleRecordsWritten"))
        return df

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: checkpoint(record_shuffles(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: DataFrameWriter(record_shuffles(df)))
    )
    return counts


def test_components_match_reference_on_chain_star_and_edge_cases(
    spark, as_on_a_cluster
):
    chain = random.Random(0).sample([f"link{n}" for n in range(150)], 150)
    star = [f"leaf{n}" for n in range(200)]
    flows = make_bidirectional_flows(*pairwise(chain), *(("", leaf) for leaf in star))
    flows += make_bidirectional_flows(
        ("link0", "core"), ("core", "leaf0"), ("link1", "out"), ("out", "leaf1")
    )
    flows += [
        *make_bidirectional_flows(("alone", "alone"), ("alone", None)),
        make_flow(0, "alone", dst_device="link0"),
    ]
    devices = [*map(device, [*chain, *star, "", "alone"]), device("core", "core")]
    components = find_device_components(
        make_dataframe(spark, "flows", flows), make_dataframe(spark, "devices", devices)
    )
    assert_rows(components, expected_components(flows, devices))


def test_components_match_reference_on_one_week_of_traffic(spark, small_tables):
    flows, devices = read_tables(spark, small_tables, "flows", "devices")
    expected = expected_components(flows.collect(), devices.collect())
    assert_rows(find_device_components(flows, devices), expected)


def test_pagerank_converges_on_hub_with_long_chain(spark, as_on_a_cluster):
    chain = ["hub", *(f"link{n}" for n in range(25)), "link23"]
    leaf_edges = [
        pair
        for n in range(400)
        for pair in ((f"leaf{n}", "link0"), ("hub", f"leaf{n}"))
    ]
    flows = make_edge_case_flows(200) + make_bidirectional_flows(
        *pairwise(chain), *leaf_edges
    )
    scores = dict(device_traffic_rank(make_dataframe(spark, "flows", flows)).collect())
    assert scores == pytest.approx(expected_ranks(flows), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_does_not_reshuffle_edges_or_scores(
    spark, as_on_a_cluster, shuffled_rows
):
    star = [
        pair
        for n in range(1_000)
        for pair in ((f"leaf{n}", "hub"), ("hub", f"leaf{n}"))
    ]
    flows = make_bidirectional_flows(*star)
    original_conf = spark.conf.getAll
    scores = dict(device_traffic_rank(make_dataframe(spark, "flows", flows)).collect())
    assert scores == pytest.approx(expected_ranks(flows), rel=0.01)
    assert len(flows) <= sum(shuffled_rows) <= 10 * len(flows)
    assert spark.conf.getAll == original_conf


def test_pagerank_matches_reference_on_one_week_of_traffic(spark, small_tables):
    flows = read_table(spark, small_tables, "flows")
    scores = dict(device_traffic_rank(flows).collect())
    assert scores == pytest.approx(expected_ranks(flows.collect()), rel=0.01)


def test_exposure_respects_time_order_and_prefers_earliest_arrival(spark):
    chain = [f"link{n}" for n in range(26)]
    flows = make_bidirectional_flows(*pairwise(chain))
    flows += [
        make_flow(100, "link0", 1, 1, dst_device="link25", flow_time=500),
        make_flow(101, "link25", 1, 1, dst_device="same second", flow_time=24),
        make_flow(102, "link25", 1, 1, dst_device="too early", flow_time=23),
        make_flow(103, "link25", 1, 0, dst_device="no answer", flow_time=99),
    ]
    devices = map(device, [*chain, "same second", "too early", "no answer"])
    labels = [
        {"flow_id": 0, "is_hostile": is_hostile} for is_hostile in (False, True, None)
    ]
    tables = {"flows": flows, "flow_labels": labels, "devices": devices}
    exposed = find_exposed_devices(
        *(make_dataframe(spark, name, rows) for name, rows in tables.items())
    )
    assert_rows(exposed, [*zip(chain, [0, *range(25)]), ("same second", 24)])


def test_planted_communities_are_recovered(spark, as_on_a_cluster):
    cliques = [[f"{prefix}{n}" for n in range(6)] for prefix in "abcd"]
    internal_edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    flows = make_bidirectional_flows(*internal_edges, ("a0", None), ("a0", "a0"))
    flows += [
        make_flow(0, left[0], 1, dst_device=right[1])
        for left, right in pairwise(cliques)
    ]
    flows += [make_flow(0, "a2", -900, dst_device="d2")]
    communities = detect_device_communities(make_dataframe(spark, "flows", flows))
    assert_rows(
        communities, [(name, clique[0], 6) for clique in cliques for name in clique]
    )


def test_extreme_edge_weight_does_not_split_other_communities(spark):
    cliques = [[f"{prefix}{n:02}" for n in range(16)] for prefix in "abcd"]
    flows = [
        make_flow(0, clique[i], 100 - (i ^ j).bit_length(), 0, dst_device=clique[j])
        for clique in cliques
        for i, j in combinations(range(16), 2)
    ]
    flows.append(make_flow(0, "x", 2_000_000_000, 0, dst_device="y"))
    expected = [
        (name, clique[0], len(clique))
        for clique in [*cliques, ["x", "y"]]
        for name in clique
    ]
    assert_rows(
        detect_device_communities(make_dataframe(spark, "flows", flows)), expected
    )


def test_communities_have_high_coverage_and_modularity(spark, medium_tables):
    flows = read_table(spark, medium_tables, "flows")
    community = {
        row.device: row.community for row in detect_device_communities(flows).collect()
    }
    edges = weighted_edges(flows.collect())
    assert set(community) == {name for edge in edges for name in edge}
    volumes = Counter()
    for edge, weight in edges.items():
        for name in edge:
            volumes[community[name]] += weight
    coverage = (
        sum(w for (a, b), w in edges.items() if community[a] == community[b])
        / edges.total()
    )
    random_coverage = sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    assert coverage > 0.8 and coverage - random_coverage > 0.5
