"""Test analyses on small inputs against hand-computed results."""

import math

import pytest

from flowscope.operators import breakdowns, inventory, quality, tuning
from flowscope.operators.hit_rates import monitor_hit_rates
from flowscope.operators.monitors import (
    Monitors,
    Outliers,
    TopK,
    evaluate_monitors,
    build_monitors,
)
from flowscope.operators.outliers import peer_group_outliers
from flowscope.operators.probes import fan_out_alerts
from flowscope.operators.runs import heavy_hitter_episodes
from flowscope.operators.saved_settings import saved_settings_alerts
from flowscope.operators.totals import device_totals
from flowscope.operators.windows import WindowShape, assign_windows
from flowscope.plans.link_capacity import publish_link_capacity
from flowscope.plans.replay_audit import audit_archive_replay
from flowscope.sources.archive import split_text_fields
from tests.builders import device, make_flow, make_dataframe, make_message, write_tables
from tests.checks import assert_rows


@pytest.fixture
def sent(spark):
    """Return a factory that builds a flows DataFrame from (source, packets) pairs, in order."""
    return lambda *pairs: make_dataframe(
        spark, "flows", [make_flow(n, *pair) for n, pair in enumerate(pairs)]
    )


def test_flags_only_totals_above_twenty_sigma_threshold(sent):
    # The mean is 1.8 and the standard deviation is 40.46, so the threshold is 810.9.
    flows = sent(("above", 1_000), ("below", 800), *((f"pc{n}", 0) for n in range(998)))
    assert_rows(
        evaluate_monitors(device_totals(flows), Monitors(Outliers(20))),
        [("outlier", "above", 1_000)],
    )


def test_hierarchical_heavy_hitters_and_site_rollup(spark, sent):
    subnets = {"a": "x", "b": "x", "c": "x", "d": "y", "e": "z"}
    device_rows = [device(name, subnet=subnet) for name, subnet in subnets.items()]
    devices = make_dataframe(
        spark, "devices", [*device_rows, device("f", site=None, subnet=None)]
    )
    flows = sent(
        ("a", 30), ("b", 15), ("c", 15), ("d", 20), ("e", 10), ("f", 10), ("out", 500)
    )
    heavy_hitters = [
        ("device", "north", "x", "a", 30),
        ("subnet", "north", "x", "(all)", 30),
        ("site", "north", "(all)", "(all)", 30),
    ]
    assert_rows(
        inventory.hierarchical_heavy_hitters(flows, devices, share=0.25), heavy_hitters
    )
    rollup = [
        ("network", "(all)", "(all)", 7, 7, 600),
        ("site", "north", "(all)", 5, 5, 90),
        ("site", "(unknown)", "(all)", 1, 1, 10),
        ("site", "(outside)", "(all)", 1, 1, 500),
        ("subnet", "north", "x", 3, 3, 60),
        ("subnet", "north", "y", 1, 1, 20),
        ("subnet", "north", "z", 1, 1, 10),
        ("subnet", "(unknown)", "(unknown)", 1, 1, 10),
        ("subnet", "(outside)", "(outside)", 1, 1, 500),
    ]
    assert_rows(inventory.site_traffic_rollup(flows, devices), rollup)


def test_external_bandwidth_counts_only_bytes_crossing_network_boundary(spark):
    endpoints = [
        ("a", "out"),
        ("out", "a"),
        ("b", "out"),
        ("b", "a"),
        ("b", "a"),
        ("out", "far"),
    ]
    flows = make_dataframe(
        spark, "flows", [make_flow(0, a, dst_device=b) for a, b in endpoints]
    )
    devices = make_dataframe(spark, "devices", map(device, "ab"))
    assert_rows(
        inventory.external_bandwidth_hitters(flows, devices, 0.5), [(0, "a", 400, 600)]
    )


def test_audit_reconciles_inventory_with_traffic(spark):
    endpoints = [
        ("büro", "printer"),
        ("büro", "büro"),
        (" BÜRO", "\tbüro"),
        (None, "Pc"),
    ]
    flows = [
        make_flow(n, a, dst_device=b, flow_time=n) for n, (a, b) in enumerate(endpoints)
    ]
    devices = make_dataframe(
        spark, "devices", map(device, ["büro", "printer", "pc", "PC "])
    )
    expected = [
        ("büro", "active", "büro", 2, 1),
        ("printer", "target_only", "printer", 1, 0),
        ("pc", "silent", "pc", 0, None),
        ("PC ", "silent", "PC ", 0, None),
        (" BÜRO", "misspelt", "büro", 1, 2),
        ("Pc", "misspelt", "PC ", 1, 3),
        ("\tbüro", "unlisted", None, 1, 2),
    ]
    assert_rows(
        inventory.audit_inventory(make_dataframe(spark, "flows", flows), devices),
        expected,
    )


def test_service_conversation_and_heavy_hitter_breakdowns(spark):
    rows = [
        make_flow(0, "a", 50, 5, dst_device="b"),
        make_flow(1, "b", 2, 20, dst_device="a"),
        make_flow(2, "a", 10, 1, dst_device="c", dst_port="53", protocol=17),
        make_flow(3, "c", 12, 0, dst_device="c", dst_port="53", protocol=17),
    ]
    flows = make_dataframe(spark, "flows", rows)
    top_devices = [(6, "443", 1, "a", 55), (17, "53", 1, "c", 12)]
    assert_rows(breakdowns.service_top_devices(flows, k=1), top_devices)
    conversations = [(1, "a", "b", 2, 70, 7), (2, "a", "c", 1, 10, 1)]
    assert_rows(breakdowns.top_conversations(flows), conversations)
    top_values = {"dst_device": "b", "dst_port": "443", "protocol": "6"}
    drilldown = [
        ("a", dimension, 1, value, 55) for dimension, value in top_values.items()
    ]
    assert_rows(breakdowns.heavy_hitter_drilldown(flows, share=0.5, k=1), drilldown)


def test_heavy_hitter_episode_ends_when_device_drops_below_threshold(sent):
    flows = sent(("a", 9), ("a", 5), ("b", 1), ("b", 1), ("a", 7))
    episodes = heavy_hitter_episodes(
        assign_windows(flows, WindowShape(2, 1)), share=0.6
    )
    assert_rows(episodes, [("a", 0, 1, 14), ("b", 2, 2, 2), ("a", 3, 3, 7)])


def test_threshold_sweep(sent):
    actual = tuning.threshold_sweep(
        device_totals(sent(("a", 60), ("b", 30), ("c", 10)))
    )
    by_monitor = {
        "heavy_hitter": [(3, 100)] * 2 + [(2, 90)] * 2 + [(1, 60)] * 3 + [(0, 0)] * 4,
        "top_k": [None, (1, 60), (2, 90)] + [(3, 100)] * 3,
        "outlier": [(1, 60)] * 2 + [(0, 0)] * 9,
    }
    expected = [
        (m, n, *row)
        for m, rows in by_monitor.items()
        for n, row in enumerate(rows)
        if row
    ]
    assert_rows(actual, expected)


def test_systematic_accuracy_when_sample_misses_top_device(sent):
    flows = sent(("a", 90), ("b", 50), ("d", 1), ("c", 9))
    assert_rows(
        tuning.systematic_accuracy(flows, Monitors(TopK(2)), [2]),
        [(2, "top_k", 2, 2, 1)],
    )


def test_alerts_scale_to_many_saved_settings(spark, sent):
    settings = spark.range(20_000).selectExpr(
        "id AS setting_id",
        "2 AS window_size",
        "id / 20000 AS min_share",
        "1 AS top_k",
        "2 AS deviations",
    )
    counts = saved_settings_alerts(sent(("a", 3), ("b", 1)), settings)
    expected = [
        ("heavy_hitter", "a", 15_001),
        ("heavy_hitter", "b", 5_001),
        ("top_k", "a", 20_000),
    ]
    assert_rows(counts.groupBy("monitor", "src_device").count(), expected)


def test_outliers_are_relative_to_peer_group(spark, sent):
    totals = device_totals(
        sent(("p1", 1), ("p2", 1), ("p3", 10), ("s1", 900), ("s2", 900))
    )
    devices = make_dataframe(
        spark, "devices", [device(n, n[0]) for n in ("p1", "p2", "p3", "s1", "s2")]
    )
    assert_rows(
        peer_group_outliers(totals, devices, 1), [("p3", "p", 10, 3, 4 + math.sqrt(18))]
    )


def test_fan_out_counts_target_with_any_reply_as_answered(spark):
    probes = [("a", "1", 0), ("a", "2", 0), ("a", "3", 0), ("a", "3", 1)] + 2 * [
        ("b", "1", 0)
    ]
    flows = [
        make_flow(0, source, 1, replies, dst_port=port)
        for source, port, replies in probes
    ]
    assert_rows(
        fan_out_alerts(make_dataframe(spark, "flows", flows), min_unanswered=2),
        [("a", 0, 3, 2)],
    )


def test_reports_data_loss_from_validation_and_permissive_parsing(spark):
    # The last two lines are intentionally malformed.
    lines = [
        "1,1,a,b,6,p,q,3,4,1,1",
        "1,1,a,b,6,p,q,50,6,2147483648,1",
        "1,1,a,b,6,p,q,x,1",
    ]
    messages = make_dataframe(
        spark, "flow_messages", [make_message(0, f"#{line}") for line in lines]
    )
    assert_rows(quality.range_check_loss(messages), [("a", 7, 56, 1)])
    archive = make_dataframe(
        spark, "flow_lines", [{"file_name": "f", "line_text": line} for line in lines]
    )
    field_quality = quality.csv_field_quality(split_text_fields(archive))
    expected = [("f", 8, 3, 0, 1), ("f", 10, 3, 1, 1), ("f", 11, 3, 1, 0)]
    assert_rows(field_quality.filter("missing_count + invalid_count > 0"), expected)


def test_monitor_hit_rates_against_labels(spark, sent):
    flows = sent(("a", 80), ("a", 5), ("b", 9), ("c", 4), ("d", 2))
    label_rows = [(0, False), (1, True), (1, True), (2, False), (3, None), (4, True)]
    labels = make_dataframe(
        spark, "flow_labels", [{"flow_id": n, "is_hostile": v} for n, v in label_rows]
    )
    expected = [
        ("heavy_hitter", 1, 0, 0, 1),
        ("top_k", 1, 1, 1, 1),
        ("outlier", 0, 0, 0, 2),
    ]
    assert_rows(monitor_hit_rates(flows, labels, build_monitors(0.1, 3, 2)), expected)


def test_link_capacity_prorates_loads_and_includes_idle_slots(spark, tmp_path):
    flows = [
        make_flow(
            0,
            "a",
            dst_device="out",
            flow_time=200,
            duration=450,
            src_bytes=900,
            dst_bytes=-1,
        ),
        make_flow(
            1,
            "out",
            dst_device="a",
            flow_time=310,
            duration=None,
            src_bytes=70,
            dst_bytes=1,
        ),
        make_flow(2, "a", dst_device="a", flow_time=19 * 300),
    ]
    tables = write_tables(tmp_path, flows=flows, devices=[device("a")])
    for _ in range(2):
        matrix = publish_link_capacity(spark, tables, str(tmp_path))
    egress = ("north", "(outside)")
    ingress = ("(outside)", "north")
    assert_rows(matrix, [(*egress, 901, 601.0, 200.0), (*ingress, 70, 70.0, 0.0)])
    loads = [
        (*egress, 0, 200.0),
        (*egress, 300, 601.0),
        (*egress, 600, 100.0),
        (*ingress, 300, 70.0),
    ]
    assert_rows(spark.read.parquet(str(tmp_path / "link_loads")), loads)


def test_archive_replay_sends_each_line_exactly_once(spark, tmp_path):
    archive = tmp_path / "archive"
    archive.mkdir()
    (archive / "1.csv").write_text('1,1,a,z,6,p,q,1, 2,1,1\n1,1,"b",z,6,p,q,4,8,1,1\n')
    audit_archive_replay(spark, str(archive), str(tmp_path))
    (archive / "2.csv").write_text("1,1,a,z,6,p,q,16,32\n1,1,,z,6,p,q,1,1,1,1\n")
    expected = [
        ("a", 2, 1, 49, 3, 1),
        ("b", 1, 0, 12, None, None),
        ('"b"', 0, 1, None, 12, 2),
        ("", 0, 1, None, 2, 3),
    ]
    for _ in range(2):
        assert_rows(audit_archive_replay(spark, str(archive), str(tmp_path)), expected)
