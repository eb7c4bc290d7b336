"""Tests for models against NumPy reference implementations and for accuracy on held-out data."""

import numpy as np
import pytest

from flowscope.functions.clock import DAY, HOUR
from flowscope.models.behaviour import cluster_devices
from flowscope.models.forecast import forecast_hourly_flows
from flowscope.models.hostile_flows import classify_hostile_flows
from flowscope.models.roles import classify_device_roles
from flowscope.queries import models
from flowscope.sources.tables import read_tables
from tests.builders import device, make_flow, make_dataframe
from tests.checks import assert_rows, run_sql


@pytest.fixture(params=["medium_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def feature_matrix(folder: str) -> tuple[list[str], np.ndarray]:
    rows = run_sql(
        folder,
        """SELECT src_device, count(*), count(DISTINCT dst_device), greatest(sum(src_packets), 0),
                  greatest(sum(dst_packets), 0)
           FROM flows WHERE src_device IS NOT NULL GROUP BY src_device""",
    )
    return [row[0] for row in rows], np.log1p(
        np.array([row[1:] for row in rows], dtype=float)
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, folder):
    names, features = feature_matrix(folder)
    centred = features - features.mean(axis=0)
    precision = np.linalg.inv(np.cov(features.T, bias=True) + 0.001 * np.eye(4))
    scores = (centred @ precision * centred).sum(axis=1)
    assert_rows(
        models.device_anomaly_scores(spark, folder), zip(names, scores.tolist())
    )


def test_clusters_converge_and_outperform_quintile_baseline(spark, folder):
    names, features = feature_matrix(folder)
    assignments = dict(
        models.device_clusters(spark, folder).drop("flow_count").collect()
    )
    clusters = np.array([assignments[name] for name in names])
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.98
    quintiles = np.array_split(features[features.sum(axis=1).argsort()], 5)
    baseline_sse = sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum() for quintile in quintiles
    )
    assert ((features - centroids[clusters]) ** 2).sum() <= baseline_sse


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_duplicate_feature_vectors_do_not_cause_empty_clusters(spark, kinds):
    sizes = [7] * 60 + [8 + offset for offset in range(kinds - 1)]
    flows = make_dataframe(
        spark, "flows", [make_flow(n, f"pc{n}", size) for n, size in enumerate(sizes)]
    )
    cluster_sizes = cluster_devices(flows).groupBy("cluster_id").count().collect()
    assert sorted(row["count"] for row in cluster_sizes) == [1] * (kinds - 1) + [60]


def test_every_fifth_labelled_source_device_is_held_out(spark, odd_tables):
    split_sql = """SELECT device,
                      device_role IS NOT NULL AND count(device_role) OVER (ORDER BY device) % 5 = 0
               FROM devices WHERE device IN (SELECT src_device FROM flows)"""
    roles = models.device_role_classifier(spark, odd_tables)
    assert_rows(roles.dropna().drop("predicted_role"), run_sql(odd_tables, split_sql))


def test_role_classifier_is_accurate_without_label_leakage(spark, medium_tables):
    flows, devices = read_tables(spark, medium_tables, "flows", "devices")
    predictions = classify_device_roles(flows, devices).collect()
    true_roles = {row.device: row.device_role for row in devices.collect()}
    held_out = {row.device: row.predicted_role for row in predictions if row.held_out}
    assert len(held_out) >= 100
    assert (
        np.mean([role == true_roles[name] for name, role in held_out.items()]) >= 0.85
    )

    relabelled = [
        device(name, "other" if name in held_out else true_roles[name])
        for name in true_roles
    ]
    assert_rows(
        classify_device_roles(flows, make_dataframe(spark, "devices", relabelled)),
        predictions,
    )


@pytest.mark.parametrize("role", [None, "printer"])
def test_role_classifier_handles_minimal_training_data(spark, role):
    flows = make_dataframe(
        spark,
        "flows",
        [make_flow(1, "a", None, None, protocol=None), make_flow(2, "b")],
    )
    devices = make_dataframe(
        spark, "devices", [device("a", role), device("b"), device("peer", "server")]
    )
    assert_rows(
        classify_device_roles(flows, devices), [("a", False, role), ("b", False, role)]
    )


def test_all_flows_are_scored_and_latest_labelled_fifth_is_held_out(spark, odd_tables):
    split_sql = """SELECT flow_id, coalesce(age <= labelled // 5, false) FROM flows LEFT JOIN (
                   SELECT flow_id, row_number() OVER (ORDER BY flow_id DESC) AS age,
                          count(*) OVER () AS labelled
                   FROM flows SEMI JOIN (FROM flow_labels WHERE is_hostile IS NOT NULL)
                   USING (flow_id)
               ) USING (flow_id)"""
    scored = models.hostile_flow_classifier(spark, odd_tables).filter(
        "score BETWEEN 0 AND 1"
    )
    assert_rows(scored.drop("score"), run_sql(odd_tables, split_sql))


def test_hostile_flow_classifier_has_high_auc_without_label_leakage(
    spark, medium_tables
):
    flows, labels = read_tables(spark, medium_tables, "flows", "flow_labels")
    scored = classify_hostile_flows(flows, labels).collect()
    held_out = {row.flow_id: row.score for row in scored if row.held_out}
    label_rows = labels.dropna().collect()
    hostile_ids = {row.flow_id for row in label_rows if row.is_hostile}
    margins = np.subtract.outer(
        [score for flow_id, score in held_out.items() if flow_id in hostile_ids],
        [score for flow_id, score in held_out.items() if flow_id not in hostile_ids],
    )
    assert min(margins.shape) >= 30
    assert (np.sign(margins).mean() + 1) / 2 >= 0.9

    flipped_labels = [
        {"flow_id": flow_id, "is_hostile": is_hostile != (flow_id in held_out)}
        for flow_id, is_hostile in label_rows
    ]
    assert_rows(
        classify_hostile_flows(
            flows, make_dataframe(spark, "flow_labels", flipped_labels)
        ),
        scored,
    )


def test_forecast_outperforms_hourly_mean_baseline(spark, medium_tables):
    forecast = models.hourly_flow_forecast(spark, medium_tables).collect()
    target_start = min(row.hour_start for row in forecast)
    hourly_sql = """SELECT site, flow_time // 3600 * 3600, count(*)
                FROM flows JOIN devices ON device = src_device
                WHERE site IS NOT NULL AND flow_time IS NOT NULL GROUP BY ALL"""
    counts = {
        (site, hour): count for site, hour, count in run_sql(medium_tables, hourly_sql)
    }
    assert len(forecast) == 24 * len({site for site, _ in counts})
    assert all(row.actual_flows == counts.get(row[:2], 0) for row in forecast)

    hourly_totals = np.zeros((24, 2))
    for row in forecast:
        hourly_totals[(row.hour_start - target_start) // HOUR] += (
            row.actual_flows,
            row.predicted_flows,
        )
    actual, predicted = hourly_totals.T
    baseline = sum(
        count for (_, hour), count in counts.items() if hour < target_start
    ) / (6 * 24)
    assert np.abs(predicted - actual).mean() <= 0.6 * np.abs(baseline - actual).mean()


def test_forecast_trains_only_on_days_before_target_day(spark):
    hours = [("a", hour) for hour in range(12)] * 2 + [
        ("b", 24 + hour) for hour in range(12)
    ]
    hours += [("a", 48 + hour) for hour in range(11)] + [
        ("no site", 59),
        ("unlisted", 60),
    ]
    flows = [
        make_flow(n, name, flow_time=hour * HOUR)
        for n, (name, hour) in enumerate(hours)
    ]
    devices = [
        device("a", site="old"),
        device("b", site="new"),
        device("no site", site=None),
    ]
    assert_rows(
        forecast_hourly_flows(
            make_dataframe(spark, "flows", flows),
            make_dataframe(spark, "devices", devices),
        ),
        [("old", DAY + hour * HOUR, 0, 2.0 * (hour < 12)) for hour in range(24)]
        + [("new", DAY + hour * HOUR, int(hour < 12), 0.0) for hour in range(24)],
    )
