"""Device behaviour clustering and anomaly detection, based on four outbound flow features."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from flowscope.functions.columns import (
    nested_literal,
    double_literal,
    aliased_exprs,
    not_null,
)
from flowscope.operators.ordering import with_ordinal
from flowscope.sources.scratch import checkpoint

FEATURES = ("log_flows", "log_peers", "log_src_packets", "log_dst_packets")

# Squared distances up to this value are floating-point error from averaging identical values.
_SQUARED_DISTANCE_EPSILON = 1e-20


def build_device_features(flows: DataFrame) -> DataFrame:
    """Compute ``flow_count`` and ``ln(1 + x)`` of flows, peers and packets per source device."""
    pairs = (
        flows.filter(not_null("src_device"))
        .groupBy("src_device", "dst_device")
        .agg(
            *aliased_exprs(
                flows="count(*)", sent="sum(src_packets)", received="sum(dst_packets)"
            )
        )
    )
    agg_exprs = ("sum(flows)", "count(dst_device)", "sum(sent)", "sum(received)")
    log_exprs = {
        name: f"log1p(greatest({expr}, 0))" for name, expr in zip(FEATURES, agg_exprs)
    }
    return pairs.groupBy("src_device").agg(
        *aliased_exprs(flow_count="sum(flows)", **log_exprs)
    )


def score_device_anomalies(flows: DataFrame, ridge: float = 0.001) -> DataFrame:
    """Score each device by its squared Mahalanobis distance from the mean of all devices.

    ``ridge`` is added to the diagonal of the covariance matrix to keep it invertible.
    """
    features = checkpoint(build_device_features(flows))
    pairs = list(combinations_with_replacement(range(len(FEATURES)), 2))
    covariances = (
        f"coalesce(covar_pop({FEATURES[i]}, {FEATURES[j]}), 0)" for i, j in pairs
    )
    means, entries = features.selectExpr(
        f"array({', '.join(f'coalesce(avg({name}), 0)' for name in FEATURES)})",
        f"array({', '.join(covariances)})",
    ).first()
    covariance = np.zeros((len(FEATURES), len(FEATURES)))
    for (i, j), entry in zip(pairs, entries):
        covariance[i, j] = covariance[j, i] = entry

    # After whitening, the distance is a sum of squares and is guaranteed to be non-negative.
    whitening = np.linalg.inv(
        np.linalg.cholesky(covariance + ridge * np.eye(len(FEATURES)))
    )
    centred = [
        f"({name} - {double_literal(mean)})" for name, mean in zip(FEATURES, means)
    ]
    whitened = (
        " + ".join(
            f"{double_literal(weight)} * {value}" for weight, value in zip(row, centred)
        )
        for row in whitening
    )
    return features.selectExpr(
        "src_device", f"{' + '.join(f'pow({z}, 2)' for z in whitened)} AS score"
    )


def cluster_devices(flows: DataFrame, k: int = 5, tolerance: float = 0.02) -> DataFrame:
    """Cluster devices with k-means until at most a ``tolerance`` fraction would be reassigned.

    Centroids are initialized from ``k`` equal-sized buckets ordered by feature sum, a baseline that
    iteration can only improve on. This is deterministic, whereas MLlib only offers random
    initialization. An empty cluster is reseeded at the device farthest from its centroid.
    """
    with_size = checkpoint(build_device_features(flows)).selectExpr(
        "*", f"{' + '.join(FEATURES)} AS size"
    )
    devices, device_count = with_ordinal(with_size, ["size", "src_device"], start=0)
    centroid_expr = f"array({', '.join(f'avg({name})' for name in FEATURES)})"
    buckets = devices.groupBy(
        *aliased_exprs(cluster_id=f"ord * {k} div {max(device_count, 1)}")
    )
    centroids = [
        row.centre
        for row in sorted(buckets.agg(*aliased_exprs(centre=centroid_expr)).collect())
    ]
    agg_exprs = aliased_exprs(
        centre=centroid_expr,
        moved="count_if(cluster_id IS DISTINCT FROM previous_id)",
        worst_distance="max(cluster_id_distance)",
    )
    prev_centroids: list[list[float]] = []
    while centroids:
        assigned = _assign_nearest_centroid(
            _assign_nearest_centroid(devices, prev_centroids, "previous_id"),
            centroids,
            "cluster_id",
        )
        clusters = sorted(assigned.groupBy("cluster_id").agg(*agg_exprs).collect())
        means = [cluster.centre for cluster in clusters]
        if (
            len(means) < k
            and max(cluster.worst_distance for cluster in clusters)
            > _SQUARED_DISTANCE_EPSILON
        ):
            farthest = assigned.orderBy(
                ["cluster_id_distance", "src_device"], ascending=False
            )
            prev_centroids = []
            centroids = [*means, list(farthest.selectExpr(*FEATURES).first())]
        elif sum(cluster.moved for cluster in clusters) <= tolerance * device_count:
            break
        else:
            prev_centroids, centroids = centroids, means
    return _assign_nearest_centroid(devices, prev_centroids, "cluster_id").select(
        "src_device", "flow_count", "cluster_id"
    )


def _assign_nearest_centroid(
    devices: DataFrame, centroids: Sequence[Sequence[float]], output_col: str
) -> DataFrame:
    """Add the index of the nearest centroid as ``output_col``, along with its squared distance."""
    distances = [
        _squared_distance(f"centres[{index}]") for index in range(len(centroids))
    ]
    return (
        devices.withColumn("centres", nested_literal(centroids, "ARRAY<ARRAY<DOUBLE>>"))
        .selectExpr(
            "*", f"cast(array({', '.join(distances)}) AS ARRAY<DOUBLE>) AS distances"
        )
        .selectExpr(
            *devices.columns,
            f"int(array_position(distances, array_min(distances)) - 1) AS {output_col}",
            f"array_min(distances) AS {output_col}_distance",
        )
    )


def _squared_distance(centroid: str) -> str:
    return " + ".join(
        f"pow({name} - {centroid}[{axis}], 2)" for axis, name in enumerate(FEATURES)
    )
