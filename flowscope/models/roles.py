"""Predict device roles from the services they use and offer, to fill gaps in the inventory."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame

from flowscope.functions.columns import aliased_exprs, not_null
from flowscope.operators.ordering import with_running_match_count
from flowscope.sources.scratch import checkpoint

_FEATURE_BUCKETS = 2**14


def classify_device_roles(
    flows: DataFrame, devices: DataFrame, holdout_interval: int = 5
) -> DataFrame:
    """Return a naive Bayes ``predicted_role`` for each inventory device with outbound flows.

    Every ``holdout_interval``-th device with a known role, ordered by name, is marked ``held_out``
    and excluded from training, so its inventory role can be used to evaluate accuracy.
    """
    senders = checkpoint(
        devices.select("device", "device_role").join(
            _build_hashed_features(flows), "device"
        )
    )
    sorted_senders = checkpoint(senders.orderBy("device"))
    labelled, unlabelled = with_running_match_count(
        sorted_senders, not_null("device_role"), "position", "known_no"
    )
    labelled = labelled.selectExpr(
        "*", f"known_no % {holdout_interval} = 0 AS held_out"
    )
    dataset = labelled.unionByName(unlabelled.selectExpr("*", "false AS held_out"))
    training = labelled.filter("NOT held_out")
    if training.isEmpty():
        return dataset.selectExpr(
            "device", "held_out", "string(NULL) AS predicted_role"
        )

    stages = [
        StringIndexer(
            inputCol="device_role", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="habits", outputCol="features", numFeatures=2 * _FEATURE_BUCKETS
        ),
        NaiveBayes(smoothing=0.01),
    ]
    model = Pipeline(stages=stages).fit(training)
    roles = model.stages[0].labels
    to_role = IndexToString(
        inputCol="prediction", outputCol="predicted_role", labels=roles
    )
    predictions = to_role.transform(model.transform(dataset.drop("device_role")))
    return predictions.select("device", "held_out", "predicted_role")


def _build_hashed_features(flows: DataFrame) -> DataFrame:
    """Build a bag of features per source device: services used, flow sizes and services offered.

    Features are hashed into a fixed number of buckets and repeated by their log-scaled count,
    which bounds the array size even for the busiest device.
    """
    size_bucket = "floor(log2(greatest(src_packets, 0) + 1D) / 2)"
    feature_hashes = flows.selectExpr(
        f"""stack(3, src_device, true, hash('uses', protocol, dst_port),
                     src_device, true, hash('sends', dst_port, {size_bucket}),
                     dst_device, false, hash('offers', protocol, dst_port))
            AS (device, sends, code)"""
    )
    feature_bag = "flatten(collect_list(array_repeat(habit, int(log2(seen)) + 1)))"
    return (
        feature_hashes.filter(not_null("device"))
        .groupBy("device", *aliased_exprs(habit=f"pmod(code, {_FEATURE_BUCKETS})"))
        .agg(*aliased_exprs(seen="count(*)", sends="bool_or(sends)"))
        .groupBy("device")
        .agg(*aliased_exprs(habits=feature_bag, sends="bool_or(sends)"))
        .filter("sends")
        .drop("sends")
    )
