"""Train a classifier on analyst labels to prioritize potentially hostile flows for review."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowscope.functions.columns import double_literal, aliased_exprs, not_null
from flowscope.functions.parsing import parse_strict_int
from flowscope.operators.joins import join_lookup, estimate_fixed_width_bytes
from flowscope.operators.ranks import ExactRanks
from flowscope.session import estimate_partition_count
from flowscope.sources.scratch import checkpoint

# Model features. Device names and timestamps are excluded because they would not generalize to
# future incidents.
_FEATURE_EXPRS = (
    "duration",
    "protocol",
    parse_strict_int("trim(LEADING 'p' FROM dst_port)"),
    "startswith(src_port, 'p')",
    "src_packets",
    "dst_packets",
    "src_bytes",
    "dst_bytes",
    "try_divide(src_bytes, src_packets)",
    "try_divide(dst_bytes, dst_packets)",
    "try_divide(dst_packets, src_packets)",
    "src_packets / greatest(duration, 1)",
)


def classify_hostile_flows(
    flows: DataFrame, labels: DataFrame, holdout_divisor: int = 5, seed: int = 42
) -> DataFrame:
    """Score every flow from 0 to 1 with a random forest; higher means more likely hostile.

    A flow is hostile if any of its labels is. The latest ``1 / holdout_divisor`` of the labelled
    flows is marked ``held_out`` and excluded from training, for evaluation on later traffic.
    """
    feature_sql = ", ".join(f"coalesce(double({expr}), -1D)" for expr in _FEATURE_EXPRS)
    flow_features = flows.selectExpr("flow_id", f"array({feature_sql}) AS measures")
    valid_labels = labels.filter(not_null("is_hostile"))
    flow_labels = valid_labels.groupBy("flow_id").agg(
        *aliased_exprs(label="double(bool_or(is_hostile))")
    )
    labelled = checkpoint(join_lookup(flow_features, flow_labels, "flow_id"))
    ranks = ExactRanks(labelled, "flow_id")
    max_train_id = (
        ranks.value_at(ranks.count - ranks.count // holdout_divisor)
        if ranks.count
        else 0
    )

    held_out = labelled.filter(f"flow_id > {max_train_id}").selectExpr(
        "flow_id", "true AS held_out"
    )
    scored = _fit_and_score(
        labelled.filter(f"flow_id <= {max_train_id}"), flow_features, seed
    )
    flagged = join_lookup(
        scored,
        held_out,
        "flow_id",
        "left",
        estimate_fixed_width_bytes(held_out, ranks.count),
    )
    return flagged.selectExpr("flow_id", "held_out IS NOT NULL AS held_out", "score")


def _fit_and_score(
    training: DataFrame, flow_features: DataFrame, seed: int
) -> DataFrame:
    row_count, positive_rate = training.selectExpr(
        "count(*)", "coalesce(avg(label), 0)"
    ).first()
    if positive_rate in (0, 1):
        return flow_features.selectExpr(
            "flow_id", f"{double_literal(positive_rate)} AS score"
        )

    # Bootstrap sampling depends on row position, so fix partitioning and order for reproducibility.
    partitioned = training.repartition(
        estimate_partition_count(training.sparkSession, row_count), "flow_id"
    )
    sorted_training = checkpoint(partitioned.sortWithinPartitions("flow_id"))
    features = array_to_vector(col("measures")).alias("features")
    forest = RandomForestClassifier(
        numTrees=20, maxDepth=8, minInstancesPerNode=2, seed=seed
    )
    model = forest.fit(sorted_training.select("label", features))
    scored = model.transform(flow_features.select("flow_id", features))
    return scored.select(
        "flow_id", vector_to_array(col("probability"))[1].alias("score")
    )
