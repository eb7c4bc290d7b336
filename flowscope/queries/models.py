"""Models fitted to the stored traffic."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.models import behaviour, forecast, hostile_flows, roles
from flowscope.sources.tables import read_table, read_tables


def device_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Build five traffic behaviour clusters as peer groups for devices with no known role."""
    return behaviour.cluster_devices(read_table(spark, folder, "flows"))


def device_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a multivariate anomaly score for each device from its flows, peers and packets."""
    return behaviour.score_device_anomalies(read_table(spark, folder, "flows"))


def device_role_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the role of each source device in the inventory from its traffic."""
    return roles.classify_device_roles(*read_tables(spark, folder, "flows", "devices"))


def hostile_flow_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score every flow with a hostile-flow classifier trained on analyst labels."""
    flows, labels = read_tables(spark, folder, "flows", "flow_labels")
    return hostile_flows.classify_hostile_flows(flows, labels)


def hourly_flow_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and forecast hourly flow counts per site for the latest full day."""
    return forecast.forecast_hourly_flows(
        *read_tables(spark, folder, "flows", "devices")
    )
