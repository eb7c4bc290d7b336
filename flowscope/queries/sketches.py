"""Approximate aggregations using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators import sketches
from flowscope.plans.packet_summaries import (
    estimate_device_packets,
    store_packet_summaries,
)
from flowscope.sources.scratch import make_scratch_folder
from flowscope.sources.tables import read_table, table_path


def approx_device_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily sketches and use them to estimate packets for each device in the inventory."""
    output_path = make_scratch_folder(spark, "packet-summaries")
    store_packet_summaries(spark, table_path(folder, "flows"), output_path)
    return estimate_device_packets(read_table(spark, folder, "devices"), output_path)


def approx_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct active devices per hour and over the trailing 24 hours."""
    return sketches.approx_active_devices(read_table(spark, folder, "flows"))


def approx_device_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct peers each device contacts."""
    return sketches.approx_device_peers(read_table(spark, folder, "flows"))


def approx_flow_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate flow size quantiles per protocol, for setting sampling and alert thresholds."""
    return sketches.approx_flow_size_quantiles(read_table(spark, folder, "flows"))
