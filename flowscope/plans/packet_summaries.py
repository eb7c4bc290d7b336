"""Compact daily sketches for estimating a device's packets without reading historical flows."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators.sketches import CountMinSketch
from flowscope.sources.tables import read_flows, replace_partitions

SUMMARIES = "summaries"

# Daily sketches can only be merged if they have the same width and depth.
_SKETCH = CountMinSketch()
_SUMMARY_SCHEMA = "cell BIGINT, packets BIGINT, flow_date DATE"


def store_packet_summaries(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write one Count-Min sketch per UTC date in the flows, overwriting only those partitions."""
    summaries = _SKETCH.summarise_days(read_flows(spark, input_path))
    summaries_by_date = summaries.repartition("flow_date")  # One output file per date.
    return replace_partitions(summaries_by_date, output_path, SUMMARIES, "flow_date")


def estimate_device_packets(devices: DataFrame, output_path: str) -> DataFrame:
    """Estimate each device's packets over all stored days, using only the sketches."""
    reader = devices.sparkSession.read.schema(_SUMMARY_SCHEMA)
    return _SKETCH.estimate(reader.parquet(f"{output_path}/{SUMMARIES}"), devices)
