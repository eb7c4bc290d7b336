"""The site-to-site traffic matrix and the required capacity of each link."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators.site_links import link_capacity, link_loads, site_transfers
from flowscope.sources.scratch import checkpoint
from flowscope.sources.tables import read_tables, replace_table


def publish_link_capacity(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write the five-minute ``link_loads`` between sites and their ``link_capacity``.

    ``input_path`` is a folder with the tables ``flows`` and ``devices``. A rerun overwrites both
    outputs. Returns the ``link_capacity`` table.
    """
    transfers = checkpoint(
        site_transfers(*read_tables(spark, input_path, "flows", "devices"))
    )
    loads = replace_table(link_loads(transfers), output_path, "link_loads")
    return replace_table(link_capacity(transfers, loads), output_path, "link_capacity")
