"""Read and write the plain Parquet tables used for analysis input and batch job output.

A job writes a named table *inside* its output folder, so a rerun overwrites that table without
affecting anything else in the folder.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from flowscope.functions.columns import nested_literal
from flowscope.schema import FLOW_SCHEMA, TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder of files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_table(spark, folder, name) for name in names]


def read_flows(spark: SparkSession, path: str) -> DataFrame:
    """Read stored flows from a Parquet file or folder."""
    return spark.read.schema(FLOW_SCHEMA).parquet(path)


def constant_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame of settings or control values without using Python workers."""
    return spark.range(0, 1, 1, 1).select(
        inline(nested_literal(rows, f"ARRAY<STRUCT<{schema}>>"))
    )


def replace_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table ``<folder>/<name>`` with ``df`` and read it back."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(
    df: DataFrame, folder: str, name: str, partition_column: str
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table."""
    path = f"{folder}/{name}"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)
