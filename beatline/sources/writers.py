"""Writing cleaned tables as Parquet in the shared folder.

Writes are whole-table overwrites or dynamic partition overwrites, so running
a job again with the same input leaves the same table. Partitioned writes go
through a ``REBALANCE`` on the partition columns: adaptive execution splits a
hot partition value over several tasks and files and merges small ones,
instead of sending each value to a single task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str) -> str:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Write ``df`` partitioned by ``partition_by``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite)."""
    balanced = df.hint("rebalance", *partition_by)
    (
        balanced.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


def read_written(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read back a table written by this module, optionally with a fixed schema
    (partition columns included), so partition types are not re-inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or one without rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
