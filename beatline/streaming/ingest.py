"""Incremental ingest of incident extract files into the incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatline.schemas import CLEAN_INCIDENT_SCHEMA, RAW_INCIDENT_SCHEMA
from beatline.sources.tables import clean_incidents

# File-name pattern of the incident extracts within a folder.
EXTRACT_PATTERN = "incidents_20*s.parquet"


def incident_stream(
    spark: SparkSession, folder: str, pattern: str = EXTRACT_PATTERN, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Incident extracts arriving in ``folder``, as a stream of raw rows.

    ``pattern`` names the extracts; each is a file or a folder of part files.
    """
    reader = spark.readStream.schema(RAW_INCIDENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def ingest_incidents(
    spark: SparkSession,
    folder: str,
    table_path: str,
    checkpoint: str,
    pattern: str = EXTRACT_PATTERN,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every newly arrived row, dates parsed, to the table at ``table_path``.

    The Parquet file sink commits each micro-batch in its metadata log together
    with the checkpointed source offsets, so a restart replays nothing that was
    committed and loses nothing that was not. Returns the table read back
    through that log (only committed files).
    """
    rows = clean_incidents(incident_stream(spark, folder, pattern, max_files_per_trigger))
    query = (
        rows.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(CLEAN_INCIDENT_SCHEMA).parquet(table_path)
