"""Bursts at one coordinate, kept current while incidents stream in.

Every micro-batch is reduced to the moments that it adds: a place, a minute and how
many incidents happened there and then. It writes them to a folder of its own, so a
batch that is replayed after a failure replaces itself, and storage grows with the
moments and not with the number of batches. Bursts are runs of moments, so an incident that
arrives late joins, or connects, the bursts it belongs to, however old they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.operators.bursts import bursts
from beatline.plans.places import timed_events
from beatline.sources.tables import clean_incidents
from beatline.sources.writers import read_or_empty

_MOMENTS = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("_sec", T.LongType()),
        T.StructField("_ts", T.TimestampNTZType()),
        T.StructField("n", T.LongType()),
    ]
)


def store_moments(batch: DataFrame, batch_id: int, root: str) -> None:
    """Write the moments of one micro-batch of raw incident rows."""
    moments = timed_events(clean_incidents(batch)).groupBy("lat", "lon", "_sec", "_ts").agg(F.count(F.lit(1)).alias("n"))
    moments.write.mode("overwrite").parquet(f"{root}/moments/batch_id={batch_id}")


def current_bursts(spark: SparkSession, root: str, gap_minutes: int = 60, min_events: int = 3) -> DataFrame:
    """Bursts among all moments stored so far."""
    moments = read_or_empty(spark, f"{root}/moments", _MOMENTS)
    found = bursts(moments, ["lat", "lon"], "_sec", "_ts", gap_minutes * 60, min_events, count_col="n")
    return found.select("lat", "lon", "burst_start", "burst_end", "incident_count")


def run_burst_stream(
    spark: SparkSession, stream: DataFrame, root: str, checkpoint: str, gap_minutes: int = 60, min_events: int = 3
) -> DataFrame:
    """Store the moments of all available input and return the bursts."""

    def store(batch: DataFrame, batch_id: int) -> None:
        store_moments(batch, batch_id, root)

    query = (
        stream.writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_bursts(spark, root, gap_minutes, min_events)
