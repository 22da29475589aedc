"""Daily counts with late reports, kept by a streaming job.

A row is late when it is reported more than ``late_days`` after it occurred.
Every micro-batch:

* counts its rows per occurrence date, on time and late;
* adds them to the daily table and writes the new version;
* advances ``closed_through``: the latest report date seen minus ``late_days``.

A day up to ``closed_through`` is closed: its on-time count never changes again.
On-time rows that still arrive for it, in an extract that was delivered out of
order, are counted beside it. They and all late rows are corrections, written
to a log with one partition per batch; no row is dropped.

The daily table alternates between two version folders; version ``k`` is
built only from version ``k - 1`` and batch ``k``, so a batch replayed after a
failure rewrites the same version and nothing is counted twice. A pointer
table records the last two finished batches. State is one row per day, however
many rows stream through.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.functions import parse_report_date
from beatline.sources.writers import read_or_empty

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("occ_date", T.DateType()),
        T.StructField("on_time_count", T.LongType()),
        T.StructField("late_count", T.LongType()),
        T.StructField("reopened_count", T.LongType()),  # on-time rows that came after closing
    ]
)

# Finished batches and the latest day that each of them closed.
_POINTER_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("closed_through", T.DateType())]
)


def _slot(root: str, batch_id: int) -> str:
    return f"{root}/daily/slot={batch_id % 2}"


def dated_rows(rows: DataFrame, late_days: int = 30) -> DataFrame:
    """Rows with both dates readable, as (occ_date, rptd, late)."""
    occ, rptd = parse_report_date("date_occ"), parse_report_date("date_rptd")
    dated = rows.select(occ.alias("occ_date"), rptd.alias("rptd")).where(
        F.col("occ_date").isNotNull() & F.col("rptd").isNotNull()
    )
    return dated.withColumn("late", F.datediff("rptd", "occ_date") > late_days)


def _pointers(spark: SparkSession, root: str) -> list:
    """The finished batches on record, latest first (two at most)."""
    return sorted(read_or_empty(spark, f"{root}/pointer", _POINTER_SCHEMA).collect(), reverse=True)


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, late_days: int = 30) -> None:
    """Fold one micro-batch of raw incident rows into the daily table."""
    before = next((p for p in _pointers(spark, root) if p.batch_id < batch_id), None)
    closed = before.closed_through if before else None
    on_time = F.count_if(~F.col("late"))
    is_closed = F.coalesce(F.col("occ_date") <= F.lit(closed).cast("date"), F.lit(False))
    # The batch is read once; what follows works on one row per day.
    (
        dated_rows(batch, late_days)
        .groupBy("occ_date")
        .agg(
            F.when(is_closed, 0).otherwise(on_time).cast("long").alias("on_time_count"),
            F.count_if("late").alias("late_count"),
            F.when(is_closed, on_time).otherwise(0).cast("long").alias("reopened_count"),
            F.max("rptd").alias("last_rptd"),
        )
        .write.mode("overwrite")
        .parquet(f"{root}/batch")
    )
    counts = spark.read.parquet(f"{root}/batch")
    previous = (
        read_or_empty(spark, _slot(root, before.batch_id), DAILY_SCHEMA)
        if before
        else spark.createDataFrame([], DAILY_SCHEMA)
    )
    names = [f.name for f in DAILY_SCHEMA.fields[1:]]
    merged = previous.unionByName(counts.drop("last_rptd")).groupBy("occ_date").agg(*[F.sum(n).alias(n) for n in names])
    merged.write.mode("overwrite").parquet(_slot(root, batch_id))
    corrections = counts.where("late_count + reopened_count > 0").select(
        "occ_date", F.col("late_count").alias("late_delta"), F.col("reopened_count").alias("on_time_delta"),
        F.lit(batch_id).alias("batch_id"),
    )
    (
        corrections.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(f"{root}/corrections")
    )
    seen = counts.agg(F.max("last_rptd")).first()[0]
    days = [d for d in (closed, seen - datetime.timedelta(days=late_days) if seen else None) if d is not None]
    finished = [(batch_id, max(days, default=None)), *([tuple(before)] if before else [])]
    spark.createDataFrame(finished, _POINTER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{root}/pointer")


def closed_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily table as kept: on-time counts as they were closed, and corrections."""
    pointers = _pointers(spark, root)
    if not pointers:
        return spark.createDataFrame([], DAILY_SCHEMA)
    return read_or_empty(spark, _slot(root, pointers[0].batch_id), DAILY_SCHEMA)


def current_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals as of the last finished batch, corrections included."""
    return closed_daily(spark, root).select(
        "occ_date", (F.col("on_time_count") + F.col("reopened_count")).alias("on_time_count"), "late_count"
    )


def run_lateness_stream(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str, late_days: int = 30) -> DataFrame:
    def fold(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, root, late_days)

    query = (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_daily(spark, root)
