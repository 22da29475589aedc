"""Bursts: runs of events at one place with no gap above a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bursts(
    events: DataFrame,
    keys: list[str],
    seconds_col: str,
    time_col: str,
    gap_seconds: int = 3600,
    min_events: int = 3,
    count_col: str | None = None,
) -> DataFrame:
    """Split each key's events, ordered by time, wherever the gap exceeds
    ``gap_seconds``; keep bursts with at least ``min_events`` events.

    Events are first collapsed to one row per (key, time) with a count, so a
    busy place holds at most one row per distinct time before the ordered
    window runs; equal times always share a burst. With ``count_col``, a row
    stands for that many events.
    """
    n = F.count(F.lit(1)) if count_col is None else F.sum(count_col)
    per_time = events.groupBy(*keys, seconds_col, time_col).agg(n.alias("_n"))
    w = Window.partitionBy(*keys).orderBy(seconds_col)
    gap = F.col(seconds_col) - F.lag(seconds_col).over(w)
    starts = per_time.withColumn("_new", F.when(gap.isNull() | (gap > gap_seconds), 1).otherwise(0))
    numbered = starts.withColumn("_burst", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    out = numbered.groupBy(*keys, "_burst").agg(
        F.min(time_col).alias("burst_start"), F.max(time_col).alias("burst_end"), F.sum("_n").alias("incident_count")
    )
    return out.where(F.col("incident_count") >= min_events).drop("_burst")
