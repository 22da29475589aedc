"""The streaming analyses, each a function of ``(spark, tables_dir)``.

Outputs and checkpoints live under the shared folder (``beatline.session``)
in locations specific to the source folder, so running a job again resumes
its stream instead of starting over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.functions import parse_report_date, part_of_day
from beatline.plans.day_parts import STREET
from beatline.plans.sql_parts import INCIDENTS_ALL, duck_date
from beatline.session import shared_path
from beatline.streaming.bursts import run_burst_stream
from beatline.streaming.ingest import incident_stream, ingest_incidents
from beatline.streaming.lateness import run_lateness_stream
from beatline.streaming.running import run_snapshot_query


# Part of every stream's table and checkpoint location. Raise it when a query's
# state layout changes, so a new version starts fresh state instead of failing
# to restore the old one.
STATE_VERSION = 3


def _place(spark: SparkSession, base: str, name: str) -> tuple[str, str]:
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    root = shared_path(spark, "streams", f"v{STATE_VERSION}", f"{name}-{tag}")
    return f"{root}/table", f"{root}/checkpoint"


def incremental_incident_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Append arriving extract rows to the incident table, exactly once."""
    table, checkpoint = _place(spark, base, "incidents")
    return ingest_incidents(spark, base, table, checkpoint)


# --- running counts ---------------------------------------------------------------------


def street_part_of_day_counts(stream: DataFrame) -> DataFrame:
    street = stream.where(F.col("premis_desc") == STREET)
    return street.groupBy(part_of_day("time_occ").alias("part_of_day")).agg(F.count(F.lit(1)).alias("incident_count"))


def street_part_of_day_stream(spark: SparkSession, base: str) -> DataFrame:
    """Street incident counts by part of day, kept current as rows arrive."""
    table, checkpoint = _place(spark, base, "street_part_of_day")
    agg = street_part_of_day_counts(incident_stream(spark, base))
    return run_snapshot_query(spark, agg, table, checkpoint)


def month_counts(stream: DataFrame) -> DataFrame:
    occ = parse_report_date("date_occ")
    return stream.groupBy(F.year(occ).alias("year"), F.month(occ).alias("month")).agg(
        F.count(F.lit(1)).alias("incident_count")
    )


def monthly_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per-month counts; a late row updates its own month, none is dropped."""
    table, checkpoint = _place(spark, base, "monthly_counts")
    return run_snapshot_query(spark, month_counts(incident_stream(spark, base)), table, checkpoint)


def daily_counts_with_lateness(spark: SparkSession, base: str) -> DataFrame:
    """Daily on-time and late counts; on-time counts close 30 days after the
    day in report time, late rows arrive as corrections (see ``lateness``)."""
    table, checkpoint = _place(spark, base, "daily_lateness")
    return run_lateness_stream(spark, incident_stream(spark, base), table, checkpoint, 30)


# --- bursts ------------------------------------------------------------------------------------


def location_bursts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Bursts of three or more incidents at one coordinate, each within an hour
    of the previous one, kept current as rows stream in (see ``bursts``)."""
    table, checkpoint = _place(spark, base, "location_bursts")
    return run_burst_stream(spark, incident_stream(spark, base), table, checkpoint)


# --- alerts -----------------------------------------------------------------------------------


def area_day_counts(stream: DataFrame) -> DataFrame:
    occ = parse_report_date("date_occ")
    return (
        stream.where(occ.isNotNull())
        .groupBy("area", occ.alias("day"))
        .agg(F.count(F.lit(1)).alias("day_count"))
    )


def alerts_from_counts(counts: DataFrame, min_count: int = 10, factor: float = 2.0, days: int = 28) -> DataFrame:
    """Days whose count is at least ``min_count`` and above ``factor`` times the
    mean of the ``days`` days before it (days without rows count as 0).

    Only days at least ``days`` after the area's first day are considered. The
    trailing mean is a range window over day numbers, so missing days need no
    filling: their zeros only enter through the fixed divisor.
    """
    day_no = F.datediff("day", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("area").orderBy(day_no).rangeBetween(-days, -1)
    first = F.min("day").over(Window.partitionBy("area"))
    scored = counts.withColumns(
        {
            "trailing_mean": F.coalesce(F.sum("day_count").over(w), F.lit(0)) / F.lit(float(days)),
            "_first": first,
        }
    )
    assessed = scored.where(F.datediff("day", "_first") >= days)
    return assessed.where(
        (F.col("day_count") >= min_count) & (F.col("day_count") > factor * F.col("trailing_mean"))
    ).select("area", "day", F.col("day_count").cast("bigint").alias("day_count"), "trailing_mean")


def area_alert_stream(spark: SparkSession, base: str) -> DataFrame:
    """Alert days per area, revised whenever late rows change a day's count."""
    table, checkpoint = _place(spark, base, "area_day_counts")
    alerts_path = table.rsplit("/", 1)[0] + "/alerts"

    def refresh_alerts(snapshot: DataFrame, batch_id: int) -> None:
        alerts_from_counts(snapshot).write.mode("overwrite").parquet(alerts_path)

    counts = run_snapshot_query(spark, area_day_counts(incident_stream(spark, base)), table, checkpoint, refresh_alerts)
    return alerts_from_counts(counts)


DAILY_COUNTS_WITH_LATENESS_SQL = f"""
SELECT occ AS occ_date, sum(CASE WHEN date_diff('day', occ, rptd) > 30 THEN 0 ELSE 1 END) AS on_time_count,
       sum(CASE WHEN date_diff('day', occ, rptd) > 30 THEN 1 ELSE 0 END) AS late_count
FROM (SELECT {duck_date('date_occ')} AS occ, {duck_date('date_rptd')} AS rptd FROM {INCIDENTS_ALL})
WHERE occ IS NOT NULL AND rptd IS NOT NULL GROUP BY 1
"""

AREA_ALERT_STREAM_SQL = f"""
WITH c AS (SELECT area, day, count(*) AS day_count
           FROM (SELECT area, {duck_date('date_occ')} AS day FROM {INCIDENTS_ALL}) WHERE day IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, coalesce(sum(day_count) OVER (PARTITION BY area ORDER BY day
                RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) / 28.0 AS trailing_mean,
             min(day) OVER (PARTITION BY area) AS first_day FROM c)
SELECT area, day, day_count, trailing_mean FROM s
WHERE date_diff('day', first_day, day) >= 28 AND day_count >= 10 AND day_count > 2 * trailing_mean
"""
