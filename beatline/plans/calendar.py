"""Counts over the calendar: months, years, days, weekdays and delays.

All of them group the incident rows (repeats count) by keys derived from the
parsed occurrence date. Grouping keys are low-cardinality, so each aggregate
runs as a map-side partial count followed by a small shuffle; the windows that
follow run over the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.functions import is_firearm, is_located, is_valid_hhmm
from beatline.operators import sort_small_result, top_n_per_group
from beatline.plans import inputs
from beatline.plans.sql_parts import INCIDENTS_ALL, duck_date, duck_firearm, duck_located, duck_valid_hhmm



def _year():
    return F.year("date_occ").alias("year")


def _month():
    return F.month("date_occ").alias("month")


def _count():
    return F.count(F.lit(1)).alias("incident_count")


# --- busiest months ---------------------------------------------------------------


def rank_months(incidents: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` months with most rows in each occurrence year.

    Ties go to the earlier month; a NULL date forms its own (NULL) year.
    """
    counted = incidents.groupBy(_year(), _month()).agg(_count())
    ranked = top_n_per_group(
        counted, ["year"], [F.col("incident_count").desc(), F.col("month").asc()], n, "month_rank"
    )
    return sort_small_result(ranked, F.col("year").asc(), F.col("incident_count").desc(), F.col("month").asc())


def top_months_per_year(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The three months with most incidents in each occurrence year, ranked."""
    return rank_months(inputs.incidents(spark, base), n)


TOP_MONTHS_PER_YEAR_SQL = f"""
WITH m AS (
  SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, count(*) AS incident_count
  FROM (SELECT {duck_date('date_occ')} AS d FROM {INCIDENTS_ALL}) GROUP BY 1, 2)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY incident_count DESC, month) AS INT) AS month_rank
  FROM m) WHERE month_rank <= 3
ORDER BY year NULLS FIRST, incident_count DESC, month
"""


def monthly_counts(incidents: DataFrame) -> DataFrame:
    """Row count per occurrence (year, month); NULL dates form one row."""
    return sort_small_result(incidents.groupBy(_year(), _month()).agg(_count()), "year", "month")


def monthly_incident_counts(spark: SparkSession, base: str) -> DataFrame:
    """Incident count for every occurrence year and month."""
    return monthly_counts(inputs.incidents(spark, base))


MONTHLY_INCIDENT_COUNTS_SQL = f"""
SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, count(*) AS incident_count
FROM (SELECT {duck_date('date_occ')} AS d FROM {INCIDENTS_ALL}) GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""


# --- per area -------------------------------------------------------------------------


def area_year_counts(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy("area", _year()).agg(_count())


def incidents_by_area_year(spark: SparkSession, base: str) -> DataFrame:
    """Incident count per area and occurrence year."""
    return area_year_counts(inputs.incidents(spark, base))


INCIDENTS_BY_AREA_YEAR_SQL = f"""
SELECT area, CAST(year(d) AS INT) AS year, count(*) AS incident_count
FROM (SELECT area, {duck_date('date_occ')} AS d FROM {INCIDENTS_ALL}) GROUP BY 1, 2
"""


def area_month_counts(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy("area", _year(), _month()).agg(_count())


def monthly_counts_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Incident count per area, occurrence year and month."""
    return area_month_counts(inputs.incidents(spark, base))


MONTHLY_COUNTS_BY_AREA_SQL = f"""
SELECT area, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, count(*) AS incident_count
FROM (SELECT area, {duck_date('date_occ')} AS d FROM {INCIDENTS_ALL}) GROUP BY 1, 2, 3
"""


def year_over_year(incidents: DataFrame) -> DataFrame:
    """Each area's yearly count next to the previous calendar year's (0 if none)."""
    counted = incidents.where(F.col("date_occ").isNotNull()).groupBy("area", _year()).agg(_count())
    w = Window.partitionBy("area").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("incident_count").over(w))
    out = counted.withColumn("prev_year_count", F.coalesce(prev, F.lit(0)).cast("bigint"))
    return out.withColumn(
        "change_pct",
        F.when(
            F.col("prev_year_count") != 0,
            F.lit(100.0) * (F.col("incident_count") - F.col("prev_year_count")) / F.col("prev_year_count"),
        ),
    )


def yearly_change_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Each area's yearly count, the previous year's, and the percentage change."""
    return year_over_year(inputs.incidents(spark, base))


YEARLY_CHANGE_BY_AREA_SQL = f"""
WITH c AS (
  SELECT area, CAST(year(d) AS INT) AS year, count(*) AS incident_count
  FROM (SELECT area, {duck_date('date_occ')} AS d FROM {INCIDENTS_ALL}) WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT c.area, c.year, c.incident_count, coalesce(p.incident_count, 0) AS prev_year_count,
       CASE WHEN coalesce(p.incident_count, 0) <> 0
            THEN 100.0 * (c.incident_count - p.incident_count) / p.incident_count END AS change_pct
FROM c LEFT JOIN c p ON p.area = c.area AND p.year = c.year - 1
"""


def daily_area_counts(incidents: DataFrame, fill_days: bool = True) -> DataFrame:
    """Rows per (area, day); with ``fill_days`` every day between an area's
    first and last date appears, with 0 where it had none.

    The day spine grows with the date range times the areas, not with rows.
    """
    daily = (
        incidents.where(F.col("date_occ").isNotNull())
        .groupBy("area", F.col("date_occ").alias("day"))
        .agg(F.count(F.lit(1)).alias("day_count"))
    )
    if not fill_days:
        return daily
    # Every row brings along the days without incidents up to the next row.
    following = F.date_sub(F.lead("day").over(Window.partitionBy("area").orderBy("day")), 1)
    spread = daily.withColumn("_until", F.coalesce(following, "day"))
    days = spread.select("area", F.col("day").alias("_own"), F.explode(F.sequence("day", "_until")).alias("day"), "day_count")
    count = F.when(F.col("day") == F.col("_own"), F.col("day_count")).otherwise(0).cast("bigint")
    return days.select("area", "day", count.alias("day_count"))


def rolling_day_counts(incidents: DataFrame, days: int = 28) -> DataFrame:
    """Per area and day, rows on the day and in the ``days`` days ending on it."""
    filled = daily_area_counts(incidents)
    w = Window.partitionBy("area").orderBy("day").rowsBetween(-(days - 1), 0)
    return filled.withColumn("rolling_count", F.sum("day_count").over(w).cast("bigint"))


def rolling_28_day_counts_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Per area and calendar day, the day's count and the count over 28 days."""
    return rolling_day_counts(inputs.incidents(spark, base), 28)


ROLLING_28_DAY_COUNTS_BY_AREA_SQL = f"""
WITH r AS (SELECT area, {duck_date('date_occ')} AS day FROM {INCIDENTS_ALL}),
d AS (SELECT area, day, count(*) AS day_count FROM r WHERE day IS NOT NULL GROUP BY 1, 2),
b AS (SELECT area, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
s AS (SELECT area, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT s.area, s.day, coalesce(d.day_count, 0) AS day_count,
       (SELECT coalesce(sum(d2.day_count), 0) FROM d d2
         WHERE d2.area = s.area AND d2.day BETWEEN s.day - 27 AND s.day) AS rolling_count
FROM s LEFT JOIN d ON d.area = s.area AND d.day = s.day
"""


def weekday_hours(incidents: DataFrame) -> DataFrame:
    """Rows per (ISO weekday 1=Monday..7=Sunday, hour) for valid dates and times."""
    usable = incidents.where(F.col("date_occ").isNotNull() & is_valid_hhmm("time_occ"))
    return usable.groupBy(
        (F.weekday("date_occ") + 1).alias("weekday"),
        F.floor(F.col("time_occ").try_cast("int") / 100).cast("int").alias("hour"),
    ).agg(_count())


def weekday_hour_counts(spark: SparkSession, base: str) -> DataFrame:
    """Incident counts by ISO weekday and hour of a valid occurrence time."""
    return weekday_hours(inputs.incidents(spark, base))


WEEKDAY_HOUR_COUNTS_SQL = f"""
SELECT CAST(isodow(d) AS INT) AS weekday, CAST(TRY_CAST(time_occ AS INT) // 100 AS INT) AS hour,
       count(*) AS incident_count
FROM (SELECT {duck_date('date_occ')} AS d, time_occ FROM {INCIDENTS_ALL})
WHERE d IS NOT NULL AND {duck_valid_hhmm('time_occ')} GROUP BY 1, 2
"""


def report_delays(incidents: DataFrame, late_days: int = 30) -> DataFrame:
    """Per area: rows with both dates, mean and max delay in days, late share."""
    usable = incidents.where(F.col("date_occ").isNotNull() & F.col("date_rptd").isNotNull())
    delay = F.datediff("date_rptd", "date_occ")
    return usable.groupBy("area").agg(
        _count(),
        F.avg(delay).alias("avg_delay_days"),
        F.max(delay).alias("max_delay_days"),
        F.avg((delay > late_days).cast("double")).alias("late_share"),
    )


def reporting_delay_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Per area, mean and largest report delay in days and the share over 30 days."""
    return report_delays(inputs.incidents(spark, base))


REPORTING_DELAY_BY_AREA_SQL = f"""
SELECT area, count(*) AS incident_count, avg(dd) AS avg_delay_days, CAST(max(dd) AS INT) AS max_delay_days,
       avg(CASE WHEN dd > 30 THEN 1.0 ELSE 0.0 END) AS late_share
FROM (SELECT area, date_diff('day', {duck_date('date_occ')}, {duck_date('date_rptd')}) AS dd FROM {INCIDENTS_ALL})
WHERE dd IS NOT NULL GROUP BY 1
"""


def status_year_counts(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy(_year(), "status").agg(_count())


def status_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Incident counts by case status and occurrence year."""
    return status_year_counts(inputs.incidents(spark, base))


STATUS_BY_YEAR_SQL = f"""
SELECT CAST(year({duck_date('date_occ')}) AS INT) AS year, status, count(*) AS incident_count
FROM {INCIDENTS_ALL} GROUP BY 1, 2
"""


def firearm_shares(incidents: DataFrame) -> DataFrame:
    """Per (area, year): all rows, firearm rows and their share."""
    dated = incidents.where(F.col("date_occ").isNotNull())
    fire = is_firearm("weapon_used_cd").cast("long")
    return (
        dated.groupBy("area", _year())
        .agg(F.count(F.lit(1)).alias("total_count"), F.sum(fire).alias("firearm_count"))
        .withColumn("firearm_share", F.col("firearm_count") / F.col("total_count"))
    )


def firearm_incidents_by_area_year(spark: SparkSession, base: str) -> DataFrame:
    """Per area and year, all incidents, firearm incidents and their share."""
    return firearm_shares(inputs.incidents(spark, base))


FIREARM_INCIDENTS_BY_AREA_YEAR_SQL = f"""
SELECT area, CAST(year(d) AS INT) AS year, count(*) AS total_count,
       CAST(sum(CASE WHEN f THEN 1 ELSE 0 END) AS BIGINT) AS firearm_count,
       sum(CASE WHEN f THEN 1 ELSE 0 END) / count(*) AS firearm_share
FROM (SELECT area, {duck_date('date_occ')} AS d, {duck_firearm()} AS f FROM {INCIDENTS_ALL})
WHERE d IS NOT NULL GROUP BY 1, 2
"""


# --- grid cells ---------------------------------------------------------------------------


def grid_cell(c: str) -> F.Column:
    """0.01-degree cell index of a coordinate: floor(round(x * 10000) / 100)."""
    return F.floor(F.round(F.col(c) * 10000) / 100).cast("int")


def grid_density(incidents: DataFrame) -> DataFrame:
    located = incidents.where(is_located())
    return located.groupBy(
        grid_cell("lat").alias("cell_lat"), grid_cell("lon").alias("cell_lon"), _year()
    ).agg(_count())


def grid_cell_density(spark: SparkSession, base: str) -> DataFrame:
    """Located incidents per 0.01-degree cell and occurrence year."""
    return grid_density(inputs.incidents(spark, base))


GRID_CELL_DENSITY_SQL = f"""
SELECT CAST(floor(round(lat * 10000) / 100) AS INT) AS cell_lat,
       CAST(floor(round(lon * 10000) / 100) AS INT) AS cell_lon,
       CAST(year({duck_date('date_occ')}) AS INT) AS year, count(*) AS incident_count
FROM {INCIDENTS_ALL} WHERE {duck_located()} GROUP BY 1, 2, 3
"""

