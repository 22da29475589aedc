"""Where incidents cluster: dense grid regions and bursts at one address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions import hhmm_minutes, is_located
from beatline.operators.bursts import bursts
from beatline.operators.regions import grid_regions
from beatline.plans import inputs
from beatline.plans.calendar import grid_cell
from beatline.plans.sql_parts import INCIDENTS_ALL, duck_date, duck_located, duck_valid_hhmm


def dense_cells(incidents: DataFrame, factor: float = 2.0) -> DataFrame:
    """0.01-degree cells holding at least ``factor`` times the mean count of
    the cells that hold any located rows."""
    counts = incidents.where(is_located()).groupBy(
        grid_cell("lat").alias("cell_lat"), grid_cell("lon").alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("incident_count"))
    mean = counts.agg(F.avg("incident_count").alias("_mean"))
    return counts.crossJoin(F.broadcast(mean)).where(F.col("incident_count") >= factor * F.col("_mean")).drop("_mean")


def hotspot_regions(spark: SparkSession, base: str) -> DataFrame:
    """Dense cells joined into regions of cells that touch by side or corner."""
    regions = grid_regions(dense_cells(inputs.incidents(spark, base)))
    return regions.select("cell_lat", "cell_lon", "incident_count", "region_lat", "region_lon", "region_cells")


HOTSPOT_REGIONS_SQL = f"""
WITH RECURSIVE c AS (
  SELECT CAST(floor(round(lat * 10000) / 100) AS INT) AS y, CAST(floor(round(lon * 10000) / 100) AS INT) AS x, count(*) AS n
  FROM {INCIDENTS_ALL} WHERE {duck_located()} GROUP BY 1, 2),
d AS (SELECT * FROM c WHERE n >= 2 * (SELECT avg(n) FROM c)),
reach(sy, sx, ty, tx) AS (
  SELECT y, x, y, x FROM d
  UNION
  SELECT r.sy, r.sx, d.y, d.x FROM reach r JOIN d ON abs(d.y - r.ty) <= 1 AND abs(d.x - r.tx) <= 1),
g AS (SELECT sy, sx, arg_min(ty, (ty, tx)) AS ry, arg_min(tx, (ty, tx)) AS rx, count(*) AS cells FROM reach GROUP BY 1, 2)
SELECT d.y AS cell_lat, d.x AS cell_lon, d.n AS incident_count, g.ry AS region_lat, g.rx AS region_lon, g.cells AS region_cells
FROM d JOIN g ON g.sy = d.y AND g.sx = d.x
"""


def timed_events(incidents: DataFrame) -> DataFrame:
    """Located rows with a valid date and HHMM time, as a timestamp without zone
    and as seconds since the epoch (for gap arithmetic)."""
    minutes = hhmm_minutes("time_occ")
    usable = incidents.where(is_located() & F.col("date_occ").isNotNull() & minutes.isNotNull())
    seconds = F.unix_date("date_occ").cast("long") * 86400 + minutes.cast("long") * 60
    stamp = F.make_timestamp_ntz(
        F.year("date_occ"), F.month("date_occ"), F.dayofmonth("date_occ"),
        F.floor(minutes / 60).cast("int"), (minutes % 60).cast("int"), F.lit(0),
    )
    return usable.select("lat", "lon", seconds.alias("_sec"), stamp.alias("_ts"))


def location_bursts(spark: SparkSession, base: str, gap_minutes: int = 60, min_events: int = 3) -> DataFrame:
    """Runs of three or more incidents at one coordinate, each within an hour
    of the previous one."""
    events = timed_events(inputs.incidents(spark, base))
    out = bursts(events, ["lat", "lon"], "_sec", "_ts", gap_minutes * 60, min_events)
    return out.select("lat", "lon", "burst_start", "burst_end", "incident_count")


LOCATION_BURSTS_SQL = f"""
WITH e AS (
  SELECT lat, lon, CAST({duck_date('date_occ')} AS TIMESTAMP)
         + to_minutes(CAST(TRY_CAST(time_occ AS INT) // 100 * 60 + TRY_CAST(time_occ AS INT) % 100 AS BIGINT)) AS ts
  FROM {INCIDENTS_ALL}
  WHERE {duck_located()} AND {duck_date('date_occ')} IS NOT NULL AND {duck_valid_hhmm('time_occ')}),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 60 MINUTE THEN 1 ELSE 0 END AS nb
      FROM e WINDOW w AS (PARTITION BY lat, lon ORDER BY ts)),
b AS (SELECT *, sum(nb) OVER (PARTITION BY lat, lon ORDER BY ts, nb DESC ROWS UNBOUNDED PRECEDING) AS bid FROM g)
SELECT lat, lon, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS incident_count
FROM b GROUP BY lat, lon, bid HAVING count(*) >= 3
"""
