"""One wide table of current incident records with everything the analyses look up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions import decode_descent, haversine_km, is_located, part_of_day
from beatline.operators import nearest_sites
from beatline.plans import inputs
from beatline.plans.curation import MERGED_RECORDS_SQL, merged_records, table_path
from beatline.plans.income import DESCENT_LABEL_SQL
from beatline.plans.sql_parts import duck_date, duck_haversine, duck_income, duck_located, duck_part_of_day, duck_zip
from beatline.plans.stations import station_sites
from beatline.session import ensure_checkpoint_dir
from beatline.sources.writers import read_written, write_table

_MERGED = ["dr_no", "date_occ", "area", "crm_cd", "premis_desc", "weapon_used_cd"]
_DISTANCES = ["assigned_distance_km", "nearest_station_id", "nearest_distance_km"]


def usual_zip(geocodes: DataFrame) -> DataFrame:
    """(lat, lon, zip_code): the ZIP that most geocodes of a coordinate have, the smallest on ties."""
    counted = geocodes.where("zip_code IS NOT NULL").groupBy("lat", "lon", "zip_code").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct(-F.col("n"), "zip_code")).alias("best")
    return counted.groupBy("lat", "lon").agg(best).select("lat", "lon", "best.zip_code")


def place_table(records: DataFrame, stations: DataFrame, geocodes: DataFrame, income: DataFrame) -> DataFrame:
    """What is known of each (area, lat, lon): ZIP, income and station distances.

    Looked up once for each place, however many records it has.
    """
    places = records.select("area", "lat", "lon").distinct().checkpoint()
    incomes = income.groupBy("zip_code").agg(F.max("median_income").alias("median_income"))
    zips = places.join(usual_zip(geocodes), ["lat", "lon"], "left").join(incomes, "zip_code", "left")

    sites = station_sites(stations)
    located = places.where(is_located())
    # A place's nearest stations meet those of its area right there, so that one shuffle brings all distances together.
    near = nearest_sites(located, sites, site_cols=["station_id"])
    own = sites.select("precinct", "site_lat", "site_lon")
    distances = near.join(own, near["area"] == own["precinct"], "left").groupBy("area", "lat", "lon").agg(
        F.min(haversine_km("lat", "lon", "site_lat", "site_lon")).alias("assigned_distance_km"),
        F.min("station_id").alias("nearest_station_id"),
        F.min("distance_km").alias("nearest_distance_km"),
    )
    return zips.join(distances, ["area", "lat", "lon"], "left")


def with_lookups(records: DataFrame, stations: DataFrame, geocodes: DataFrame, income: DataFrame) -> DataFrame:
    """Every record once, with part of day, descent, ZIP, income and station distances.

    A record that a lookup doesn't know keeps its row, with nulls.
    """
    ensure_checkpoint_dir(records.sparkSession)
    records = records.checkpoint()
    places = place_table(records, stations, geocodes, income)
    return records.join(places, ["area", "lat", "lon"], "left").select(
        *_MERGED,
        part_of_day("time_occ").alias("part_of_day"),
        decode_descent("vict_descent").alias("descent"),
        "zip_code", "median_income", *_DISTANCES,
    )


def analysis_ready_incidents(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Write the wide table of current records and read it back; a rerun gives the same table."""
    records = merged_records(spark, base, [*_MERGED, "time_occ", "vict_descent", "lat", "lon"])
    wide = with_lookups(records, inputs.stations(spark, base), inputs.geocodes(spark, base), inputs.income(spark, base))
    return read_written(spark, write_table(wide, table_path(spark, output, "incidents_ready", base)))


ANALYSIS_READY_INCIDENTS_SQL = f"""
WITH {MERGED_RECORDS_SQL},
z AS (SELECT lat, lon, {duck_zip('zip_code')} AS zip_code, count(*) AS n FROM geocodes WHERE zip_code IS NOT NULL GROUP BY ALL),
u AS (SELECT lat, lon, arg_min(zip_code, (-n, zip_code)) AS zip_code FROM z GROUP BY 1, 2),
m AS (SELECT zip_code, max({duck_income('median_income')}) AS median_income FROM zip_income GROUP BY 1),
p AS (SELECT DISTINCT area, lat, lon FROM one WHERE {duck_located()}),
d AS (SELECT p.*, s.fid, s.prec, {duck_haversine('p.lat', 'p.lon', 's.y', 's.x')} AS d FROM p, police_stations s
      WHERE s.x IS NOT NULL AND s.y IS NOT NULL),
s AS (SELECT area, lat, lon, min(d) FILTER (prec = area) AS a, arg_min(fid, (d, fid)) AS f, min(d) AS n FROM d GROUP BY ALL)
SELECT dr_no, {duck_date('date_occ')} AS date_occ, one.area, crm_cd, premis_desc, weapon_used_cd,
       {duck_part_of_day('time_occ')} AS part_of_day, {DESCENT_LABEL_SQL} AS descent, u.zip_code, m.median_income,
       s.a AS assigned_distance_km, s.f AS nearest_station_id, s.n AS nearest_distance_km
FROM one LEFT JOIN u ON u.lat = one.lat AND u.lon = one.lon LEFT JOIN m ON m.zip_code = u.zip_code
LEFT JOIN s ON s.area = one.area AND s.lat = one.lat AND s.lon = one.lon
"""
