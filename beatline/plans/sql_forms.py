"""The headline analyses written in Spark SQL.

Each form passes its input DataFrames to ``spark.sql`` as named parameters, so
no session-wide temporary view is created or overwritten; Catalyst plans the
text exactly as it plans the DataFrame forms (same pushdown, pruning and
partial aggregation). Results equal those of the DataFrame forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatline.operators.nearest import DEFAULT_MAX_BROADCAST_SITES
from beatline.plans import inputs
from beatline.plans.stations import nearest_distance

# Whole-number reading of an HHMM text: only ASCII digits, else NULL.
_CLOCK = (
    "CASE WHEN length(time_occ) > 0 AND length(regexp_replace(time_occ, '[0-9]', '')) = 0 "
    "THEN try_cast(time_occ AS DECIMAL(38,0)) END"
)


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)"
    )
    return f"12742.0 * atan2(sqrt({a}), sqrt(1 - ({a})))"


TOP_MONTHS_PER_YEAR_SPARK_SQL = """
WITH counted AS (
  SELECT year(date_occ) AS year, month(date_occ) AS month, count(*) AS incident_count
  FROM {incidents} GROUP BY year(date_occ), month(date_occ)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY incident_count DESC, month) AS month_rank FROM counted)
SELECT year, month, incident_count, month_rank FROM ranked WHERE month_rank <= 3
ORDER BY year, incident_count DESC, month
"""


def top_months_per_year_sql(spark: SparkSession, base: str) -> DataFrame:
    """The busiest months per year, computed by Spark SQL text."""
    return spark.sql(TOP_MONTHS_PER_YEAR_SPARK_SQL, incidents=inputs.incidents(spark, base))


INCIDENTS_BY_PART_OF_DAY_SPARK_SQL = f"""
SELECT CASE WHEN t BETWEEN 500 AND 1159 THEN 'Morning' WHEN t BETWEEN 1200 AND 1659 THEN 'Afternoon'
            WHEN t BETWEEN 1700 AND 2059 THEN 'Evening' ELSE 'Night' END AS part_of_day,
       count(*) AS incident_count
FROM (SELECT {_CLOCK} AS t FROM {{incidents}} WHERE premis_desc = 'STREET')
GROUP BY 1 ORDER BY incident_count DESC, part_of_day
"""


def incidents_by_part_of_day_sql(spark: SparkSession, base: str) -> DataFrame:
    """Street incidents by part of day, computed by Spark SQL text."""
    return spark.sql(INCIDENTS_BY_PART_OF_DAY_SPARK_SQL, incidents=inputs.incidents(spark, base))


def _descent_sql(order: str) -> str:
    return f"""
WITH chosen AS (
  SELECT zip_code FROM {{income}} WHERE community LIKE '%Los Angeles%'
  ORDER BY {order}, zip_code, community LIMIT 3),
located AS (
  SELECT lat, lon, vict_descent, count(*) AS n FROM {{incidents}}
  WHERE year(date_occ) = 2015 AND vict_descent <> '' GROUP BY lat, lon, vict_descent),
chosen_geo AS (SELECT g.lat, g.lon FROM {{geocodes}} g JOIN chosen c ON g.zip_code = c.zip_code)
SELECT l.vict_descent, sum(l.n) AS incident_count
FROM located l JOIN chosen_geo g ON l.lat = g.lat AND l.lon = g.lon
GROUP BY l.vict_descent ORDER BY incident_count DESC, vict_descent
"""


DESCENT_IN_TOP_INCOME_ZIPS_SPARK_SQL = _descent_sql("median_income DESC NULLS LAST")
DESCENT_IN_BOTTOM_INCOME_ZIPS_SPARK_SQL = _descent_sql("median_income ASC NULLS FIRST")


def _descent(spark: SparkSession, base: str, text: str) -> DataFrame:
    return spark.sql(
        text,
        incidents=inputs.incidents(spark, base),
        geocodes=inputs.geocodes(spark, base),
        income=inputs.income(spark, base),
    )


def descent_in_top_income_zips_sql(spark: SparkSession, base: str) -> DataFrame:
    """Descent counts in the three richest city ZIPs, by Spark SQL text."""
    return _descent(spark, base, DESCENT_IN_TOP_INCOME_ZIPS_SPARK_SQL)


def descent_in_bottom_income_zips_sql(spark: SparkSession, base: str) -> DataFrame:
    """Descent counts in the three poorest city ZIPs, by Spark SQL text."""
    return _descent(spark, base, DESCENT_IN_BOTTOM_INCOME_ZIPS_SPARK_SQL)


_FIREARM = """
SELECT dr_no, area, lat, lon, year(date_occ) AS year FROM {incidents}
WHERE weapon_used_cd LIKE '1%' AND lat <> 0 AND lon <> 0"""


def _assigned_sql(key: str, order: str) -> str:
    return f"""
WITH fire AS ({_FIREARM}),
pairs AS (
  SELECT f.year, s.division, {_haversine('f.lat', 'f.lon', 's.y', 's.x')} AS d
  FROM fire f JOIN {{stations}} s ON f.area = s.prec)
SELECT {key}, round(avg(d), 3) AS avg_distance_km, count(*) AS incident_count
FROM pairs GROUP BY {key} ORDER BY {order}
"""


ASSIGNED_DISTANCE_BY_YEAR_SPARK_SQL = _assigned_sql("year", "year")
ASSIGNED_DISTANCE_BY_DIVISION_SPARK_SQL = _assigned_sql("division", "incident_count DESC, division")


def _nearest_sql(key: str, order: str) -> str:
    # The stations are one array that every row measures itself against, so there
    # is no join: each row keeps the stations at its smallest distance, copies of a
    # record collapse to a count, and the window compares what a record has left.
    return f"""
WITH fire AS (
  SELECT *, (SELECT collect_list(struct(division, x, y)) FROM {{stations}} WHERE x IS NOT NULL AND y IS NOT NULL) AS stations
  FROM ({_FIREARM})),
measured AS (
  SELECT dr_no, year, transform(
    stations, s -> named_struct('d', {_haversine('lat', 'lon', 's.y', 's.x')}, 'division', s.division)) AS sites
  FROM fire),
closest AS (
  SELECT dr_no, year, explode(filter(sites, s -> s.d = least_d)) AS site
  FROM (SELECT *, array_min(transform(sites, s -> s.d)) AS least_d FROM measured)),
pairs AS (
  SELECT dr_no, year, site.d AS d, site.division AS division, count(*) AS n FROM closest
  GROUP BY dr_no, year, site.d, site.division),
kept AS (
  SELECT * FROM (SELECT *, min(d) OVER (PARTITION BY dr_no) AS record_min FROM pairs) WHERE d = record_min)
SELECT {key}, round(sum(n * d) / sum(n), 3) AS avg_distance_km, sum(n) AS incident_count
FROM kept GROUP BY {key} ORDER BY {order}
"""


NEAREST_DISTANCE_BY_YEAR_SPARK_SQL = _nearest_sql("year", "year")
NEAREST_DISTANCE_BY_DIVISION_SPARK_SQL = _nearest_sql("division", "incident_count DESC, division")


def _stations_query(spark: SparkSession, base: str, text: str) -> DataFrame:
    return spark.sql(text, incidents=inputs.incidents(spark, base), stations=inputs.stations(spark, base))


def assigned_distance_by_year_sql(spark: SparkSession, base: str) -> DataFrame:
    """Firearm distance to the assigned station by year, by Spark SQL text."""
    return _stations_query(spark, base, ASSIGNED_DISTANCE_BY_YEAR_SPARK_SQL)


def assigned_distance_by_division_sql(spark: SparkSession, base: str) -> DataFrame:
    """Firearm distance to the assigned station by division, by Spark SQL text."""
    return _stations_query(spark, base, ASSIGNED_DISTANCE_BY_DIVISION_SPARK_SQL)


def _nearest_query(spark: SparkSession, base: str, by: str, text: str) -> DataFrame:
    """Run ``text`` if the stations are few enough to be one array, else the search that copes with many."""
    few = inputs.stations(spark, base).limit(DEFAULT_MAX_BROADCAST_SITES + 1).count() <= DEFAULT_MAX_BROADCAST_SITES
    if few:
        return _stations_query(spark, base, text)
    return nearest_distance(inputs.incidents(spark, base), inputs.stations(spark, base), by)


def nearest_distance_by_year_sql(spark: SparkSession, base: str) -> DataFrame:
    """Firearm distance to the nearest station by year, by Spark SQL text."""
    return _nearest_query(spark, base, "year", NEAREST_DISTANCE_BY_YEAR_SPARK_SQL)


def nearest_distance_by_division_sql(spark: SparkSession, base: str) -> DataFrame:
    """Firearm distance to the nearest station by division, by Spark SQL text."""
    return _nearest_query(spark, base, "division", NEAREST_DISTANCE_BY_DIVISION_SPARK_SQL)
