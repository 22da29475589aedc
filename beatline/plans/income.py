"""ZIP codes, incomes and victim descent (reverse geocoding by exact coordinates).

Incidents meet ZIP codes through an exact equi-join on ``(lat, lon)``. Where
only counts are needed, incidents are first counted per ``(lat, lon, keys)``
(a map-side partial aggregate), so a very busy address is one row before the
join and cannot skew it. The chosen-ZIP lists are at most ``k`` rows and are
broadcast; the geocode table is left to adaptive execution, which broadcasts
it only when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.functions import decode_descent, is_located
from beatline.operators import nearest_sites, sort_small_result, top_k
from beatline.plans import inputs
from beatline.plans.sql_parts import (
    INCIDENTS_ALL,
    duck_date,
    duck_haversine,
    duck_income,
    duck_located,
    duck_zip,
)

# Communities whose name contains this text count as the city itself.
CITY = "Los Angeles"


# --- income ranking ---------------------------------------------------------------------


def rank_incomes(
    income: DataFrame, k: int = 3, highest: bool = True, community: str = CITY, drop_unknown: bool = False
) -> DataFrame:
    """The ``k`` ZIP rows with the highest (or lowest) cleaned income.

    Candidates are rows whose community contains ``community`` (case-sensitive).
    Highest puts unknown incomes last; lowest puts them first, unless
    ``drop_unknown`` leaves them out. Ties go to the smaller ZIP text, then
    community. A ZIP listed twice can take two places.
    """
    cand = income.where(F.col("community").contains(community))
    if drop_unknown:
        cand = cand.where(F.col("median_income").isNotNull())
    inc = F.col("median_income").desc_nulls_last() if highest else F.col("median_income").asc_nulls_first()
    order = [inc, F.col("zip_code").asc(), F.col("community").asc()]
    return top_k(cand, order, k, "income_rank").select("zip_code", "community", "median_income", "income_rank")


def top_income_zips(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The three city ZIP rows with the highest income."""
    return rank_incomes(inputs.income(spark, base), k, highest=True)


def bottom_income_zips(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The three city ZIP rows with the lowest income, unknown incomes first."""
    return rank_incomes(inputs.income(spark, base), k, highest=False)


def _income_candidates_sql(order: str) -> str:
    return f"""
SELECT zip_code, community, median_income, CAST(row_number() OVER (ORDER BY {order}) AS INT) AS income_rank
FROM (SELECT zip_code, community, {duck_income('median_income')} AS median_income FROM zip_income
      WHERE contains(community, 'Los Angeles'))
ORDER BY {order} LIMIT 3"""


_TOP_ORDER = "median_income DESC NULLS LAST, zip_code, community"
_BOTTOM_ORDER = "median_income ASC NULLS FIRST, zip_code, community"
TOP_INCOME_ZIPS_SQL = _income_candidates_sql(_TOP_ORDER)
BOTTOM_INCOME_ZIPS_SQL = _income_candidates_sql(_BOTTOM_ORDER)


# --- descent in chosen ZIPs -------------------------------------------------------------


def occurred_in_year(incidents: DataFrame, year: int) -> F.Column:
    """Rows of one occurrence year.

    On a table partitioned by ``year`` (see ``write_partitioned_incidents``)
    the partition column is used, so only that year's folders are read.
    Otherwise the year of the occurrence date, parsed once per row.
    """
    if "year" in incidents.columns:
        return F.col("year") == year
    return F.year("date_occ") == year


def incidents_of_year_with_descent(incidents: DataFrame, year: int = 2015) -> DataFrame:
    """Rows of one occurrence year whose victim descent is neither NULL nor empty."""
    return incidents.where(occurred_in_year(incidents, year) & (F.col("vict_descent") != ""))


def counts_at_coordinates(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per ``(lat, lon, *keys)``: the pre-aggregate that precedes geocoding."""
    return rows.groupBy("lat", "lon", *keys).agg(F.count(F.lit(1)).alias("_n"))


def descent_in_zips(incidents: DataFrame, geocodes: DataFrame, zips: DataFrame, year: int = 2015) -> DataFrame:
    """Descent counts of a year's incidents located in the given ZIP rows.

    ``zips`` is a small list (one row per choice, repeats count twice); each
    incident pairs with every geocode row at exactly its coordinates.
    """
    chosen_geo = geocodes.join(F.broadcast(zips.select("zip_code")), "zip_code")
    counted = counts_at_coordinates(incidents_of_year_with_descent(incidents, year), ["vict_descent"])
    pairs = counted.join(chosen_geo, ["lat", "lon"])
    out = pairs.groupBy("vict_descent").agg(F.sum("_n").alias("incident_count"))
    return sort_small_result(out, F.col("incident_count").desc(), "vict_descent")


def descent_in_top_income_zips(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Victim-descent counts of 2015 incidents in the three highest-income city ZIPs."""
    zips = rank_incomes(inputs.income(spark, base), k, highest=True)
    return descent_in_zips(inputs.incidents(spark, base), inputs.geocodes(spark, base), zips)


def descent_in_bottom_income_zips(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Victim-descent counts of 2015 incidents in the three lowest-income city ZIPs."""
    zips = rank_incomes(inputs.income(spark, base), k, highest=False)
    return descent_in_zips(inputs.incidents(spark, base), inputs.geocodes(spark, base), zips)


_INC_2015 = f"""inc AS (SELECT lat, lon, vict_descent FROM {INCIDENTS_ALL}
  WHERE year({duck_date('date_occ')}) = 2015 AND vict_descent <> '')"""
_GEO = f"geo AS (SELECT lat, lon, {duck_zip('zip_code')} AS zip_code FROM geocodes)"


def _descent_in_zips_sql(order: str) -> str:
    return f"""
WITH chosen AS ({_income_candidates_sql(order)}), {_INC_2015}, {_GEO}
SELECT vict_descent, count(*) AS incident_count
FROM inc JOIN geo USING (lat, lon) JOIN chosen ON chosen.zip_code = geo.zip_code
GROUP BY 1 ORDER BY 2 DESC, 1"""


DESCENT_IN_TOP_INCOME_ZIPS_SQL = _descent_in_zips_sql(_TOP_ORDER)
DESCENT_IN_BOTTOM_INCOME_ZIPS_SQL = _descent_in_zips_sql(_BOTTOM_ORDER)


def descent_by_zip(incidents: DataFrame, geocodes: DataFrame, year: int = 2015) -> DataFrame:
    counted = counts_at_coordinates(incidents_of_year_with_descent(incidents, year), ["vict_descent"])
    pairs = counted.join(geocodes, ["lat", "lon"])
    return pairs.groupBy("zip_code", "vict_descent").agg(F.sum("_n").alias("incident_count"))


def descent_by_zip_2015(spark: SparkSession, base: str) -> DataFrame:
    """Victim-descent counts of 2015 incidents for every geocoded ZIP."""
    return descent_by_zip(inputs.incidents(spark, base), inputs.geocodes(spark, base), 2015)


DESCENT_BY_ZIP_2015_SQL = f"""
WITH {_INC_2015}, {_GEO}
SELECT zip_code, vict_descent, count(*) AS incident_count FROM inc JOIN geo USING (lat, lon) GROUP BY 1, 2
"""


def zip_counts_with_income(incidents: DataFrame, geocodes: DataFrame, income: DataFrame) -> DataFrame:
    """Incident pairs per cleaned ZIP, next to the largest income listed for it."""
    counted = counts_at_coordinates(incidents, [])
    per_zip = counted.join(geocodes, ["lat", "lon"]).groupBy("zip_code").agg(F.sum("_n").alias("incident_count"))
    best_income = income.groupBy("zip_code").agg(F.max("median_income").alias("median_income"))
    return per_zip.join(best_income, "zip_code", "left")


def incidents_per_zip_with_income(spark: SparkSession, base: str) -> DataFrame:
    """Incidents per geocoded ZIP over all years, with the ZIP's largest income."""
    return zip_counts_with_income(
        inputs.incidents(spark, base), inputs.geocodes(spark, base), inputs.income(spark, base)
    )


INCIDENTS_PER_ZIP_WITH_INCOME_SQL = f"""
WITH {_GEO},
z AS (SELECT zip_code, count(*) AS incident_count FROM {INCIDENTS_ALL} i JOIN geo USING (lat, lon) GROUP BY 1),
m AS (SELECT zip_code, max({duck_income('median_income')}) AS median_income FROM zip_income GROUP BY 1)
SELECT z.zip_code, z.incident_count, m.median_income FROM z LEFT JOIN m USING (zip_code)
"""


def income_quintiles(income: DataFrame, community: str = CITY, buckets: int = 5) -> DataFrame:
    """City ZIPs with a known income, split into ``buckets`` by rank of income.

    A ZIP's income is the largest over its city rows; position i of n (income,
    then ZIP ascending) gets bucket floor(buckets * (i - 1) / n) + 1. The ZIP
    list is small, so the global ranking runs over one bounded partition.
    """
    zips = (
        income.where(F.col("community").contains(community))
        .groupBy("zip_code")
        .agg(F.max("median_income").alias("income"))
        .where(F.col("income").isNotNull())
    )
    w = Window.orderBy("income", "zip_code")
    ranked = zips.withColumn("_i", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
    return ranked.select(
        "zip_code", (F.floor(F.lit(buckets) * (F.col("_i") - 1) / F.col("_n")) + 1).cast("int").alias("quintile")
    )


def descent_by_quintile(incidents: DataFrame, geocodes: DataFrame, income: DataFrame, year: int = 2015) -> DataFrame:
    quint = income_quintiles(income)
    counted = counts_at_coordinates(incidents_of_year_with_descent(incidents, year), ["vict_descent"])
    pairs = counted.join(geocodes, ["lat", "lon"]).join(quint, "zip_code")
    out = pairs.groupBy("quintile", "vict_descent").agg(F.sum("_n").alias("incident_count"))
    return out.withColumn(
        "share", F.col("incident_count") / F.sum("incident_count").over(Window.partitionBy("quintile"))
    )


def descent_by_income_quintile(spark: SparkSession, base: str) -> DataFrame:
    """Victim-descent mix of 2015 incidents in each income quintile of city ZIPs."""
    return descent_by_quintile(
        inputs.incidents(spark, base), inputs.geocodes(spark, base), inputs.income(spark, base)
    )


DESCENT_BY_INCOME_QUINTILE_SQL = f"""
WITH {_INC_2015}, {_GEO},
z AS (SELECT zip_code, max({duck_income('median_income')}) AS income FROM zip_income
      WHERE contains(community, 'Los Angeles') GROUP BY 1 HAVING max({duck_income('median_income')}) IS NOT NULL),
q AS (SELECT zip_code, CAST(floor(5 * (row_number() OVER (ORDER BY income, zip_code) - 1) / count(*) OVER ()) + 1 AS INT) AS quintile FROM z),
c AS (SELECT quintile, vict_descent, count(*) AS incident_count
      FROM inc JOIN geo USING (lat, lon) JOIN q ON q.zip_code = geo.zip_code GROUP BY 1, 2)
SELECT quintile, vict_descent, incident_count, incident_count / sum(incident_count) OVER (PARTITION BY quintile) AS share FROM c
"""


# --- labels and geocoding -------------------------------------------------------------------


def decode_victim_descent(spark: SparkSession, base: str) -> DataFrame:
    """Every incident row with its descent code and the code's name."""
    rows = inputs.incidents(spark, base)
    return rows.select("dr_no", "vict_descent", decode_descent("vict_descent").alias("descent"))


# Descent names as a DuckDB CASE over the code, unknown codes passing through.
DESCENT_LABEL_SQL = """CASE vict_descent WHEN 'A' THEN 'Other Asian' WHEN 'B' THEN 'Black' WHEN 'C' THEN 'Chinese'
  WHEN 'D' THEN 'Cambodian' WHEN 'F' THEN 'Filipino' WHEN 'G' THEN 'Guamanian' WHEN 'H' THEN 'Hispanic/Latin/Mexican'
  WHEN 'I' THEN 'American Indian/Alaskan Native' WHEN 'J' THEN 'Japanese' WHEN 'K' THEN 'Korean' WHEN 'L' THEN 'Laotian'
  WHEN 'O' THEN 'Other' WHEN 'P' THEN 'Pacific Islander' WHEN 'S' THEN 'Samoan' WHEN 'U' THEN 'Hawaiian'
  WHEN 'V' THEN 'Vietnamese' WHEN 'W' THEN 'White' WHEN 'X' THEN 'Unknown' WHEN 'Z' THEN 'Asian Indian'
  ELSE vict_descent END"""

DECODE_VICTIM_DESCENT_SQL = f"SELECT dr_no, vict_descent, {DESCENT_LABEL_SQL} AS descent FROM {INCIDENTS_ALL}"


def descent_by_area(incidents: DataFrame) -> DataFrame:
    """Rows per area and victim descent, with the descent's name.

    Counting by code first keeps the label lookup to one row per group.
    """
    counted = incidents.groupBy("area", "vict_descent").agg(F.count(F.lit(1)).alias("incident_count"))
    return counted.select("area", "vict_descent", decode_descent("vict_descent").alias("descent"), "incident_count")


def victim_descent_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Incident counts per area and descent code, with the descent's name."""
    return descent_by_area(inputs.incidents(spark, base))


VICTIM_DESCENT_BY_AREA_SQL = f"""
SELECT area, vict_descent, {DESCENT_LABEL_SQL} AS descent, count(*) AS incident_count
FROM {INCIDENTS_ALL} GROUP BY 1, 2, 3
"""


def geocode_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Every (incident row, geocode row) pair at exactly equal coordinates."""
    rows = inputs.incidents(spark, base).select("dr_no", "lat", "lon")
    return rows.join(inputs.geocodes(spark, base), ["lat", "lon"]).select("dr_no", "lat", "lon", "zip_code")


GEOCODE_INCIDENTS_SQL = f"""
WITH {_GEO} SELECT i.dr_no, i.lat, i.lon, geo.zip_code FROM {INCIDENTS_ALL} i JOIN geo USING (lat, lon)
"""


def ungeocoded(incidents: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Located incident coordinates with no geocode row, and their row counts."""
    counted = incidents.where(is_located()).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("incident_count"))
    return counted.join(geocodes.select("lat", "lon"), ["lat", "lon"], "left_anti")


def ungeocoded_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Located incident coordinates with no geocode, and their incident counts."""
    return ungeocoded(inputs.incidents(spark, base), inputs.geocodes(spark, base))


UNGEOCODED_COORDINATES_SQL = f"""
SELECT lat, lon, count(*) AS incident_count FROM {INCIDENTS_ALL} i
WHERE {duck_located()} AND NOT EXISTS (SELECT 1 FROM geocodes g WHERE g.lat = i.lat AND g.lon = i.lon)
GROUP BY 1, 2
"""


def conflicting_geocodes(geocodes: DataFrame) -> DataFrame:
    """Coordinates mapped to two or more distinct non-NULL ZIPs.

    Rows are first reduced to one per (lat, lon, zip), so the list built per
    coordinate holds distinct ZIPs only.
    """
    per_zip = geocodes.groupBy("lat", "lon", "zip_code").agg(F.count(F.lit(1)).alias("_n"))
    out = per_zip.groupBy("lat", "lon").agg(
        F.sum("_n").alias("n_rows"),
        F.sort_array(F.collect_list("zip_code")).alias("zips"),
    )
    return out.where(F.size("zips") >= 2)


def geocode_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Coordinates that the geocode table maps to two or more ZIPs."""
    return conflicting_geocodes(inputs.geocodes(spark, base))


GEOCODE_CONFLICTS_SQL = f"""
WITH {_GEO}
SELECT lat, lon, count(*) AS n_rows, list_sort(list_distinct(list(zip_code) FILTER (WHERE zip_code IS NOT NULL))) AS zips
FROM geo GROUP BY 1, 2 HAVING count(DISTINCT zip_code) >= 2
"""


def fill_from_nearest_geocode(incidents: DataFrame, geocodes: DataFrame, **search) -> DataFrame:
    """Each located, ungeocoded coordinate with the ZIP of the nearest geocode.

    Ties at exactly the same distance go to the smallest ZIP text.
    """
    points = ungeocoded(incidents, geocodes).select("lat", "lon")
    sites = geocodes.where(F.col("zip_code").isNotNull()).select(
        F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon"), "zip_code"
    )
    near = nearest_sites(points, sites, site_cols=["zip_code"], **search)
    return near.groupBy("lat", "lon").agg(F.min("zip_code").alias("zip_code"), F.min("distance_km").alias("distance_km"))


def nearest_geocode_fill(spark: SparkSession, base: str) -> DataFrame:
    """Each ungeocoded incident coordinate with the ZIP of the nearest geocode."""
    return fill_from_nearest_geocode(inputs.incidents(spark, base), inputs.geocodes(spark, base))


NEAREST_GEOCODE_FILL_SQL = f"""
WITH {_GEO},
p AS (SELECT DISTINCT lat, lon FROM {INCIDENTS_ALL} i
      WHERE {duck_located()} AND NOT EXISTS (SELECT 1 FROM geocodes g WHERE g.lat = i.lat AND g.lon = i.lon)),
c AS (SELECT lat AS slat, lon AS slon, zip_code FROM geo WHERE zip_code IS NOT NULL),
d AS (SELECT p.lat, p.lon, c.zip_code, {duck_haversine('p.lat', 'p.lon', 'c.slat', 'c.slon')} AS distance_km FROM p, c),
m AS (SELECT lat, lon, min(distance_km) AS md FROM d GROUP BY 1, 2)
SELECT d.lat, d.lon, min(d.zip_code) AS zip_code, min(d.distance_km) AS distance_km
FROM d JOIN m ON d.lat = m.lat AND d.lon = m.lon AND d.distance_km = m.md GROUP BY 1, 2
"""
