"""Distances from incidents to police stations: assigned and nearest.

The station table is small, so the nearest search keeps it on every task (its
size is checked inside ``nearest_sites``; past the limit an exact grid search
takes over) and computes distances next to the scan: incidents are never
shuffled to find their nearest station. Two ways then take the minimum over
a record's rows:

* summaries (by year, by division) collapse rows to ``(record, keys,
  station, distance, count)`` with a partial aggregate, so copies of a
  record become one weighted row before a window per record;
* row-level outputs do the same and then repeat each weighted row, in chunks
  that are spread over all tasks, so one record exported very often is no
  task's burden.

Stations are always chosen by the haversine distance. The distance that a
summary reports can follow another formula of ``DISTANCE_METHODS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.functions import cosine_law_km, haversine_km, is_firearm, is_located
from beatline.operators import nearest_sites, sites_within, sort_small_result
from beatline.operators.nearest import DEFAULT_MAX_BROADCAST_SITES
from beatline.plans import inputs
from beatline.plans.sql_parts import (
    INCIDENTS_ALL,
    duck_cosine_law,
    duck_date,
    duck_firearm,
    duck_haversine,
    duck_located,
)

_SITE_COLS = ["station_id", "division", "precinct"]
_PLACED_SITE_COLS = [*_SITE_COLS, "station_lat", "station_lon"]
# Copies of a row that one task writes at a time.
_COPIES = 1000


def firearm_rows(incidents: DataFrame, weapon: str = "1") -> DataFrame:
    """Rows whose weapon code starts with ``weapon`` and whose place is known."""
    return incidents.where(is_firearm("weapon_used_cd", weapon) & is_located())


def station_sites(stations: DataFrame) -> DataFrame:
    """Stations as sites: ``y`` is latitude and ``x`` longitude."""
    return stations.select(
        F.col("y").alias("site_lat"),
        F.col("x").alias("site_lon"),
        F.col("y").alias("station_lat"),
        F.col("x").alias("station_lon"),
        F.col("fid").alias("station_id"),
        "division",
        F.col("prec").alias("precinct"),
    )


# Great-circle formulas the station summaries can use.
DISTANCE_METHODS = {"haversine": haversine_km, "cosine": cosine_law_km}


def _distance_to_station(method: str = "haversine") -> F.Column:
    return DISTANCE_METHODS[method]("lat", "lon", "site_lat", "site_lon")


# --- assigned station -----------------------------------------------------------------


def assigned_pairs(rows: DataFrame, stations: DataFrame, method: str = "haversine") -> DataFrame:
    """Each row with every station whose precinct equals its area, and the distance.

    ``method`` is ``haversine`` (default) or ``cosine`` (clamped law of cosines).
    """
    sites = station_sites(stations)
    # An equi-join: the planner broadcasts the station table by its measured
    # size, or shuffles both sides on the precinct if it were large.
    joined = rows.join(sites, rows["area"] == sites["precinct"])
    return joined.withColumn("distance_km", _distance_to_station(method))


def _summarise(pairs: DataFrame, key, weight: str | None = None) -> DataFrame:
    """Mean distance (rounded to 3 places) and pair count per key."""
    if weight is None:
        agg = [F.round(F.avg("distance_km"), 3).alias("avg_distance_km"), F.count(F.lit(1)).alias("incident_count")]
    else:
        w = F.col(weight)
        total = F.sum(F.when(F.col("distance_km").isNotNull(), w))
        agg = [
            F.round(F.sum(w * F.col("distance_km")) / total, 3).alias("avg_distance_km"),
            F.sum(w).alias("incident_count"),
        ]
    return pairs.groupBy(key).agg(*agg)


def assigned_distance(
    incidents: DataFrame, stations: DataFrame, by: str = "year", method: str = "haversine", weapon: str = "1"
) -> DataFrame:
    rows = firearm_rows(incidents, weapon)
    keyed = rows.select(F.year("date_occ").alias("year"), "area", "lat", "lon", F.lit(1).alias("_n"))
    pairs = assigned_pairs(keyed, stations, method)
    out = _summarise(pairs, by, weight="_n")
    if by == "year":
        return sort_small_result(out, "year")
    return sort_small_result(out, F.col("incident_count").desc(), "division")


def assigned_distance_by_year(spark: SparkSession, base: str, method: str = "haversine") -> DataFrame:
    """Firearm incidents: mean distance to the assigned station and count, by year."""
    return assigned_distance(inputs.incidents(spark, base), inputs.stations(spark, base), "year", method)


def assigned_distance_by_division(spark: SparkSession, base: str, method: str = "haversine") -> DataFrame:
    """Firearm incidents: mean distance to the assigned station and count, by division."""
    return assigned_distance(inputs.incidents(spark, base), inputs.stations(spark, base), "division", method)


_FIRE = f"""fire AS (SELECT dr_no, area, lat, lon, CAST(year({duck_date('date_occ')}) AS INT) AS year
  FROM {INCIDENTS_ALL} WHERE {duck_firearm()} AND {duck_located()})"""
_ASSIGNED = f"""{_FIRE},
ap AS (SELECT fire.*, s.division, {duck_haversine('fire.lat', 'fire.lon', 's.y', 's.x')} AS d
       FROM fire JOIN police_stations s ON s.prec = fire.area)"""

ASSIGNED_DISTANCE_BY_YEAR_SQL = f"""
WITH {_ASSIGNED}
SELECT year, round(avg(d), 3) AS avg_distance_km, count(*) AS incident_count FROM ap GROUP BY 1 ORDER BY 1
"""
ASSIGNED_DISTANCE_BY_DIVISION_SQL = f"""
WITH {_ASSIGNED}
SELECT division, round(avg(d), 3) AS avg_distance_km, count(*) AS incident_count FROM ap GROUP BY 1 ORDER BY 3 DESC, 1
"""


# --- nearest station ------------------------------------------------------------------


def nearest_per_record(
    rows: DataFrame, stations: DataFrame, keep: list[str] | tuple = (), site_cols: list[str] = _SITE_COLS, **search
) -> DataFrame:
    """Every (record, station) pair at the smallest distance among the record's pairs.

    ``rows`` hold ``dr_no``, ``lat``, ``lon`` and the ``keep`` columns. Distances
    are computed per row where the rows are read (a narrow step next to the
    scan); rows are then collapsed to ``(dr_no, keep, station, distance, _n)``
    with a partial aggregate, so copies of a record become one row with a
    count before the per-record window takes the minimum. Ties all stay.
    """
    near = nearest_sites(rows, station_sites(stations), site_cols=site_cols, **search)
    collapsed = near.groupBy("dr_no", *keep, *site_cols, "distance_km").agg(F.count(F.lit(1)).alias("_n"))
    best = F.min("distance_km").over(Window.partitionBy("dr_no"))
    return collapsed.withColumn("_best", best).where(F.col("distance_km") == F.col("_best")).drop("_best")


def nearest_rows_per_record(rows: DataFrame, stations: DataFrame, **search) -> DataFrame:
    """Like :func:`nearest_per_record`, one output row per input row and tie.

    The rows are read, and their distances computed, once. Copies are repeated
    from their count in chunks that are dealt out to all tasks first.
    """
    kept = nearest_per_record(rows, stations, **search)
    chunks = kept.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / _COPIES))))
    size = F.least(F.col("_n") - F.col("_chunk") * _COPIES, F.lit(_COPIES)).cast("int")
    spread = chunks.withColumn("_copies", size).drop("_n", "_chunk").hint("rebalance")
    return spread.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("_copies")))).drop("_copies", "_copy")


def nearest_firearm_pairs(incidents: DataFrame, stations: DataFrame, weapon: str = "1", **search) -> DataFrame:
    """Weighted pairs (``_n`` rows each) of firearm records and their nearest stations, with both places."""
    rows = firearm_rows(incidents, weapon).select("dr_no", F.year("date_occ").alias("year"), "lat", "lon")
    kept = nearest_per_record(rows, stations, ["year", "lat", "lon"], _PLACED_SITE_COLS, **search)
    return kept.withColumnsRenamed({"station_lat": "site_lat", "station_lon": "site_lon"})


def nearest_distance(
    incidents: DataFrame, stations: DataFrame, by: str = "year", weapon: str = "1", method: str = "haversine", **search
) -> DataFrame:
    if method == "haversine":
        rows = firearm_rows(incidents, weapon).select("dr_no", F.year("date_occ").alias("year"), "lat", "lon")
        kept = nearest_per_record(rows, stations, ["year"], **search)
    else:
        pairs = nearest_firearm_pairs(incidents, stations, weapon, **search)
        kept = pairs.withColumn("distance_km", _distance_to_station(method))
    out = _summarise(kept, by, weight="_n")
    if by == "year":
        return sort_small_result(out, "year")
    return sort_small_result(out, F.col("incident_count").desc(), "division")


def nearest_distance_by_year(spark: SparkSession, base: str, method: str = "haversine") -> DataFrame:
    """Firearm incidents: mean distance to the nearest station and count, by year."""
    return nearest_distance(inputs.incidents(spark, base), inputs.stations(spark, base), "year", method=method)


def nearest_distance_by_division(spark: SparkSession, base: str, method: str = "haversine") -> DataFrame:
    """Firearm incidents: mean distance to the nearest station and count, by division."""
    return nearest_distance(inputs.incidents(spark, base), inputs.stations(spark, base), "division", method=method)


_NEAREST = f"""{_FIRE},
allp AS (SELECT fire.*, s.fid AS station_id, s.division, s.prec,
                {duck_haversine('fire.lat', 'fire.lon', 's.y', 's.x')} AS d
         FROM fire, police_stations s WHERE s.x IS NOT NULL AND s.y IS NOT NULL),
np AS (SELECT * FROM (SELECT *, min(d) OVER (PARTITION BY dr_no) AS md FROM allp) WHERE d = md)"""

NEAREST_DISTANCE_BY_YEAR_SQL = f"""
WITH {_NEAREST}
SELECT year, round(avg(d), 3) AS avg_distance_km, count(*) AS incident_count FROM np GROUP BY 1 ORDER BY 1
"""
NEAREST_DISTANCE_BY_DIVISION_SQL = f"""
WITH {_NEAREST}
SELECT division, round(avg(d), 3) AS avg_distance_km, count(*) AS incident_count FROM np GROUP BY 1 ORDER BY 3 DESC, 1
"""


def nearest_station_per_incident(spark: SparkSession, base: str) -> DataFrame:
    """Every firearm row with its nearest station(s), ties and repeats kept."""
    rows = firearm_rows(inputs.incidents(spark, base)).select("dr_no", "lat", "lon")
    kept = nearest_rows_per_record(rows, inputs.stations(spark, base))
    return kept.select("dr_no", "station_id", "division", "distance_km")


NEAREST_STATION_PER_INCIDENT_SQL = f"""
WITH {_NEAREST} SELECT dr_no, station_id, division, d AS distance_km FROM np
"""


# --- both distance formulas --------------------------------------------------------------


def compare_formulas(incidents: DataFrame, stations: DataFrame, **search) -> DataFrame:
    """The groups of all four distance summaries, with their mean distance by either formula.

    Assigned and nearest pairs are each found once and summed by year and by
    division in the same pass.
    """
    fire = firearm_rows(incidents).select("dr_no", F.year("date_occ").alias("year"), "area", "lat", "lon")
    pairs = {
        "assigned": assigned_pairs(fire, stations).withColumn("_n", F.lit(1)),
        "nearest": nearest_firearm_pairs(incidents, stations, **search),
    }
    by_year = F.grouping("division") == 1
    parts = []
    for kind, found in pairs.items():
        means = []
        for method in DISTANCE_METHODS:
            km = _distance_to_station(method)
            counted = F.sum(F.when(km.isNotNull(), F.col("_n")))
            means.append((F.sum(F.col("_n") * km) / counted).alias(f"{method}_km"))
        grouped = found.groupingSets([["year"], ["division"]], "year", "division")
        name = F.when(by_year, f"{kind}_distance_by_year").otherwise(f"{kind}_distance_by_division")
        parts.append(grouped.agg(name.alias("analysis"), F.sum("_n").alias("incident_count"), *means))
    return parts[0].unionByName(parts[1]).select("analysis", "year", "division", "incident_count", "haversine_km", "cosine_km")


def distance_formula_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Mean station distances by the haversine formula and by the law of cosines, side by side."""
    return compare_formulas(inputs.incidents(spark, base), inputs.stations(spark, base))


_FORMULA_MEANS = f"""count(*) AS incident_count, avg(d) AS haversine_km,
       avg({duck_cosine_law('lat', 'lon', 'y', 'x')}) AS cosine_km"""

DISTANCE_FORMULA_COMPARISON_SQL = f"""
WITH {_NEAREST.replace("s.prec,", "s.prec, s.x, s.y,")},
ap AS (SELECT fire.*, s.division, s.x, s.y, {duck_haversine('fire.lat', 'fire.lon', 's.y', 's.x')} AS d
       FROM fire JOIN police_stations s ON s.prec = fire.area)
SELECT 'assigned_distance_by_year' AS analysis, year, NULL AS division, {_FORMULA_MEANS} FROM ap GROUP BY year
UNION ALL SELECT 'assigned_distance_by_division', NULL, division, {_FORMULA_MEANS} FROM ap GROUP BY division
UNION ALL SELECT 'nearest_distance_by_year', year, NULL, {_FORMULA_MEANS} FROM np GROUP BY year
UNION ALL SELECT 'nearest_distance_by_division', NULL, division, {_FORMULA_MEANS} FROM np GROUP BY division
"""


# --- all pairs ------------------------------------------------------------------------------


def station_distances(incidents: DataFrame, stations: DataFrame,
                      max_broadcast_sites: int = DEFAULT_MAX_BROADCAST_SITES) -> DataFrame:
    """All (firearm row, station row) pairs with their distance.

    The output is the full product by definition; the station side is
    broadcast when its checked row count allows, else the product is planned
    as a shuffled cartesian join.
    """
    rows = firearm_rows(incidents).select("dr_no", "lat", "lon")
    sites = station_sites(stations)
    if sites.count() <= max_broadcast_sites:
        sites = F.broadcast(sites)
    pairs = rows.crossJoin(sites)
    return pairs.select("dr_no", "station_id", "division", _distance_to_station().alias("distance_km"))


def incident_station_distances(spark: SparkSession, base: str) -> DataFrame:
    """Distance from every located firearm row to every station row."""
    return station_distances(inputs.incidents(spark, base), inputs.stations(spark, base))


INCIDENT_STATION_DISTANCES_SQL = f"""
WITH {_FIRE}
SELECT fire.dr_no, s.fid AS station_id, s.division, {duck_haversine('fire.lat', 'fire.lon', 's.y', 's.x')} AS distance_km
FROM fire, police_stations s
"""


# --- nearest versus assigned ------------------------------------------------------------


def nearest_vs_assigned(incidents: DataFrame, stations: DataFrame, **search) -> DataFrame:
    """Per distinct firearm (dr_no, area, lat, lon): assigned and nearest distances.

    Both distances are computed next to the scan, so places are grouped only once.
    """
    keys = ["dr_no", "area", "lat", "lon"]
    sites = station_sites(stations)
    rows = firearm_rows(incidents).select(*keys)
    own = rows.join(sites, rows["area"] == sites["precinct"], "left").select(
        *keys, _distance_to_station().alias("_assigned")
    )
    near = nearest_sites(own, sites, site_cols=["precinct"], **search)
    if sites.where(F.col("site_lat").isNotNull() & F.col("site_lon").isNotNull()).isEmpty():
        near = own.withColumns({"precinct": F.lit(None).cast("int"), "distance_km": F.lit(None).cast("double")})
    return near.groupBy(*keys).agg(
        F.min("_assigned").alias("assigned_distance_km"),
        F.min("distance_km").alias("nearest_distance_km"),
        F.max(F.coalesce(F.col("precinct") == F.col("area"), F.lit(False))).alias("nearest_is_assigned"),
    )


def nearest_vs_assigned_station(spark: SparkSession, base: str) -> DataFrame:
    """Per firearm place: distance to the assigned and to the nearest station."""
    return nearest_vs_assigned(inputs.incidents(spark, base), inputs.stations(spark, base))


NEAREST_VS_ASSIGNED_STATION_SQL = f"""
WITH {_FIRE},
p AS (SELECT DISTINCT dr_no, area, lat, lon FROM fire),
d AS (SELECT p.*, s.prec, {duck_haversine('p.lat', 'p.lon', 's.y', 's.x')} AS d
      FROM p, police_stations s WHERE s.x IS NOT NULL AND s.y IS NOT NULL),
n AS (SELECT dr_no, area, lat, lon, min(d) AS nd FROM d GROUP BY ALL)
SELECT p.dr_no, p.area, p.lat, p.lon,
       (SELECT min(d.d) FROM d WHERE d.dr_no = p.dr_no AND d.area = p.area AND d.lat = p.lat AND d.lon = p.lon
          AND d.prec = p.area) AS assigned_distance_km,
       n.nd AS nearest_distance_km,
       coalesce((SELECT bool_or(d.prec = p.area) FROM d WHERE d.dr_no = p.dr_no AND d.area = p.area
          AND d.lat = p.lat AND d.lon = p.lon AND d.d = n.nd), false) AS nearest_is_assigned
FROM p LEFT JOIN n ON n.dr_no = p.dr_no AND n.area = p.area AND n.lat = p.lat AND n.lon = p.lon
"""


# --- located incidents of any weapon ------------------------------------------------------


def _located_counts(incidents: DataFrame, keys: list[str]) -> DataFrame:
    return incidents.where(is_located()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))


def mismatch_shares(incidents: DataFrame, stations: DataFrame, **search) -> DataFrame:
    """Per area, the share of located rows whose nearest station is not the area's."""
    keyed = _located_counts(incidents, ["area", "lat", "lon"])
    near = nearest_sites(keyed, station_sites(stations), site_cols=_SITE_COLS, **search)
    per_place = near.groupBy("area", "lat", "lon", "_n").agg(
        F.max(F.coalesce(F.col("precinct") == F.col("area"), F.lit(False))).alias("_match")
    )
    return per_place.groupBy("area").agg(
        F.sum("_n").alias("incident_count"),
        (F.sum(F.when(~F.col("_match"), F.col("_n")).otherwise(0)) / F.sum("_n")).alias("mismatch_share"),
    )


def station_mismatch_share_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Per area, the share of located rows whose nearest station is another area's."""
    return mismatch_shares(inputs.incidents(spark, base), inputs.stations(spark, base))


_LOCATED_PAIRS = f"""loc AS (SELECT row_number() OVER () AS rid, area, lat, lon FROM {INCIDENTS_ALL} WHERE {duck_located()}),
lp AS (SELECT loc.*, s.fid AS station_id, s.division, s.prec, {duck_haversine('loc.lat', 'loc.lon', 's.y', 's.x')} AS d
       FROM loc, police_stations s WHERE s.x IS NOT NULL AND s.y IS NOT NULL),
ln AS (SELECT * FROM (SELECT *, min(d) OVER (PARTITION BY rid) AS md FROM lp) WHERE d = md)"""

STATION_MISMATCH_SHARE_BY_AREA_SQL = f"""
WITH {_LOCATED_PAIRS},
r AS (SELECT rid, area, bool_or(prec = area) AS m FROM ln GROUP BY 1, 2)
SELECT area, count(*) AS incident_count, avg(CASE WHEN coalesce(m, false) THEN 0.0 ELSE 1.0 END) AS mismatch_share
FROM r GROUP BY 1
"""


def catchments(incidents: DataFrame, stations: DataFrame, **search) -> DataFrame:
    """Per station with coordinates: rows it is nearest to (ties count for each)."""
    keyed = _located_counts(incidents, ["lat", "lon"])
    sites = station_sites(stations)
    near = nearest_sites(keyed, sites, site_cols=_SITE_COLS, **search)
    per_station = near.groupBy("station_id", "division").agg(
        F.sum("_n").alias("incident_count"),
        (F.sum(F.col("_n") * F.col("distance_km")) / F.sum("_n")).alias("avg_distance_km"),
    )
    located_sites = sites.where(F.col("site_lat").isNotNull() & F.col("site_lon").isNotNull())
    out = located_sites.select("station_id", "division").join(per_station, ["station_id", "division"], "left")
    return out.select(
        "station_id",
        "division",
        F.coalesce("incident_count", F.lit(0)).cast("bigint").alias("incident_count"),
        "avg_distance_km",
    )


def station_catchment_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per station, located rows it is nearest to and their mean distance."""
    return catchments(inputs.incidents(spark, base), inputs.stations(spark, base))


STATION_CATCHMENT_COUNTS_SQL = f"""
WITH {_LOCATED_PAIRS},
c AS (SELECT station_id, count(*) AS n, avg(d) AS a FROM ln GROUP BY 1)
SELECT s.fid AS station_id, s.division, coalesce(c.n, 0) AS incident_count, c.a AS avg_distance_km
FROM police_stations s LEFT JOIN c ON c.station_id = s.fid WHERE s.x IS NOT NULL AND s.y IS NOT NULL
"""


def near_station_counts(incidents: DataFrame, stations: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Per station with coordinates: located rows within ``radius_km`` of it."""
    keyed = _located_counts(incidents, ["lat", "lon"])
    sites = station_sites(stations)
    close = sites_within(keyed, sites, radius_km, site_cols=["station_id", "division"])
    per_station = close.groupBy("station_id", "division").agg(F.sum("_n").alias("incidents_within_1km"))
    located_sites = sites.where(F.col("site_lat").isNotNull() & F.col("site_lon").isNotNull())
    out = located_sites.select("station_id", "division").join(per_station, ["station_id", "division"], "left")
    return out.select(
        "station_id", "division", F.coalesce("incidents_within_1km", F.lit(0)).cast("bigint").alias("incidents_within_1km")
    )


def incidents_near_stations(spark: SparkSession, base: str) -> DataFrame:
    """Per station, located rows within one kilometre of it."""
    return near_station_counts(inputs.incidents(spark, base), inputs.stations(spark, base), 1.0)


INCIDENTS_NEAR_STATIONS_SQL = f"""
WITH loc AS (SELECT lat, lon FROM {INCIDENTS_ALL} WHERE {duck_located()})
SELECT s.fid AS station_id, s.division,
       (SELECT count(*) FROM loc WHERE {duck_haversine('loc.lat', 'loc.lon', 's.y', 's.x')} <= 1.0) AS incidents_within_1km
FROM police_stations s WHERE s.x IS NOT NULL AND s.y IS NOT NULL
"""


# --- approximate quantiles ------------------------------------------------------------------


def distance_quantiles(incidents: DataFrame, stations: DataFrame, accuracy: int = 10_000, **search) -> DataFrame:
    """Per nearest-station division: pair count and approximate p50 / p90 distance.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the group size), merged across tasks.
    """
    rows = firearm_rows(incidents).select("dr_no", "lat", "lon")
    kept = nearest_rows_per_record(rows, stations, **search)
    q = F.percentile_approx("distance_km", [0.5, 0.9], accuracy)
    return kept.groupBy("division").agg(F.count(F.lit(1)).alias("n_pairs"), q.alias("_q")).select(
        "division", "n_pairs", F.col("_q")[0].alias("p50_km"), F.col("_q")[1].alias("p90_km")
    )


def approx_distance_quantiles_by_division(spark: SparkSession, base: str) -> DataFrame:
    """Per division, approximate median and 90th percentile nearest distance."""
    return distance_quantiles(inputs.incidents(spark, base), inputs.stations(spark, base))


# --- coverage gaps ----------------------------------------------------------------------------


def coverage_gaps(incidents: DataFrame, stations: DataFrame, max_km: float = 3.0, **search) -> DataFrame:
    """0.01-degree cells with located incidents whose centre lies more than
    ``max_km`` from every station: where incidents happen far from any office.

    Rows are counted per cell first; only cells (bounded by geography) meet the
    nearest-station search. Ties go to the smaller station id.
    """
    from beatline.plans.calendar import grid_cell

    cells = incidents.where(is_located()).groupBy(
        grid_cell("lat").alias("cell_lat"), grid_cell("lon").alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("incident_count"))
    centred = cells.withColumns(
        {"lat": (F.col("cell_lat") + 0.5) / 100, "lon": (F.col("cell_lon") + 0.5) / 100}
    )
    near = nearest_sites(centred, station_sites(stations), site_cols=["station_id", "division"], **search)
    best = near.groupBy("cell_lat", "cell_lon", "incident_count").agg(
        F.min_by(F.struct("station_id", "division"), "station_id").alias("_s"),
        F.min("distance_km").alias("distance_km"),
    )
    return best.where(F.col("distance_km") > max_km).select(
        "cell_lat", "cell_lon", "incident_count",
        F.col("_s.station_id").alias("nearest_station_id"), F.col("_s.division").alias("division"), "distance_km",
    )


def station_coverage_gaps(spark: SparkSession, base: str, max_km: float = 3.0) -> DataFrame:
    """Incident cells whose centre lies more than 3 km from every station."""
    return coverage_gaps(inputs.incidents(spark, base), inputs.stations(spark, base), max_km)


STATION_COVERAGE_GAPS_SQL = f"""
WITH c AS (SELECT CAST(floor(round(lat * 10000) / 100) AS INT) AS cell_lat, CAST(floor(round(lon * 10000) / 100) AS INT) AS cell_lon,
                  count(*) AS incident_count FROM {INCIDENTS_ALL} WHERE {duck_located()} GROUP BY 1, 2),
d AS (SELECT c.*, s.fid, s.division, {duck_haversine('(c.cell_lat + 0.5) / 100', '(c.cell_lon + 0.5) / 100', 's.y', 's.x')} AS dist
      FROM c, police_stations s WHERE s.x IS NOT NULL AND s.y IS NOT NULL),
m AS (SELECT cell_lat, cell_lon, min(dist) AS md FROM d GROUP BY 1, 2)
SELECT d.cell_lat, d.cell_lon, d.incident_count, min(d.fid) AS nearest_station_id,
       arg_min(d.division, d.fid) AS division, min(d.dist) AS distance_km
FROM d JOIN m ON d.cell_lat = m.cell_lat AND d.cell_lon = m.cell_lon AND d.dist = m.md
GROUP BY 1, 2, 3 HAVING min(d.dist) > 3.0
"""


# --- distance bands ------------------------------------------------------------------------

# Upper bounds (km) of the distance bands to the nearest station; the last band is open.
DISTANCE_BANDS_KM = [1.0, 2.0, 5.0]


def distance_band(c: str = "distance_km") -> F.Column:
    """'0-1 km', '1-2 km', '2-5 km' (upper bounds inclusive) or '5+ km'."""
    d = F.col(c)
    expr = None
    lower = 0.0
    for upper in DISTANCE_BANDS_KM:
        label = f"{lower:g}-{upper:g} km"
        expr = F.when(d <= upper, label) if expr is None else expr.when(d <= upper, label)
        lower = upper
    return expr.otherwise(f"{lower:g}+ km")


def distance_bands(incidents: DataFrame, stations: DataFrame, **search) -> DataFrame:
    """Located rows per occurrence year and band of distance to the nearest station.

    Rows are counted per (year, lat, lon) first; the nearest distance of a place
    does not depend on ties, so each place contributes its count once.
    """
    keyed = incidents.where(is_located()).groupBy(F.year("date_occ").alias("year"), "lat", "lon").agg(
        F.count(F.lit(1)).alias("_n")
    )
    near = nearest_sites(keyed, station_sites(stations), site_cols=["station_id"], **search)
    per_place = near.groupBy("year", "lat", "lon", "_n").agg(F.min("distance_km").alias("distance_km"))
    return per_place.groupBy("year", distance_band().alias("distance_band")).agg(F.sum("_n").alias("incident_count"))


def nearest_station_distance_bands(spark: SparkSession, base: str) -> DataFrame:
    """Located rows per year and band of distance to the nearest station."""
    return distance_bands(inputs.incidents(spark, base), inputs.stations(spark, base))


NEAREST_STATION_DISTANCE_BANDS_SQL = f"""
WITH loc AS (SELECT CAST(year({duck_date('date_occ')}) AS INT) AS year, lat, lon FROM {INCIDENTS_ALL} WHERE {duck_located()}),
d AS (SELECT loc.year, loc.lat, loc.lon,
             (SELECT min({duck_haversine('loc.lat', 'loc.lon', 's.y', 's.x')}) FROM police_stations s
              WHERE s.x IS NOT NULL AND s.y IS NOT NULL) AS dist FROM loc)
SELECT year, CASE WHEN dist <= 1 THEN '0-1 km' WHEN dist <= 2 THEN '1-2 km' WHEN dist <= 5 THEN '2-5 km' ELSE '5+ km' END
       AS distance_band, count(*) AS incident_count
FROM d GROUP BY 1, 2
"""


# --- distance trend ----------------------------------------------------------------------


def distance_trend(incidents: DataFrame, stations: DataFrame, **search) -> DataFrame:
    """Per area and occurrence year: located rows, their mean distance to the
    nearest station, and the change from the area's previous calendar year
    (NULL when that year has no rows). Rows without a readable date are left out.

    Rows are counted per (area, year, place) first; each place meets the
    nearest search once and contributes its distance weighted by its count.
    """
    keyed = (
        incidents.where(is_located() & F.col("date_occ").isNotNull())
        .groupBy("area", F.year("date_occ").alias("year"), "lat", "lon")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    near = nearest_sites(keyed, station_sites(stations), site_cols=["station_id"], **search)
    per_place = near.groupBy("area", "year", "lat", "lon", "_n").agg(F.min("distance_km").alias("_d"))
    yearly = per_place.groupBy("area", "year").agg(
        F.sum("_n").alias("incident_count"),
        (F.sum(F.col("_n") * F.col("_d")) / F.sum("_n")).alias("avg_distance_km"),
    )
    w = Window.partitionBy("area").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("avg_distance_km").over(w))
    return yearly.withColumn("change_km", F.col("avg_distance_km") - prev)


def nearest_distance_trend_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Per area and year, mean nearest-station distance and its yearly change."""
    return distance_trend(inputs.incidents(spark, base), inputs.stations(spark, base))


NEAREST_DISTANCE_TREND_BY_AREA_SQL = f"""
WITH loc AS (SELECT area, CAST(year({duck_date('date_occ')}) AS INT) AS year, lat, lon FROM {INCIDENTS_ALL}
             WHERE {duck_located()} AND {duck_date('date_occ')} IS NOT NULL),
d AS (SELECT loc.*, (SELECT min({duck_haversine('loc.lat', 'loc.lon', 's.y', 's.x')}) FROM police_stations s
                     WHERE s.x IS NOT NULL AND s.y IS NOT NULL) AS dist FROM loc),
y AS (SELECT area, year, count(*) AS incident_count, avg(dist) AS avg_distance_km FROM d GROUP BY 1, 2)
SELECT y.area, y.year, y.incident_count, y.avg_distance_km, y.avg_distance_km - p.avg_distance_km AS change_km
FROM y LEFT JOIN y p ON p.area = y.area AND p.year = y.year - 1
"""
