import math

import pytest

from beatline.plans import inputs, stations
from sql_compare import assert_same_rows, duck_rows, table_dir

CASES = [
    (stations.assigned_distance_by_year, stations.ASSIGNED_DISTANCE_BY_YEAR_SQL),
    (stations.assigned_distance_by_division, stations.ASSIGNED_DISTANCE_BY_DIVISION_SQL),
    (stations.nearest_distance_by_year, stations.NEAREST_DISTANCE_BY_YEAR_SQL),
    (stations.nearest_distance_by_division, stations.NEAREST_DISTANCE_BY_DIVISION_SQL),
    (stations.nearest_station_per_incident, stations.NEAREST_STATION_PER_INCIDENT_SQL),
    (stations.incident_station_distances, stations.INCIDENT_STATION_DISTANCES_SQL),
    (stations.nearest_vs_assigned_station, stations.NEAREST_VS_ASSIGNED_STATION_SQL),
    (stations.station_mismatch_share_by_area, stations.STATION_MISMATCH_SHARE_BY_AREA_SQL),
    (stations.station_catchment_counts, stations.STATION_CATCHMENT_COUNTS_SQL),
    (stations.incidents_near_stations, stations.INCIDENTS_NEAR_STATIONS_SQL),
    (stations.station_coverage_gaps, stations.STATION_COVERAGE_GAPS_SQL),
    (stations.nearest_station_distance_bands, stations.NEAREST_STATION_DISTANCE_BANDS_SQL),
    (stations.distance_formula_comparison, stations.DISTANCE_FORMULA_COMPARISON_SQL),
    (stations.nearest_distance_trend_by_area, stations.NEAREST_DISTANCE_TREND_BY_AREA_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = table_dir(folder)
    assert_same_rows(job(spark, base), sql, base)


def test_grid_search_equals_broadcast(spark):
    base = table_dir("odd")
    inc, st = inputs.incidents(spark, base), inputs.stations(spark, base)
    grid = stations.nearest_distance(inc, st, "division", max_broadcast_sites=0, cell_deg=0.02)
    assert_same_rows(grid, stations.NEAREST_DISTANCE_BY_DIVISION_SQL, base)


def test_quantiles_within_rank_error(spark):
    base = table_dir("sf0.01")
    got = {r.division: r for r in stations.approx_distance_quantiles_by_division(spark, base).collect()}
    _, pairs = duck_rows(f"WITH {stations._NEAREST.split('WITH ', 1)[-1]} SELECT division, d FROM np", base)
    by_div = {}
    for div, d in pairs:
        by_div.setdefault(div, []).append(d)
    assert set(got) == set(by_div)
    for div, ds in by_div.items():
        ds.sort()
        n = len(ds)
        assert got[div].n_pairs == n
        for q, value in ((0.5, got[div].p50_km), (0.9, got[div].p90_km)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(ds) if abs(d - value) <= 1e-9]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_haversine_and_cosine_law_agree(spark):
    from pyspark.sql import functions as F
    from beatline.functions import cosine_law_km, haversine_km

    pts = [(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 180.0), (34.05, -118.24, 34.05, -118.24),
           (33.9, -118.3, 34.2, -118.6), (None, 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    rows = df.select(haversine_km("a", "b", "c", "d").alias("h"), cosine_law_km("a", "b", "c", "d").alias("k")).collect()
    assert abs(rows[0].h - 111.195) < 1e-3 and abs(rows[1].h - 20015.087) < 1e-3
    assert rows[2].h == 0.0 and not math.isnan(rows[2].k) and rows[2].k < 1e-3
    assert abs(rows[3].h - rows[3].k) < 1e-6
    assert rows[4].h is None and rows[4].k is None


def test_radius_search_equals_brute_force(spark):
    """Made-up points and sites spread over latitudes from the equator to 80 degrees."""
    import random

    from beatline.functions import haversine_km
    from beatline.operators import sites_within
    from pyspark.sql import functions as F

    rng = random.Random(3)
    pts = [(i, rng.uniform(-1, 80), rng.uniform(-10, 10)) for i in range(400)]
    sts = [(j, rng.uniform(-1, 80), rng.uniform(-10, 10)) for j in range(60)]
    sts += [(100 + i, lat + 0.001, lon - 0.002) for i, lat, lon in pts[:40]]
    p = spark.createDataFrame(pts, "pid int, lat double, lon double")
    s = spark.createDataFrame(sts, "sid int, site_lat double, site_lon double")
    for radius in (1.0, 50.0, 400.0):
        got = {(r.pid, r.sid) for r in sites_within(p, s, radius).collect()}
        brute = p.crossJoin(s).where(haversine_km("lat", "lon", "site_lat", "site_lon") <= radius)
        assert got == {(r.pid, r.sid) for r in brute.collect()}, radius


def test_cosine_method_close_to_haversine(spark):
    base = table_dir("sf0.001")
    inc, st = inputs.incidents(spark, base), inputs.stations(spark, base)
    h = {r.year: r.avg_distance_km for r in stations.assigned_distance(inc, st, "year").collect()}
    c = {r.year: r.avg_distance_km for r in stations.assigned_distance(inc, st, "year", method="cosine").collect()}
    assert h.keys() == c.keys()
    assert all(abs(h[y] - c[y]) <= 0.0015 for y in h)


def test_grid_nearest_equals_brute_force_mixed_density(spark):
    """Made-up sites: a dense cluster, sparse far sites and duplicated places (ties)."""
    import random

    from beatline.functions import haversine_km
    from beatline.operators import nearest_sites
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rng = random.Random(11)
    sites = [(i, 34.0 + rng.uniform(-0.01, 0.01), -118.2 + rng.uniform(-0.01, 0.01)) for i in range(300)]
    sites += [(1000 + i, rng.uniform(-60, 60), rng.uniform(-170, 170)) for i in range(40)]
    sites += [(2000 + i, lat, lon) for i, lat, lon in sites[:5]]
    pts = [(j, 34.0 + rng.uniform(-0.05, 0.05), -118.2 + rng.uniform(-0.05, 0.05)) for j in range(150)]
    pts += [(500 + j, rng.uniform(-70, 70), rng.uniform(-175, 175)) for j in range(30)]
    pts += [(900, sites[0][1], sites[0][2])]
    p = spark.createDataFrame(pts, "pid int, lat double, lon double")
    s = spark.createDataFrame(sites, "sid int, site_lat double, site_lon double")
    grid = {(r.pid, r.sid) for r in nearest_sites(p, s, max_broadcast_sites=0).collect()}
    pairs = p.crossJoin(s).withColumn("d", haversine_km("lat", "lon", "site_lat", "site_lon"))
    best = pairs.withColumn("m", F.min("d").over(Window.partitionBy("pid"))).where("d = m")
    assert grid == {(r.pid, r.sid) for r in best.collect()}
    assert {sid for pid, sid in grid if pid == 900} == {0, 2000}


def test_both_formulas_agree_within_a_metre(spark):
    base = table_dir("sf0.001")
    rows = stations.distance_formula_comparison(spark, base).collect()
    assert len({r.analysis for r in rows}) == 4
    assert all(abs(r.haversine_km - r.cosine_km) < 1e-3 for r in rows)
    by_year = {r.year: r.avg_distance_km for r in stations.nearest_distance_by_year(spark, base, method="cosine").collect()}
    assert by_year == {r.year: round(r.cosine_km, 3) for r in rows if r.analysis == "nearest_distance_by_year"}


def test_often_exported_record_keeps_all_its_rows(spark):
    """A made-up record with 2,500 copies at one place and one row at a farther place."""
    from pyspark.sql import functions as F

    copies = spark.range(2500).select(F.lit("a").alias("dr_no"), F.lit(34.0).alias("lat"), F.lit(-118.0).alias("lon"))
    far = spark.createDataFrame([("a", 35.0, -118.0), ("b", 35.0, -118.0)], "dr_no string, lat double, lon double")
    sites = [(-118.0, 34.01, 1, "ONE", 1), (-118.0, 34.01, 2, "TWO", 2), (-118.0, 33.0, 3, "FAR", 3), (None, None, 4, "NONE", 4)]
    table = spark.createDataFrame(sites, "x double, y double, fid int, division string, prec int")
    counts = stations.nearest_rows_per_record(copies.unionAll(far), table).groupBy("dr_no", "division").count().collect()
    assert {tuple(r) for r in counts} == {("a", "ONE", 2500), ("a", "TWO", 2500), ("b", "ONE", 1), ("b", "TWO", 1)}


def test_places_without_any_located_station(spark):
    base = table_dir("sf0.001")
    unlocated = inputs.stations(spark, base).selectExpr("cast(null as double) x", "cast(null as double) y", "fid", "division", "prec")
    rows = stations.nearest_vs_assigned(inputs.incidents(spark, base), unlocated)
    assert rows.count() == stations.nearest_vs_assigned_station(spark, base).count()
    assert rows.where("nearest_distance_km is not null or assigned_distance_km is not null or nearest_is_assigned").isEmpty()


def test_outlying_points_do_not_meet_all_sites(spark):
    """Made-up sites in two dense towns, and points on other continents; ties and both sides of the date line."""
    import random

    from beatline.functions import haversine_km
    from beatline.operators import nearest
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rng = random.Random(5)
    sites = [(i, y + rng.uniform(-0.3, 0.3), x + rng.uniform(-0.3, 0.3)) for i in range(400) for y, x in [((34.0, -118.0), (-17.0, 179.6))[i % 2]]]
    sites += [(1000 + i, y, x) for i, y, x in sites[:20]]
    points = [(j, rng.uniform(-89, 89), rng.uniform(-180, 180)) for j in range(120)]
    p = spark.createDataFrame(points, "pid int, lat double, lon double")
    s = spark.createDataFrame(sites, "sid int, site_lat double, site_lon double")
    found = {(r.pid, r.sid) for r in nearest.nearest_sites(p, s, max_broadcast_sites=0).collect()}
    pairs = p.crossJoin(s).withColumn("d", haversine_km("lat", "lon", "site_lat", "site_lon"))
    best = pairs.withColumn("m", F.min("d").over(Window.partitionBy("pid"))).where("d = m")
    assert found == {(r.pid, r.sid) for r in best.collect()}
