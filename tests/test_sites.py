import numpy as np
import pytest

from beatline.plans import inputs, sites
from sql_compare import duck_rows, table_dir


def _km(lat1, lon1, lat2, lon2):
    a, b, c, d = map(np.radians, (lat1, lon1, lat2, lon2))
    h = np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2
    return 12742.0 * np.arctan2(np.sqrt(h), np.sqrt(1 - h))


def _brute_force(rows, stations, n):
    lat, lon = np.array(rows).T
    nearest = np.full(len(lat), np.inf)
    for y, x in stations:
        nearest = np.minimum(nearest, _km(lat, lon, y, x))
    cells = sorted({(int(np.floor(round(a * 1e4) / 100)), int(np.floor(round(b * 1e4) / 100))) for a, b in rows})
    out = []
    for rank in range(1, n + 1):
        means = [np.minimum(nearest, _km(lat, lon, (a + 0.5) / 100, (b + 0.5) / 100)).mean() for a, b in cells]
        if not means:
            break
        best = int(np.argmin(means))
        a, b = cells.pop(best)
        nearest = np.minimum(nearest, _km(lat, lon, (a + 0.5) / 100, (b + 0.5) / 100))
        out.append((rank, a, b, pytest.approx(nearest.mean())))
    return out


def test_sites_equal_trying_every_cell(spark):
    base = table_dir("sf0.001")
    located = "lat <> 0 AND lon <> 0"
    _, rows = duck_rows(f"SELECT lat, lon FROM (FROM incidents_2010s UNION ALL FROM incidents_2020s) WHERE {located}", base)
    _, stations = duck_rows("SELECT y, x FROM police_stations WHERE x IS NOT NULL AND y IS NOT NULL", base)
    assert list(map(tuple, sites.new_station_sites(spark, base).collect())) == _brute_force(rows, stations, 5)


def test_far_places_no_stations_and_few_cells(spark):
    rows = [(34.05, -118.25)] * 3 + [(-33.9, 151.2), (64.1, -21.9)]
    df = spark.createDataFrame([*rows, (0.0, 1.0), (None, 1.0)], "lat double, lon double")
    none = inputs.stations(spark, table_dir("sf0.001")).limit(0)
    assert list(map(tuple, sites.choose_sites(df, none).collect())) == _brute_force(rows, [], 5)
