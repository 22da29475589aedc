"""The wide table, and its figures against SQL."""

import math
import os
import tempfile

import pytest

from beatline.plans import ready
from sql_compare import assert_same_rows, table_dir


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql_and_reruns(spark, folder):
    base, out = table_dir(folder), os.path.join(tempfile.mkdtemp(prefix="ready-"), "t")
    for _ in range(2):
        assert_same_rows(ready.analysis_ready_incidents(spark, base, out), ready.ANALYSIS_READY_INCIDENTS_SQL, base)


def test_station_distances_come_in_one_shuffle(spark, capsys):
    """Made-up records and stations: places that are missing, zero or no number, and areas with two stations or none."""
    nan = float("nan")
    places = [("a", 1, 34.0, -118.0), ("b", 1, 34.0, -118.0), ("c", 2, 34.0, -118.0), ("d", 9, 35.0, -118.0),
              ("e", 1, None, None), ("f", 1, 0.0, -118.0), ("g", 1, nan, -118.0), ("h", None, 34.0, -118.0)]
    records = spark.createDataFrame(places, "dr_no string, area int, lat double, lon double").selectExpr(
        "dr_no", "null AS date_occ", "area", "1 AS crm_cd", "'' AS premis_desc", "'' AS weapon_used_cd",
        "'1200' AS time_occ", "'H' AS vict_descent", "lat", "lon",
    )
    stations = spark.createDataFrame(
        [(-118.0, 36.0, 5, "X", 1), (-118.0, 35.0, 7, "Y", 1), (-118.0, 33.0, 6, "Z", 2), (None, None, 1, "W", 2)],
        "x double, y double, fid int, division string, prec int",
    )
    geocodes = spark.createDataFrame([(34.0, -118.0, "90001")], "lat double, lon double, zip_code string")
    income = spark.createDataFrame([("90001", 7)], "zip_code string, median_income int")
    wide = ready.with_lookups(records, stations, geocodes, income)
    got = {r.dr_no: (r.zip_code, r.assigned_distance_km, r.nearest_station_id, r.nearest_distance_km) for r in wide.collect()}
    degree = pytest.approx(got["a"][1])
    assert 111 < got["a"][1] < 112
    assert all(got[name] == ("90001", degree, 7, degree) for name in "abc")
    assert got["d"] == (None, None, 7, 0.0)
    assert got["e"] == got["f"] == got["h"] == (None, None, None, None)
    assert got["g"][2] == 5 and math.isnan(got["g"][1]) and math.isnan(got["g"][3])
    wide.explain()
    plan = capsys.readouterr().out.splitlines()
    assert any("min(station_id" in line and "min(distance_km" in line and line.count("min(") == 3 for line in plan)
