"""Crowded cells and emerging clusters."""

import math

import numpy as np
import pytest

from beatline.plans import hotspots
from sql_compare import assert_same_rows, table_dir


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_crowded_cells_match_sql(spark, folder):
    base = table_dir(folder)
    assert_same_rows(hotspots.significant_hotspot_cells(spark, base), hotspots.SIGNIFICANT_HOTSPOT_CELLS_SQL, base)


def test_level_grid_has_no_hotspot(spark):
    places = [(34.005 + i / 100, -118.005 + j / 100) for i in range(4) for j in range(4)]
    rows = hotspots.crowded_cells(spark.createDataFrame(places, "lat double, lon double")).collect()
    assert len(rows) == 16 and all(r.z_score is None and not r.is_hotspot for r in rows)
    one = hotspots.crowded_cells(spark.createDataFrame(places[:1], "lat double, lon double")).collect()
    assert one[0].z_score is None


def made_up_records(spark, burst):
    """A year of one record a day in each of 25 cells, and ``burst`` more in one cell in the last week."""
    cells = [(34.005 + i / 100, -118.005 + j / 100) for i in range(5) for j in range(5)]
    rows = [(*c, d) for c in cells for d in range(364)] + [(*cells[12], 360)] * burst
    table = spark.createDataFrame(rows, "lat double, lon double, d int")
    return rows, table.selectExpr("lat", "lon", "date_add(date'2020-01-01', d) AS date_occ")


def best_by_hand(rows):
    at = [(math.floor(round(y * 10000) / 100), math.floor(round(x * 10000) / 100), 363 - d) for y, x, d in rows]
    n, found = len(at), {}
    for cell in {a[:2] for a in at}:
        for reach in range(4):
            block = [age for y, x, age in at if max(abs(y - cell[0]), abs(x - cell[1])) <= reach]
            for weeks in range(1, 5):
                o = sum(age < 7 * weeks for age in block)
                e = len(block) * sum(a[2] < 7 * weeks for a in at) / n
                inside = o * math.log(o / e) if o > e else 0
                score = inside + (n - o) * math.log((n - o) / (n - e)) if o > e else 0
                if score > found.get(cell, (0.001,))[0] + 1e-9:
                    found[cell] = score, reach, weeks, o, e
    return found


def test_clusters_equal_those_of_every_candidate(spark):
    rows, table = made_up_records(spark, 12)
    found = {(r.cell_lat, r.cell_lon): r for r in hotspots.emerging_clusters(table, hotspots.Scan(shuffles=199)).collect()}
    expected = best_by_hand(rows)
    assert found.keys() == expected.keys()
    for cell, (score, reach, weeks, observed, mean) in expected.items():
        r = found[cell]
        assert (r.reach, r.weeks, r.observed) == (reach, weeks, observed)
        assert r.score == pytest.approx(score) and r.expected == pytest.approx(mean)
    centre = max(found.values(), key=lambda r: r.score)
    assert (centre.reach, centre.weeks, centre.observed) == (0, 1, 19) and centre.p_value <= 0.02


def test_no_cluster_by_chance(spark):
    _, table = made_up_records(spark, 1)
    found = hotspots.emerging_clusters(table, hotspots.Scan(shuffles=199)).collect()
    assert all(r.p_value > 0.1 for r in found)
    assert hotspots.emerging_clusters(table.limit(0)).count() == 0


def test_shuffled_weeks_keep_totals():
    totals = np.array([5, 0, 7, 100])
    weeks = hotspots.shuffled_weeks(np.random.default_rng(1), totals, np.array([10, 20, 5]))
    assert (weeks.sum(axis=0) == [10, 20, 5]).all() and (weeks.sum(axis=1) <= totals).all()
