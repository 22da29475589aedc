"""Balanced districts against every possible assignment, and their laws on whole tables."""

import itertools

import numpy as np
import pytest

from beatline.plans import districts, inputs
from beatline.plans.hotspots import located_cells
from sql_compare import table_dir


def least_total(counts, km, limit):
    """The smallest total distance, by trying every station for every single incident."""
    rows = np.repeat(km, counts, axis=0)
    ways = itertools.product(range(km.shape[1]), repeat=len(rows))
    return min(sum(row[s] for row, s in zip(rows, way)) for way in ways if np.bincount(way).max() <= limit)


def test_total_distance_is_the_smallest_possible():
    rng = np.random.default_rng(4)
    for _ in range(40):
        counts, km = rng.integers(1, 4, 4), rng.random((4, 3)).round(2)
        limit = -(-int(counts.sum()) * 11 // 30)
        share = districts.balance(counts, km, limit)
        assert (share.sum(axis=1) == counts).all() and share.sum(axis=0).max() <= limit and share.min() >= 0
        assert (share * km).sum() == pytest.approx(least_total(counts, km, limit))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loads_and_cells(spark, folder):
    incidents, stations = inputs.incidents(spark, table_dir(folder)), inputs.stations(spark, table_dir(folder))
    rows = districts.balanced_districts(incidents, stations).collect()
    expected = {tuple(r) for r in located_cells(incidents).groupBy("cell_lat", "cell_lon").count().collect()}
    cells, loads = {}, {}
    for r in rows:
        cells[r.cell_lat, r.cell_lon] = cells.get((r.cell_lat, r.cell_lon), 0) + r.incident_count
        loads[r.station_id] = loads.get(r.station_id, 0) + r.incident_count
    assert {(*c, n) for c, n in cells.items()} == expected
    located = stations.where("x IS NOT NULL AND y IS NOT NULL").count()
    assert max(loads.values()) <= -(-sum(loads.values()) * 11 // (10 * located))
    assert districts.balanced_districts(incidents.limit(0), stations).count() == 0
