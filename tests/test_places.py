import pytest

from beatline.plans import places
from sql_compare import assert_same_rows, table_dir

CASES = [
    (places.hotspot_regions, places.HOTSPOT_REGIONS_SQL),
    (places.location_bursts, places.LOCATION_BURSTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = table_dir(folder)
    assert_same_rows(job(spark, base), sql, base)


def test_regions_join_long_chains_and_corners(spark):
    from beatline.operators.regions import grid_regions

    # A 40-cell snake, a corner-touching pair and an isolated cell.
    snake = [(0, i) for i in range(20)] + [(1, 19 - i) for i in range(20)]
    cells = snake + [(10, 10), (11, 11), (20, 0)]
    df = spark.createDataFrame(cells, "cell_lat int, cell_lon int")
    got = {(r.cell_lat, r.cell_lon): (r.region_lat, r.region_lon, r.region_cells) for r in grid_regions(df).collect()}
    assert all(got[c] == (0, 0, 40) for c in snake)
    assert got[(10, 10)] == got[(11, 11)] == (10, 10, 2)
    assert got[(20, 0)] == (20, 0, 1)


def test_bursts_gap_boundary(spark):
    from beatline.operators.bursts import bursts

    # Minutes 0, 60, 120 join (gaps of exactly 60); 181 starts a new run; equal times share one.
    rows = [(1, m) for m in (0, 60, 120, 181, 181, 200)]
    df = spark.createDataFrame(rows, "k int, m int").selectExpr("k", "m * 60 AS s", "m AS t")
    got = sorted((r.burst_start, r.burst_end, r.incident_count) for r in bursts(df, ["k"], "s", "t").collect())
    assert got == [(0, 120, 3), (181, 200, 3)]
