"""Previous incidents, level shifts and late reports."""

import itertools
import math
import random

import pytest

from beatline.plans import history
from sql_compare import assert_same_rows, table_dir

CASES = [
    (history.previous_incident_at_place, history.PREVIOUS_INCIDENT_AT_PLACE_SQL),
    (history.nowcast_monthly_counts, history.NOWCAST_MONTHLY_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, table_dir(folder)), sql, table_dir(folder))


def test_previous_incident_across_periods(spark):
    """Made-up incidents at one place: minutes apart, in one minute, and years apart."""
    rows = [("d", "2010-01-01", "0000"), ("c", "2010-01-01", "0000"), ("b", "2010-01-01", "0001"), ("a", "2019-05-05", "1200"), ("e", None, "1200")]
    table = spark.createDataFrame([(i, d, t, 34.0, -118.0) for i, d, t in rows], "dr_no string, d string, time_occ string, lat double, lon double")
    found = history.last_before(table.selectExpr("*", "to_date(d) AS date_occ"))
    got = {r.dr_no: (r.previous_dr_no, r.minutes_since) for r in found.collect()}
    assert got["b"] == ("c", 1) and got["a"][0] == "b" and got["a"][1] > 9 * 365 * 1440
    assert got["c"] == got["d"] == got["e"] == (None, None)


def every_division(counts, least):
    n = len(counts)
    price = 3 * sum((b - a) ** 2 for a, b in zip(counts, counts[1:])) / (2 * (n - 1)) * math.log(n)
    found = []
    for k in range(n // least):
        for cuts in itertools.combinations(range(1, n), k):
            edges = [0, *cuts, n]
            parts = [counts[a:b] for a, b in zip(edges, edges[1:])]
            if all(len(p) >= least for p in parts):
                total = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + k * price
                found.append((round(total, 6), len(edges), edges[:-1]))
    return min(found)[2]


def test_runs_equal_the_best_of_all_divisions():
    rng = random.Random(2)
    for _ in range(150):
        level, counts = 10, []
        for _ in range(rng.randint(4, 14)):
            level = rng.choice([level, level, 10, 40])
            counts.append(level + rng.randint(0, 3))
        assert history.best_runs(counts, 2) == every_division(counts, 2), counts
    assert history.best_runs([5] * 60) == [0] and history.best_runs([1] * 11 + [90] * 12) == [0]


def test_shifts_of_an_area(spark):
    """Made-up months: area 1 doubles in 2012 after a month without incidents, area 2 stays level."""
    months = [(1, 2010 + i // 12, i % 12 + 1, 0 if i == 5 else 10 if i < 24 else 20) for i in range(48)]
    months += [(2, 2010 + i // 12, i % 12 + 1, 7) for i in range(48)]
    table = spark.createDataFrame(months, "area int, y int, m int, n int")
    rows = table.selectExpr("area", "make_date(y, m, 3) AS date_occ", "explode(array_repeat(1, n)) AS one")
    found = history.level_shifts(rows).collect()
    assert [(r.area, str(r.shift_month), r.mean_before, r.mean_after) for r in found] == [(1, "2012-01-01", 230 / 24, 20.0)]
    assert history.incident_level_shifts(spark, table_dir("odd")).columns == ["area", "shift_month", "mean_before", "mean_after"]
