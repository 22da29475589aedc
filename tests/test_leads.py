import itertools
import random

import pytest
from pyspark.sql import functions as F

from beatline.functions import parse_report_date
from beatline.plans import leads
from sql_compare import assert_same_rows, table_dir

CASES = [
    (leads.recover_missing_coordinates, leads.RECOVER_MISSING_COORDINATES_SQL),
    (leads.near_repeats_by_crime, leads.NEAR_REPEATS_BY_CRIME_SQL),
    (leads.linked_incidents_by_method, leads.LINKED_INCIDENTS_BY_METHOD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = table_dir(folder)
    assert_same_rows(job(spark, base), sql, base)


def test_recovered_place_is_the_most_frequent_one(spark):
    rows = [
        ("a", " 4900  GALT CT", "12", 34.0, -118.0), ("b", "4900 GALT CT ", "12", 34.1, -118.1),
        ("c", "4900 GALT CT", "12", 34.1, -118.1), ("d", "4900 GALT CT", "13", 35.0, -119.0),
        ("e", "  4900 GALT   CT", "12", 0.0, -118.0), ("f", "ELSEWHERE", "12", None, None),
    ]
    df = spark.createDataFrame(rows, "dr_no string, location string, rpt_dist_no string, lat double, lon double")
    got = {r.dr_no: tuple(r)[2:] for r in leads.with_recovered_places(df).collect()}
    assert got == {"e": (34.1, -118.1, 2), "f": (None, None, 0)}


def test_near_repeats_count_each_row_once(spark):
    """Three rows of one day never repeat each other; the later ones follow them, at 180 m, not at 250 m."""
    day = "01/{:02d}/2020 01:00:00 AM".format
    rows = [
        (1, day(1), 34.0, -118.0), (1, day(1), 34.0, -118.0), (1, day(1), 34.0, -118.0),
        (1, day(15), 34.00162, -118.0), (1, day(15), 34.00162, -118.0), (1, day(14), 33.99775, -118.0),
        (2, day(3), 34.0, -118.0), (2, day(18), 34.0, -118.0), (3, day(2), 34.0, 179.9995), (3, day(3), 34.0, -179.9995),
    ]
    df = spark.createDataFrame(rows, "crm_cd int, date_occ string, lat double, lon double")
    got = sorted(map(tuple, leads.near_repeats(df.withColumn("date_occ", parse_report_date("date_occ"))).collect()))
    assert got == [(1, 6, 2, 2 / 6), (2, 2, 0, 0.0), (3, 2, 1, 0.5)]


def test_near_repeats_never_broadcast_offered_events(spark, capsys):
    """Offered events outnumber the rows they come from, so even few rows must meet by a sorted join."""
    df = spark.createDataFrame([(1, 34.0, -118.0)], "crm_cd int, lat double, lon double")
    leads.near_repeats(df.withColumn("date_occ", F.current_date())).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_similar_methods_need_three_codes_and_half_of_all(spark):
    """Made-up records: b is like a; c shares too few codes; d comes too late."""
    rows = [
        ("a", 1, "2020-01-01", "1 2 3 4"), ("b", 1, "2020-01-31", "4 3  2 9"), ("c", 1, "2020-01-02", "1 2"),
        ("d", 1, "2020-03-02", "1 2 3 4"), ("e", 2, "2020-01-01", "1 2 3 4"), ("f", 1, "2020-01-01", "1 2 3 5 6 7 8"),
    ]
    df = spark.createDataFrame(rows, "dr_no string, crm_cd int, date_occ string, mocodes string")
    found = leads.similar_methods(df.withColumn("date_occ", df.date_occ.cast("date"))).collect()
    assert [tuple(r) for r in found] == [("a", "b", 1, 3, 0.6)]


def test_similar_methods_same_as_all_pairs(spark):
    """Made-up records of few codes, so that many pairs share some; every way to set the least number."""
    rng = random.Random(3)
    rows = [(f"r{i:03}", rng.sample("abcdefghij", rng.randint(1, 8)), rng.randrange(90)) for i in range(150)]
    df = spark.createDataFrame([(r, 1, d, " ".join(c)) for r, c, d in rows], "dr_no string, crm_cd int, d int, mocodes string")
    df = df.selectExpr("*", "date_add(date'2020-01-01', d) AS date_occ")
    for least in (1, 2, 3, 4):
        found = sorted((r.dr_no_a, r.dr_no_b) for r in leads.similar_methods(df, least_shared=least).collect())
        assert found == [
            (a, b) for (a, x, d), (b, y, e) in itertools.combinations(rows, 2)
            if abs(d - e) <= 30 and len({*x} & {*y}) >= max(least, len({*x} | {*y}) / 2)
        ]


@pytest.mark.parametrize("few_codes", [0, 100])
def test_similar_methods_join_on_codes(spark, monkeypatch, capsys, few_codes):
    """Made-up records, some without codes, crime or date: same pairs whether codes are few or many.

    Rows must meet by a sorted join on the codes themselves; their hash is not a column that is shuffled.
    """
    monkeypatch.setattr(leads, "FEW_CODES", few_codes)
    rows = [
        ("a", 1, 1, "7 8 9"), ("b", 1, 1, " 9  8 7 7 "), ("c", 1, 31, "7 8 9 5"), ("d", 1, 60, "5 7 8 9"), ("e", 1, 1, None),
        ("f", 1, 1, " "), ("g", None, 1, "7 8 9"), ("h", 1, None, "7 8 9"), ("i", 2, 1, "7 8 9"),
    ]
    df = spark.createDataFrame(rows, "dr_no string, crm_cd int, d int, mocodes string")
    found = leads.similar_methods(df.selectExpr("*", "date_add(date'2020-01-01', d) AS date_occ"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", "b", 1, 3, 1.0), ("a", "c", 1, 3, 0.75), ("b", "c", 1, 3, 0.75), ("c", "d", 1, 4, 1.0)
    ]
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [xxhash64(x" in plan and "Broadcast" not in plan
