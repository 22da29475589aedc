"""Events recorded several times, and codes that go together."""

import itertools

import pytest

from beatline.plans import events
from sql_compare import assert_same_rows, table_dir

CASES = [
    (events.same_event_records, events.SAME_EVENT_RECORDS_SQL),
    (events.frequent_mocode_sets, events.FREQUENT_MOCODE_SETS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, table_dir(folder)), sql, table_dir(folder))


def test_spellings_and_times(spark):
    """Made-up records: one event in four spellings, a chain in time, and near misses."""
    rows = [
        ("a", "100 W  Main ST ", "1200", 0.0), ("b", "100 W MAIN STR", "1214", 0.0), ("c", " 100 w main st", "1229", 0.0),
        ("d", "101 W MAIN ST", "1200", 0.0), ("e", "100 W MAPLE ST", "1200", 0.0), ("f", "100 W MAIN ST", "1245", 0.0),
        ("g", "SOMEWHERE", "1200", 34.0), ("h", "ELSEWHERE", "1210", 34.0), ("i", "ELSEWHERE", "bad", 34.0), ("j", None, "1200", 0.0), ("k", None, "1200", 0.0),
    ]
    table = spark.createDataFrame(rows, "dr_no string, location string, time_occ string, lat double").selectExpr(
        "*", "lat - 152 * int(lat > 0) AS lon", "510 AS crm_cd", "'0101' AS rpt_dist_no", "date'2020-01-31' AS date_occ"
    )
    found = {r.dr_no: (r.event_id, r.event_records) for r in events.repeated_events(table).collect()}
    assert found == {**dict.fromkeys("abc", ("a", 3)), **dict.fromkeys("gh", ("g", 2))}
    assert events.repeated_events(table.limit(0)).count() == 0


def test_sets_within_sets(spark):
    table = spark.createDataFrame([("1 2 3",)] * 12 + [("2  1",)] * 3 + [(None,)] * 5, "mocodes string")
    found = {r.mocodes: (r.n_codes, r.incident_count) for r in events.common_code_sets(table).collect()}
    assert found == {"1 2": (2, 15), "1 3": (2, 12), "2 3": (2, 12), "1 2 3": (3, 12)}
    assert events.common_code_sets(table.limit(3)).count() == 0


def test_sets_of_every_size_in_records_of_many_codes(spark):
    """Made-up records: one long list that twelve records share, in two orders, and rare codes around it."""
    codes = [f"{i:02}" for i in range(9)]
    rows = [(" ".join(codes if i % 2 else codes[::-1]) + f" x{i}",) for i in range(12)] + [(f"y{i} 00",) for i in range(8)]
    found = {r.mocodes: r.incident_count for r in events.common_code_sets(spark.createDataFrame(rows, "mocodes string")).collect()}
    assert found == {" ".join(c): 12 for n in range(2, 10) for c in itertools.combinations(codes, n)}
