"""Stored daily summaries against exact figures."""

import math
import tempfile

import pytest

from beatline.plans import inputs, summaries
from sql_compare import duck_rows, table_dir


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_trailing_year_within_error(spark, folder):
    base = table_dir(folder)
    found = {tuple(r[:2]): r for r in summaries.rolling_year_summary_by_area(spark, base).collect()}
    _, exact = duck_rows(summaries.ROLLING_YEAR_SUMMARY_BY_AREA_SQL, base)
    assert found.keys() == {r[:2] for r in exact}
    for area, month, n, places, median, p90 in exact:
        r = found[area, month]
        assert (r.incident_count, r.median_age, r.p90_age) == (n, median, p90)
        assert math.isclose(r.distinct_places, places, rel_tol=0.05)


def test_batches_add_up_and_replace_themselves(spark):
    rows = inputs.incidents(spark, table_dir("odd"))
    path = tempfile.mkdtemp(prefix="summaries-")
    halves = [rows.where("hash(dr_no) % 2 = 0"), rows.where("hash(dr_no) % 2 <> 0")]
    for batch, part in [("a", halves[0]), ("b", rows), ("b", halves[1])]:
        summaries.store_batch(part, path, batch)
    stored = spark.read.parquet(path)
    first, last = rows.selectExpr("min(date_occ)", "max(date_occ)").first()
    found = {r.area: r.incident_count for r in summaries.summary_between(stored, first, last).collect()}
    assert found == {r.area: r["count"] for r in rows.where("date_occ IS NOT NULL").groupBy("area").count().collect()}
    one_day = summaries.summary_between(stored, first, first).collect()
    assert sum(r.incident_count for r in one_day) == rows.where(rows.date_occ == first).count()


def test_ages_of_merged_days_stay_few(spark):
    """Made-up victims of three ages over 60 days: a longer period lists each age once, whatever its length."""
    rows = spark.range(600).selectExpr(
        "int(id % 2) AS area", "date_add(date'2020-01-01', int(id / 10)) AS date_occ", "int(20 + id % 3) AS vict_age",
        "34.0 AS lat", "-118.0 AS lon",
    )
    merged = summaries.merge_summaries(summaries.day_summaries(rows), "area").collect()
    assert {r.area: (r.n, sorted(map(tuple, r.ages))) for r in merged} == {
        area: (300, [(20, 100), (21, 100), (22, 100)]) for area in (0, 1)
    }
