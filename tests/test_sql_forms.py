"""The Spark SQL forms return what the DataFrame forms return."""

import pytest

from beatline.plans import day_parts, income, sql_forms, stations
from beatline.plans import calendar
from sql_compare import assert_same_rows, table_dir

CASES = [
    (sql_forms.top_months_per_year_sql, calendar.TOP_MONTHS_PER_YEAR_SQL),
    (sql_forms.incidents_by_part_of_day_sql, day_parts.INCIDENTS_BY_PART_OF_DAY_SQL),
    (sql_forms.descent_in_top_income_zips_sql, income.DESCENT_IN_TOP_INCOME_ZIPS_SQL),
    (sql_forms.descent_in_bottom_income_zips_sql, income.DESCENT_IN_BOTTOM_INCOME_ZIPS_SQL),
    (sql_forms.assigned_distance_by_year_sql, stations.ASSIGNED_DISTANCE_BY_YEAR_SQL),
    (sql_forms.assigned_distance_by_division_sql, stations.ASSIGNED_DISTANCE_BY_DIVISION_SQL),
    (sql_forms.nearest_distance_by_year_sql, stations.NEAREST_DISTANCE_BY_YEAR_SQL),
    (sql_forms.nearest_distance_by_division_sql, stations.NEAREST_DISTANCE_BY_DIVISION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sql_form_matches(spark, folder, job, sql):
    base = table_dir(folder)
    assert_same_rows(job(spark, base), sql, base)


def test_sql_and_dataframe_forms_agree_in_order(spark):
    base = table_dir("sf0.01")
    a = [tuple(r) for r in sql_forms.top_months_per_year_sql(spark, base).collect()]
    b = [tuple(r) for r in calendar.top_months_per_year(spark, base).collect()]
    assert a == b


def test_many_stations_take_the_grid_search(spark, monkeypatch):
    base = table_dir("odd")
    monkeypatch.setattr(sql_forms, "DEFAULT_MAX_BROADCAST_SITES", 3)
    assert_same_rows(sql_forms.nearest_distance_by_division_sql(spark, base), stations.NEAREST_DISTANCE_BY_DIVISION_SQL, base)
