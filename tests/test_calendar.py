import pytest

from beatline.plans import calendar
from sql_compare import assert_same_rows, table_dir

CASES = [
    (calendar.top_months_per_year, calendar.TOP_MONTHS_PER_YEAR_SQL),
    (calendar.monthly_incident_counts, calendar.MONTHLY_INCIDENT_COUNTS_SQL),
    (calendar.incidents_by_area_year, calendar.INCIDENTS_BY_AREA_YEAR_SQL),
    (calendar.monthly_counts_by_area, calendar.MONTHLY_COUNTS_BY_AREA_SQL),
    (calendar.yearly_change_by_area, calendar.YEARLY_CHANGE_BY_AREA_SQL),
    (calendar.rolling_28_day_counts_by_area, calendar.ROLLING_28_DAY_COUNTS_BY_AREA_SQL),
    (calendar.weekday_hour_counts, calendar.WEEKDAY_HOUR_COUNTS_SQL),
    (calendar.reporting_delay_by_area, calendar.REPORTING_DELAY_BY_AREA_SQL),
    (calendar.status_by_year, calendar.STATUS_BY_YEAR_SQL),
    (calendar.firearm_incidents_by_area_year, calendar.FIREARM_INCIDENTS_BY_AREA_YEAR_SQL),
    (calendar.grid_cell_density, calendar.GRID_CELL_DENSITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = table_dir(folder)
    assert_same_rows(job(spark, base), sql, base)


def test_top_months_order_and_ties(spark):
    rows = calendar.top_months_per_year(spark, table_dir("sf0.01")).collect()
    years = [r.year for r in rows]
    assert years == sorted(years, key=lambda y: (y is not None, y))
    for r in rows:
        assert r.month_rank in (1, 2, 3)
