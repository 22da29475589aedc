"""Physical plans: analyses stay in the JVM, ranks are limited before the
shuffle, and filters and column choices reach the Parquet scans."""

import pytest

from beatline.plans import calendar, curation, day_parts, income, places, profiles, stations
from sql_compare import table_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    calendar.top_months_per_year, calendar.rolling_28_day_counts_by_area, calendar.weekday_hour_counts,
    day_parts.incidents_by_part_of_day, day_parts.incidents_by_part_of_day_text,
    income.descent_in_top_income_zips, income.descent_by_income_quintile, income.geocode_conflicts,
    stations.assigned_distance_by_year, stations.nearest_distance_by_division, stations.nearest_vs_assigned_station,
    stations.incidents_near_stations, profiles.top_crime_types_per_area, profiles.crime_code_cooccurrence,
    places.location_bursts, curation.duplicate_record_report, curation.table_profile,
]


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_analysis_plans(spark, capsys, job):
    text = plan_text(job(spark, table_dir("sf0.001")), capsys)
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [calendar.top_months_per_year, profiles.top_crime_types_per_area])
def test_top_n_is_limited_before_the_shuffle(spark, capsys, job):
    assert "WindowGroupLimit" in plan_text(job(spark, table_dir("sf0.001")), capsys)


def test_firearm_filters_and_columns_reach_the_scan(spark, capsys):
    text = plan_text(stations.nearest_distance_by_year(spark, table_dir("sf0.001")), capsys)
    assert "StringStartsWith(weapon_used_cd,1)" in text
    assert "Not(EqualTo(lat,0.0))" in text
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema") and "dr_no" in line]
    assert scans and all("mocodes" not in line and "location" not in line for line in scans)


def test_top_months_reads_only_the_date(spark, capsys):
    text = plan_text(calendar.top_months_per_year(spark, table_dir("sf0.001")), capsys)
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans and all(line.strip() == "ReadSchema: struct<date_occ:string>" for line in scans)


def test_repeated_records_are_found_by_hash(spark, capsys):
    text = plan_text(curation.duplicate_record_report(spark, table_dir("sf0.001")), capsys)
    shuffled = text.split("Exchange\n")[1:]
    assert shuffled and all("mocodes" not in part.split("Arguments")[0] for part in shuffled)
