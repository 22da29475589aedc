"""Jobs stay exact when one record at one address holds a third of all rows."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from beatline.plans import calendar, curation, income, places, profiles, stations
from sql_compare import TABLES, assert_same_rows, table_dir

CASES = [
    (stations.nearest_distance_by_year, stations.NEAREST_DISTANCE_BY_YEAR_SQL),
    (stations.assigned_distance_by_division, stations.ASSIGNED_DISTANCE_BY_DIVISION_SQL),
    (stations.nearest_station_per_incident, stations.NEAREST_STATION_PER_INCIDENT_SQL),
    (stations.station_catchment_counts, stations.STATION_CATCHMENT_COUNTS_SQL),
    (income.descent_by_zip_2015, income.DESCENT_BY_ZIP_2015_SQL),
    (income.geocode_incidents, income.GEOCODE_INCIDENTS_SQL),
    (income.incidents_per_zip_with_income, income.INCIDENTS_PER_ZIP_WITH_INCOME_SQL),
    (curation.duplicate_record_report, curation.DUPLICATE_RECORD_REPORT_SQL),
    (curation.merge_incident_extracts, curation.MERGE_INCIDENT_EXTRACTS_SQL),
    (profiles.hotspot_addresses, profiles.HOTSPOT_ADDRESSES_SQL),
    (places.location_bursts, places.LOCATION_BURSTS_SQL),
    (calendar.top_months_per_year, calendar.TOP_MONTHS_PER_YEAR_SQL),
]


@pytest.fixture(scope="module")
def skewed_folder(spark):
    src = table_dir("odd")
    folder = tempfile.mkdtemp(prefix="skewed-")
    for t in TABLES:
        if t != "incidents_2010s":
            shutil.copy(os.path.join(src, f"{t}.parquet"), folder)
    older = spark.read.parquet(os.path.join(src, "incidents_2010s.parquet"))
    geocoded = spark.read.parquet(os.path.join(src, "geocodes.parquet")).select("lat", "lon").distinct()
    hot = (
        older.where("weapon_used_cd LIKE '1%' AND date_occ LIKE '%/2015 %' AND vict_descent = 'H'")
        .join(geocoded, ["lat", "lon"], "left_semi")
        .limit(1)
    )
    newer_rows = spark.read.parquet(os.path.join(src, "incidents_2020s.parquet")).count()
    # c copies make a third of all rows once 2c >= the other rows.
    n_copies = (older.count() + newer_rows) // 2 + 1
    copies = spark.range(n_copies).crossJoin(hot).drop("id").select(*older.columns)
    older.unionByName(copies).coalesce(4).write.parquet(os.path.join(folder, "incidents_2010s.parquet"))
    return folder


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_exact_under_a_hot_record(spark, skewed_folder, job, sql):
    assert_same_rows(job(spark, skewed_folder), sql, skewed_folder)


def test_hot_record_is_a_third_of_rows(spark, skewed_folder):
    rows = spark.read.parquet(os.path.join(skewed_folder, "incidents_2010s.parquet")).unionByName(
        spark.read.parquet(os.path.join(skewed_folder, "incidents_2020s.parquet"))
    )
    top = rows.groupBy("dr_no").count().agg(F.max("count")).first()[0]
    assert top >= rows.count() / 3
