import os
import tempfile

import pytest

from beatline.plans import curation
from sql_compare import assert_same_rows, table_dir

CASES = [
    (curation.load_incidents, curation.LOAD_INCIDENTS_SQL),
    (curation.load_income, curation.LOAD_INCOME_SQL),
    (curation.load_geocodes, curation.LOAD_GEOCODES_SQL),
    (curation.load_stations, curation.LOAD_STATIONS_SQL),
    (curation.table_profile, curation.TABLE_PROFILE_SQL),
    (curation.duplicate_record_report, curation.DUPLICATE_RECORD_REPORT_SQL),
    (curation.merge_incident_extracts, curation.MERGE_INCIDENT_EXTRACTS_SQL),
    (curation.arrest_rate_by_area_crime, curation.ARREST_RATE_BY_AREA_CRIME_SQL),
    (curation.clearance_rate_by_division_year, curation.CLEARANCE_RATE_BY_DIVISION_YEAR_SQL),
    (curation.validate_incidents, curation.VALIDATE_INCIDENTS_SQL),
    (curation.write_partitioned_incidents, curation.WRITE_PARTITIONED_INCIDENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = table_dir(folder)
    assert_same_rows(job(spark, base), sql, base)


@pytest.mark.parametrize("n", [0, 5, 7, 10**6])
def test_preview_shows_rows_of_the_table(spark, n):
    from beatline.plans import inputs

    table = inputs.incidents(spark, table_dir("odd"))
    shown = curation.incident_preview(spark, table_dir("odd"), n)
    assert shown.schema == table.schema
    assert shown.count() == min(n, table.count())
    assert shown.exceptAll(table).count() == 0


def test_merge_rerun_is_unchanged(spark):
    base = table_dir("odd")
    out = tempfile.mkdtemp(prefix="merge-")
    first = sorted(map(tuple, curation.merge_incident_extracts(spark, base, os.path.join(out, "t"), os.path.join(out, "c")).collect()))
    second = sorted(map(tuple, curation.merge_incident_extracts(spark, base, os.path.join(out, "t"), os.path.join(out, "c")).collect()))
    assert first == second
    conflicts = spark.read.parquet(os.path.join(out, "c"))
    assert conflicts.groupBy("dr_no").count().where("count < 2").count() == 0


def test_partition_overwrite_replaces_only_present_partitions(spark):
    from pyspark.sql import functions as F
    from beatline.plans import inputs

    base = table_dir("sf0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="parts-"), "t")
    rows = inputs.incidents(spark, base)
    full = curation.write_partitioned(spark, rows, path)
    total = full.count()
    one_area = rows.where(F.col("area") == 1)
    after = curation.write_partitioned(spark, one_area, path)
    assert after.count() == total
    by_key = {(r.year, r.area): r["count"] for r in after.groupBy("year", "area").count().collect()}
    expected = {(r.year, r.area): r["count"] for r in rows.withColumn("year", F.year("date_occ")).groupBy("year", "area").count().collect()}
    assert by_key == expected


def test_validation_counts_add_up(spark):
    base = table_dir("odd")
    out = tempfile.mkdtemp(prefix="valid-")
    failing = curation.validate_incidents(spark, base, os.path.join(out, "clean"), os.path.join(out, "q"))
    passing = spark.read.parquet(os.path.join(out, "clean"))
    from beatline.sources.tables import read_incident_extracts

    assert failing.count() + passing.count() == read_incident_extracts(spark, base).count()


def test_validated_rows_are_unchanged(spark):
    base, out = table_dir("odd"), tempfile.mkdtemp(prefix="valid-")
    failing = curation.validate_incidents(spark, base, os.path.join(out, "t"), os.path.join(out, "q")).count()
    clean = spark.read.parquet(os.path.join(out, "t"))
    raw = curation.read_incident_extracts(spark, base)
    assert clean.count() + failing == raw.count()
    assert clean.exceptAll(raw).count() == 0


def _extracts(spark, rows):
    """A folder with both extracts; rows are (extract, dr_no, status), made up for the test."""
    from pyspark.sql import functions as F
    from beatline.schemas import RAW_INCIDENT_SCHEMA

    folder = tempfile.mkdtemp(prefix="extracts-")
    for name in ("incidents_2010s", "incidents_2020s"):
        table = spark.createDataFrame([], RAW_INCIDENT_SCHEMA)
        mine = spark.createDataFrame([r[1:] for r in rows if r[0] == name], "dr_no string, status string")
        mine = mine.withColumn("date_occ", F.lit("01/02/2021 01:00:00 PM"))
        table.unionByName(mine, allowMissingColumns=True).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_merge_upserts_into_the_curated_table(spark):
    old, new = "incidents_2010s", "incidents_2020s"
    first = _extracts(spark, [(old, "gone", "IC"), (old, "kept", "IC"), (new, "kept", "AA"), (new, "kept", "AA"), (new, "torn", "IC")])
    second = _extracts(spark, [(old, "kept", "JA"), (old, "made", "IC"), (new, "torn", "IC"), (new, "torn", "AA"), (old, "torn", "AO")])
    out = tempfile.mkdtemp(prefix="merge-")
    table, conflicts = os.path.join(out, "t"), os.path.join(out, "c")

    def merged(folder):
        rows = curation.merge_incident_extracts(spark, folder, table, conflicts).collect()
        return sorted((r.dr_no, r.status, str(r.date_occ)) for r in rows)

    day = "2021-01-02"
    assert merged(first) == [("gone", "IC", day), ("kept", "AA", day), ("torn", "IC", day)]
    for _ in range(2):
        assert merged(second) == [("gone", "IC", day), ("kept", "JA", day), ("made", "IC", day)]
        assert sorted(r.status for r in spark.read.parquet(conflicts).collect()) == ["AA", "IC"]


def test_frequent_records_merge_like_others(spark, monkeypatch):
    """Made-up rows: one record number on most of them, in one version or in two."""
    rows = spark.range(300).selectExpr(
        "if(id < 200, 'often', if(id < 299, 'r' || id, null)) AS dr_no", "int(1 + id % 2) AS _age",
        "named_struct('a', id % 4, 'b', 0L) AS _version", "named_struct('n', id % 4) AS _row",
    )
    assert curation.frequent_records(rows, least=150) == ["often"]
    usual = sorted(map(tuple, curation.newest_versions(rows).collect()))
    monkeypatch.setattr(curation, "frequent_records", lambda rows: ["often"])
    assert sorted(map(tuple, curation.newest_versions(rows).collect())) == usual and len(usual) == 101


def test_every_conflicting_version_has_a_row(spark, monkeypatch):
    """Made-up rows: versions of the newest source only, repeats once, however many rows the record has."""
    rows = spark.createDataFrame(
        [("a", 1, 5), ("a", 1, 5), ("b", 1, 9), ("b", 2, 6), ("b", 2, 7), ("b", 2, 7), ("c", 1, 8), ("c", 2, 8), (None, 1, 1), (None, 1, 2)],
        "dr_no string, _age int, n long",
    ).selectExpr("dr_no", "_age", "named_struct('a', n, 'b', 0L) AS _version", "named_struct('n', n) AS _row")
    for frequent in ([], ["b"], ["a", "b", "c"]):
        monkeypatch.setattr(curation, "frequent_records", lambda rows: frequent)
        assert sorted(map(tuple, curation.newest_versions(rows, every=True).collect())) == [(1, 1), (2, 1), (5, 0), (6, 2), (7, 2), (8, 0)]


def test_merge_snapshot_holds_the_conflicting_versions(spark):
    """The conflict table is read from the snapshot; rows without a record number are in neither table."""
    old, new = "incidents_2010s", "incidents_2020s"
    folder = _extracts(spark, [(old, "a", "IC"), (new, "b", "IC"), (new, "b", "AA"), (new, "b", "AA"), (old, None, "IC"), (old, None, "AO")])
    out = tempfile.mkdtemp(prefix="merge-")
    table, conflicts = os.path.join(out, "t"), os.path.join(out, "c")
    assert [r.dr_no for r in curation.merge_incident_extracts(spark, folder, table, conflicts).collect()] == ["a"]
    assert sorted((r.dr_no, r.status) for r in spark.read.parquet(conflicts).collect()) == [("b", "AA"), ("b", "IC")]
    snapshot = spark.read.parquet(os.path.join(table, "snapshot-0"))
    assert sorted(r.status for r in snapshot.where("dr_no = 'b'").collect()) == ["AA", "IC"]
