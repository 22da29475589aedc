import os
import shutil
import tempfile

import pytest

from beatline.plans import calendar, curation, day_parts
from beatline.streaming import ingest_incidents, jobs, run_snapshot_query
from sql_compare import assert_same_rows, table_dir

CASES = [
    (jobs.incremental_incident_ingest, curation.LOAD_INCIDENTS_SQL),
    (jobs.street_part_of_day_stream, day_parts.INCIDENTS_BY_PART_OF_DAY_SQL),
    (jobs.monthly_counts_stream, calendar.MONTHLY_INCIDENT_COUNTS_SQL),
    (jobs.daily_counts_with_lateness, jobs.DAILY_COUNTS_WITH_LATENESS_SQL),
    (jobs.area_alert_stream, jobs.AREA_ALERT_STREAM_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_result_matches_sql(spark, folder, job, sql):
    base = table_dir(folder)
    assert_same_rows(job(spark, base), sql, base)


def _arriving_folder():
    return tempfile.mkdtemp(prefix="arrivals-")


def test_ingest_resumes_without_loss_or_repeats(spark):
    """Files arrive one at a time; every run after a stop resumes the stream."""
    src = table_dir("odd")
    arrivals, work = _arriving_folder(), tempfile.mkdtemp(prefix="ingest-")
    table, ckpt = os.path.join(work, "t"), os.path.join(work, "ck")
    shutil.copy(os.path.join(src, "incidents_2010s.parquet"), arrivals)
    first = ingest_incidents(spark, arrivals, table, ckpt).count()
    shutil.copy(os.path.join(src, "incidents_2020s.parquet"), arrivals)
    second = ingest_incidents(spark, arrivals, table, ckpt)
    again = ingest_incidents(spark, arrivals, table, ckpt)
    assert first == spark.read.parquet(os.path.join(src, "incidents_2010s.parquet")).count()
    assert_same_rows(second, curation.LOAD_INCIDENTS_SQL, src)
    assert again.count() == second.count()


def test_running_counts_survive_restart(spark):
    """Counts after a restart equal counts over all rows, never doubled."""
    src = table_dir("odd")
    arrivals, work = _arriving_folder(), tempfile.mkdtemp(prefix="counts-")
    snap, ckpt = os.path.join(work, "snap"), os.path.join(work, "ck")
    shutil.copy(os.path.join(src, "incidents_2020s.parquet"), arrivals)
    run_snapshot_query(spark, jobs.month_counts(jobs.incident_stream(spark, arrivals)), snap, ckpt)
    shutil.copy(os.path.join(src, "incidents_2010s.parquet"), arrivals)
    run_snapshot_query(spark, jobs.month_counts(jobs.incident_stream(spark, arrivals)), snap, ckpt)
    final = run_snapshot_query(spark, jobs.month_counts(jobs.incident_stream(spark, arrivals)), snap, ckpt)
    assert_same_rows(final.select("year", "month", "incident_count"), calendar.MONTHLY_INCIDENT_COUNTS_SQL, src)


def test_empty_stream_gives_empty_snapshot(spark):
    arrivals, work = _arriving_folder(), tempfile.mkdtemp(prefix="empty-")
    out = run_snapshot_query(
        spark, jobs.month_counts(jobs.incident_stream(spark, arrivals)), os.path.join(work, "s"), os.path.join(work, "c")
    )
    assert out.count() == 0 and out.columns == ["year", "month", "incident_count"]


def test_lateness_stream_replay_and_corrections(spark):
    """Arrivals in two steps and a replayed batch give the batch answer; late
    rows appear in the correction log and closed days trail report time."""
    from beatline.streaming import lateness

    src = table_dir("odd")
    arrivals, work = _arriving_folder(), tempfile.mkdtemp(prefix="late-")
    root, ckpt = os.path.join(work, "t"), os.path.join(work, "ck")
    shutil.copy(os.path.join(src, "incidents_2010s.parquet"), arrivals)
    lateness.run_lateness_stream(spark, jobs.incident_stream(spark, arrivals), root, ckpt)
    shutil.copy(os.path.join(src, "incidents_2020s.parquet"), arrivals)
    final = lateness.run_lateness_stream(spark, jobs.incident_stream(spark, arrivals), root, ckpt)
    assert_same_rows(final, jobs.DAILY_COUNTS_WITH_LATENESS_SQL, src)
    total_late = final.agg({"late_count": "sum"}).first()[0]
    # Replaying the last batch rebuilds the same version from the one before it.
    batch = spark.read.parquet(os.path.join(arrivals, "incidents_2020s.parquet"))
    lateness.apply_batch(spark, batch, 1, root)
    assert_same_rows(lateness.current_daily(spark, root), jobs.DAILY_COUNTS_WITH_LATENESS_SQL, src)
    corrections = spark.read.parquet(os.path.join(root, "corrections")).agg({"late_delta": "sum"}).first()[0]
    assert corrections == total_late
    pointer = max(spark.read.parquet(os.path.join(root, "pointer")).collect())
    assert pointer.batch_id == 1 and pointer.closed_through is not None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_burst_stream_matches_batch_sql(spark, folder):
    from beatline.plans import places

    base = table_dir(folder)
    assert_same_rows(jobs.location_bursts_stream(spark, base), places.LOCATION_BURSTS_SQL, base)


def test_burst_stream_merges_late_events_across_batches(spark):
    """The newer extract arrives first; older events then join earlier bursts."""
    from beatline.plans import places

    src = table_dir("odd")
    arrivals, work = _arriving_folder(), tempfile.mkdtemp(prefix="bursts-")
    root, ckpt = os.path.join(work, "t"), os.path.join(work, "ck")
    from beatline.streaming.bursts import run_burst_stream

    shutil.copy(os.path.join(src, "incidents_2020s.parquet"), arrivals)
    run_burst_stream(spark, jobs.incident_stream(spark, arrivals), root, ckpt)
    shutil.copy(os.path.join(src, "incidents_2010s.parquet"), arrivals)
    final = run_burst_stream(spark, jobs.incident_stream(spark, arrivals), root, ckpt)
    assert_same_rows(final, places.LOCATION_BURSTS_SQL, src)


def _incidents(spark, rows):
    """Raw incident rows from (area, date, time, number), made up for the test."""
    from beatline.schemas import RAW_INCIDENT_SCHEMA

    table = spark.createDataFrame(rows, "area int, d string, time_occ string, n int")
    mine = table.selectExpr(
        "area", "date_format(to_date(d), 'MM/dd/yyyy') || ' 12:00:00 AM' AS date_occ", "time_occ", "34.0D AS lat",
        "-118.0D AS lon", "explode(array_repeat(1, n)) AS one",
    ).drop("one")
    return spark.createDataFrame([], RAW_INCIDENT_SCHEMA).unionByName(mine, allowMissingColumns=True)


def test_late_event_connects_two_bursts_and_a_replay_changes_nothing(spark):
    from beatline.streaming.bursts import current_bursts, store_moments

    root = os.path.join(tempfile.mkdtemp(prefix="bursts-"), "t")
    day = "2021-03-01"
    store_moments(_incidents(spark, [(1, day, "1000", 2), (1, day, "1030", 1), (1, day, "1200", 3)]), 0, root)
    assert sorted(r.incident_count for r in current_bursts(spark, root).collect()) == [3, 3]
    for _ in range(2):
        store_moments(_incidents(spark, [(1, day, "1115", 1), (1, day, "1601", 2)]), 1, root)
        found = current_bursts(spark, root).collect()
        assert [(str(r.burst_start), str(r.burst_end), r.incident_count) for r in found] == [(f"{day} 10:00:00", f"{day} 12:00:00", 7)]


def test_late_rows_revise_alerts(spark):
    """Five incidents a day, then 12 on one day; late rows raise the days before it, and another day."""
    folder = tempfile.mkdtemp(prefix="alerts-")
    days = [f"2021-01-{d:02}" for d in range(1, 32)] + [f"2021-02-{d:02}" for d in range(1, 10)]
    rows = [(1, d, "1200", 5) for d in days] + [(1, "2021-02-10", "1200", 12), (2, "2021-02-10", "1200", 50)]
    _incidents(spark, rows).write.parquet(f"{folder}/incidents_2010s.parquet")
    first = jobs.area_alert_stream(spark, folder).collect()
    assert [(r.area, str(r.day), r.day_count, r.trailing_mean) for r in first] == [(1, "2021-02-10", 12, 5.0)]
    late = [(1, "2021-01-20", "1200", 40), (1, "2021-02-09", "1200", 20)]
    _incidents(spark, late).write.parquet(f"{folder}/incidents_2020s.parquet")
    second = jobs.area_alert_stream(spark, folder).collect()
    assert [(str(r.day), r.day_count) for r in second] == [("2021-02-09", 25)]


def test_extracts_stored_as_folders_are_read(spark):
    base, folder = table_dir("sf0.001"), tempfile.mkdtemp(prefix="folders-")
    names = ("incidents_2010s", "incidents_2020s")
    for name in names:
        spark.read.parquet(f"{base}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    rows = sum(spark.read.parquet(f"{base}/{name}.parquet").count() for name in names)
    assert rows and jobs.incremental_incident_ingest(spark, folder).count() == rows


def test_closed_days_keep_their_on_time_counts(spark):
    """The newer extract comes first; the older one's rows are corrections to closed days."""
    from beatline.streaming import lateness

    src, root = table_dir("odd"), os.path.join(tempfile.mkdtemp(prefix="late-"), "t")
    older, newer = (spark.read.parquet(f"{src}/incidents_20{x}0s.parquet") for x in (1, 2))
    lateness.apply_batch(spark, newer, 0, root)
    closed_through = spark.read.parquet(f"{root}/pointer").first().closed_through
    before = {r.occ_date: r.on_time_count for r in lateness.closed_daily(spark, root).collect()}
    lateness.apply_batch(spark, older, 1, root)
    after = lateness.closed_daily(spark, root).collect()
    reopened = {r.occ_date: r.reopened_count for r in after if r.reopened_count}
    assert reopened
    for r in after:
        if r.occ_date <= closed_through:
            assert r.on_time_count == before.get(r.occ_date, 0)
    log = spark.read.parquet(f"{root}/corrections").where("on_time_delta > 0").collect()
    assert {r.occ_date: r.on_time_delta for r in log} == reopened
    assert_same_rows(lateness.current_daily(spark, root), jobs.DAILY_COUNTS_WITH_LATENESS_SQL, src)
