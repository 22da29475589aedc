import os
import tempfile

import pytest

from beatline import cli
from sql_compare import table_dir


def test_resolve_names():
    from beatline.plans import calendar
    from beatline.streaming import jobs

    assert cli.resolve("calendar.top_months_per_year") is calendar.top_months_per_year
    assert cli.resolve("streaming.monthly_counts_stream") is jobs.monthly_counts_stream
    with pytest.raises(SystemExit):
        cli.resolve("calendar.no_such_job")
    with pytest.raises(SystemExit):
        cli.resolve("top_months_per_year")


def test_run_and_write(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert cli.main(["day_parts.incidents_by_part_of_day", table_dir("sf0.001"), "--write", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert {r.part_of_day for r in rows} <= {"Morning", "Afternoon", "Evening", "Night"}


def test_parameters_by_name(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    job = ["stations.assigned_distance_by_year", table_dir("sf0.001"), "--write", out]
    assert cli.main([*job, "--set", "method=cosine"]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(SystemExit):
        cli.main([*job, "--set", "formula=cosine"])
