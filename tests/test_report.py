import os
import tempfile

from pyspark.sql import functions as F

from beatline import cli
from beatline.plans import income, inputs, report, stations
from sql_compare import assert_same_rows, table_dir


def _files(spark, base):
    folder = tempfile.mkdtemp(prefix="files-")
    for name in ("incidents_2010s", "incidents_2020s", "geocodes", "zip_income", "police_stations"):
        rows = spark.read.parquet(f"{base}/{name}.parquet").write.option("header", True).option("escape", '"')
        rows.options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{folder}/{name}.csv")
    for (name,) in spark.read.parquet(f"{base}/report_lines.parquet").select("file_name").distinct().collect():
        lines = spark.read.parquet(f"{base}/report_lines.parquet").where(F.col("file_name") == name)
        os.makedirs(f"{folder}/report_lines", exist_ok=True)
        with open(f"{folder}/report_lines/{name}", "w") as f:
            f.writelines(r.line + "\n" for r in lines.orderBy("line_no").collect())
    return folder


def test_report_from_files_equals_the_analyses_of_the_tables(spark):
    base = table_dir("odd")
    folder = _files(spark, base)
    assert_same_rows(report.crime_report(spark, folder), report.CRIME_REPORT_SQL, base)

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "report")
    options = ["--set", "year=2016", "--set", "weapon=2", "--set", "premise=SIDEWALK"]
    assert cli.main(["report.crime_report", folder, "--write", out, *options]) == 0
    found = spark.read.parquet(out)
    rows = inputs.incidents(spark, base)
    expected = stations.assigned_distance(rows, inputs.stations(spark, base), "year", weapon="2").collect()
    got = found.where("analysis = 'assigned_distance_by_year'").orderBy("year").collect()
    assert [(r.year, r.incident_count) for r in got] == [(r.year, r.incident_count) for r in expected]
    zips = income.rank_incomes(inputs.income(spark, base))
    n = income.descent_in_zips(rows, inputs.geocodes(spark, base), zips, 2016).agg(F.sum("incident_count")).first()[0]
    assert found.where("analysis = 'descent_in_top_income_zips'").agg(F.sum("incident_count")).first()[0] == n
    walks = rows.where("premis_desc = 'SIDEWALK'").count()
    assert (found.where("analysis = 'incidents_by_part_of_day'").agg(F.sum("incident_count")).first()[0] or 0) == walks
