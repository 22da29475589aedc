import csv
import io

import pytest

from beatline.plans import day_parts
from beatline.sources.csv_lines import drop_header_lines, parse_csv_lines, split_csv_fields
from beatline.schemas import RAW_INCIDENT_SCHEMA
from sql_compare import assert_same_rows, table_dir

CASES = [
    (day_parts.incidents_by_part_of_day, day_parts.INCIDENTS_BY_PART_OF_DAY_SQL),
    (day_parts.part_of_day_by_area, day_parts.PART_OF_DAY_BY_AREA_SQL),
    (day_parts.part_of_day_by_premise, day_parts.PART_OF_DAY_BY_PREMISE_SQL),
    (day_parts.incidents_by_part_of_day_text, day_parts.INCIDENTS_BY_PART_OF_DAY_TEXT_SQL),
    (day_parts.parse_report_lines, day_parts.PARSE_REPORT_LINES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = table_dir(folder)
    assert_same_rows(job(spark, base), sql, base)


def test_part_of_day_bounds(spark):
    from beatline.functions import part_of_day

    times = ["0459", "0500", "1159", "1200", "1659", "1700", "2059", "2100", "0575", "1175", "2400", None, "abc", "930", " 930", "12:30", ""]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = [r.p for r in df.select(part_of_day("t").alias("p")).collect()]
    assert got == [
        "Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night",
        "Morning", "Night", "Night", "Night", "Night", "Morning", "Night", "Night", "Night",
    ]


def test_csv_split_matches_python_csv(spark):
    base = table_dir("odd")
    lines = spark.read.parquet(f"{base}/report_lines.parquet")
    rows = lines.select("line", split_csv_fields("line", 40).alias("f")).collect()
    for r in rows:
        expected = next(csv.reader(io.StringIO(r.line)), [])
        expected = [x if x != "" else None for x in expected] + [None] * (40 - len(expected))
        assert list(r.f) == expected[:40], r.line


def test_headers_dropped_everywhere(spark):
    header = ",".join(f.name for f in RAW_INCIDENT_SCHEMA.fields)
    data = [
        ("a.csv", 1, header),
        ("a.csv", 2, '1,01/02/2010 12:00:00 AM,,0930,3,"North, East",0320'),
        ("a.csv", 3, ""),
        ("a.csv", 4, header),
        ("a.csv", 5, '2,"say ""hi"", ok"'),
        ("b.csv", 1, "other header"),
        ("b.csv", 2, header),
    ]
    lines = spark.createDataFrame(data, "file_name string, line_no bigint, line string")
    kept = drop_header_lines(lines).orderBy("file_name", "line_no").collect()
    assert [(r.file_name, r.line_no) for r in kept] == [("a.csv", 2), ("a.csv", 5), ("b.csv", 2)]
    parsed = parse_csv_lines(drop_header_lines(lines), RAW_INCIDENT_SCHEMA).orderBy("file_name", "line_no").collect()
    assert parsed[0].area_name == "North, East" and parsed[0].area == 3 and parsed[0].date_occ is None
    assert parsed[1].date_rptd == 'say "hi", ok' and parsed[1].lat is None
    # In b.csv the first line is the header, so the canonical header line is a record there.
    assert parsed[2].dr_no == "dr_no" and parsed[2].area is None


def test_text_form_equals_table_form_over_same_records(spark):
    """Counting the parsed lines gives what counting the same rows as a table gives."""
    base = table_dir("sf0.01")
    records = day_parts.parse_report_lines(spark, base)
    via_table = day_parts.count_parts_of_day(records).collect()
    via_text = day_parts.incidents_by_part_of_day_text(spark, base).collect()
    assert sorted(map(tuple, via_table)) == sorted(map(tuple, via_text))
