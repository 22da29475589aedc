"""Readers: CSV round trips, raw text lines, binding by position, cleaning rules."""

import os
import tempfile

from pyspark.sql import functions as F

from beatline.functions import clean_currency, clean_zip, is_firearm, is_located, is_valid_hhmm, parse_report_date
from beatline.schemas import INCIDENT_NAMES, RAW_INCIDENT_SCHEMA
from beatline.sources import (
    bind_by_position,
    drop_header_lines,
    parse_csv_lines,
    read_csv_table,
    read_incident_extracts,
    read_text_lines,
)
from sql_compare import table_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_csv_round_trip_of_incident_extracts(spark):
    base = table_dir("odd")
    rows = read_incident_extracts(spark, base)
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "extracts")
    # Header names differ from the schema on purpose: fields bind by position.
    renamed = rows.toDF(*[f"Source Column {i}" for i in range(len(INCIDENT_NAMES))])
    writer = renamed.write.option("header", True).option("escape", '"').option("emptyValue", "")
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder)
    back = read_csv_table(spark, folder, RAW_INCIDENT_SCHEMA)
    assert back.columns == INCIDENT_NAMES
    # CSV cannot tell an empty text from NULL; compare with empty texts read as NULL.
    expected = rows.select([F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in rows.dtypes])
    assert _rows(back) == _rows(expected)


def test_csv_reader_rules(spark):
    folder = tempfile.mkdtemp(prefix="csvrules-")
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("A,B,C\n")
        f.write('"u, v",01,x\n')
        f.write('"say ""hi"", ok",,\n')
        f.write("short\n")
    schema = "name string, n int, m int"
    got = read_csv_table(spark, folder, spark.createDataFrame([], schema).schema).collect()
    assert [tuple(r) for r in got] == [("u, v", 1, None), ('say "hi", ok', None, None), ("short", None, None)]


def test_text_lines_from_files(spark):
    """Raw files read as lines: headers dropped wherever they recur, fields parsed."""
    folder = tempfile.mkdtemp(prefix="text-")
    header = ",".join(INCIDENT_NAMES)
    with open(os.path.join(folder, "x.csv"), "w") as f:
        f.write(header + "\n")
        f.write('1,01/02/2010 12:00:00 AM,01/02/2010 12:00:00 AM,0930,3,"North, East"\n')
        f.write("\n")
        f.write(header + "\n")
        f.write("2,,,2400,4\n")
    lines = read_text_lines(spark, folder)
    parsed = parse_csv_lines(drop_header_lines(lines, first_line_no=None), RAW_INCIDENT_SCHEMA).orderBy("line_no").collect()
    assert [(r.dr_no, r.area, r.area_name, r.time_occ) for r in parsed] == [
        ("1", 3, "North, East", "0930"),
        ("2", 4, None, "2400"),
    ]


def test_bind_by_position_pads_and_casts(spark):
    df = spark.createDataFrame([("a", "7")], "x string, y string")
    schema = spark.createDataFrame([], "name string, n int, extra double").schema
    assert [tuple(r) for r in bind_by_position(df, schema).collect()] == [("a", 7, None)]


def test_cleaning_rules(spark):
    df = spark.createDataFrame(
        [
            ("01/08/2020 12:00:00 AM", "$52,806", "90001-1234", "102", 34.0, -118.0, "0930"),
            ("12/31/2015 11:59:59 PM", "$1,234.50", "90001;90002", "1", 0.0, -118.0, "2400"),
            ("02/30/2020 12:00:00 AM", "-$5", "CA 90001-1", "1000", 34.0, 0.0, "12:30"),
            ("2020-01-08", "n/a", "none", "201", None, -118.0, "2359"),
            ("x", None, None, None, 0.0, 0.0, "960"),
            ("", "$99,999,999,999", "90012 ", "102 ", 34.1, -118.2, None),
        ],
        "d string, m string, z string, w string, lat double, lon double, t string",
    )
    out = df.select(
        parse_report_date("d").alias("d"), clean_currency("m").alias("m"), clean_zip("z").alias("z"),
        is_firearm("w").alias("w"), is_located("lat", "lon").alias("loc"), is_valid_hhmm("t").alias("t"),
    ).collect()
    import datetime

    assert [r.d for r in out] == [datetime.date(2020, 1, 8), datetime.date(2015, 12, 31), None, None, None, None]
    assert [r.m for r in out] == [52806, 123450, 5, None, None, None]
    assert [r.z for r in out] == ["90001", "90001", "CA 90001", "none", None, "90012"]
    assert [r.w for r in out] == [True, True, True, False, False, True]
    assert [r.loc for r in out] == [True, False, False, False, False, True]
    assert [r.t for r in out] == [True, False, False, True, False, False]
