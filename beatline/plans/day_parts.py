"""Incidents by part of the day (Morning, Afternoon, Evening, Night).

The part of day is a ``CASE`` over the HHMM time, evaluated inside whole-stage
code generation; counting is a partial/final hash aggregate with four groups
per key, so the shuffle is tiny whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions import part_of_day
from beatline.operators import sort_small_result
from beatline.plans import inputs
from beatline.plans.sql_parts import INCIDENTS_ALL, duck_part_of_day
from beatline.schemas import RAW_INCIDENT_SCHEMA
from beatline.sources.csv_lines import drop_header_lines, parse_csv_lines
from beatline.sources.tables import read_report_lines

# Premise text of incidents on the street, compared exactly.
STREET = "STREET"


def count_parts_of_day(rows: DataFrame, premise: str | None = STREET, keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows per part of day (and ``keys``), optionally for one premise text only."""
    if premise is not None:
        rows = rows.where(F.col("premis_desc") == premise)
    return rows.groupBy(*keys, part_of_day("time_occ").alias("part_of_day")).agg(
        F.count(F.lit(1)).alias("incident_count")
    )


def incidents_by_part_of_day(spark: SparkSession, base: str, premise: str = STREET) -> DataFrame:
    """Street incidents per part of day, most frequent first."""
    counted = count_parts_of_day(inputs.incidents(spark, base), premise)
    return sort_small_result(counted, F.col("incident_count").desc(), "part_of_day")


INCIDENTS_BY_PART_OF_DAY_SQL = f"""
SELECT {duck_part_of_day('time_occ')} AS part_of_day, count(*) AS incident_count
FROM {INCIDENTS_ALL} WHERE premis_desc = 'STREET' GROUP BY 1 ORDER BY 2 DESC, 1
"""


def part_of_day_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Incident counts by area and part of the day, over all premises."""
    return count_parts_of_day(inputs.incidents(spark, base), None, ("area",))


PART_OF_DAY_BY_AREA_SQL = f"""
SELECT area, {duck_part_of_day('time_occ')} AS part_of_day, count(*) AS incident_count
FROM {INCIDENTS_ALL} GROUP BY 1, 2
"""


def part_of_day_by_premise(spark: SparkSession, base: str) -> DataFrame:
    """Incident counts by premise text, as stored, and part of the day."""
    return count_parts_of_day(inputs.incidents(spark, base), None, ("premis_desc",))


PART_OF_DAY_BY_PREMISE_SQL = f"""
SELECT premis_desc, {duck_part_of_day('time_occ')} AS part_of_day, count(*) AS incident_count
FROM {INCIDENTS_ALL} GROUP BY 1, 2
"""


# --- from raw CSV lines ---------------------------------------------------------------


def report_records(lines: DataFrame) -> DataFrame:
    """Typed incident records from a table of ``(file_name, line_no, line)``.

    Each file's header line is dropped wherever it recurs, empty lines too;
    the rest are split as CSV and bound to the 28 incident columns by position.
    """
    return parse_csv_lines(drop_header_lines(lines), RAW_INCIDENT_SCHEMA)


def parse_report_lines(spark: SparkSession, base: str) -> DataFrame:
    """The raw report lines as typed incident records, headers and blank lines dropped."""
    return report_records(read_report_lines(spark, base))


def incidents_by_part_of_day_text(spark: SparkSession, base: str, premise: str = STREET) -> DataFrame:
    """The street part-of-day counts computed from the raw CSV lines."""
    records = report_records(read_report_lines(spark, base))
    counted = count_parts_of_day(records, premise)
    return sort_small_result(counted, F.col("incident_count").desc(), "part_of_day")


# DuckDB statement splitting CSV lines with a regular expression.
_FIELD_RE = r"""'("(?:[^"]|"")*"|[^,]*),'"""
_UNQUOTE = (
    "lambda x: nullif(CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
    "THEN replace(x[2:length(x) - 1], '\"\"', '\"') ELSE x END, '')"
)
_REPORT_FIELDS = f"""
report_fields AS (
  SELECT l.file_name, l.line_no,
         list_transform(regexp_extract_all(l.line || ',', {_FIELD_RE}, 1), {_UNQUOTE}) AS f
  FROM report_lines l
  LEFT JOIN (SELECT file_name, line AS header FROM report_lines WHERE line_no = 1) h USING (file_name)
  WHERE l.line <> '' AND (h.header IS NULL OR l.line <> h.header))
"""

INCIDENTS_BY_PART_OF_DAY_TEXT_SQL = f"""
WITH {_REPORT_FIELDS}
SELECT {duck_part_of_day('f[4]')} AS part_of_day, count(*) AS incident_count
FROM report_fields WHERE f[16] = 'STREET' GROUP BY 1 ORDER BY 2 DESC, 1
"""

_TYPED = []
for _i, _field in enumerate(RAW_INCIDENT_SCHEMA.fields, start=1):
    _t = {"int": "INT", "double": "DOUBLE"}.get(_field.dataType.simpleString())
    _TYPED.append(f"TRY_CAST(f[{_i}] AS {_t}) AS {_field.name}" if _t else f"f[{_i}] AS {_field.name}")

PARSE_REPORT_LINES_SQL = f"""
WITH {_REPORT_FIELDS}
SELECT file_name, line_no, {', '.join(_TYPED)} FROM report_fields
"""
