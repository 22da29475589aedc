"""All headline analyses over CSV and text files, in one report table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions import decode_descent
from beatline.plans.calendar import TOP_MONTHS_PER_YEAR_SQL, rank_months
from beatline.plans.day_parts import INCIDENTS_BY_PART_OF_DAY_SQL, INCIDENTS_BY_PART_OF_DAY_TEXT_SQL, STREET, count_parts_of_day
from beatline.plans.income import (
    CITY,
    DESCENT_IN_BOTTOM_INCOME_ZIPS_SQL,
    DESCENT_IN_TOP_INCOME_ZIPS_SQL,
    DESCENT_LABEL_SQL,
    descent_in_zips,
    rank_incomes,
)
from beatline.plans.stations import (
    ASSIGNED_DISTANCE_BY_DIVISION_SQL,
    ASSIGNED_DISTANCE_BY_YEAR_SQL,
    NEAREST_DISTANCE_BY_DIVISION_SQL,
    NEAREST_DISTANCE_BY_YEAR_SQL,
    assigned_distance,
    nearest_distance,
)
from beatline.schemas import GEOCODE_SCHEMA, INCOME_SCHEMA, RAW_INCIDENT_SCHEMA, STATION_SCHEMA
from beatline.session import shared_path
from beatline.sources.csv_lines import drop_header_lines, parse_csv_lines, read_text_lines
from beatline.sources.tables import INCIDENT_EXTRACTS, clean_geocodes, clean_incidents, clean_income, read_csv_table

_USED = ["dr_no", "area", "date_occ", "time_occ", "premis_desc", "weapon_used_cd", "vict_descent", "lat", "lon"]


def _part(analysis: str, rows: DataFrame, label=None) -> DataFrame:
    """Result rows of one analysis in the report's columns."""
    have = rows.columns
    return rows.select(
        F.lit(analysis).alias("analysis"),
        (F.col("year") if "year" in have else F.lit(None)).cast("int").alias("year"),
        (F.lit(None) if label is None else F.col(label)).cast("string").alias("label"),
        F.col("incident_count").cast("long").alias("incident_count"),
        (F.col("avg_distance_km") if "avg_distance_km" in have else F.lit(None)).cast("double").alias("avg_distance_km"),
    )


def crime_report(
    spark: SparkSession,
    folder: str,
    premise: str = STREET,
    year: int = 2015,
    community: str = CITY,
    weapon: str = "1",
    method: str = "haversine",
) -> DataFrame:
    """Run every headline analysis on the files of ``folder``; one row per result row.

    The folder holds ``incidents_2010s.csv``, ``incidents_2020s.csv``,
    ``geocodes.csv``, ``zip_income.csv`` and ``police_stations.csv``, each a
    headered CSV file or a folder of them, and the raw extracts as text files
    anywhere under ``report_lines``. ``premise``, ``year``, ``community`` and
    ``weapon`` (a prefix of weapon codes) choose what the analyses look at;
    ``method`` is the formula of the distances, ``haversine`` or ``cosine``.

    CSV can't be read by column, so the incidents are parsed once and the columns
    in use kept as Parquet in the shared folder while the analyses run.
    """
    folder = folder.rstrip("/")

    def table(name: str, schema) -> DataFrame:
        return read_csv_table(spark, f"{folder}/{name}.csv", schema)

    parsed = shared_path(spark, "report", uuid.uuid4().hex)
    for name in INCIDENT_EXTRACTS:
        clean_incidents(table(name, RAW_INCIDENT_SCHEMA)).select(*_USED).write.mode("append").parquet(parsed)
    incidents = spark.read.parquet(parsed)
    geocodes = clean_geocodes(table("geocodes", GEOCODE_SCHEMA))
    income, stations = clean_income(table("zip_income", INCOME_SCHEMA)), table("police_stations", STATION_SCHEMA)
    lines = drop_header_lines(read_text_lines(spark, f"{folder}/report_lines"), first_line_no=None)

    def descents(highest: bool) -> DataFrame:
        zips = rank_incomes(income, highest=highest, community=community)
        counted = descent_in_zips(incidents, geocodes, zips, year)
        return counted.groupBy(decode_descent("vict_descent").alias("descent")).agg(
            F.sum("incident_count").alias("incident_count")
        )

    parts = [
        _part("top_months_per_year", rank_months(incidents), "month"),
        _part("incidents_by_part_of_day", count_parts_of_day(incidents, premise), "part_of_day"),
        _part(
            "incidents_by_part_of_day_text",
            count_parts_of_day(parse_csv_lines(lines, RAW_INCIDENT_SCHEMA), premise),
            "part_of_day",
        ),
        _part("descent_in_top_income_zips", descents(True), "descent"),
        _part("descent_in_bottom_income_zips", descents(False), "descent"),
        _part("assigned_distance_by_year", assigned_distance(incidents, stations, "year", weapon=weapon, method=method)),
        _part("assigned_distance_by_division", assigned_distance(incidents, stations, "division", weapon=weapon, method=method), "division"),
        _part("nearest_distance_by_year", nearest_distance(incidents, stations, "year", weapon=weapon, method=method)),
        _part("nearest_distance_by_division", nearest_distance(incidents, stations, "division", weapon=weapon, method=method), "division"),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionAll(part)
    return report


def _part_sql(analysis: str, sql: str, year: str = "NULL", label: str = "NULL", distance: str = "NULL") -> str:
    return f"""
SELECT '{analysis}' AS analysis, CAST({year} AS INT) AS year, CAST({label} AS VARCHAR) AS label,
       CAST(sum(incident_count) AS BIGINT) AS incident_count, CAST(max({distance}) AS DOUBLE) AS avg_distance_km
FROM ({sql}) GROUP BY 1, 2, 3"""


# The report with default parameters, from the tables that the files were made of.
CRIME_REPORT_SQL = " UNION ALL ".join(
    [
        _part_sql("top_months_per_year", TOP_MONTHS_PER_YEAR_SQL, "year", "month"),
        _part_sql("incidents_by_part_of_day", INCIDENTS_BY_PART_OF_DAY_SQL, label="part_of_day"),
        _part_sql("incidents_by_part_of_day_text", INCIDENTS_BY_PART_OF_DAY_TEXT_SQL, label="part_of_day"),
        _part_sql("descent_in_top_income_zips", DESCENT_IN_TOP_INCOME_ZIPS_SQL, label=DESCENT_LABEL_SQL),
        _part_sql("descent_in_bottom_income_zips", DESCENT_IN_BOTTOM_INCOME_ZIPS_SQL, label=DESCENT_LABEL_SQL),
        _part_sql("assigned_distance_by_year", ASSIGNED_DISTANCE_BY_YEAR_SQL, "year", distance="avg_distance_km"),
        _part_sql("assigned_distance_by_division", ASSIGNED_DISTANCE_BY_DIVISION_SQL, label="division", distance="avg_distance_km"),
        _part_sql("nearest_distance_by_year", NEAREST_DISTANCE_BY_YEAR_SQL, "year", distance="avg_distance_km"),
        _part_sql("nearest_distance_by_division", NEAREST_DISTANCE_BY_DIVISION_SQL, label="division", distance="avg_distance_km"),
    ]
)
