"""Loading, checking, merging and writing the incident records.

These jobs produce tables rather than reports. Each writes Parquet under the
shared folder (``spark.checkpoint.dir`` or its fallbacks, see
``beatline.session``) unless an output path is given, and returns the
written table read back. Overwrite semantics make every rerun idempotent.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.functions import is_valid_hhmm, parse_report_date
from beatline.plans import inputs
from beatline.plans.sql_parts import INCIDENTS_ALL, duck_date, duck_income, duck_valid_hhmm, duck_zip
from beatline.schemas import CLEAN_INCIDENT_SCHEMA, INCIDENT_NAMES
from beatline.session import shared_path
from beatline.sources.tables import (
    INCIDENT_EXTRACTS,
    clean_incidents,
    read_incident_extracts,
    rename_stations,
)
from beatline.sources.writers import read_or_empty, read_written, write_partitions, write_table

# Case statuses that mean an arrest (adult, juvenile).
ARREST_STATUSES = ("AA", "JA")


def table_path(spark: SparkSession, output: str | None, name: str, base: str) -> str:
    """The given output path, else a table folder specific to the source folder."""
    if output:
        return output
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return shared_path(spark, "tables", f"{name}-{tag}")


# --- loads ------------------------------------------------------------------------------


def load_incidents(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Both extracts, every row, dates parsed; written as the incident table."""
    path = write_table(inputs.incidents(spark, base), table_path(spark, output, "incidents", base))
    return read_written(spark, path, CLEAN_INCIDENT_SCHEMA)


LOAD_INCIDENTS_SQL = f"""
SELECT {', '.join(duck_date(c) + ' AS ' + c if c in ('date_rptd', 'date_occ') else c for c in INCIDENT_NAMES)}
FROM {INCIDENTS_ALL}
"""


def load_income(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Write the income table with the money text as a whole number; read it back."""
    path = write_table(inputs.income(spark, base), table_path(spark, output, "income", base))
    return read_written(spark, path)


LOAD_INCOME_SQL = f"SELECT zip_code, community, {duck_income('median_income')} AS median_income FROM zip_income"


def load_geocodes(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Write the geocode table with ZIPs cut after their first digit run; read it back."""
    path = write_table(inputs.geocodes(spark, base), table_path(spark, output, "geocodes", base))
    return read_written(spark, path)


LOAD_GEOCODES_SQL = f"SELECT lat, lon, {duck_zip('zip_code')} AS zip_code FROM geocodes"


def load_stations(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Write the station table with descriptive column names; read it back."""
    path = write_table(rename_stations(inputs.stations(spark, base)), table_path(spark, output, "stations", base))
    return read_written(spark, path)


LOAD_STATIONS_SQL = """
SELECT x AS station_lon, y AS station_lat, fid AS station_id, division, location AS station_location, prec AS precinct
FROM police_stations
"""


# --- describing the loaded table -------------------------------------------------------------


def profile(table: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type name, row and column counts.

    The column list comes from the schema; the row count is one aggregate.
    """
    cols = F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(name.lower()).alias("column_name"), F.lit(dtype).alias("data_type"))
            for i, (name, dtype) in enumerate(table.dtypes, start=1)
        ]
    )
    counted = table.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(F.inline(cols), "n_rows", F.lit(len(table.columns)).alias("n_columns"))


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Row count, column count and each column's type of the loaded incident table."""
    return profile(inputs.incidents(spark, base))


def _profile_sql() -> str:
    kinds = {f.name: f.dataType.simpleString() for f in CLEAN_INCIDENT_SCHEMA.fields}
    values = ", ".join(f"({i}, '{n}', '{kinds[n]}')" for i, n in enumerate(INCIDENT_NAMES, start=1))
    return f"""
SELECT CAST(c.position AS INT) AS position, c.column_name, c.data_type,
       (SELECT count(*) FROM {INCIDENTS_ALL}) AS n_rows, 28 AS n_columns
FROM (VALUES {values}) c(position, column_name, data_type)
"""


TABLE_PROFILE_SQL = _profile_sql()


def incident_preview(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the loaded incident table, for a look at it."""
    return inputs.incidents(spark, base).limit(n)


def row_version() -> F.Column:
    """``_version``: 128 hash bits of a raw row. NULLs count in the hash, so they can't shift."""
    parts = [F.col(c) for c in INCIDENT_NAMES] + [F.col(c).isNull() for c in INCIDENT_NAMES]
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b")).alias("_version")


# --- repeated record numbers -------------------------------------------------------------------


def duplicate_records(rows: DataFrame, source_col: str = "_source") -> DataFrame:
    """Record numbers with two or more rows: rows, distinct versions, per extract.

    Exact repeats (NULLs equal) collapse map-side by a hash of the row, so only the
    record number and 16 bytes of each version are shuffled.
    """
    older, newer = INCIDENT_EXTRACTS
    hashed = rows.select("dr_no", source_col, row_version())
    versions = hashed.groupBy("dr_no", "_version").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum((F.col(source_col) == older).cast("long")).alias("_old"),
        F.sum((F.col(source_col) == newer).cast("long")).alias("_new"),
    )
    per_record = versions.groupBy("dr_no").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.sum("_old").alias("rows_2010s"),
        F.sum("_new").alias("rows_2020s"),
    )
    return per_record.where(F.col("n_rows") >= 2)


def duplicate_record_report(spark: SparkSession, base: str) -> DataFrame:
    """Record numbers with several rows: rows, versions and rows per extract."""
    return duplicate_records(read_incident_extracts(spark, base, source_column="_source"))


DUPLICATE_RECORD_REPORT_SQL = f"""
WITH r AS (SELECT *, 1 AS o, 0 AS n FROM incidents_2010s UNION ALL SELECT *, 0, 1 FROM incidents_2020s),
v AS (SELECT {', '.join(INCIDENT_NAMES)}, count(*) AS c, sum(o) AS so, sum(n) AS sn FROM r GROUP BY ALL)
SELECT dr_no, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_versions, CAST(sum(so) AS BIGINT) AS rows_2010s,
       CAST(sum(sn) AS BIGINT) AS rows_2020s
FROM v GROUP BY dr_no HAVING sum(c) >= 2
"""


# --- merging the two extracts --------------------------------------------------------------------


def extract_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows of both extracts; ``_age`` is 2 in the newer one, 1 in the older."""
    rows = read_incident_extracts(spark, base, source_column="_source")
    return rows.withColumn("_age", F.when(F.col("_source") == INCIDENT_EXTRACTS[1], 2).otherwise(1)).drop("_source")


def versioned(rows: DataFrame, keep: list[str] = INCIDENT_NAMES) -> DataFrame:
    """(dr_no, _age, _version, _row): the raw row's hash, and the kept columns with dates parsed."""
    return clean_incidents(rows.withColumn("_version", row_version())).select(
        "dr_no", "_age", "_version", F.struct(*keep).alias("_row")
    )


def frequent_records(rows: DataFrame, share: float = 0.001, least: int = 10_000) -> list[str]:
    """The few record numbers that hold over ``share`` of all rows, and at least ``least`` of them."""
    candidates = rows.stat.freqItems(["dr_no"], share).first()[0]
    counts = rows.where(F.col("dr_no").isin(candidates)).groupBy("dr_no").agg(F.count(F.lit(1)).alias("n"))
    return [r.dr_no for r in counts.where(F.col("n") >= least).collect()]


def _by_record(rows: DataFrame) -> DataFrame:
    """Versioned rows, dealt by record number. They are shuffled as plain columns, which take less room than structs."""
    kept = rows.schema["_row"].dataType.names
    plain = rows.select("dr_no", "_age", "_version.*", *(f"_row.{c}" for c in kept if c != "dr_no"))
    version, row = F.struct("a", "b").alias("_version"), F.struct(*kept).alias("_row")
    return plain.repartition("dr_no").select("dr_no", "_age", version, row)


def newest_versions(rows: DataFrame, every: bool = False) -> DataFrame:
    """One row per record from the newest source that holds it, in one shuffle.

    ``state`` is 0 if that source holds one version of the record, however often,
    and else the source's ``_age``: the versions conflict. With ``every``, each of
    the conflicting versions has a row.

    Most records have one row, so sorting rows to combine them before the shuffle
    would only write them to disk once more. That is left to records with very many.
    """
    last = F.max(F.struct("_age", "_version", *([] if every else ["_row"])))
    first = F.min(F.struct((-F.col("_age")).alias("_age"), "_version"))
    state = F.when(F.col("_last._version") == F.col("_first._version"), 0).otherwise(F.col("_last._age"))

    def newest(some: DataFrame, few_records: bool = False) -> DataFrame:
        ends = some.groupBy("dr_no").agg(last.alias("_last"), first.alias("_first"))
        if not every:
            return ends.select("_last._row.*", state.alias("state"))
        versions = some.groupBy("dr_no", "_age", "_version").agg(F.first("_row").alias("_row"))
        if few_records:  # of many versions each, which stay spread over all tasks
            versions = versions.join(F.broadcast(ends), "dr_no")
        else:
            record = Window.partitionBy("dr_no")
            versions = versions.select("*", last.over(record).alias("_last"), first.over(record).alias("_first"))
        return versions.where("_age = _last._age").select("_row.*", state.alias("state"))

    frequent = frequent_records(rows)
    if not frequent:
        return newest(_by_record(rows))
    often = F.coalesce(F.col("dr_no").isin(frequent), F.lit(False))
    return newest(_by_record(rows.where(~often))).unionAll(newest(rows.where(often), few_records=True))


def merged_records(spark: SparkSession, base: str, columns: list[str] = INCIDENT_NAMES) -> DataFrame:
    """Chosen columns of the current records without conflict, dates parsed."""
    return newest_versions(versioned(extract_rows(spark, base), columns)).where("state = 0").drop("state")


_SNAPSHOT_SCHEMA = T.StructType([*CLEAN_INCIDENT_SCHEMA.fields, T.StructField("state", T.IntegerType())])
_VERSIONS_SCHEMA = T.StructType([T.StructField("version", T.LongType())])


def _snapshot(path: str, version: int) -> str:
    return f"{path}/snapshot-{version % 2}"


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The curated incident table at ``path`` as of its last merge (empty before any)."""
    version = read_or_empty(spark, f"{path}/versions", _VERSIONS_SCHEMA).agg(F.max("version")).first()[0]
    if version is None:
        return spark.createDataFrame([], CLEAN_INCIDENT_SCHEMA)
    return read_written(spark, _snapshot(path, version), _SNAPSHOT_SCHEMA).where("state = 0").drop("state")


def merge_incident_extracts(
    spark: SparkSession, base: str, output: str | None = None, conflicts_output: str | None = None
) -> DataFrame:
    """Upsert both extracts into the curated table, one row per record.

    Records that the extracts hold replace curated ones, the newer extract first;
    curated records that they lack stay. Records with conflicting versions leave
    the table, and all their versions go to the conflict table of this merge.

    The new snapshot is written beside the one it is made from, and counts from
    the moment its version number is added: a run that breaks off changes nothing.
    It also holds the conflicting versions, marked by their state, so that the
    conflict table needs no second look at the extracts.
    """
    path = table_path(spark, output, "incidents_curated", base)
    version = read_or_empty(spark, f"{path}/versions", _VERSIONS_SCHEMA).agg(F.max("version")).first()[0]
    curated = read_curated(spark, path).select(
        "dr_no", F.lit(0).alias("_age"),
        F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).alias("_version"),
        F.struct(*INCIDENT_NAMES).alias("_row"),
    )
    new = 0 if version is None else version + 1
    merged = newest_versions(versioned(extract_rows(spark, base)).unionByName(curated), every=True)
    write_table(merged, _snapshot(path, new))
    conflicts = read_written(spark, _snapshot(path, new), _SNAPSHOT_SCHEMA).where("state > 0 AND dr_no IS NOT NULL")
    write_table(conflicts.drop("state"), table_path(spark, conflicts_output, "incident_conflicts", base))
    spark.range(new, new + 1).toDF("version").coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return read_curated(spark, path)


MERGED_RECORDS_SQL = f"""cur AS (SELECT DISTINCT * FROM (
  SELECT * FROM incidents_2020s UNION ALL
  SELECT * FROM incidents_2010s o WHERE NOT EXISTS (SELECT 1 FROM incidents_2020s n WHERE n.dr_no = o.dr_no))),
one AS (SELECT * FROM cur WHERE dr_no IN (SELECT dr_no FROM cur GROUP BY 1 HAVING count(*) = 1))"""

MERGE_INCIDENT_EXTRACTS_SQL = f"""
WITH {MERGED_RECORDS_SQL}
SELECT {', '.join(duck_date(c) + ' AS ' + c if c in ('date_rptd', 'date_occ') else c for c in INCIDENT_NAMES)} FROM one
"""


def arrest_rates(records: DataFrame) -> DataFrame:
    arrest = F.coalesce(F.col("status").isin(*ARREST_STATUSES), F.lit(False)).cast("long")
    return (
        records.groupBy("area", "crm_cd")
        .agg(F.count(F.lit(1)).alias("record_count"), F.sum(arrest).alias("arrest_count"))
        .withColumn("arrest_share", F.col("arrest_count") / F.col("record_count"))
    )


def arrest_rate_by_area_crime(spark: SparkSession, base: str) -> DataFrame:
    """Per area and crime code, current records, arrests and the arrest share."""
    return arrest_rates(merged_records(spark, base, ["area", "crm_cd", "status"]))


ARREST_RATE_BY_AREA_CRIME_SQL = f"""
WITH {MERGED_RECORDS_SQL}
SELECT area, crm_cd, count(*) AS record_count, CAST(sum(CASE WHEN status IN ('AA', 'JA') THEN 1 ELSE 0 END) AS BIGINT) AS arrest_count,
       sum(CASE WHEN status IN ('AA', 'JA') THEN 1 ELSE 0 END) / count(*) AS arrest_share
FROM one GROUP BY 1, 2
"""


def clearance_rates(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Share of arrests per station division and occurrence year.

    A record counts for every station row whose precinct equals its area. Counts
    are reduced to (area, year) before the stations join.
    """
    arrest = F.coalesce(F.col("status").isin(*ARREST_STATUSES), F.lit(False)).cast("long")
    by_area = records.groupBy("area", F.year("date_occ").alias("year")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(arrest).alias("_a")
    )
    return (
        by_area.join(stations, by_area["area"] == stations["prec"])
        .groupBy("division", "year")
        .agg(F.sum("_n").alias("record_count"), F.sum("_a").alias("arrest_count"))
        .withColumn("clearance_rate", F.col("arrest_count") / F.col("record_count"))
    )


def clearance_rate_by_division_year(spark: SparkSession, base: str) -> DataFrame:
    """How often current records end in an arrest, per division and year."""
    records = merged_records(spark, base, ["area", "date_occ", "status"])
    return clearance_rates(records, inputs.stations(spark, base))


CLEARANCE_RATE_BY_DIVISION_YEAR_SQL = f"""
WITH {MERGED_RECORDS_SQL}
SELECT division, CAST(year({duck_date('date_occ')}) AS INT) AS year, count(*) AS record_count,
       CAST(sum(CASE WHEN status IN ('AA', 'JA') THEN 1 ELSE 0 END) AS BIGINT) AS arrest_count,
       sum(CASE WHEN status IN ('AA', 'JA') THEN 1 ELSE 0 END) / count(*) AS clearance_rate
FROM one JOIN police_stations s ON s.prec = one.area GROUP BY 1, 2
"""


# --- validation ---------------------------------------------------------------------------------


def failure_reason() -> F.Column:
    """The first broken rule of a raw row, NULL when it passes them all."""
    occ, rptd = parse_report_date("date_occ"), parse_report_date("date_rptd")
    return (
        F.when(occ.isNull(), "bad_date_occ")
        .when(rptd.isNull(), "bad_date_rptd")
        .when(rptd < occ, "reported_before_occurred")
        .when(~is_valid_hhmm("time_occ"), "bad_time")
    )


def check_rows(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", failure_reason())


def validate_incidents(
    spark: SparkSession, base: str, clean_output: str | None = None, quarantine_output: str | None = None
) -> DataFrame:
    """Write passing rows, unchanged, to the clean table and failing rows, with the
    first rule they break, to the quarantine table; return the quarantine table."""
    checked = check_rows(read_incident_extracts(spark, base, source_column="source"))
    passing = checked.where(F.col("reason").isNull()).select(*INCIDENT_NAMES)
    failing = checked.where(F.col("reason").isNotNull()).select("dr_no", "source", "reason")
    write_table(passing, table_path(spark, clean_output, "incidents_validated", base))
    path = write_table(failing, table_path(spark, quarantine_output, "incidents_quarantine", base))
    return read_written(spark, path)


VALIDATE_INCIDENTS_SQL = f"""
WITH r AS (SELECT *, 'incidents_2010s' AS source FROM incidents_2010s UNION ALL SELECT *, 'incidents_2020s' FROM incidents_2020s),
c AS (SELECT dr_no, source, CASE WHEN {duck_date('date_occ')} IS NULL THEN 'bad_date_occ'
  WHEN {duck_date('date_rptd')} IS NULL THEN 'bad_date_rptd'
  WHEN {duck_date('date_rptd')} < {duck_date('date_occ')} THEN 'reported_before_occurred'
  WHEN NOT coalesce({duck_valid_hhmm('time_occ')}, false) THEN 'bad_time' END AS reason FROM r)
SELECT * FROM c WHERE reason IS NOT NULL
"""


# --- partitioned table ---------------------------------------------------------------------------

PARTITIONED_SCHEMA = T.StructType(CLEAN_INCIDENT_SCHEMA.fields + [T.StructField("year", T.IntegerType())])


def write_partitioned(spark: SparkSession, incidents: DataFrame, path: str) -> DataFrame:
    """Write cleaned incidents partitioned by (year, area), replacing only the
    partitions present, and read the table back with its 29 columns."""
    with_year = incidents.withColumn("year", F.year("date_occ"))
    write_partitions(with_year, path, ["year", "area"])
    return read_written(spark, path, PARTITIONED_SCHEMA).select(*[f.name for f in PARTITIONED_SCHEMA.fields])


def write_partitioned_incidents(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Write cleaned incidents partitioned by year and area; read the table back."""
    return write_partitioned(spark, inputs.incidents(spark, base), table_path(spark, output, "incidents_by_year_area", base))


WRITE_PARTITIONED_INCIDENTS_SQL = f"""
SELECT *, CAST(year(date_occ) AS INT) AS year FROM ({LOAD_INCIDENTS_SQL})
"""
