"""Fixed-schema readers for the incident extracts and the lookup tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Columns are bound to the fixed schemas by position, so a source whose header
spells names differently still loads. Nothing is deduplicated or trimmed here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.functions import clean_currency, clean_zip, parse_report_date
from beatline.schemas import (
    GEOCODE_SCHEMA,
    INCOME_SCHEMA,
    RAW_INCIDENT_SCHEMA,
    REPORT_LINE_SCHEMA,
    STATION_SCHEMA,
)

# The two incident extracts: before 2020 and from 2020 on, older first.
INCIDENT_EXTRACTS = ("incidents_2010s", "incidents_2020s")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` as stored."""
    return spark.read.parquet(table_path(base, name))


def bind_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename and cast the first ``len(schema)`` columns to the schema, by position.

    Missing trailing columns become NULL; extra columns are dropped. Casts use
    ``try_cast`` so a malformed value becomes NULL rather than an error.
    """
    cols = []
    for i, field in enumerate(schema.fields):
        if i < len(df.columns):
            src = F.col(f"`{df.columns[i]}`")
            if df.schema.fields[i].dataType != field.dataType:
                src = src.try_cast(field.dataType)
            cols.append(src.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(cols)


def read_csv_table(spark: SparkSession, paths, schema: T.StructType) -> DataFrame:
    """Read headered CSV files with a fixed schema, permissively.

    Fields bind by position (the header is skipped, not matched), short rows are
    padded with NULL, malformed numbers become NULL, and a doubled quote inside
    a quoted field is read as one quote.
    """
    return (
        spark.read.option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .schema(schema)
        .csv(paths)
    )


def read_incident_extracts(
    spark: SparkSession, base: str, names=INCIDENT_EXTRACTS, source_column: str | None = None
) -> DataFrame:
    """Both incident extracts bound to the 28-column schema, concatenated.

    Every row is kept (UNION ALL). With ``source_column`` each row also carries
    the name of the extract it came from.
    """
    parts = []
    for name in names:
        df = bind_by_position(read_table(spark, base, name), RAW_INCIDENT_SCHEMA)
        if source_column:
            df = df.withColumn(source_column, F.lit(name))
        parts.append(df)
    return reduce(DataFrame.unionAll, parts)


def clean_incidents(raw: DataFrame) -> DataFrame:
    """Parse both dates to DateType; every other column passes through."""
    return raw.withColumns(
        {"date_rptd": parse_report_date("date_rptd"), "date_occ": parse_report_date("date_occ")}
    )


def read_income(spark: SparkSession, base: str) -> DataFrame:
    return bind_by_position(read_table(spark, base, "zip_income"), INCOME_SCHEMA)


def clean_income(raw: DataFrame) -> DataFrame:
    """Money text to a whole number of its digits (see ``clean_currency``)."""
    return raw.withColumn("median_income", clean_currency("median_income"))


def read_geocodes(spark: SparkSession, base: str) -> DataFrame:
    return bind_by_position(read_table(spark, base, "geocodes"), GEOCODE_SCHEMA)


def clean_geocodes(raw: DataFrame) -> DataFrame:
    """ZIP text cut after its first run of digits; coordinates untouched."""
    return raw.withColumn("zip_code", clean_zip("zip_code"))


def read_stations(spark: SparkSession, base: str) -> DataFrame:
    return bind_by_position(read_table(spark, base, "police_stations"), STATION_SCHEMA)


def rename_stations(raw: DataFrame) -> DataFrame:
    """Give station columns names that say what they hold; values unchanged."""
    return raw.select(
        F.col("x").alias("station_lon"),
        F.col("y").alias("station_lat"),
        F.col("fid").alias("station_id"),
        "division",
        F.col("location").alias("station_location"),
        F.col("prec").alias("precinct"),
    )


def read_report_lines(spark: SparkSession, base: str) -> DataFrame:
    return bind_by_position(read_table(spark, base, "report_lines"), REPORT_LINE_SCHEMA)
