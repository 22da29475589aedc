"""Fixed schemas of the incident extracts and the lookup tables.

Columns bind by position; names are the snake_case names used throughout.
"""

from pyspark.sql import types as T

# The 28 incident columns, in source order, with their stored types.
INCIDENT_COLUMNS = [
    ("dr_no", T.StringType()),
    ("date_rptd", T.StringType()),
    ("date_occ", T.StringType()),
    ("time_occ", T.StringType()),
    ("area", T.IntegerType()),
    ("area_name", T.StringType()),
    ("rpt_dist_no", T.StringType()),
    ("part_1_2", T.IntegerType()),
    ("crm_cd", T.IntegerType()),
    ("crm_cd_desc", T.StringType()),
    ("mocodes", T.StringType()),
    ("vict_age", T.IntegerType()),
    ("vict_sex", T.StringType()),
    ("vict_descent", T.StringType()),
    ("premis_cd", T.IntegerType()),
    ("premis_desc", T.StringType()),
    ("weapon_used_cd", T.StringType()),
    ("weapon_desc", T.StringType()),
    ("status", T.StringType()),
    ("status_desc", T.StringType()),
    ("crm_cd_1", T.IntegerType()),
    ("crm_cd_2", T.IntegerType()),
    ("crm_cd_3", T.IntegerType()),
    ("crm_cd_4", T.IntegerType()),
    ("location", T.StringType()),
    ("cross_street", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
]

INCIDENT_NAMES = [name for name, _ in INCIDENT_COLUMNS]

RAW_INCIDENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in INCIDENT_COLUMNS])

# After loading, both dates are DateType.
CLEAN_INCIDENT_SCHEMA = T.StructType(
    [
        T.StructField(n, T.DateType() if n in ("date_rptd", "date_occ") else t, True)
        for n, t in INCIDENT_COLUMNS
    ]
)

INCOME_SCHEMA = T.StructType(
    [
        T.StructField("zip_code", T.StringType()),
        T.StructField("community", T.StringType()),
        T.StructField("median_income", T.StringType()),
    ]
)

GEOCODE_SCHEMA = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("zip_code", T.StringType()),
    ]
)

# Source station layout: x is longitude, y is latitude.
STATION_SCHEMA = T.StructType(
    [
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("fid", T.IntegerType()),
        T.StructField("division", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("prec", T.IntegerType()),
    ]
)

REPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def ddl(schema: T.StructType) -> str:
    """DDL string of a flat schema, for ``from_csv`` and readers."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
