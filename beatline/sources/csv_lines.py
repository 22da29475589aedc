"""Raw CSV text as a table: one row per line, split into typed fields by Spark.

The line table carries the file it came from and the line's position in the
file. Header lines (a copy of the file's first line, wherever it recurs) and
empty lines are dropped; the remaining lines are split with Spark's CSV parser
(``from_csv``), honouring double quotes and doubled quotes inside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect of the incident sources: comma-separated, '"' quotes, '""' is a quote.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Up to so many files, their header lines are broadcast.
_BROADCAST_FILES = 10_000


def read_text_lines(spark: SparkSession, paths) -> DataFrame:
    """Read text files, also in nested folders, as ``(file_name, line_no, line)``.

    ``line_no`` is a position that rises along each file (not a dense count);
    it orders a file's lines and identifies its first line. ``file_name`` is the
    whole path, so files of one name in several folders stay apart.
    """
    return spark.read.option("recursiveFileLookup", True).text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def drop_header_lines(
    lines: DataFrame,
    file_col: str = "file_name",
    pos_col: str = "line_no",
    line_col: str = "line",
    first_line_no: int | None = 1,
) -> DataFrame:
    """Drop every copy of each file's first line, and empty lines.

    With ``first_line_no`` the header of a file is its line at that number, a
    filter that Parquet statistics answer without reading the other lines;
    with ``None`` (positions that do not start at a known number, as from
    ``read_text_lines``) it is the line with the smallest position. Headers
    are one row per file; they are counted, and broadcast unless there are very
    many, so that lines stay where they are read.
    """
    if first_line_no is None:
        headers = lines.groupBy(file_col).agg(F.min_by(line_col, pos_col).alias("_header"))
    else:
        headers = lines.where(F.col(pos_col) == first_line_no).select(file_col, F.col(line_col).alias("_header"))
    if headers.limit(_BROADCAST_FILES + 1).count() <= _BROADCAST_FILES:
        headers = F.broadcast(headers)
    return (
        lines.join(headers, file_col, "left")
        .where((F.col(line_col) != "") & ~F.col(line_col).eqNullSafe(F.col("_header")))
        .drop("_header")
    )


def split_csv_fields(line: str, n_fields: int) -> "F.Column":
    """Split a CSV line into ``n_fields`` string fields (missing ones NULL).

    Fields beyond ``n_fields`` are ignored; empty fields become NULL.
    """
    ddl = ", ".join(f"f{i} string" for i in range(n_fields))
    return F.from_csv(F.col(line), ddl, CSV_OPTIONS)


def parse_csv_lines(
    lines: DataFrame, schema: T.StructType, line_col: str = "line", keep=("file_name", "line_no")
) -> DataFrame:
    """Parse a table of CSV lines into the columns of ``schema``, by position.

    Text fields stay text; numeric fields are read with ``try_cast`` so that an
    unreadable value is NULL.
    """
    n = len(schema.fields)
    parsed = lines.select(*keep, split_csv_fields(line_col, n).alias("_f"))
    out = []
    for i, field in enumerate(schema.fields):
        value = F.nullif(F.col(f"_f.f{i}"), F.lit(""))
        if field.dataType != T.StringType():
            value = value.try_cast(field.dataType)
        out.append(value.alias(field.name))
    return parsed.select(*keep, *out)
