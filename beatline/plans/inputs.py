"""Shared loading steps of the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatline.sources.tables import (
    clean_geocodes,
    clean_incidents,
    clean_income,
    read_geocodes,
    read_incident_extracts,
    read_income,
    read_stations,
)


def incidents(spark: SparkSession, base: str, source_column: str | None = None) -> DataFrame:
    """Both extracts, every row, with both dates parsed."""
    return clean_incidents(read_incident_extracts(spark, base, source_column=source_column))


def income(spark: SparkSession, base: str) -> DataFrame:
    """ZIP incomes with the money text as a whole number."""
    return clean_income(read_income(spark, base))


def geocodes(spark: SparkSession, base: str) -> DataFrame:
    """Geocodes with each ZIP cut after its first run of digits."""
    return clean_geocodes(read_geocodes(spark, base))


def stations(spark: SparkSession, base: str) -> DataFrame:
    """Stations as stored (``x`` longitude, ``y`` latitude, ``fid``, ``prec``)."""
    return read_stations(spark, base)
