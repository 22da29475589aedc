"""Readers and writers: fixed-schema loads, raw CSV lines, table writes."""

from beatline.sources.csv_lines import drop_header_lines, parse_csv_lines, read_text_lines, split_csv_fields
from beatline.sources.writers import read_written, write_partitions, write_table
from beatline.sources.tables import (
    INCIDENT_EXTRACTS,
    bind_by_position,
    clean_geocodes,
    clean_incidents,
    clean_income,
    read_csv_table,
    read_geocodes,
    read_incident_extracts,
    read_income,
    read_report_lines,
    read_stations,
    read_table,
    rename_stations,
)

__all__ = [
    "INCIDENT_EXTRACTS",
    "bind_by_position",
    "clean_geocodes",
    "clean_incidents",
    "drop_header_lines",
    "clean_income",
    "parse_csv_lines",
    "read_csv_table",
    "read_geocodes",
    "read_incident_extracts",
    "read_income",
    "read_report_lines",
    "read_stations",
    "read_table",
    "read_text_lines",
    "read_written",
    "rename_stations",
    "split_csv_fields",
    "write_partitions",
    "write_table",
]
