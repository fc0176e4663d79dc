"""Readers and writers: CSV files, text lines, Parquet tables and the shared work folder."""

from caseload.sources.csv_text import (
    drop_header_lines,
    find_header,
    first_line,
    parse_csv_lines,
    pick_fields,
    read_csv,
    read_lines,
    table_from_csv_lines,
)
from caseload.sources.tables import (
    INCIDENT_SCHEMA,
    PERIOD_TABLES,
    clean_names,
    incident_reports,
    read_table,
    select_or_null,
    stack,
    trim_values,
    write_table,
)
from caseload.sources.workspace import work_path

__all__ = [
    "INCIDENT_SCHEMA",
    "PERIOD_TABLES",
    "clean_names",
    "drop_header_lines",
    "find_header",
    "first_line",
    "incident_reports",
    "parse_csv_lines",
    "pick_fields",
    "read_csv",
    "read_lines",
    "read_table",
    "select_or_null",
    "stack",
    "table_from_csv_lines",
    "trim_values",
    "work_path",
    "write_table",
]
