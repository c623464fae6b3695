"""Readers and writers for survey tables."""

from smolt.sources.tables import (
    SurveyTables,
    load_report_exports,
    load_survey,
    read_csv,
    read_jdbc,
    read_table,
    read_text_export,
    stored_schema,
)
from smolt.sources.sinks import checkpointed, shared_root, write_csv_table, write_parquet_table

__all__ = [
    "SurveyTables",
    "checkpointed",
    "load_report_exports",
    "load_survey",
    "read_csv",
    "read_jdbc",
    "read_table",
    "read_text_export",
    "shared_root",
    "stored_schema",
    "write_csv_table",
    "write_parquet_table",
]
