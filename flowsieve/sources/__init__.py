"""Reading capture folders and writing results."""

from flowsieve.sources.captures import (
    CaptureFile,
    capture_files,
    ingest_captures,
    read_capture,
    read_capture_groups,
    schema_report,
    union_by_name,
)
from flowsieve.sources.sinks import read_csv_text, save_model, load_model, write_csv, write_table

__all__ = [
    "CaptureFile", "capture_files", "read_capture", "read_capture_groups", "schema_report",
    "ingest_captures", "union_by_name", "write_csv", "read_csv_text", "save_model",
    "load_model", "write_table",
]
