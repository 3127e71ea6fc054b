"""Reading raw extracts and writing results."""

from tessera.sources.tables import (
    inline_table,
    nan_to_null,
    read_table,
    scan_csv,
    scan_csv_nulls,
    scan_table,
    sink_csv,
    work_dir,
    write_table,
)

__all__ = [
    "inline_table",
    "nan_to_null",
    "read_table",
    "scan_csv",
    "scan_csv_nulls",
    "scan_table",
    "sink_csv",
    "work_dir",
    "write_table",
]
