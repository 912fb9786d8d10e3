"""Readers for the workload's tables and generic tabular inputs."""

from tabclass.sources.csv_files import read_csv
from tabclass.sources.tables import (
    SCHEMAS,
    TABLES,
    expand_array,
    read_table,
    stream_path,
    stream_table,
    table_path,
)

__all__ = [
    "SCHEMAS",
    "TABLES",
    "expand_array",
    "read_csv",
    "read_table",
    "stream_path",
    "stream_table",
    "table_path",
]
