"""Readers and writers for the meter tables."""

from gridsight.sources.tables import read_csv_table, read_roster, read_table, read_tables
from gridsight.sources.sinks import (
    append_table,
    read_snapshot,
    write_csv_file,
    write_json_records,
    write_partitioned,
    write_snapshot,
)

__all__ = [
    "read_csv_table", "read_roster", "read_table", "read_tables", "append_table",
    "read_snapshot", "write_csv_file", "write_json_records", "write_partitioned",
    "write_snapshot",
]
