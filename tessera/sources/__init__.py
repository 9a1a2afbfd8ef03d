"""Readers and writers for the file formats the jobs consume and produce."""

from tessera.sources.files import (
    read_csv_declared,
    read_csv_inferred,
    read_csv_text,
    read_json_lines,
    read_lines,
    read_parquet,
    read_table,
    split_delimited,
    write_parquet,
    write_partitioned,
)

__all__ = [
    "read_csv_declared",
    "read_csv_inferred",
    "read_csv_text",
    "read_json_lines",
    "read_lines",
    "read_parquet",
    "read_table",
    "split_delimited",
    "write_parquet",
    "write_partitioned",
]
