"""Readers and writers for the inputs and outputs of the jobs."""

from kestrel.sources.tables import load_table, read_table, write_table

__all__ = ["load_table", "read_table", "write_table"]
