"""Readers: tables by name, delimited and JSON files, file sets and text corpora."""

from quarry.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
