"""Readers and writers: Parquet tables, delimited text, shapefile sets."""

from countyscope.sources.tables import read_table, require_columns

__all__ = ["read_table", "require_columns"]
