"""Readers and writers: Parquet tables, CSV extracts, archives, workbooks and the history store."""

from scorecard.sources.tables import INPUT_TABLES, read_table, read_tables

__all__ = ["INPUT_TABLES", "read_table", "read_tables"]
