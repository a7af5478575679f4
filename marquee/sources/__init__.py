"""Readers and writers: Parquet tables, delivered text files and text sinks."""

from marquee.sources.tables import read_table

__all__ = ["read_table"]
