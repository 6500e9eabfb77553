"""Scans and sinks: landing tables, CSV files and JSON snapshot stores."""

from orgscope.sources.tables import read_table

__all__ = ["read_table"]
