"""Readers for the raw extract tables."""

from orderlens.sources.tables import SCHEMAS, TABLE_NAMES, SalesTables, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "SalesTables", "read_table"]
