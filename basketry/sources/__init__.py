"""Readers and writers for the library's tables."""
from basketry.sources.tables import (
    read_campaigns, read_export_lines, read_invoice_lines,
    read_scoring_requests, read_table, table_path, write_table,
)

__all__ = [
    "read_campaigns", "read_export_lines", "read_invoice_lines",
    "read_scoring_requests", "read_table", "table_path", "write_table",
]
