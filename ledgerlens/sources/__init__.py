"""Readers for the ledger tables, batch and streaming."""

from ledgerlens.sources.tables import (
    LEDGER_SCHEMAS,
    read_stream,
    read_table,
    read_tables,
    table_path,
)

__all__ = ["LEDGER_SCHEMAS", "read_stream", "read_table", "read_tables", "table_path"]
