"""Readers and writers of the shop tables."""

from repeatlens.sources.tables import ShopTables, read_order_lines, read_csv_exports, read_table
from repeatlens.sources.sinks import write_table, export_customer_base, shared_state_dir

__all__ = [
    "ShopTables",
    "read_order_lines",
    "read_csv_exports",
    "read_table",
    "write_table",
    "export_customer_base",
    "shared_state_dir",
]
