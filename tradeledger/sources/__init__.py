"""Schemas, typed table readers, table streams and table publishing."""

from tradeledger.sources.schemas import SCHEMAS, STORED_TABLES
from tradeledger.sources.tables import ShopTables, read_table, table_path

__all__ = ["SCHEMAS", "STORED_TABLES", "ShopTables", "read_table", "table_path"]
