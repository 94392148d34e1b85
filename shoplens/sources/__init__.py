"""Table schemas, loading and sinks."""

from shoplens.sources.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS, TABLE_NAMES
from shoplens.sources.tables import ShopTables

__all__ = ["CLEAN_SCHEMAS", "RAW_SCHEMAS", "TABLE_NAMES", "ShopTables"]
