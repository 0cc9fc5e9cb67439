"""Table sources: declared schemas, readers and catalog registration."""

from sqlharbor.sources.tables import (read_table, register_catalog_table, register_views,
                                      table_path)

__all__ = ["read_table", "register_catalog_table", "register_views", "table_path"]
