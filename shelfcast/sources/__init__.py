"""Reading raw tables by column name and writing warehouse tables."""

from shelfcast.sources.tables import (
    TableSpec,
    read_table,
    read_source,
    read_database_table,
    require_sources,
    check_columns,
    cast_to_spec,
)
from shelfcast.sources.warehouse import Warehouse, write_table, checkpoint_root

__all__ = [
    "TableSpec",
    "read_table",
    "read_source",
    "read_database_table",
    "require_sources",
    "check_columns",
    "cast_to_spec",
    "Warehouse",
    "write_table",
    "checkpoint_root",
]
