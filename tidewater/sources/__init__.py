"""Table schemas, readers, stores and file listings."""

from tidewater.sources.tables import (
    SCHEMAS,
    TABLES,
    read_table,
    read_tables,
    table_path,
)
