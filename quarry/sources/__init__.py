"""Sources: declared schemas, table loading, and the cleaning jobs that turn raw deliveries into tables."""

from quarry.sources.schemas import SCHEMAS, TABLE_NAMES
from quarry.sources.tables import Tables, read_table, table_path

__all__ = ["SCHEMAS", "TABLE_NAMES", "Tables", "read_table", "table_path"]
