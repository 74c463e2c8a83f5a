"""Reading source tables, the versioned warehouse store, and relational (JDBC) access."""

from lakeload.sources.storage import Warehouse
from lakeload.sources.tables import SOURCE_FILE_NAMES, SourceTables

__all__ = ["SOURCE_FILE_NAMES", "SourceTables", "Warehouse"]
