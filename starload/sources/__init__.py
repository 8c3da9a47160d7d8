"""Table specs, the versioned table store, file scans and the JDBC connector."""

from starload.sources.files import read_source, scan_table
from starload.sources.specs import ColumnSpec, TableSpec, spec_for
from starload.sources.store import TableStore, WarehouseVersions

__all__ = [
    "ColumnSpec",
    "TableSpec",
    "TableStore",
    "WarehouseVersions",
    "read_source",
    "scan_table",
    "spec_for",
]
