"""Warehouse tables and the namespaces they are published in."""

from reissue.warehouse.catalog import DEV, MARTS, Warehouse
from reissue.warehouse.table import (
    Partition,
    Table,
    Version,
    WriteConflict,
    retry_on_conflict,
)

__all__ = [
    "DEV",
    "MARTS",
    "Partition",
    "Table",
    "Version",
    "Warehouse",
    "WriteConflict",
    "retry_on_conflict",
]
