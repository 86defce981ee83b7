"""Storage layer: Parquet tables with atomic writes."""

from coverlake.storage.table import Table
from coverlake.storage.warehouse import Warehouse

__all__ = ["Table", "Warehouse"]
