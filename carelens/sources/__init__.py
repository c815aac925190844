"""Typed readers and writers for the clinic tables."""

from carelens.sources.tables import (
    read_csv_table,
    read_star,
    read_table,
    read_visits_raw,
    register_views,
    require_columns,
)
from carelens.sources.sinks import write_csv, write_parquet
from carelens.sources.store import TableStore

__all__ = [
    "TableStore",
    "read_csv_table",
    "read_star",
    "read_table",
    "read_visits_raw",
    "register_views",
    "require_columns",
    "write_csv",
    "write_parquet",
]
