"""Declared schemas and readers for the landed tables and the log stream."""

from daybook.sources.tables import (
    AREAS_SCHEMA,
    DAU_SCHEMA,
    LOG_RECORD_SCHEMA,
    MOVIES_SCHEMA,
    POSITIONS_SCHEMA,
    read_areas,
    read_dau_daily,
    read_log_records,
    read_movies,
    read_positions,
    read_table,
    table_path,
)

__all__ = [
    "AREAS_SCHEMA",
    "DAU_SCHEMA",
    "LOG_RECORD_SCHEMA",
    "MOVIES_SCHEMA",
    "POSITIONS_SCHEMA",
    "read_areas",
    "read_dau_daily",
    "read_log_records",
    "read_movies",
    "read_positions",
    "read_table",
    "table_path",
]
