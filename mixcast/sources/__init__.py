"""Declared schemas, table readers and CSV readers and writers."""

from mixcast.sources.tables import (
    BATTERS_SCHEMA,
    FORECAST_TARGETS_SCHEMA,
    GAMES_SCHEMA,
    PITCH_SCHEMA,
    ROSTERS_SCHEMA,
    TEAMS_SCHEMA,
    read_table,
    table_path,
)

__all__ = [
    "BATTERS_SCHEMA",
    "FORECAST_TARGETS_SCHEMA",
    "GAMES_SCHEMA",
    "PITCH_SCHEMA",
    "ROSTERS_SCHEMA",
    "TEAMS_SCHEMA",
    "read_table",
    "table_path",
]
