"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema fixes the types up front: the scan fails on a
column whose stored type does not match, instead of silently inferring a new
one, and Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PITCH_SCHEMA = T.StructType(
    [
        T.StructField("batter_id", T.LongType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("game_pk", T.LongType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("game_year", T.IntegerType()),
        T.StructField("game_type", T.StringType()),
        T.StructField("at_bat_number", T.IntegerType()),
        T.StructField("pitch_number", T.IntegerType()),
        T.StructField("pitcher_id", T.LongType()),
        T.StructField("pitch_type", T.StringType()),
        T.StructField("pitch_name", T.StringType()),
        T.StructField("release_speed", T.DoubleType()),
        T.StructField("type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("events", T.StringType()),
        T.StructField("des", T.StringType()),
        T.StructField("woba_value", T.DoubleType()),
        T.StructField("babip_value", T.DoubleType()),
        T.StructField("iso_value", T.DoubleType()),
        T.StructField("launch_speed", T.DoubleType()),
        T.StructField("launch_angle", T.DoubleType()),
        T.StructField("launch_speed_angle", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

BATTERS_SCHEMA = T.StructType(
    [
        T.StructField("batter_id", T.LongType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("bats", T.StringType()),
        T.StructField("throws", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("debut_year", T.IntegerType()),
        T.StructField("height_in", T.IntegerType()),
    ]
)

GAMES_SCHEMA = T.StructType(
    [
        T.StructField("game_pk", T.LongType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("game_year", T.IntegerType()),
        T.StructField("game_type", T.StringType()),
        T.StructField("home_team_id", T.IntegerType()),
        T.StructField("away_team_id", T.IntegerType()),
        T.StructField("venue_name", T.StringType()),
        T.StructField("first_pitch_at", T.TimestampNTZType()),
        T.StructField("attendance", T.LongType()),
        T.StructField("duration_min", T.IntegerType()),
    ]
)

TEAMS_SCHEMA = T.StructType(
    [
        T.StructField("team_id", T.IntegerType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("abbreviation", T.StringType()),
        T.StructField("league", T.StringType()),
        T.StructField("division", T.StringType()),
        T.StructField("founded_year", T.IntegerType()),
    ]
)

FORECAST_TARGETS_SCHEMA = T.StructType(
    [
        T.StructField("player_name", T.StringType()),
        T.StructField("batter_id", T.LongType()),
        T.StructField("game_year", T.IntegerType()),
    ]
)

ROSTERS_SCHEMA = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("team_id", T.IntegerType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("roster_type", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("jersey_number", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

SCHEMAS = {
    "pitches": PITCH_SCHEMA,
    "batters": BATTERS_SCHEMA,
    "games": GAMES_SCHEMA,
    "teams": TEAMS_SCHEMA,
    "forecast_targets": FORECAST_TARGETS_SCHEMA,
    "rosters": ROSTERS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table in a folder holding one Parquet file or folder per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema; a stored type that disagrees fails the scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_pitches(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the pitch files that land in ``source_dir``, oldest first.

    A batch takes all files that have landed, or ``files_per_trigger`` of them. Merging a batch into a
    table reads and rewrites what the table has on the same games or seasons, so a backlog cut into many
    batches pays for that many times.
    """
    reader = spark.readStream.schema(PITCH_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def read_pitches(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a pitch feed (file or folder of Parquet) with the declared pitch schema."""
    return spark.read.schema(PITCH_SCHEMA).parquet(*([path] if isinstance(path, str) else path))
