"""Named tables stored as parquet under one folder, and the declared schemas of the modelled sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from fieldhouse.session import ship_package

# Declared column types of the three modelled sources, in declared order.
GAME_LINES_DDL = (
    "schedule_date DATE, schedule_season BIGINT, schedule_week STRING, schedule_playoff BOOLEAN, "
    "team_home STRING, score_home BIGINT, score_away BIGINT, team_away STRING, "
    "team_favorite_id STRING, spread_favorite DOUBLE, over_under_line STRING, "
    "stadium STRING, stadium_neutral BOOLEAN, "
    "weather_temperature BIGINT, weather_wind_mph BIGINT, weather_humidity BIGINT, weather_detail STRING"
)
VENUES_DDL = (
    "stadium_name STRING, stadium_location STRING, stadium_open BIGINT, stadium_close BIGINT, "
    "stadium_type STRING, stadium_address STRING, stadium_weather_station_zipcode STRING, "
    "stadium_weather_type STRING, stadium_capacity STRING, stadium_surface STRING, "
    "stadium_weather_station STRING, stadium_weather_station_name STRING, "
    "stadium_latitude DOUBLE, stadium_longitude DOUBLE, stadium_azimuthangle DOUBLE, "
    "stadium_elevation DOUBLE"
)
TEAMS_DDL = (
    "team_name STRING, team_name_short STRING, team_id STRING, team_id_pfr STRING, "
    "team_conference STRING, team_division STRING, "
    "team_conference_pre2002 STRING, team_division_pre2002 STRING"
)

# Usual layout of the odds workbooks' first sheet once typed, used when no workbook is readable.
ODDS_GAMES_DDL = (
    "date DATE, home_team STRING, away_team STRING, home_score BIGINT, away_score BIGINT, overtime STRING, "
    "playoff_game STRING, neutral_venue STRING, home_odds_open DOUBLE, home_odds_close DOUBLE, "
    "away_odds_open DOUBLE, away_odds_close DOUBLE, home_line_open DOUBLE, home_line_close DOUBLE, "
    "total_score_open DOUBLE, total_score_close DOUBLE, notes STRING"
)


# Seasons are what most queries ask for, so the files of a loaded table hold ranges of these columns.
TABLE_LAYOUT = {"loaded_lines": ["schedule_season", "schedule_date", "team_home"], "season_games": ["year", "week"], "odds_games": ["date", "home_team"]}


def with_declared_columns(df: DataFrame, ddl: str) -> DataFrame:
    """df with every declared column it lacks added as a typed null column, after its own columns.

    Documents define their own columns; this keeps jobs and table writes working when no document
    supplies any (for example before the first file lands)."""
    present = set(df.columns)
    missing = [f for f in StructType.fromDDL(ddl).fields if f.name not in present]
    return df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table; filters and projections applied later reach the parquet reader.

    Landing times stored without a time zone are read as session-time-zone TIMESTAMP values.
    """
    ship_package(spark)
    df = spark.read.parquet(table_path(tables_dir, name))
    if any(isinstance(f.dataType, TimestampNTZType) for f in df.schema.fields):
        df = df.select(*[F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, TimestampNTZType)
                         else F.col(f.name) for f in df.schema.fields])
    return df
