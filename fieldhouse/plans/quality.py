"""Data-quality jobs on the game table: repeats, identities, null profiles and name mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fieldhouse.functions.numbers import is_decimal_text
from fieldhouse.functions.text import BLANK_PATTERN, light_normal
from fieldhouse.operators.dedup import distinct_rows, repeated_rows
from fieldhouse.operators.identity import with_stable_id
from fieldhouse.operators.loading import load_if_absent
from fieldhouse.session import fresh_work_dir, materialize, unique_name
from fieldhouse.sources.tables import read_table


def repeated_game_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game rows loaded more than once, each with its number of copies."""
    return repeated_rows(read_table(spark, tables_dir, "game_lines"), "copies")


def game_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable BIGINT id per game key (date, home team, away team) with the rows that carry it."""
    key = ["schedule_date", "team_home", "team_away"]
    games = read_table(spark, tables_dir, "game_lines").select(*key)
    keyed = games.where(F.col("schedule_date").isNotNull() & F.col("team_home").isNotNull()
                        & F.col("team_away").isNotNull())
    # The keys are written once, so the clash check and the ids read them instead of the game table.
    counts = materialize(keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")), "game-keys")
    return with_stable_id(counts, key, "game_id").select(*key, "game_id", "rows")


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, nulls, blanks) per column in one pass; blanks count only for string columns."""
    aggs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n_{field.name}"))
        if isinstance(field.dataType, StringType):
            aggs.append(F.count_if(c.rlike(BLANK_PATTERN)).alias(f"b_{field.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b_{field.name}"))
    wide = df.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{f.name}").alias("nulls"),
                 F.col(f"b_{f.name}").alias("blanks"))
        for f in df.schema.fields
    ]))
    return wide.select(rows)


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and blank values in every column of the game table."""
    return null_profile(read_table(spark, tables_dir, "game_lines"))


def approx_distinct_profile(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact null counts and HyperLogLog++ distinct-value estimates for every game column, in one pass.

    Each row is unpivoted into one (column, null flag, 64-bit value hash) entry per column and a
    single sketch per column is aggregated map-side, so one pass serves all columns and a sketch
    never grows with the data.
    """
    df = read_table(spark, tables_dir, "game_lines")
    entries = df.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).isNull().alias("is_null"),
                 F.xxhash64(F.col(name)).alias("h"))
        for name in df.columns
    ])))
    stats = entries.groupBy("column_name").agg(
        F.count_if("is_null").alias("nulls"),
        F.approx_count_distinct(F.when(~F.col("is_null"), F.col("h")), rsd).alias("approx_distinct"))
    return stats.select("column_name", "nulls", F.col("approx_distinct").cast("bigint").alias("approx_distinct"))


def unparsed_total_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total-line texts that are not decimal numbers, exactly as stored, with their row counts."""
    line = F.col("over_under_line")
    games = read_table(spark, tables_dir, "game_lines").select(line)
    bad = games.where(line.isNotNull() & ~is_decimal_text(line))
    return bad.groupBy(line.alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def unmatched_team_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team names used in games that no team row holds, with their home and away row counts."""
    games = read_table(spark, tables_dir, "game_lines").select("team_home", "team_away")
    teams = read_table(spark, tables_dir, "teams")
    names = teams.where(F.col("team_name").isNotNull()).select("team_name").distinct()
    uses = games.select(F.inline(F.array(
        F.struct(F.col("team_home").alias("team"), F.lit(1).alias("h"), F.lit(0).alias("a")),
        F.struct(F.col("team_away").alias("team"), F.lit(0).alias("h"), F.lit(1).alias("a")),
    ))).where(F.col("team").isNotNull())
    counts = uses.groupBy("team").agg(
        F.sum("h").cast("bigint").alias("home_games"), F.sum("a").cast("bigint").alias("away_games"))
    return counts.join(names, counts["team"] == names["team_name"], "left_anti")


def venue_name_fix_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For stadium values that match no venue, venue names equal to them after light normalisation.

    Only distinct values reach the Python normaliser: game rows are first counted per stadium value
    (partially aggregated, so the hot neutral site is cheap), and venue names are deduplicated.
    """
    games = read_table(spark, tables_dir, "game_lines").select("stadium")
    venues = read_table(spark, tables_dir, "venues")
    names = venues.where(F.col("stadium_name").isNotNull()).select("stadium_name").distinct()
    per_value = games.where(F.col("stadium").isNotNull()).groupBy("stadium").agg(F.count(F.lit(1)).alias("games"))
    unmatched = per_value.join(names, per_value["stadium"] == names["stadium_name"], "left_anti")
    left = unmatched.withColumn("__norm", light_normal(F.col("stadium")))
    right = names.select(F.col("stadium_name").alias("candidate"), light_normal(F.col("stadium_name")).alias("__vnorm"))
    pairs = left.join(right, left["__norm"] == right["__vnorm"], "inner")
    return pairs.select("stadium", "candidate", "games")


def approx_top_venues(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Stadium values holding at least min_share of all game rows, with their row counts.

    The per-value counts are combined map-side, so even a value holding a third of all rows
    costs one partial row per task; the total comes from parquet metadata.
    """
    games = read_table(spark, tables_dir, "game_lines")
    total = games.count()
    counts = games.where(F.col("stadium").isNotNull()).groupBy("stadium").agg(F.count(F.lit(1)).alias("games"))
    return counts.where(F.col("games") >= F.lit(min_share * total))


def distinct_game_lines(spark: SparkSession, tables_dir: str, namespace: str | None = None,
                        base_dir: str | None = None) -> DataFrame:
    """Write table game_lines_distinct: every distinct game row exactly once, columns unchanged."""
    namespace = namespace or unique_name("cleaned")
    base_dir = base_dir or fresh_work_dir(spark, "cleaned")
    cleaned = distinct_rows(read_table(spark, tables_dir, "game_lines"))
    load_if_absent(spark, cleaned, namespace, "game_lines_distinct", base_dir)
    return spark.table(f"`{namespace}`.`game_lines_distinct`")


REPEATED_GAME_ROWS_SQL = "SELECT *, count(*) AS copies FROM game_lines GROUP BY ALL HAVING count(*) > 1"
DISTINCT_GAME_LINES_SQL = "SELECT DISTINCT * FROM game_lines"
UNPARSED_TOTAL_LINES_SQL = r"""
SELECT over_under_line AS value, count(*) AS rows FROM game_lines
WHERE over_under_line IS NOT NULL
  AND NOT regexp_full_match(regexp_replace(over_under_line, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
GROUP BY over_under_line
"""
UNMATCHED_TEAM_NAMES_SQL = """
WITH u AS (SELECT team_home AS team, 1 AS h, 0 AS a FROM game_lines UNION ALL SELECT team_away, 0, 1 FROM game_lines)
SELECT team, sum(h)::BIGINT AS home_games, sum(a)::BIGINT AS away_games FROM u
WHERE team IS NOT NULL AND team NOT IN (SELECT team_name FROM teams WHERE team_name IS NOT NULL)
GROUP BY team
"""
GAME_IDENTITY_KEYS_SQL = """
SELECT schedule_date, team_home, team_away, count(*) AS rows FROM game_lines
WHERE schedule_date IS NOT NULL AND team_home IS NOT NULL AND team_away IS NOT NULL
GROUP BY ALL
"""
VENUE_NAME_FIX_CANDIDATES_SQL = """
WITH names AS (SELECT DISTINCT stadium_name FROM venues WHERE stadium_name IS NOT NULL),
u AS (SELECT stadium, count(*) AS games FROM game_lines
      WHERE stadium IS NOT NULL AND stadium NOT IN (SELECT stadium_name FROM names) GROUP BY stadium)
SELECT u.stadium, n.stadium_name AS candidate, u.games
FROM u JOIN names n ON lower(trim(nfc_normalize(u.stadium))) = lower(trim(nfc_normalize(n.stadium_name)))
"""
APPROX_TOP_VENUES_SQL = """
SELECT stadium, count(*) AS games FROM game_lines WHERE stadium IS NOT NULL GROUP BY stadium
HAVING count(*) >= 0.01 * (SELECT count(*) FROM game_lines)
"""


def null_profile_sql(table: str, columns: list[tuple[str, bool]]) -> str:
    """SQL stating null_profile for (column name, is text) pairs of a table."""
    parts = []
    for name, is_text in columns:
        blanks = f"count(*) FILTER (WHERE regexp_full_match({name}, '\\s*'))" if is_text else "0"
        parts.append(f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
                     f"CAST({blanks} AS BIGINT) AS blanks FROM {table}")
    return "\nUNION ALL\n".join(parts)


GAME_TEXT_COLUMNS = {"schedule_week", "team_home", "team_away", "team_favorite_id", "over_under_line", "stadium",
                     "weather_detail"}
COLUMN_NULL_PROFILE_SQL = null_profile_sql("game_lines", [
    (c, c in GAME_TEXT_COLUMNS) for c in [
        "schedule_date", "schedule_season", "schedule_week", "schedule_playoff", "team_home", "score_home",
        "score_away", "team_away", "team_favorite_id", "spread_favorite", "over_under_line", "stadium",
        "stadium_neutral", "weather_temperature", "weather_wind_mph", "weather_humidity", "weather_detail"]])
