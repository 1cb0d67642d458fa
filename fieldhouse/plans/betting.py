"""Betting and results statistics derived from the game table.

All jobs here work on distinct game rows (exact repeats collapsed), so a game loaded twice counts
once. The team table joins in only through its (team_name, team_id) pairs, which Spark broadcasts
when their measured size allows; the per-season and per-team outputs are aggregated with map-side
partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.functions.numbers import decimal_or_null
from fieldhouse.operators.dedup import distinct_rows
from fieldhouse.sources.tables import read_table

# Favourite code meaning neither side is favoured (a zero spread).
PICK_CODE = "PICK"


def spread_for_home() -> Column:
    """The betting line seen from the home side: the favourite's spread, with the other sign if that is the visitor."""
    return (F.when(F.col("favorite_side") == "home", F.col("spread_favorite")).when(F.col("favorite_side") == "away", -F.col("spread_favorite"))
            .when(F.col("favorite_side") == "pick", F.lit(0.0)))


def with_favorite_side(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Add favorite_side: 'pick', 'home', 'away' or null, from the favourite's team code.

    'home' when some team row named like the home team carries the favourite's code, else 'away'
    when one named like the away team does; names and codes compare exactly.
    """
    codes = teams.select("team_name", "team_id").where(
        F.col("team_name").isNotNull() & F.col("team_id").isNotNull()).distinct()
    home = codes.select(F.col("team_name").alias("__hn"), F.col("team_id").alias("__hid"),
                        F.lit(True).alias("__home_hit"))
    away = codes.select(F.col("team_name").alias("__an"), F.col("team_id").alias("__aid"),
                        F.lit(True).alias("__away_hit"))
    out = games.join(home, (games["team_home"] == home["__hn"]) & (games["team_favorite_id"] == home["__hid"]), "left")
    out = out.join(away, (out["team_away"] == away["__an"]) & (out["team_favorite_id"] == away["__aid"]), "left")
    side = (
        F.when(F.col("team_favorite_id") == F.lit(PICK_CODE), F.lit("pick"))
        .when(F.col("__home_hit"), F.lit("home"))
        .when(F.col("__away_hit"), F.lit("away"))
    )
    return out.select(*[games[c] for c in games.columns], side.alias("favorite_side"))


def outcome_rows(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Completed distinct games with margin, total, favourite side and results, plus the lines used."""
    done = distinct_rows(games).where(F.col("score_home").isNotNull() & F.col("score_away").isNotNull())
    sided = with_favorite_side(done, teams)
    margin = F.col("score_home") - F.col("score_away")
    total = F.col("score_home") + F.col("score_away")
    fav_margin = F.when(F.col("favorite_side") == "home", margin).when(F.col("favorite_side") == "away", -margin)
    spread_gap = fav_margin + F.col("spread_favorite")
    line = decimal_or_null(F.col("over_under_line"))
    total_gap = total - line
    return sided.select(
        "schedule_date", "schedule_season", "team_home", "team_away",
        margin.alias("home_margin"), total.alias("total_points"), "favorite_side",
        F.when(spread_gap > 0, "cover").when(spread_gap == 0, "push").when(spread_gap < 0, "miss").alias("favorite_result"),
        F.when(total_gap > 0, "over").when(total_gap == 0, "push").when(total_gap < 0, "under").alias("total_result"),
        spread_gap.alias("spread_gap"), total_gap.alias("total_gap"),
    )


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "game_lines"), read_table(spark, tables_dir, "teams")


def favorite_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each distinct game row, whether the favourite was the home team, the away team, a pick or unknown."""
    games, teams = _inputs(spark, tables_dir)
    sided = with_favorite_side(distinct_rows(games), teams)
    return sided.select("schedule_date", "team_home", "team_away", "team_favorite_id", "favorite_side")


def game_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each completed game's margin, total, favourite side, spread result and total result."""
    games, teams = _inputs(spark, tables_dir)
    return outcome_rows(games, teams).drop("spread_gap", "total_gap")


def season_betting_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season: games, favourite covers/pushes/misses and overs/unders/total pushes."""
    games, teams = _inputs(spark, tables_dir)
    rows = outcome_rows(games, teams)
    fr, tr = F.col("favorite_result"), F.col("total_result")
    return rows.groupBy("schedule_season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(fr == "cover").alias("favorite_covers"),
        F.count_if(fr == "push").alias("favorite_pushes"),
        F.count_if(fr == "miss").alias("favorite_misses"),
        F.count_if(tr == "over").alias("overs"),
        F.count_if(tr == "under").alias("unders"),
        F.count_if(tr == "push").alias("total_pushes"),
    )


def line_accuracy_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season, mean absolute distance of results from the spread and from the total line."""
    games, teams = _inputs(spark, tables_dir)
    rows = outcome_rows(games, teams)
    spread_err = F.when(F.col("favorite_result").isNotNull(), F.abs(F.col("spread_gap")))
    total_err = F.when(F.col("total_result").isNotNull(), F.abs(F.col("total_gap")))
    return rows.groupBy("schedule_season").agg(
        F.count(spread_err).alias("spread_games"),
        F.avg(spread_err).cast("double").alias("mean_spread_error"),
        F.count(total_err).alias("total_games"),
        F.avg(total_err).cast("double").alias("mean_total_error"),
    )


def team_season_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win, loss and tie record with points for and against of every team name in every season."""
    games = read_table(spark, tables_dir, "game_lines")
    done = distinct_rows(games).where(F.col("score_home").isNotNull() & F.col("score_away").isNotNull())
    sides = done.select(
        "schedule_season",
        F.inline(F.array(
            F.struct(F.col("team_home").alias("team"), F.col("score_home").alias("pf"), F.col("score_away").alias("pa")),
            F.struct(F.col("team_away").alias("team"), F.col("score_away").alias("pf"), F.col("score_home").alias("pa")),
        )),
    )
    return sides.groupBy("schedule_season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("pf") > F.col("pa")).alias("wins"),
        F.count_if(F.col("pf") < F.col("pa")).alias("losses"),
        F.count_if(F.col("pf") == F.col("pa")).alias("ties"),
        F.sum("pf").cast("bigint").alias("points_for"),
        F.sum("pa").cast("bigint").alias("points_against"),
    )


def home_edge_by_venue_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home results by venue type for completed, non-neutral games whose venue is known."""
    games = read_table(spark, tables_dir, "game_lines")
    venues = read_table(spark, tables_dir, "venues").select("stadium_name", "stadium_type")
    done = distinct_rows(games).where(
        F.col("score_home").isNotNull() & F.col("score_away").isNotNull() & (F.col("stadium_neutral") == F.lit(False)))
    pairs = done.join(venues, done["stadium"] == venues["stadium_name"], "inner")
    margin = F.col("score_home") - F.col("score_away")
    return pairs.groupBy("stadium_type").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(margin > 0).alias("home_wins"),
        F.count_if(margin == 0).alias("ties"),
        F.avg(margin).cast("double").alias("mean_home_margin"),
    )


def wind_band(wind: F.Column) -> F.Column:
    """'calm' under 10 mph, 'breezy' 10 to 19, 'windy' 20 or more, 'unknown' when missing."""
    return (F.when(wind.isNull(), "unknown").when(wind < 10, "calm").when(wind < 20, "breezy").otherwise("windy"))


def totals_by_wind_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring and over/under results of completed games grouped by wind speed band."""
    games = read_table(spark, tables_dir, "game_lines")
    done = distinct_rows(games).where(F.col("score_home").isNotNull() & F.col("score_away").isNotNull())
    total = F.col("score_home") + F.col("score_away")
    gap = total - decimal_or_null(F.col("over_under_line"))
    return done.groupBy(wind_band(F.col("weather_wind_mph")).alias("wind_band")).agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(total).cast("double").alias("mean_total_points"),
        F.count_if(gap > 0).alias("overs"),
        F.count_if(gap < 0).alias("unders"),
    )


def approx_total_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per season, approximate median and 90th percentile of total points in completed games.

    percentile_approx keeps a bounded summary per season, merged across tasks; with the default
    accuracy the rank error is at most 1/accuracy of the season's games.
    """
    games = read_table(spark, tables_dir, "game_lines")
    done = distinct_rows(games).where(F.col("score_home").isNotNull() & F.col("score_away").isNotNull())
    t = (F.col("score_home") + F.col("score_away")).alias("t")
    q = done.select("schedule_season", t).groupBy("schedule_season").agg(
        F.count(F.lit(1)).alias("games"),
        F.percentile_approx("t", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("schedule_season", "games", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"))


DECIMAL_SQL = r"CASE WHEN regexp_full_match(regexp_replace(over_under_line, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(over_under_line, '^\s+|\s+$', '', 'g') AS DOUBLE) END"

OUTCOMES_BASE_SQL = f"""
WITH g AS (SELECT DISTINCT * FROM game_lines),
codes AS (SELECT DISTINCT team_name, team_id FROM teams WHERE team_name IS NOT NULL AND team_id IS NOT NULL),
s AS (
  SELECT g.*, CASE WHEN team_favorite_id = 'PICK' THEN 'pick'
       WHEN EXISTS (SELECT 1 FROM codes c WHERE c.team_name = g.team_home AND c.team_id = g.team_favorite_id) THEN 'home'
       WHEN EXISTS (SELECT 1 FROM codes c WHERE c.team_name = g.team_away AND c.team_id = g.team_favorite_id) THEN 'away'
  END AS favorite_side FROM g),
o AS (
  SELECT *, score_home - score_away AS home_margin, score_home + score_away AS total_points,
    CASE favorite_side WHEN 'home' THEN score_home - score_away WHEN 'away' THEN score_away - score_home END
      + spread_favorite AS spread_gap,
    (score_home + score_away) - ({DECIMAL_SQL}) AS total_gap
  FROM s WHERE score_home IS NOT NULL AND score_away IS NOT NULL),
r AS (
  SELECT *, CASE WHEN spread_gap > 0 THEN 'cover' WHEN spread_gap = 0 THEN 'push' WHEN spread_gap < 0 THEN 'miss' END AS favorite_result,
    CASE WHEN total_gap > 0 THEN 'over' WHEN total_gap = 0 THEN 'push' WHEN total_gap < 0 THEN 'under' END AS total_result
  FROM o)
"""

FAVORITE_SIDE_SQL = """
WITH g AS (SELECT DISTINCT * FROM game_lines),
codes AS (SELECT DISTINCT team_name, team_id FROM teams)
SELECT schedule_date, team_home, team_away, team_favorite_id,
  CASE WHEN team_favorite_id = 'PICK' THEN 'pick'
       WHEN EXISTS (SELECT 1 FROM codes c WHERE c.team_name = g.team_home AND c.team_id = g.team_favorite_id) THEN 'home'
       WHEN EXISTS (SELECT 1 FROM codes c WHERE c.team_name = g.team_away AND c.team_id = g.team_favorite_id) THEN 'away'
  END AS favorite_side
FROM g
"""
GAME_OUTCOMES_SQL = OUTCOMES_BASE_SQL + """
SELECT schedule_date, schedule_season, team_home, team_away, home_margin, total_points, favorite_side,
       favorite_result, total_result FROM r
"""
SEASON_BETTING_SUMMARY_SQL = OUTCOMES_BASE_SQL + """
SELECT schedule_season, count(*) AS games,
  count(*) FILTER (WHERE favorite_result = 'cover') AS favorite_covers, count(*) FILTER (WHERE favorite_result = 'push') AS favorite_pushes,
  count(*) FILTER (WHERE favorite_result = 'miss') AS favorite_misses, count(*) FILTER (WHERE total_result = 'over') AS overs,
  count(*) FILTER (WHERE total_result = 'under') AS unders, count(*) FILTER (WHERE total_result = 'push') AS total_pushes
FROM r GROUP BY schedule_season
"""
LINE_ACCURACY_BY_SEASON_SQL = OUTCOMES_BASE_SQL + """
SELECT schedule_season,
  count(favorite_result) AS spread_games, avg(CASE WHEN favorite_result IS NOT NULL THEN abs(spread_gap) END) AS mean_spread_error,
  count(total_result) AS total_games, avg(CASE WHEN total_result IS NOT NULL THEN abs(total_gap) END) AS mean_total_error
FROM r GROUP BY schedule_season
"""
TEAM_SEASON_RECORDS_SQL = """
WITH g AS (SELECT DISTINCT * FROM game_lines WHERE score_home IS NOT NULL AND score_away IS NOT NULL),
s AS (SELECT schedule_season, team_home AS team, score_home AS pf, score_away AS pa FROM g
      UNION ALL SELECT schedule_season, team_away, score_away, score_home FROM g)
SELECT schedule_season, team, count(*) AS games, count(*) FILTER (WHERE pf > pa) AS wins, count(*) FILTER (WHERE pf < pa) AS losses,
       count(*) FILTER (WHERE pf = pa) AS ties, sum(pf)::BIGINT AS points_for, sum(pa)::BIGINT AS points_against
FROM s GROUP BY schedule_season, team
"""
HOME_EDGE_BY_VENUE_TYPE_SQL = """
WITH g AS (SELECT DISTINCT * FROM game_lines)
SELECT v.stadium_type, count(*) AS games, count(*) FILTER (WHERE score_home > score_away) AS home_wins,
       count(*) FILTER (WHERE score_home = score_away) AS ties, avg(score_home - score_away) AS mean_home_margin
FROM g JOIN venues v ON g.stadium = v.stadium_name
WHERE score_home IS NOT NULL AND score_away IS NOT NULL AND stadium_neutral = false
GROUP BY v.stadium_type
"""
TOTALS_BY_WIND_BAND_SQL = f"""
WITH g AS (SELECT DISTINCT * FROM game_lines WHERE score_home IS NOT NULL AND score_away IS NOT NULL),
b AS (SELECT CASE WHEN weather_wind_mph IS NULL THEN 'unknown' WHEN weather_wind_mph < 10 THEN 'calm'
                  WHEN weather_wind_mph < 20 THEN 'breezy' ELSE 'windy' END AS wind_band,
             score_home + score_away AS t, (score_home + score_away) - ({DECIMAL_SQL}) AS gap FROM g)
SELECT wind_band, count(*) AS games, avg(t) AS mean_total_points, count(*) FILTER (WHERE gap > 0) AS overs,
       count(*) FILTER (WHERE gap < 0) AS unders
FROM b GROUP BY wind_band
"""


def spread_band(size: F.Column) -> F.Column:
    """Bands of the favourite's spread size in points: '0-3', '3.5-7', '7.5-10', '10.5+'."""
    return (F.when(size <= 3, "0-3").when(size <= 7, "3.5-7").when(size <= 10, "7.5-10").otherwise("10.5+"))


def cover_rate_by_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often favourites cover, push or miss by size of the spread, over completed distinct games."""
    games, teams = _inputs(spark, tables_dir)
    done = distinct_rows(games).where(F.col("score_home").isNotNull() & F.col("score_away").isNotNull())
    sided = with_favorite_side(done, teams)
    margin = F.col("score_home") - F.col("score_away")
    fav_margin = F.when(F.col("favorite_side") == "home", margin).when(F.col("favorite_side") == "away", -margin)
    gap = fav_margin + F.col("spread_favorite")
    rows = sided.select(spread_band(F.abs(F.col("spread_favorite"))).alias("spread_band"), gap.alias("gap")).where(
        F.col("gap").isNotNull())
    out = rows.groupBy("spread_band").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("gap") > 0).alias("covers"),
        F.count_if(F.col("gap") == 0).alias("pushes"), F.count_if(F.col("gap") < 0).alias("misses"))
    decided = F.col("covers") + F.col("misses")
    return out.select("spread_band", "games", "covers", "pushes", "misses",
                      F.when(decided > 0, F.col("covers") / decided).alias("cover_rate"))


def temperature_band(temp: F.Column) -> F.Column:
    """'freezing' under 32 F, 'cold' 32 to 49, 'mild' 50 to 69, 'hot' 70 or more, 'unknown' when missing."""
    return (F.when(temp.isNull(), "unknown").when(temp < 32, "freezing").when(temp < 50, "cold")
            .when(temp < 70, "mild").otherwise("hot"))


def venue_weather_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring and over/under results by venue type and temperature band, for completed distinct
    games paired with every venue row of exactly their stadium name."""
    games = read_table(spark, tables_dir, "game_lines")
    venues = read_table(spark, tables_dir, "venues").select("stadium_name", "stadium_type")
    done = distinct_rows(games).where(F.col("score_home").isNotNull() & F.col("score_away").isNotNull())
    pairs = done.join(venues, done["stadium"] == venues["stadium_name"], "inner")
    total = F.col("score_home") + F.col("score_away")
    gap = total - decimal_or_null(F.col("over_under_line"))
    return pairs.groupBy("stadium_type", temperature_band(F.col("weather_temperature")).alias("temperature_band")).agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(total).cast("double").alias("mean_total_points"),
        F.count_if(gap > 0).alias("overs"),
        F.count_if(gap < 0).alias("unders"),
    )


COVER_RATE_BY_SPREAD_SQL = OUTCOMES_BASE_SQL + """
SELECT CASE WHEN abs(spread_favorite) <= 3 THEN '0-3' WHEN abs(spread_favorite) <= 7 THEN '3.5-7'
            WHEN abs(spread_favorite) <= 10 THEN '7.5-10' ELSE '10.5+' END AS spread_band,
       count(*) AS games, count(*) FILTER (WHERE spread_gap > 0) AS covers,
       count(*) FILTER (WHERE spread_gap = 0) AS pushes, count(*) FILTER (WHERE spread_gap < 0) AS misses,
       CASE WHEN count(*) FILTER (WHERE spread_gap <> 0) > 0
            THEN (count(*) FILTER (WHERE spread_gap > 0)) / (count(*) FILTER (WHERE spread_gap <> 0)) END AS cover_rate
FROM r WHERE spread_gap IS NOT NULL GROUP BY 1
"""
VENUE_WEATHER_SCORING_SQL = f"""
WITH g AS (SELECT DISTINCT * FROM game_lines WHERE score_home IS NOT NULL AND score_away IS NOT NULL)
SELECT v.stadium_type,
       CASE WHEN weather_temperature IS NULL THEN 'unknown' WHEN weather_temperature < 32 THEN 'freezing'
            WHEN weather_temperature < 50 THEN 'cold' WHEN weather_temperature < 70 THEN 'mild' ELSE 'hot' END
         AS temperature_band,
       count(*) AS games, avg(score_home + score_away) AS mean_total_points,
       count(*) FILTER (WHERE (score_home + score_away) - ({DECIMAL_SQL}) > 0) AS overs,
       count(*) FILTER (WHERE (score_home + score_away) - ({DECIMAL_SQL}) < 0) AS unders
FROM g JOIN venues v ON g.stadium = v.stadium_name
GROUP BY 1, 2
"""
