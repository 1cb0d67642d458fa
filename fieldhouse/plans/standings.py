"""How teams stand: division tables of every season, and each team's form before every game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldhouse.operators.dedup import distinct_rows
from fieldhouse.sources.tables import read_table

#: The league was divided anew for this season.
NEW_DIVISIONS = 2002


def both_sides(games: DataFrame, *columns: str) -> DataFrame:
    """Two rows for each game, one from each team's view: the given columns, team, opponent, at_home, scored and allowed."""
    def side(own: str, other: str) -> F.Column:
        return F.struct(F.col(f"team_{own}").alias("team"), F.col(f"team_{other}").alias("opponent"), F.lit(own == "home").alias("at_home"),
                        F.col(f"score_{own}").alias("scored"), F.col(f"score_{other}").alias("allowed"))

    return games.select(*columns, F.inline(F.array(side("home", "away"), side("away", "home"))))


def pregame_team_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For both teams of every game, what was known of their season before its day.

    games, wins, ties and mean_margin cover the team's earlier games with a score; rest_days counts from the
    latest earlier game, with a score or not. A season's games of one team are all that a window holds.
    """
    games = read_table(spark, tables_dir, "game_lines").select(
        "schedule_season", "schedule_date", "team_home", "team_away", "score_home", "score_away")
    sides = both_sides(distinct_rows(games), "schedule_season", "schedule_date").withColumn("day", F.unix_date("schedule_date"))
    before = Window.partitionBy("schedule_season", "team").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    margin = F.col("scored") - F.col("allowed")
    return sides.select(
        "schedule_season", "schedule_date", "team", "opponent", "at_home",
        F.count(margin).over(before).alias("games"),
        F.count(F.when(margin > 0, 1)).over(before).alias("wins"),
        F.count(F.when(margin == 0, 1)).over(before).alias("ties"),
        F.avg(margin).over(before).alias("mean_margin"),
        (F.col("day") - F.max("day").over(before)).cast("bigint").alias("rest_days"),
    )


def division_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular-season records of every season, placed by share of wins within the division of that time.

    A team listed in several divisions has a row in each; one that isn't listed has no division and no place.
    """
    games = distinct_rows(read_table(spark, tables_dir, "game_lines")).where(
        ~F.col("schedule_playoff") & F.col("score_home").isNotNull() & F.col("score_away").isNotNull())
    scored, allowed = F.col("scored"), F.col("allowed")
    records = both_sides(games, "schedule_season").groupBy("schedule_season", "team").agg(
        F.count_if(scored > allowed).alias("wins"), F.count_if(scored < allowed).alias("losses"), F.count_if(scored == allowed).alias("ties"))
    teams = read_table(spark, tables_dir, "teams").select("team_name", F.inline(F.array(
        F.struct(F.lit(True).alias("is_new"), F.col("team_conference").alias("conference"), F.col("team_division").alias("division")),
        F.struct(F.lit(False).alias("is_new"), F.col("team_conference_pre2002").alias("conference"), F.col("team_division_pre2002").alias("division")),
    ))).distinct()
    placed = records.join(teams, (records["team"] == teams["team_name"]) & ((records["schedule_season"] >= NEW_DIVISIONS) == teams["is_new"]), "left")
    share = (F.col("wins") + F.col("ties") / 2) / (F.col("wins") + F.col("losses") + F.col("ties"))
    rank = F.rank().over(Window.partitionBy("schedule_season", "conference", "division").orderBy(F.desc("win_share")))
    return placed.withColumn("win_share", share).select(
        "schedule_season", "conference", "division", "team", "wins", "losses", "ties", "win_share",
        F.when(F.col("conference").isNotNull() & F.col("division").isNotNull(), rank).cast("bigint").alias("place"))


PREGAME_TEAM_FORM_SQL = """
WITH g AS (SELECT DISTINCT schedule_season, schedule_date, team_home, team_away, score_home, score_away FROM game_lines),
s AS (SELECT schedule_season, schedule_date, team_home AS team, team_away AS opponent, true AS at_home, score_home - score_away AS margin,
             score_home, score_away FROM g
      UNION ALL
      SELECT schedule_season, schedule_date, team_away, team_home, false, score_away - score_home, score_home, score_away FROM g)
SELECT s.schedule_season, s.schedule_date, s.team, s.opponent, s.at_home, count(e.margin) AS games,
       count(*) FILTER (e.margin > 0) AS wins, count(*) FILTER (e.margin = 0) AS ties, avg(e.margin) AS mean_margin,
       s.schedule_date - max(e.schedule_date) AS rest_days
FROM s LEFT JOIN s e ON e.team = s.team AND e.schedule_season = s.schedule_season AND e.schedule_date < s.schedule_date
GROUP BY s.schedule_season, s.schedule_date, s.team, s.opponent, s.at_home, s.score_home, s.score_away
"""
DIVISION_STANDINGS_SQL = """
WITH g AS (SELECT DISTINCT * FROM game_lines WHERE NOT schedule_playoff AND score_home IS NOT NULL AND score_away IS NOT NULL),
s AS (SELECT schedule_season, team_home AS team, score_home - score_away AS margin FROM g
      UNION ALL SELECT schedule_season, team_away, score_away - score_home FROM g),
r AS (SELECT schedule_season, team, count_if(margin > 0) AS wins, count_if(margin < 0) AS losses, count_if(margin = 0) AS ties
      FROM s GROUP BY ALL),
d AS (SELECT DISTINCT r.*, CASE WHEN schedule_season < 2002 THEN team_conference_pre2002 ELSE team_conference END AS conference,
             CASE WHEN schedule_season < 2002 THEN team_division_pre2002 ELSE team_division END AS division
      FROM r LEFT JOIN teams ON team = team_name),
w AS (SELECT *, (wins + ties / 2) / (wins + losses + ties) AS win_share FROM d)
SELECT schedule_season, conference, division, team, CAST(wins AS BIGINT) AS wins, CAST(losses AS BIGINT) AS losses,
       CAST(ties AS BIGINT) AS ties, win_share,
       CASE WHEN conference IS NOT NULL AND division IS NOT NULL THEN
         1 + (SELECT count(*) FROM w b WHERE b.schedule_season = w.schedule_season AND b.conference = w.conference
              AND b.division = w.division AND b.win_share > w.win_share) END AS place
FROM w
"""
