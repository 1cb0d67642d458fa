"""Least-squares team strength ratings with a home edge, per season.

For a season, find h and one rating per team minimising the sum over completed distinct games of
(score_home - score_away - h*s - r_home + r_away)^2, s = 1 for a non-neutral site, with ratings
summing to zero within every set of teams connected by the season's games, and the least-norm
solution where the minimum is not unique.

The home edge and the ratings of all seasons are found together by conjugate gradients on the normal
equations. Starting from zero, these lead to the least-norm solution without looking for connected sets.
Each season is dealt to one task, which keeps its games as a few numbers each, so games are shuffled once and not at every step.
A season with more games than a task should hold is solved by all tasks together: its equations are summed once
from the games, and each step is one join with them and one aggregation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from fieldhouse.operators.dedup import distinct_rows
from fieldhouse.plans.betting import spread_for_home, with_favorite_side
from fieldhouse.session import materialize
from fieldhouse.sources.tables import read_table

#: A season is solved once its residual is this small against the right-hand side, both squared.
TOLERANCE = 1e-18
#: Steps between two writes. Each write cuts the plan and tells whether all seasons are solved.
STEPS_PER_WRITE = 2
#: Games of a season that one task solves, which takes some 150 bytes for each.
GAMES_PER_TASK = 4_000_000
RATINGS_SCHEMA = "schedule_season bigint, team string, rating double, home_edge double"


def written(state: DataFrame) -> tuple[DataFrame, int]:
    """The state written to the shared folder, and how many unknowns belong to unsolved seasons, counted on the way."""
    seen = Observation()
    state = materialize(state.observe(seen, F.count_if(F.col("rr") > F.col("goal")).alias("unsolved")), "rating-state")
    return state, seen.get["unsolved"]


def next_step(state: DataFrame, equations: DataFrame) -> DataFrame:
    """One step of conjugate gradients for all unsolved seasons; solved ones stay as they are."""
    season = Window.partitionBy("season")
    moved = state.where("rr > goal").select("season", F.col("i").alias("j"), "p").join(equations, ["season", "j"]).select(
        "season", "i", *[F.lit(0.0).alias(c) for c in ("x", "r", "p", "rr", "goal")], (F.col("w") * F.col("p")).alias("ap"))
    step = state.withColumn("ap", F.lit(0.0)).unionByName(moved).groupBy("season", "i").agg(
        *[F.sum(c).alias(c) for c in ("x", "r", "p", "rr", "goal", "ap")])
    step = step.withColumn("pap", F.sum(F.col("p") * F.col("ap")).over(season))
    size = F.when(F.col("pap") > 0, F.col("rr") / F.col("pap")).otherwise(0.0)
    step = step.select("season", "i", (F.col("x") + size * F.col("p")).alias("x"), (F.col("r") - size * F.col("ap")).alias("r"), "p",
                       F.col("rr").alias("before"), "goal", "pap")
    # a season that has no way left to go is solved as well as rounding allows
    step = step.withColumn("rr", F.when(F.col("pap") > 0, F.sum(F.col("r") * F.col("r")).over(season)).otherwise(0.0))
    further = F.when(F.col("before") > 0, F.col("rr") / F.col("before")).otherwise(0.0)
    return step.select("season", "i", "x", "r", (F.col("r") + further * F.col("p")).alias("p"), "rr", "goal")


def season_ratings(games: pa.Table) -> pa.Table:
    """The ratings of one season by conjugate gradients; the last unknown is the home edge."""
    names = pa.chunked_array(games["team_home"].chunks + games["team_away"].chunks).combine_chunks().dictionary_encode("encode")
    home, away = np.split(names.indices.to_numpy(), 2)
    site, margin, teams = games["site"].to_numpy(), games["margin"].to_numpy(), len(names.dictionary)

    def summed(values: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(home, values, teams) - np.bincount(away, values, teams), site @ values)

    r = summed(margin)
    x, p, rr = np.zeros(teams + 1), r, r @ r
    goal = rr * TOLERANCE
    while rr > goal:
        ap = summed(p[home] - p[away] + site * p[-1])
        pap = p @ ap
        if pap <= 0:  # no way left to go
            break
        x, r = x + rr / pap * p, r - rr / pap * ap
        before, rr = rr, r @ r
        p = r + rr / before * p
    season = pa.array([games["season"][0].as_py()] * teams, pa.int64())
    return pa.table([season, names.dictionary, pa.array(x[:-1]), pa.array(np.full(teams, x[-1]))],
                    names=["schedule_season", "team", "rating", "home_edge"])


def margin_ratings(games: DataFrame, games_per_task: int = GAMES_PER_TASK) -> DataFrame:
    """(schedule_season, team, rating, home_edge) from completed distinct game rows.

    A row whose home and away team are the same says nothing about the team, only about the home edge.
    """
    site = F.when(F.col("stadium_neutral") == F.lit(False), 1.0).otherwise(0.0)
    games = materialize(games.select(F.col("schedule_season").alias("season"), "team_home", "team_away", site.alias("site"),
                                     (F.col("score_home") - F.col("score_away")).cast("double").alias("margin")), "season-results")
    large = materialize(games.groupBy("season").count().where(F.col("count") > games_per_task).select("season"), "large-seasons")
    found = games.join(large, "season", "left_anti").groupBy("season").applyInArrow(season_ratings, RATINGS_SCHEMA).where("team IS NOT NULL")
    return found if large.isEmpty() else found.unionByName(shared_ratings(games.join(large, "season", "left_semi")))


def shared_ratings(games: DataFrame) -> DataFrame:
    """The ratings of seasons of any size, each step taken by all tasks together."""
    site = F.col("site")
    # the unknowns of a game with their factors; the one without a team is the home edge
    unknowns = F.array(F.struct(F.lit("").alias("i"), site.alias("f")), F.struct(F.concat(F.lit("="), "team_home").alias("i"), F.lit(1.0).alias("f")),
                       F.struct(F.concat(F.lit("="), "team_away").alias("i"), F.lit(-1.0).alias("f")))
    rows = games.select("season", F.col("margin").alias("y"), unknowns.alias("u"))
    left = rows.select("season", "y", "u", F.inline("u"))
    equations = materialize(left.select("season", "i", "f", F.inline("u").alias("j", "g")).groupBy("season", "i", "j").agg(
        F.sum(F.col("f") * F.col("g")).alias("w")).where("w <> 0"), "rating-equations")
    season = Window.partitionBy("season")
    state = left.groupBy("season", "i").agg(F.sum(F.col("f") * F.col("y")).alias("r")).select(
        "season", "i", F.lit(0.0).alias("x"), "r", F.col("r").alias("p"), F.sum(F.col("r") * F.col("r")).over(season).alias("rr"))
    state, unsolved = written(state.withColumn("goal", F.col("rr") * TOLERANCE))
    while unsolved:
        for _ in range(STEPS_PER_WRITE):
            state = next_step(state, equations)
        state, unsolved = written(state)
    edge = state.where("i = ''").select("season", F.col("x").alias("home_edge"))
    return state.where("i <> ''").join(edge, "season").select(
        F.col("season").alias("schedule_season"), F.substring("i", 2, 1 << 30).alias("team"), F.col("x").alias("rating"), "home_edge")


def team_margin_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season, least-squares team ratings and the home edge that best explain final margins."""
    games = read_table(spark, tables_dir, "game_lines")
    done = distinct_rows(games).where(F.col("score_home").isNotNull() & F.col("score_away").isNotNull())
    return margin_ratings(done)


def rating_forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season, how well the previous season's ratings and home edge predict this season's margins,
    next to the betting spread's prediction for the same games.

    A completed distinct game counts when both team names were rated the season before. Its rating
    forecast is h x s + r_home - r_away from the previous season (s = 1 off a neutral site); the
    spread forecast is the favourite's spread seen from the home side, for games with a resolved
    favourite and a spread.
    """
    games = read_table(spark, tables_dir, "game_lines")
    teams = read_table(spark, tables_dir, "teams")
    done = materialize(distinct_rows(games).where(F.col("score_home").isNotNull() & F.col("score_away").isNotNull()), "played-games")
    ratings = materialize(margin_ratings(done), "season-ratings")
    prior = ratings.select((F.col("schedule_season") + 1).alias("schedule_season"), "team", "rating", "home_edge")
    home = prior.select("schedule_season", F.col("team").alias("team_home"), F.col("rating").alias("r_home"),
                        "home_edge")
    away = prior.select("schedule_season", F.col("team").alias("team_away"), F.col("rating").alias("r_away"))
    sided = with_favorite_side(done, teams)
    rated = sided.join(home, ["schedule_season", "team_home"]).join(away, ["schedule_season", "team_away"])
    margin = (F.col("score_home") - F.col("score_away")).cast("double")
    site = F.when(F.col("stadium_neutral") == F.lit(False), 1.0).otherwise(0.0)
    by_rating = F.col("home_edge") * site + F.col("r_home") - F.col("r_away")
    by_spread = (F.when(F.col("favorite_side") == "home", -F.col("spread_favorite"))
                 .when(F.col("favorite_side") == "away", F.col("spread_favorite"))
                 .when(F.col("favorite_side") == "pick", F.lit(0.0)))
    rows = rated.select("schedule_season", margin.alias("m"), by_rating.alias("fr"), by_spread.alias("fs"))
    return rows.groupBy("schedule_season").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(F.abs(F.col("m") - F.col("fr"))).alias("rating_mean_abs_error"),
        F.count("fs").alias("spread_games"),
        F.avg(F.abs(F.col("m") - F.col("fs"))).alias("spread_mean_abs_error"),
        (F.count_if((F.col("m") != 0) & (F.signum(F.col("m")) == F.signum(F.col("fr"))))
         / F.greatest(F.count_if(F.col("m") != 0), F.lit(1))).alias("rating_winner_rate"),
    )


def upcoming_game_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast margin of every distinct game without a result, next to its betting line.

    The forecast is the home team's rating less the visitor's, plus the home edge off a neutral site, from the
    season's results so far; null if either team has no rating yet. line_gap is above 0 where the forecast is better for
    the home team than the line is.
    """
    games = materialize(distinct_rows(read_table(spark, tables_dir, "game_lines")), "distinct-games")
    finished = F.col("score_home").isNotNull() & F.col("score_away").isNotNull()
    ahead = games.where(~finished)
    seasons = ahead.select("schedule_season").distinct()  # other seasons need no ratings
    ratings = materialize(margin_ratings(games.where(finished).join(seasons, "schedule_season", "left_semi")), "season-ratings")
    home = ratings.select("schedule_season", F.col("team").alias("team_home"), F.col("rating").alias("r_home"), "home_edge")
    away = ratings.select("schedule_season", F.col("team").alias("team_away"), F.col("rating").alias("r_away"))
    rated = with_favorite_side(ahead, read_table(spark, tables_dir, "teams")).join(
        home, ["schedule_season", "team_home"], "left").join(away, ["schedule_season", "team_away"], "left")
    edge = F.when(F.col("stadium_neutral") == F.lit(False), F.col("home_edge")).otherwise(0.0)
    forecast, line = F.col("r_home") - F.col("r_away") + edge, spread_for_home()
    return rated.select("schedule_season", "schedule_date", "team_home", "team_away", forecast.alias("forecast_margin"),
                        line.alias("home_line"), (forecast + line).alias("line_gap"))
