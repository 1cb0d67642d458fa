"""One key across sources: the game id of every season-archive row and odds row that names a game.

The archive names a game by its date (month and day in the season's year, January and February in
the next year) and the winning and losing teams, without saying which was at home; the odds rows
name the date and the home and away teams. Both are matched to the game table's stable ids
(see game_identity) with equi-joins on the full key, so no pairs are enumerated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.functions.names import FILE, RECORD, named_cell, snake_name
from fieldhouse.functions.numbers import decimal_or_null
from fieldhouse.operators.loading import load_if_absent
from fieldhouse.plans.betting import spread_for_home, with_favorite_side
from fieldhouse.plans.odds import odds_games_frame
from fieldhouse.plans.pages import row_date
from fieldhouse.plans.quality import game_identity
from fieldhouse.session import fresh_work_dir, materialize, unique_name
from fieldhouse.sources.html_tables import named_table_rows
from fieldhouse.sources.page_archive import latest_fetch, url_year
from fieldhouse.sources.tables import read_table


def archive_game_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, document, row_number, game_id) for every body row of each page's latest fetch and
    every odds row of each workbook's latest landing; game_id is null when no game matches.

    An archive row takes the id of the game with its winner at home, else with its loser at home.
    """
    ids = materialize(game_identity(spark, tables_dir).select(
        F.col("schedule_date").alias("k_date"), F.col("team_home").alias("k_home"),
        F.col("team_away").alias("k_away"), "game_id"), "game-ids")
    pages = latest_fetch(read_table(spark, tables_dir, "season_pages"))
    named = named_table_rows(pages, rename=snake_name).where(F.col("row_number") > 0)
    rows = named.select("page_url", "row_number",
                        row_date(named_cell("date"), url_year(F.col("page_url"))).alias("d"),
                        named_cell("winning_team").alias("w"), named_cell("losing_team").alias("l"))
    winner_home = ids.select(F.col("k_date").alias("d"), F.col("k_home").alias("w"), F.col("k_away").alias("l"),
                             F.col("game_id").alias("id_w"))
    loser_home = ids.select(F.col("k_date").alias("d"), F.col("k_home").alias("l"), F.col("k_away").alias("w"),
                            F.col("game_id").alias("id_l"))
    archive = rows.join(winner_home, ["d", "w", "l"], "left").join(loser_home, ["d", "w", "l"], "left").select(
        F.lit("archive").alias("source"), F.col("page_url").alias("document"), "row_number",
        F.coalesce("id_w", "id_l").alias("game_id"))
    odds, _ = odds_games_frame(spark, tables_dir, keep_provenance=True)
    odds_keys = odds.select(F.col(FILE).alias("file_name"), F.col(RECORD).alias("row_number"), F.col("date").try_cast("date").alias("k_date"),
                            F.col("home_team").cast("string").alias("k_home"),
                            F.col("away_team").cast("string").alias("k_away"))
    odds_ids = odds_keys.join(ids, ["k_date", "k_home", "k_away"], "left").select(
        F.lit("odds").alias("source"), F.col("file_name").alias("document"), "row_number", "game_id")
    return archive.unionByName(odds_ids)


def whole_number(value: F.Column, sign: str = "") -> F.Column:
    """A count from a number or text, or null if it isn't a whole number. sign: pattern of what may stand before it."""
    text = value.cast("string")
    return F.when(text.rlike(rf"^{sign}[0-9]+(\.0+)?\z"), text.try_cast("double").cast("bigint"))


GAME = ["game_date", "team_home", "team_away"]
SOURCES = ["lines", "archive", "odds"]
#: What only one source tells about a game.
FACTS = {"home_line": "double", "total_line": "double", "odds_home": "double", "odds_away": "double",
         "yards_home": "bigint", "yards_away": "bigint", "turnovers_home": "bigint", "turnovers_away": "bigint"}


def known_games(spark: SparkSession, tables_dir: str, lines: DataFrame) -> DataFrame:
    """Every game of the game table (lines), the season archive and the odds workbooks, with its score and FACTS where they agree.

    A game is a date, a home and an away team. In the archive the winner was at home unless the unnamed cell
    between the teams holds '@'. Rows are reduced to distinct scores first, so repeated ones cost little.
    lines has the columns home_line and total_line.
    """
    def reading(source: str, date, home, away, score_home, score_away, **facts) -> list[F.Column]:
        points = whole_number(score_home), whole_number(score_away)
        both = points[0].isNotNull() & points[1].isNotNull()
        return [F.lit(source).alias("source"), date.alias("game_date"), home.cast("string").alias("team_home"), away.cast("string").alias("team_away"),
                F.when(both, F.struct(points[0].alias("home"), points[1].alias("away"))).alias("score"),
                *[facts.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in FACTS.items()]]

    c = F.col
    line_rows = lines.select(*reading("lines", c("schedule_date"), c("team_home"), c("team_away"), c("score_home"), c("score_away"),
                                      home_line=c("home_line"), total_line=c("total_line")))
    named = named_table_rows(latest_fetch(read_table(spark, tables_dir, "season_pages")), rename=snake_name).where("row_number > 0")
    at_loser = F.expr("exists(arrays_zip(names, cells, sequence(1, size(names))), x -> x.names RLIKE '^unnamed_[0-9]+$' AND x.cells = '@' "
                      "AND x.`2` > array_position(names, 'winning_team') AND x.`2` < array_position(names, 'losing_team'))")
    rows = named.select(row_date(named_cell("date"), url_year(c("page_url"))).alias("date"), at_loser.alias("at_loser"), *[
        F.nullif(named_cell(n), F.lit("")).alias(n) for n in ("winning_team", "losing_team", "pts_w", "pts_l", "yds_w", "yds_l", "to_w", "to_l")])

    def by_place(winner: str, loser: str) -> list[F.Column]:
        return [F.when(c("at_loser"), c(loser)).otherwise(c(winner)), F.when(c("at_loser"), c(winner)).otherwise(c(loser))]

    yards, turnovers = ([whole_number(v, "-?") for v in by_place(f"{n}_w", f"{n}_l")] for n in ("yds", "to"))
    archive = rows.select(*reading("archive", c("date"), *by_place("winning_team", "losing_team"), *by_place("pts_w", "pts_l"),
                                   yards_home=yards[0], yards_away=yards[1], turnovers_home=turnovers[0], turnovers_away=turnovers[1]))
    odds = odds_games_frame(spark, tables_dir)[0].select(
        *reading("odds", c("date").try_cast("date"), c("home_team"), c("away_team"), c("home_score"), c("away_score"),
                 odds_home=c("home_odds_close").try_cast("double"), odds_away=c("away_odds_close").try_cast("double")))
    found = line_rows.unionByName(archive).unionByName(odds).dropna(subset=GAME)
    readings = found.groupBy(*GAME, "score").agg(
        *[F.bool_or(c("source") == s).alias(f"in_{s}") for s in SOURCES],
        *[f(name).alias(f"{name}_{f.__name__}") for name in FACTS for f in (F.min, F.max)])
    games = readings.groupBy(*GAME).agg(
        *[F.bool_or(f"in_{s}").alias(f"in_{s}") for s in SOURCES], F.count("score").alias("scores"), F.max("score").alias("score"),
        *[f(f"{name}_{f.__name__}").alias(f"{name}_{f.__name__}") for name in FACTS for f in (F.min, F.max)])
    return games.select(*GAME, *[f"in_{s}" for s in SOURCES], "scores",
                        *[F.when(c("scores") == 1, c(f"score.{side}")).alias(f"score_{side}") for side in ("home", "away")],
                        *[F.when(c(f"{name}_min") == c(f"{name}_max"), c(f"{name}_min")).alias(name) for name in FACTS])


def games_across_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every game that the game table, the season archive or the odds workbooks hold, which of them do, and its score if they agree."""
    lines = read_table(spark, tables_dir, "game_lines").withColumns({"home_line": F.lit(None), "total_line": F.lit(None)})
    return known_games(spark, tables_dir, lines).drop(*FACTS)


def game_facts(spark: SparkSession, tables_dir: str, namespace: str | None = None, base_dir: str | None = None) -> DataFrame:
    """Load table game_facts, only if absent: one wide row for each known game, for analysis and models.

    It holds the season, the score, the betting lines, the closing odds, and both teams' yards and turnovers. A value
    that a source gives in several versions is null.
    """
    namespace, base_dir = namespace or unique_name("facts"), base_dir or fresh_work_dir(spark, "facts")

    def facts() -> DataFrame:
        lines = with_favorite_side(read_table(spark, tables_dir, "game_lines"), read_table(spark, tables_dir, "teams"))
        season = (F.year("game_date") - F.when(F.month("game_date") <= 2, 1).otherwise(0)).cast("bigint").alias("season")
        lines = lines.withColumns({"home_line": spread_for_home(), "total_line": decimal_or_null(F.col("over_under_line"))})
        return known_games(spark, tables_dir, lines).select(*GAME, season, "score_home", "score_away", *FACTS)

    load_if_absent(spark, facts, namespace, "game_facts", base_dir, ["season", *GAME])
    return spark.table(f"`{namespace}`.`game_facts`")
