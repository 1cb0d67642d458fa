"""Jobs over the landed odds workbooks: raw sheet rows, rejects, typed loads, exports and checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.functions.inference import WORKBOOK_CANDIDATES, apply_types, infer_named_types
from fieldhouse.functions.names import FILE, PROVENANCE, RECORD, first_appearance, snake_name, with_named_cells
from fieldhouse.operators.loading import export_csv, load_if_absent, read_csv_export
from fieldhouse.plans.betting import spread_for_home, with_favorite_side
from fieldhouse.session import fresh_work_dir, unique_name
from fieldhouse.sources.csv_documents import latest_landing
from fieldhouse.sources.tables import ODDS_GAMES_DDL, TABLE_LAYOUT, read_table, with_declared_columns
from fieldhouse.sources.workbooks import UNREADABLE, named_workbook_rows, workbook_headers, workbook_rows



def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "odds_workbooks")


def workbook_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data row of the first sheet of every readable landing, as raw cell text."""
    return workbook_rows(_docs(spark, tables_dir), dates_as_iso=False)


def workbook_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing whose content cannot be opened as a workbook or has no readable first sheet."""
    heads = workbook_headers(_docs(spark, tables_dir))
    return heads.where(F.col("error").isNotNull()).select("file_name", "landed_at", F.lit(UNREADABLE).alias("error"))


def odds_rows(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed rows with the file they come from, rejected files, readable file names) of odds workbooks.

    Workbooks are parsed once; column discovery, typing and the rejects all read the parsed rows. Columns are the snake-cased header
    names in order of first appearance, files ordered by landing time and name.
    """
    named = named_workbook_rows(docs, rename=snake_name)
    columns = first_appearance(named, ["landed_at", "file_name"])
    rows = with_named_cells(named, columns,
                            *[F.col(c).alias(p) for c, p in zip(("file_name", "landed_at", "row_number"), PROVENANCE)])
    types = infer_named_types(named.where(F.col("row_number") > 0), WORKBOOK_CANDIDATES)
    typed = apply_types(rows, types)
    if not columns:
        typed = with_declared_columns(typed, ODDS_GAMES_DDL)
    rejects = named.where(F.col("error").isNotNull()).select("file_name", "landed_at", "error")
    return typed, rejects, named.where(F.col("row_number") == 0).select("file_name")


def odds_games_frame(spark: SparkSession, tables_dir: str, keep_provenance: bool = False, with_files: bool = False):
    """(typed odds rows of each file's latest landing, rejected files[, readable file names])."""
    typed, rejects, files = odds_rows(latest_landing(_docs(spark, tables_dir)))
    if not keep_provenance:
        typed = typed.drop(*PROVENANCE)
    return (typed, rejects, files) if with_files else (typed, rejects)


def ingest_odds_workbooks(spark: SparkSession, tables_dir: str, namespace: str | None = None,
                          base_dir: str | None = None) -> DataFrame:
    """Load table odds_games from the workbooks' first sheets, only if absent; rejects beside it."""
    namespace = namespace or unique_name("landing")
    base_dir = base_dir or fresh_work_dir(spark, "landing")

    def games() -> DataFrame:  # called, and workbooks parsed, only if the table is absent
        typed, rejects = odds_games_frame(spark, tables_dir)
        load_if_absent(spark, rejects, namespace, "workbook_rejects", base_dir)
        return typed

    load_if_absent(spark, games, namespace, "odds_games", base_dir, TABLE_LAYOUT["odds_games"])
    return spark.table(f"`{namespace}`.`odds_games`")


def export_odds_csv(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the typed odds rows to a CSV folder (header, no index) and read them back."""
    folder = folder or fresh_work_dir(spark, "odds-csv")
    games, _ = odds_games_frame(spark, tables_dir)
    export_csv(games, folder, TABLE_LAYOUT["odds_games"])
    return read_csv_export(spark, folder, games.schema)


def odds_line_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable workbook (latest landing): rows, rows matching a game, and matches whose closing
    home line agrees with the game's home line (the favourite's spread seen from the home side)."""
    odds, _, files = odds_games_frame(spark, tables_dir, keep_provenance=True, with_files=True)
    rows = odds.select(
        F.col(FILE).alias("file_name"), F.col(RECORD).alias("row_number"),
        F.col("date").try_cast("date").alias("k_date"), F.col("home_team").cast("string").alias("k_home"),
        F.col("away_team").cast("string").alias("k_away"), F.col("home_score").try_cast("bigint").alias("k_sh"),
        F.col("away_score").try_cast("bigint").alias("k_sa"),
        F.col("home_line_close").try_cast("double").alias("close"),
    )
    games = with_favorite_side(read_table(spark, tables_dir, "game_lines"), read_table(spark, tables_dir, "teams"))
    home_line = spread_for_home()
    keys = ["k_date", "k_home", "k_away", "k_sh", "k_sa"]
    game_keys = games.select(
        F.col("schedule_date").alias("k_date"), F.col("team_home").alias("k_home"), F.col("team_away").alias("k_away"),
        F.col("score_home").alias("k_sh"), F.col("score_away").alias("k_sa"), home_line.alias("line"))
    # Games take little room in files and much in memory, so they are merged at every size, never broadcast.
    matched = rows.join(game_keys.select(*keys).distinct().hint("merge"), keys, "left_semi")
    lines = game_keys.where(F.col("line").isNotNull()).select(*keys, "line").distinct().hint("merge")
    agree = matched.join(lines, [*[matched[k] == lines[k] for k in keys], matched["close"] == lines["line"]],
                         "left_semi")
    per_file = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    m = matched.groupBy("file_name").agg(F.count(F.lit(1)).alias("matched"))
    a = agree.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_agrees"))
    files = files.distinct()
    out = files.join(per_file, "file_name", "left").join(m, "file_name", "left").join(a, "file_name", "left")
    return out.select("file_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                     for c in ["rows", "matched", "line_agrees"]])


def odds_line_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season, how often and how far the home line and the total moved from open to close.

    Rows are the typed first-sheet rows of each workbook's latest landing; a game dated January or
    February belongs to the previous calendar year's season.
    """
    games, _ = odds_games_frame(spark, tables_dir)
    date = F.col("date").try_cast("date")
    season = (F.year(date) - F.when(F.month(date) <= 2, 1).otherwise(0)).cast("bigint")
    line_move = F.col("home_line_close").try_cast("double") - F.col("home_line_open").try_cast("double")
    total_move = F.col("total_score_close").try_cast("double") - F.col("total_score_open").try_cast("double")
    rows = games.select(season.alias("season"), line_move.alias("lm"), total_move.alias("tm"))
    return rows.where(F.col("season").isNotNull()).groupBy("season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count("lm").alias("line_pairs"),
        F.count_if(F.col("lm") != 0).alias("lines_moved"),
        F.avg(F.abs("lm")).alias("mean_abs_line_move"),
        F.count("tm").alias("total_pairs"),
        F.count_if(F.col("tm") != 0).alias("totals_moved"),
        F.avg(F.abs("tm")).alias("mean_abs_total_move"),
    )


def closing_odds_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season, what one unit on every home team, away team, favourite and underdog would have paid on average.

    A bet pays the closing odds if its team scored more, the stake on a tie, else nothing. Games with equal
    odds have no favourite. January and February belong to the season before.
    """
    games, _ = odds_games_frame(spark, tables_dir)
    date = F.col("date").try_cast("date")
    games = games.select(
        (F.year(date) - F.when(F.month(date) <= 2, 1).otherwise(0)).cast("bigint").alias("season"),
        (F.col("home_score").try_cast("double") - F.col("away_score").try_cast("double")).alias("margin"),
        F.col("home_odds_close").try_cast("double").alias("home"), F.col("away_odds_close").try_cast("double").alias("away")).dropna()

    def bet(name: str, on_home: Column, placed: Column) -> Column:
        margin = F.when(on_home, F.col("margin")).otherwise(-F.col("margin"))
        odds = F.when(on_home, F.col("home")).otherwise(F.col("away"))
        return F.when(placed, F.struct(F.lit(name).alias("bet"), (margin > 0).alias("won"),
                                       F.when(margin > 0, odds).when(margin == 0, 1.0).otherwise(0.0).alias("paid")))

    home_favoured, always, uneven = F.col("home") < F.col("away"), F.lit(True), F.col("home") != F.col("away")
    bets = F.array_compact(F.array(bet("home", always, always), bet("away", ~always, always),
                                   bet("favourite", home_favoured, uneven), bet("underdog", ~home_favoured, uneven)))
    return games.select("season", F.inline(bets)).groupBy("season", "bet").agg(
        F.count("*").alias("bets"), F.count_if("won").alias("wins"), F.avg("paid").alias("mean_payout"))
