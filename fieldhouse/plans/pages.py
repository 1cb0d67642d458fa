"""Jobs over the archived season pages: extraction, rejects, layout drift, typed loads and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldhouse.functions.inference import CSV_CANDIDATES, apply_types, infer_named_types
from fieldhouse.functions.names import FILE, file_first, named_cell, snake_name, with_named_cells
from fieldhouse.operators.loading import export_csv, load_if_absent, read_csv_export
from fieldhouse.operators.snapshots import SnapshotTable
from fieldhouse.session import fresh_work_dir, materialize, unique_name
from fieldhouse.sources.html_tables import named_table_rows, table_headers, table_rows
from fieldhouse.sources.page_archive import coverage, in_range, latest_fetch, missing_pages, url_year
from fieldhouse.sources.tables import TABLE_LAYOUT, read_table

YEAR = "year"
# Month names that belong to the following calendar year within a season (post-season games).
NEXT_YEAR_MONTHS = ("January", "February")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "season_pages")


def season_page_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every body row of the first real table of every fetch, as ordered cell text."""
    return table_rows(_pages(spark, tables_dir))


def season_page_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch without a table, with the reason: 'no_body' or 'no_table'."""
    heads = table_headers(_pages(spark, tables_dir))
    return heads.where(F.col("error").isNotNull()).select("page_url", "fetched_at", "http_status", "error")


def season_page_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL's latest fetch with a table: its year and the header names its table offers."""
    heads = table_headers(latest_fetch(_pages(spark, tables_dir)))
    return heads.where(F.col("error").isNull()).select(
        "page_url", url_year(F.col("page_url")).alias(YEAR), "columns")


def page_archive_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per league and year of the archive range: fetch count and whether any fetch succeeded."""
    return coverage(_pages(spark, tables_dir).select("page_url", "http_status"))


def missing_season_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League-years of the archive range whose season page never landed, with the URL to fetch."""
    return missing_pages(_pages(spark, tables_dir).select("page_url", "http_status"))


def page_store_upsert(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Add the fetches that the page store in a folder lacks, and return the latest fetch of each URL, unchanged.

    Each call writes only what is new, so applying the same fetches again writes nothing.
    """
    key = ["page_url", "fetched_at"]
    store = SnapshotTable(spark, folder or fresh_work_dir(spark, "page-store"), key)
    return latest_fetch(store.add_missing(_pages(spark, tables_dir), key))


def game_table_columns(named_rows: DataFrame) -> list[str]:
    """Final column order of the season game table.

    Names are the snake-cased header names, in order of first appearance with pages ordered by year
    and URL; 'year' follows the first page's own columns, as each page's rows are tagged with it
    before the pages are stacked. Only distinct names reach the driver.
    """
    heads = named_rows.where(F.col("row_number") == 0).select(
        url_year(F.col("page_url")).alias("__year"), "page_url", "names")
    firsts = heads.select("__year", "page_url", F.posexplode("names").alias("pos", "name")).where(
        F.col("name") != YEAR).groupBy("name").agg(F.min(F.struct("__year", "page_url", "pos")).alias("first"))
    ranks = {r.name: (r.first["__year"], r.first["page_url"], r.first["pos"]) for r in firsts.collect()}
    if not ranks:
        return [YEAR]
    first_page = min(ranks.values())[:2]
    ranks[YEAR] = (*first_page, float("inf"))
    return sorted(ranks, key=lambda n: ranks[n])


def games_from_rows(named_rows: DataFrame, with_page: bool = False) -> DataFrame:
    """The typed season game table from one-pass page rows (see named_table_rows).

    Each cell is picked by the position of its column name in the row's own header names, so pages
    with different layouts align by name inside one projection; 'year' comes from the URL; then
    every other column takes the type inferred from all of its values. With with_page, page_url comes first.
    """
    columns = game_table_columns(named_rows)
    body = named_rows.where(F.col("row_number") > 0)
    cell_columns = [c for c in columns if c != YEAR]
    tagged = with_named_cells(named_rows, cell_columns, F.col("page_url").alias(FILE), url_year(F.col("page_url")).alias(YEAR)).select(
        FILE, *[F.col(f"`{c}`") for c in columns])
    types = infer_named_types(body, CSV_CANDIDATES)
    typed = apply_types(tagged, {c: types[c] for c in cell_columns if c in types})
    return file_first(typed, "page_url") if with_page else typed.drop(FILE)


def season_games_frame(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(typed season game rows, rejected fetches) for the latest fetch of each in-range URL.

    Pages are parsed once; the parsed rows are written to the shared folder and both the column
    order and the typed projection read them from there.
    """
    latest = latest_fetch(in_range(_pages(spark, tables_dir)))
    named = materialize(named_table_rows(latest, rename=snake_name), "page-rows")
    rejects = named.where(F.col("error").isNotNull()).select("page_url", "fetched_at", "http_status", "error")
    return games_from_rows(named), rejects


def ingest_season_pages(spark: SparkSession, tables_dir: str, namespace: str | None = None,
                        base_dir: str | None = None) -> DataFrame:
    """Load table season_games from the season pages, only if absent, and return its rows.

    The fetches without a table are written beside it as season_page_rejects.
    """
    namespace = namespace or unique_name("landing")
    base_dir = base_dir or fresh_work_dir(spark, "landing")

    def games() -> DataFrame:  # called, and pages parsed, only if the table is absent
        typed, rejects = season_games_frame(spark, tables_dir)
        load_if_absent(spark, rejects, namespace, "season_page_rejects", base_dir)
        return typed

    load_if_absent(spark, games, namespace, "season_games", base_dir, TABLE_LAYOUT["season_games"])
    return spark.table(f"`{namespace}`.`season_games`")


def export_season_games_csv(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the typed season game rows to a CSV folder (header, no index) and read them back."""
    folder = folder or fresh_work_dir(spark, "season-games-csv")
    games, _ = season_games_frame(spark, tables_dir)
    schema: StructType = games.schema
    export_csv(games, folder, TABLE_LAYOUT["season_games"])
    return read_csv_export(spark, folder, schema)


def row_date(date_text: F.Column, year: F.Column) -> F.Column:
    """A 'Month day' text in the season's year, or the next year for January and February."""
    month = F.regexp_extract(date_text, r"^\s*([A-Za-z]+)", 1)
    actual = F.when(month.isin(*NEXT_YEAR_MONTHS), year + 1).otherwise(year)
    return F.try_to_date(F.concat_ws(" ", date_text, actual.cast("string")), "MMMM d yyyy")


def page_line_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page (latest fetch, any year): played archive rows and how many the game table holds.

    A played row matches when some game row has its date, the two teams in either home/away order,
    and the winner's and loser's points. Each played row is expanded into its two possible
    home/away readings and semi-joined to the distinct game keys, so no pairs are enumerated.
    """
    named = materialize(named_table_rows(latest_fetch(_pages(spark, tables_dir)), rename=snake_name), "page-rows")
    headers = named.where(F.col("row_number") == 0).select("page_url", url_year(F.col("page_url")).alias(YEAR))
    needed = ["date", "winning_team", "losing_team", "pts_w", "pts_l"]
    rows = named.where(F.col("row_number") > 0).select("page_url", "row_number", *[named_cell(c) for c in needed])
    whole = r"^[0-9]+$"
    played = materialize(rows.where(F.col("pts_w").rlike(whole) & F.col("pts_l").rlike(whole)).select(
        "page_url", "row_number",
        row_date(F.col("date"), url_year(F.col("page_url"))).alias("d"),
        F.col("winning_team").alias("w"), F.col("losing_team").alias("l"),
        F.col("pts_w").cast("bigint").alias("pw"), F.col("pts_l").cast("bigint").alias("pl"),
    ), "played-rows")
    readings = played.select("page_url", "row_number", F.inline(F.array(
        F.struct(F.col("d").alias("k_date"), F.col("w").alias("k_home"), F.col("l").alias("k_away"),
                 F.col("pw").alias("k_sh"), F.col("pl").alias("k_sa")),
        F.struct(F.col("d").alias("k_date"), F.col("l").alias("k_home"), F.col("w").alias("k_away"),
                 F.col("pl").alias("k_sh"), F.col("pw").alias("k_sa")),
    )))
    games = read_table(spark, tables_dir, "game_lines").select(
        F.col("schedule_date").alias("k_date"), F.col("team_home").alias("k_home"),
        F.col("team_away").alias("k_away"), F.col("score_home").alias("k_sh"),
        F.col("score_away").alias("k_sa")).distinct().hint("merge")  # many games in memory are large, though small in files
    keys = ["k_date", "k_home", "k_away", "k_sh", "k_sa"]
    hits = readings.join(games, keys, "left_semi").select("page_url", "row_number").distinct()
    played_n = played.groupBy("page_url").agg(F.count(F.lit(1)).alias("played"))
    matched_n = hits.groupBy("page_url").agg(F.count(F.lit(1)).alias("matched"))
    out = headers.join(played_n, "page_url", "left").join(matched_n, "page_url", "left")
    return out.select("page_url", YEAR, F.coalesce("played", F.lit(0)).cast("bigint").alias("played"),
                      F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"))


PAGE_ARCHIVE_COVERAGE_SQL = """
WITH t AS (SELECT regexp_extract(page_url, '/([^/]+)/years/', 1) AS league,
                  TRY_CAST(regexp_extract(page_url, '/years/([0-9]+)', 1) AS BIGINT) AS year, http_status
           FROM season_pages),
l AS (SELECT DISTINCT league FROM t WHERE league <> ''),
g AS (SELECT league, CAST(y AS BIGINT) AS year FROM l, range(1966, 2018) r(y))
SELECT g.league, g.year, count(t.league) AS fetches, coalesce(bool_or(t.http_status = 200), false) AS landed
FROM g LEFT JOIN t ON g.league = t.league AND g.year = t.year
GROUP BY g.league, g.year
"""
PAGE_STORE_UPSERT_SQL = """
SELECT page_url, fetched_at, http_status, body FROM season_pages
QUALIFY row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC) = 1
"""
MISSING_SEASON_PAGES_SQL = """
WITH t AS (SELECT regexp_extract(page_url, '/([^/]+)/years/', 1) AS league,
                  regexp_extract(page_url, '^(.*)/[^/]+/years/', 1) AS root,
                  TRY_CAST(regexp_extract(page_url, '/years/([0-9]+)', 1) AS BIGINT) AS year, http_status
           FROM season_pages),
l AS (SELECT league, min(root) AS root FROM t WHERE league <> '' GROUP BY league),
g AS (SELECT league, root, CAST(y AS BIGINT) AS year FROM l, range(1966, 2018) r(y))
SELECT g.league, g.year, printf('%s/%s/years/%d/games.htm', g.root, g.league, g.year) AS page_url,
       count(t.league) AS fetches
FROM g LEFT JOIN t ON g.league = t.league AND g.year = t.year
GROUP BY g.league, g.year, g.root
HAVING NOT coalesce(bool_or(t.http_status = 200), false)
"""
