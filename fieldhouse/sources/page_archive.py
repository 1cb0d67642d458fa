"""Addressing of the season page archive: league and season year come from the page URL only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The archive's season range (inclusive).
FIRST_YEAR = 1966
LAST_YEAR = 2017


def url_year(url: Column) -> Column:
    """The number after '/years/' in a page URL, or null."""
    return F.regexp_extract(url, r"/years/([0-9]+)", 1).try_cast("bigint")


def url_league(url: Column) -> Column:
    """The path segment just before '/years/' in a page URL, or null."""
    league = F.regexp_extract(url, r"/([^/]+)/years/", 1)
    return F.when(league != "", league)


def in_range(pages: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    year = url_year(F.col("page_url"))
    return pages.where(year.between(first, last))


def latest_fetch(pages: DataFrame) -> DataFrame:
    """Only each URL's latest fetch. Latest times are found from (url, time) pairs alone; pages are
    then semi-joined to them, so page bodies never pass through an aggregation."""
    latest = pages.groupBy("page_url").agg(F.max("fetched_at").alias("__latest"))
    cond = (pages["page_url"] == latest["page_url"]) & (pages["fetched_at"] == latest["__latest"])
    return pages.join(latest, cond, "left_semi")


def coverage(pages: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """(league, year, fetches, landed) for every league with a fetch and every year of the range.

    Each league's years are generated with sequence() rather than by joining to a year table, and
    fetch counts are aggregated before the one join that fills them in.
    """
    tagged = pages.select(url_league(F.col("page_url")).alias("league"), url_year(F.col("page_url")).alias("year"),
                          "http_status").where(F.col("league").isNotNull())
    leagues = tagged.select("league").distinct()
    grid = leagues.select("league", F.explode(F.sequence(F.lit(first).cast("bigint"),
                                                         F.lit(last).cast("bigint"))).alias("year"))
    counts = tagged.where(F.col("year").between(first, last)).groupBy("league", "year").agg(
        F.count(F.lit(1)).alias("fetches"), F.max(F.col("http_status") == 200).alias("landed"))
    out = grid.join(counts, ["league", "year"], "left")
    return out.select("league", "year", F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches"),
                      F.coalesce("landed", F.lit(False)).alias("landed"))


# Address of a season page under an archive root: <root>/<league>/years/<year>/games.htm
PAGE_URL_FORMAT = "%s/%s/years/%d/games.htm"


def url_root(url: Column) -> Column:
    """The part of a page URL before '/<league>/years/', or null."""
    root = F.regexp_extract(url, r"^(.*)/[^/]+/years/", 1)
    return F.when(root != "", root)


def missing_pages(pages: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """(league, year, page_url, fetches) for every league-year of the range without a successful fetch.

    The expected URL is built from the league's archive root and the page address pattern, so a
    year that was never fetched still gets the address to fetch it from.
    """
    roots = pages.select(url_league(F.col("page_url")).alias("league"), url_root(F.col("page_url")).alias("root")) \
        .where(F.col("league").isNotNull()).groupBy("league").agg(F.min("root").alias("root"))
    gaps = coverage(pages.select("page_url", "http_status"), first, last).where(~F.col("landed"))
    out = gaps.join(roots, "league")
    return out.select("league", "year",
                      F.format_string(PAGE_URL_FORMAT, F.col("root"), F.col("league"), F.col("year")).alias("page_url"),
                      "fetches")
