import datetime as dt
import re

import pytest

from fieldhouse.plans import odds, pages
from fieldhouse.plans.betting import FAVORITE_SIDE_SQL
from fieldhouse.sources.workbooks import first_sheet
from tests.conftest import duck
from tests.test_pages import brute_first_table

MONTHS = {m: i for i, m in enumerate(["January", "February", "March", "April", "May", "June", "July", "August",
                                      "September", "October", "November", "December"], start=1)}


def test_page_reconciliation_brute_force(spark, odd):
    con = duck(odd)
    fetches = con.execute("SELECT page_url, body FROM season_pages "
                          "QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY page_url)").fetchall()
    keys = set(con.execute("SELECT schedule_date, team_home, team_away, score_home, score_away FROM game_lines "
                           "WHERE score_home IS NOT NULL").fetchall())
    want = {}
    for url, body in fetches:
        table = brute_first_table(body)
        if table is None:
            continue
        year = int(re.search(r"/years/(\d+)", url).group(1))
        head = table[0]
        col = {name: head.index(name) for name in ["Date", "Winning team", "Losing team", "Pts W", "Pts L"]}
        played = matched = 0
        for row in table[1:]:
            row = row + [None] * (len(head) - len(row))
            pw, pl = row[col["Pts W"]], row[col["Pts L"]]
            if not (pw and pl and pw.isdigit() and pl.isdigit()):
                continue
            played += 1
            month, day = row[col["Date"]].split()
            when = dt.date(year + (1 if MONTHS[month] <= 2 else 0), MONTHS[month], int(day))
            w, lose = row[col["Winning team"]], row[col["Losing team"]]
            if (when, w, lose, int(pw), int(pl)) in keys or (when, lose, w, int(pl), int(pw)) in keys:
                matched += 1
        want[url] = (year, played, matched)
    got = {r.page_url: (r.year, r.played, r.matched) for r in pages.page_line_reconciliation(spark, odd).collect()}
    assert got == want


def test_odds_reconciliation_brute_force(spark, odd):
    con = duck(odd)
    files = con.execute("SELECT file_name, content FROM odds_workbooks "
                        "QUALIFY landed_at = max(landed_at) OVER (PARTITION BY file_name)").fetchall()
    sides = con.execute(f"""
        WITH s AS ({FAVORITE_SIDE_SQL.replace('SELECT schedule_date, team_home, team_away, team_favorite_id,',
                                              'SELECT schedule_date, team_home, team_away, team_favorite_id, '
                                              'score_home, score_away, spread_favorite,')})
        SELECT schedule_date, team_home, team_away, score_home, score_away,
               CASE favorite_side WHEN 'home' THEN spread_favorite WHEN 'away' THEN -spread_favorite
                                  WHEN 'pick' THEN 0 END FROM s""").fetchall()
    games = {}
    for d, h, a, sh, sa, line in sides:
        games.setdefault((d, h, a, sh, sa), set()).add(line)
    want = {}
    for name, content in files:
        try:
            header, body = first_sheet(content, dates_as_iso=True)
            rows = list(body)
        except Exception:
            continue
        idx = {h: i for i, h in enumerate(header)}
        matched = agrees = 0
        for _, cells in rows:
            key = (dt.date.fromisoformat(cells[idx["Date"]]), cells[idx["Home Team"]], cells[idx["Away Team"]],
                   int(cells[idx["Home Score"]]), int(cells[idx["Away Score"]]))
            if key in games:
                matched += 1
                close = cells[idx["Home Line Close"]]
                if close is not None and float(close) in games[key]:
                    agrees += 1
        want[name] = (len(rows), matched, agrees)
    got = {r.file_name: (r.rows, r.matched, r.line_agrees) for r in odds.odds_line_reconciliation(spark, odd).collect()}
    assert got == want


@pytest.mark.parametrize("job", [pages.page_line_reconciliation, odds.odds_line_reconciliation], ids=["pages", "odds"])
def test_games_are_merged_not_broadcast(spark, sf001, capsys, job):
    job(spark, sf001).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "LeftSemi" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
