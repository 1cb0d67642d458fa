import datetime as dt
import random

import duckdb

from fieldhouse.plans import crosswalk, odds

#: Game files made up for the test; the second has its columns in another order and lacks most.
ONE = 'schedule_date,schedule_season,schedule_week,team_home,team_away,score_home,over_under_line,weather_detail\r\n' \
      '2020-09-07,2020,1,Bees,Owls,10,44,"rain, then\nsun "\r\n2020-09-07,2020,1,Bees,Owls,10,44,"rain, then\nsun "\r\n'
TWO = 'team_away,team_home,schedule_season,schedule_date\nBees,,2020,2020-09-14\n'


def test_closing_odds_returns_equal_a_plain_count(spark, odd):
    want = {}
    for r in odds.ingest_odds_workbooks(spark, odd).collect():
        home, away = r.home_odds_close, r.away_odds_close
        if None in (r.date, r.home_score, r.away_score, home, away):
            continue
        season = r.date.year - (r.date.month <= 2)
        margin = r.home_score - r.away_score
        paid = {"home": home if margin > 0 else float(margin == 0), "away": away if margin < 0 else float(margin == 0)}
        won = {"home": margin > 0, "away": margin < 0}
        bets = {"home": "home", "away": "away"}
        if home != away:
            bets |= {"favourite": "home", "underdog": "away"} if home < away else {"favourite": "away", "underdog": "home"}
        for bet, side in bets.items():
            want.setdefault((season, bet), []).append((won[side], paid[side]))
    got = {(r.season, r.bet): r for r in odds.closing_odds_returns(spark, odd).collect()}
    assert got.keys() == want.keys()
    for key, bets in want.items():
        assert (got[key].bets, got[key].wins) == (len(bets), sum(w for w, _ in bets))
        assert abs(got[key].mean_payout - sum(p for _, p in bets) / len(bets)) < 1e-9


def test_games_across_sources(spark, tmp_path, odd):
    # games made up for the test: one where sources agree, one where they don't, one that only the archive holds
    page = ("<table><tr><th>Date</th><th>Winning team</th><th></th><th>Losing team</th><th></th><th>Pts W</th><th>Pts L</th></tr>"
            "<tr><td>September 7</td><td>Owls</td><td>@</td><td>Bees</td><td></td><td>10</td><td>3</td></tr>"
            "<tr><td>January 3</td><td>Cats</td><td></td><td>Bees</td><td>@</td><td>7</td><td>0</td></tr>"
            "<tr><td>January 4</td><td>Cats</td><td></td><td>Owls</td><td></td><td></td><td></td></tr></table>")
    spark.createDataFrame([("https://example.org/l/years/2020/games.htm", dt.datetime(2021, 2, 1), 200, page)],
                          "page_url string, fetched_at timestamp, http_status int, body string").write.parquet(str(tmp_path / "season_pages.parquet"))
    lines = [(dt.date(2020, 9, 7), "Bees", "Owls", 3, 10), (dt.date(2021, 1, 3), "Cats", "Bees", 7, 1), (dt.date(2021, 1, 3), "Cats", "Bees", 7, 1)]
    spark.createDataFrame(lines, "schedule_date date, team_home string, team_away string, score_home long, score_away long").write.parquet(
        str(tmp_path / "game_lines.parquet"))
    spark.read.parquet(f"{odd}/odds_workbooks.parquet").limit(0).write.parquet(str(tmp_path / "odds_workbooks.parquet"))
    got = [tuple(r) for r in crosswalk.games_across_sources(spark, str(tmp_path)).orderBy("game_date").collect()]
    assert got == [(dt.date(2020, 9, 7), "Bees", "Owls", True, True, False, 1, 3, 10), (dt.date(2021, 1, 3), "Cats", "Bees", True, True, False, 2, None, None),
                   (dt.date(2021, 1, 4), "Cats", "Owls", False, True, False, 0, None, None)]


def test_game_facts(spark, tmp_path, odd):
    # games made up for the test: the archive holds one twice with different turnovers
    page = ("<table><tr><th>Date</th><th>Winning team</th><th></th><th>Losing team</th><th>Pts W</th><th>Pts L</th><th>Yds W</th><th>TO W</th><th>Yds L</th><th>TO L</th></tr>"
            "<tr><td>September 7</td><td>Owls</td><td>@</td><td>Bees</td><td>10</td><td>3</td><td>310</td><td>0</td><td>-4</td><td>many</td></tr>"
            "<tr><td>January 3</td><td>Cats</td><td></td><td>Bees</td><td>7</td><td>0</td><td>200</td><td>1</td><td>150</td><td>2</td></tr>"
            "<tr><td>January 3</td><td>Cats</td><td></td><td>Bees</td><td></td><td></td><td>200</td><td>3</td><td></td><td>2</td></tr></table>")
    spark.createDataFrame([("https://example.org/l/years/2020/games.htm", dt.datetime(2021, 2, 1), 200, page)],
                          "page_url string, fetched_at timestamp, http_status int, body string").write.parquet(str(tmp_path / "season_pages.parquet"))
    lines = [(dt.date(2020, 9, 7), "Bees", "Owls", 3, 10, "OW", -2.5, " 41.5 "), (dt.date(2021, 1, 3), "Cats", "Bees", 7, 0, "CA", -3.0, "40"),
             (dt.date(2021, 1, 3), "Cats", "Bees", 7, 0, "CA", -4.0, "40"), (dt.date(2021, 2, 1), "Cats", "Owls", None, None, "PICK", 0.0, None)]
    spark.createDataFrame(lines, "schedule_date date, team_home string, team_away string, score_home long, score_away long, team_favorite_id string, "
                                 "spread_favorite double, over_under_line string").write.parquet(str(tmp_path / "game_lines.parquet"))
    spark.createDataFrame([("Owls", "OW"), ("Cats", "CA"), ("Cats", "CA")], "team_name string, team_id string").write.parquet(str(tmp_path / "teams.parquet"))
    spark.read.parquet(f"{odd}/odds_workbooks.parquet").limit(0).write.parquet(str(tmp_path / "odds_workbooks.parquet"))
    got = [tuple(r) for r in crosswalk.game_facts(spark, str(tmp_path)).orderBy("game_date").collect()]
    assert got == [
        (dt.date(2020, 9, 7), "Bees", "Owls", 2020, 3, 10, 2.5, 41.5, None, None, -4, 310, None, 0),
        (dt.date(2021, 1, 3), "Cats", "Bees", 2020, 7, 0, None, 40.0, None, None, 200, 150, None, 2),
        (dt.date(2021, 2, 1), "Cats", "Owls", 2020, None, None, 0.0, None, None, None, None, None, None, None)]
