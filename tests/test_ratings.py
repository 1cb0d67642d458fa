import numpy as np

from fieldhouse.plans.ratings import team_margin_ratings
from tests.conftest import duck


def brute_force(rows):
    """Minimum-norm least squares over the full design matrix of one season."""
    teams = sorted({r[0] for r in rows} | {r[1] for r in rows})
    idx = {t: i + 1 for i, t in enumerate(teams)}
    x = np.zeros((len(rows), len(teams) + 1))
    y = np.zeros(len(rows))
    for k, (home, away, margin, neutral) in enumerate(rows):
        x[k, 0] = 1.0 if neutral is False else 0.0
        x[k, idx[home]] += 1.0
        x[k, idx[away]] -= 1.0
        y[k] = margin
    sol = np.linalg.lstsq(x, y, rcond=None)[0]
    return sol[0], {t: sol[idx[t]] for t in teams}


def test_ratings_match_dense_solution(spark, odd):
    got = {}
    for r in team_margin_ratings(spark, odd).collect():
        got.setdefault(r.schedule_season, {})[r.team] = (r.rating, r.home_edge)
    con = duck(odd)
    data = con.execute(
        "SELECT schedule_season, team_home, team_away, score_home - score_away, stadium_neutral "
        "FROM (SELECT DISTINCT * FROM game_lines) WHERE score_home IS NOT NULL AND score_away IS NOT NULL").fetchall()
    seasons = {}
    for season, *rest in data:
        seasons.setdefault(season, []).append(tuple(rest))
    assert set(got) == set(seasons)
    for season in sorted(seasons)[:12]:
        h, ratings = brute_force(seasons[season])
        assert set(got[season]) == set(ratings)
        for team, value in ratings.items():
            rating, edge = got[season][team]
            assert abs(rating - value) <= max(1e-6, 1e-6 * abs(value))
            assert abs(edge - h) <= max(1e-6, 1e-6 * abs(h))


def test_two_disconnected_sets_share_one_edge(spark):
    # Made-up games: two pairs of teams that never meet, one all-neutral pair.
    rows = [(2000, "A", "B", 10, False), (2000, "B", "A", 4, False), (2000, "C", "D", 3, True),
            (2000, "D", "C", 1, True), (2000, "A", "B", 7, None)]
    df = spark.createDataFrame(
        [(s, h, a, m, 0, n) for s, h, a, m, n in rows],
        "schedule_season bigint, team_home string, team_away string, score_home bigint, score_away bigint, "
        "stadium_neutral boolean")
    from fieldhouse.plans.ratings import margin_ratings
    got = {r.team: (r.rating, r.home_edge) for r in margin_ratings(df).collect()}
    h, ratings = brute_force([(h, a, m, n) for _, h, a, m, n in rows])
    for team, value in ratings.items():
        assert abs(got[team][0] - value) < 1e-9
        assert abs(got[team][1] - h) < 1e-9


def test_seasons_are_solved_without_shuffling_games_at_each_step(spark, monkeypatch):
    from fieldhouse.plans import ratings

    # Made-up games of two seasons, one of them too large for a task.
    rows = [(2001, "A", "B", 10, False), (2001, "B", "C", 4, False), (2002, "A", "B", 3, False), (2002, "B", "C", 1, True),
            (2002, "C", "A", 7, False), (2002, "B", "A", 2, None)]
    df = spark.createDataFrame([(s, h, a, m, 0, n) for s, h, a, m, n in rows],
                               "schedule_season bigint, team_home string, team_away string, score_home bigint, score_away bigint, "
                               "stadium_neutral boolean")
    steps, step = [], ratings.next_step
    monkeypatch.setattr(ratings, "next_step", lambda *a: steps.append(1) or step(*a))
    alone = {(r.schedule_season, r.team): (r.rating, r.home_edge) for r in ratings.margin_ratings(df).collect()}
    assert not steps
    shared = {(r.schedule_season, r.team): (r.rating, r.home_edge) for r in ratings.margin_ratings(df, games_per_task=3).collect()}
    assert steps and set(alone) == set(shared) == {(s, t) for s in (2001, 2002) for t in "ABC"}
    assert all(abs(x - y) < 1e-9 for k in alone for x, y in zip(alone[k], shared[k]))


def test_a_team_against_itself_only_informs_the_home_edge(spark):
    from fieldhouse.plans.ratings import margin_ratings

    # Made-up games, one with the same team on both sides.
    rows = [("A", "B", 10, False), ("B", "A", 4, False), ("A", "A", 6, False), ("B", "C", 1, True)]
    df = spark.createDataFrame([(2001, h, a, m, 0, n) for h, a, m, n in rows],
                               "schedule_season bigint, team_home string, team_away string, score_home bigint, score_away bigint, "
                               "stadium_neutral boolean")
    got = {r.team: (r.rating, r.home_edge) for r in margin_ratings(df).collect()}
    h, ratings = brute_force(rows)
    for team, value in ratings.items():
        assert abs(got[team][0] - value) < 1e-9 and abs(got[team][1] - h) < 1e-9


def test_forecast_accuracy_brute_force(spark, odd):
    from fieldhouse.plans.betting import favorite_side
    from fieldhouse.plans.ratings import rating_forecast_accuracy
    ratings = {(r.schedule_season, r.team): (r.rating, r.home_edge) for r in team_margin_ratings(spark, odd).collect()}
    sides = {}
    for r in favorite_side(spark, odd).collect():
        sides[(r.schedule_date, r.team_home, r.team_away, r.team_favorite_id)] = r.favorite_side
    con = duck(odd)
    games = con.execute("SELECT DISTINCT * FROM game_lines WHERE score_home IS NOT NULL AND score_away IS NOT NULL"
                        ).fetchall()
    cols = [d[0] for d in con.execute("SELECT * FROM game_lines LIMIT 0").description]
    per = {}
    for g in games:
        g = dict(zip(cols, g))
        s = g["schedule_season"]
        if (s - 1, g["team_home"]) not in ratings or (s - 1, g["team_away"]) not in ratings:
            continue
        rh, h = ratings[(s - 1, g["team_home"])]
        ra, _ = ratings[(s - 1, g["team_away"])]
        m = g["score_home"] - g["score_away"]
        fr = h * (1.0 if g["stadium_neutral"] is False else 0.0) + rh - ra
        side = sides[(g["schedule_date"], g["team_home"], g["team_away"], g["team_favorite_id"])]
        sp = g["spread_favorite"]
        fs = {"home": -sp if sp is not None else None, "away": sp, "pick": 0.0}.get(side)
        per.setdefault(s, []).append((m, fr, fs))
    got = {r.schedule_season: r for r in rating_forecast_accuracy(spark, odd).collect()}
    assert set(got) == set(per)
    for s, items in per.items():
        row = got[s]
        assert row.games == len(items)
        assert abs(row.rating_mean_abs_error - sum(abs(m - fr) for m, fr, _ in items) / len(items)) < 1e-6
        spread = [abs(m - fs) for m, _, fs in items if fs is not None]
        assert row.spread_games == len(spread)
        if spread:
            assert abs(row.spread_mean_abs_error - sum(spread) / len(spread)) < 1e-9


def test_forecasts_of_games_ahead(spark, odd):
    from fieldhouse.plans.ratings import upcoming_game_forecasts
    ratings = {(r.schedule_season, r.team): r for r in team_margin_ratings(spark, odd).collect()}
    con = duck(odd)
    games = con.execute("SELECT schedule_season, schedule_date, team_home, team_away, stadium_neutral FROM "
                        "(SELECT DISTINCT * FROM game_lines) WHERE score_home IS NULL OR score_away IS NULL").fetchall()
    want = []
    for season, date, home, away, neutral in games:
        h, a = ratings.get((season, home)), ratings.get((season, away))
        want.append((season, date, home, away, h and a and round(h.rating - a.rating + h.home_edge * (neutral is False), 4)))
    rows = upcoming_game_forecasts(spark, odd).collect()
    got = [(*tuple(r)[:4], None if r.forecast_margin is None else round(r.forecast_margin, 4)) for r in rows]
    assert sorted(map(str, got)) == sorted(map(str, want)) and any(w[4] for w in want)
    assert all(r.line_gap is None if None in (r.forecast_margin, r.home_line) else abs(r.line_gap - r.forecast_margin - r.home_line) < 1e-9 for r in rows)
