import datetime as dt

import pytest

from fieldhouse.plans import standings
from tests.conftest import assert_same_rows

CASES = [
    (standings.pregame_team_form, standings.PREGAME_TEAM_FORM_SQL),
    (standings.division_standings, standings.DIVISION_STANDINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_equals_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)


def test_form_leaves_out_the_day_itself_and_counts_rest_from_unscored_games(spark, tmp_path):
    # games made up for the test
    days = [(7, "Owls", 10, 3), (7, "Cats", 3, 3), (14, "Owls", None, None), (20, "Cats", 0, 7)]
    rows = [(dt.date(2020, 9, d), 2020, "Bees", away, own, other) for d, away, own, other in days]
    games = spark.createDataFrame(rows, "schedule_date date, schedule_season long, team_home string, team_away string, score_home long, score_away long")
    games.write.parquet(str(tmp_path / "game_lines.parquet"))
    form = standings.pregame_team_form(spark, str(tmp_path)).where("team = 'Bees'").orderBy("schedule_date", "opponent").collect()
    assert [(r.games, r.wins, r.ties, r.mean_margin, r.rest_days) for r in form] == [
        (0, 0, 0, None, None), (0, 0, 0, None, None), (2, 1, 1, 3.5, 7), (2, 1, 1, 3.5, 6)]
