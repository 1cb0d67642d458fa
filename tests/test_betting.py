import pytest

from fieldhouse.plans import betting
from tests.conftest import assert_same_rows, duck

CASES = [
    (betting.favorite_side, betting.FAVORITE_SIDE_SQL),
    (betting.game_outcomes, betting.GAME_OUTCOMES_SQL),
    (betting.season_betting_summary, betting.SEASON_BETTING_SUMMARY_SQL),
    (betting.line_accuracy_by_season, betting.LINE_ACCURACY_BY_SEASON_SQL),
    (betting.team_season_records, betting.TEAM_SEASON_RECORDS_SQL),
    (betting.home_edge_by_venue_type, betting.HOME_EDGE_BY_VENUE_TYPE_SQL),
    (betting.totals_by_wind_band, betting.TOTALS_BY_WIND_BAND_SQL),
    (betting.cover_rate_by_spread, betting.COVER_RATE_BY_SPREAD_SQL),
    (betting.venue_weather_scoring, betting.VENUE_WEATHER_SCORING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_betting_matches_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)


def test_quantiles_within_rank_error(spark, odd):
    got = {r.schedule_season: r for r in betting.approx_total_quantiles(spark, odd).collect()}
    con = duck(odd)
    totals = con.execute(
        "SELECT schedule_season, list(score_home + score_away) FROM (SELECT DISTINCT * FROM game_lines) "
        "WHERE score_home IS NOT NULL AND score_away IS NOT NULL GROUP BY 1").fetchall()
    assert len(totals) == len(got)
    for season, ts in totals:
        row = got[season]
        assert row.games == len(ts)
        for q, v in [(0.5, row.p50), (0.9, row.p90)]:
            assert v in ts
            assert sum(t <= v for t in ts) >= (q - 0.01) * len(ts)
            assert sum(t < v for t in ts) <= (q + 0.01) * len(ts)
