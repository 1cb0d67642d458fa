import re
import unicodedata

import pytest

from fieldhouse.plans import quality
from tests.conftest import assert_same_rows, canon, duck

CASES = [
    (quality.repeated_game_rows, quality.REPEATED_GAME_ROWS_SQL),
    (quality.distinct_game_lines, quality.DISTINCT_GAME_LINES_SQL),
    (quality.unparsed_total_lines, quality.UNPARSED_TOTAL_LINES_SQL),
    (quality.unmatched_team_names, quality.UNMATCHED_TEAM_NAMES_SQL),
    (quality.venue_name_fix_candidates, quality.VENUE_NAME_FIX_CANDIDATES_SQL),
    (quality.approx_top_venues, quality.APPROX_TOP_VENUES_SQL),
    (quality.column_null_profile, quality.COLUMN_NULL_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_matches_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)


def test_game_identity_ids_distinct_and_stable(spark, odd):
    first = quality.game_identity(spark, odd)
    assert_same_rows(first.drop("game_id"), quality.GAME_IDENTITY_KEYS_SQL, odd)
    rows = first.collect()
    assert len({r.game_id for r in rows}) == len(rows)
    again = {(r.schedule_date, r.team_home, r.team_away): r.game_id for r in quality.game_identity(spark, odd).collect()}
    assert all(again[(r.schedule_date, r.team_home, r.team_away)] == r.game_id for r in rows)


def test_stable_id_resolves_clashes(spark):
    from pyspark.sql import functions as F
    from fieldhouse.operators.identity import with_stable_id
    keys = spark.range(200).select(F.col("id").alias("k"))
    # A first hash with only three values makes almost every key clash.
    out = with_stable_id(keys, ["k"], "gid", first_hash=(F.col("k") % 3))
    assert out.select("gid").distinct().count() == 200
    again = with_stable_id(keys, ["k"], "gid", first_hash=(F.col("k") % 3))
    assert out.exceptAll(again).count() == 0


def test_column_null_profile(spark, odd):
    got = {r.column_name: (r.nulls, r.blanks) for r in quality.column_null_profile(spark, odd).collect()}
    con = duck(odd)
    cols = con.execute("DESCRIBE game_lines").fetchall()
    assert list(got) == [c[0] for c in cols]
    for name, typ, *_ in cols:
        nulls = con.execute(f"SELECT count(*) FROM game_lines WHERE {name} IS NULL").fetchone()[0]
        blanks = 0
        if typ == "VARCHAR":
            vals = con.execute(f"SELECT {name} FROM game_lines WHERE {name} IS NOT NULL").fetchall()
            blanks = sum(1 for (v,) in vals if re.fullmatch(r"[ \t\n\x0b\f\r]*", v))
        assert got[name] == (nulls, blanks), name


def test_approx_distinct_within_five_percent(spark, odd):
    got = {r.column_name: r for r in quality.approx_distinct_profile(spark, odd).collect()}
    con = duck(odd)
    for name in got:
        nulls, exact = con.execute(f"SELECT count(*) - count({name}), count(DISTINCT {name}) FROM game_lines").fetchone()
        assert got[name].nulls == nulls
        assert abs(got[name].approx_distinct - exact) <= 0.05 * exact, name


def test_approx_top_venues_tolerance(spark, odd):
    got = {r.stadium: r.games for r in quality.approx_top_venues(spark, odd).collect()}
    con = duck(odd)
    n = con.execute("SELECT count(*) FROM game_lines").fetchone()[0]
    exact = dict(con.execute("SELECT stadium, count(*) FROM game_lines WHERE stadium IS NOT NULL GROUP BY 1").fetchall())
    for value, count in exact.items():
        if count >= 0.01 * n:
            assert value in got
        if count < 0.005 * n:
            assert value not in got
    for value, games in got.items():
        assert abs(games - exact[value]) <= 0.001 * n
    assert got  # the neutral site holds about a tenth of all rows


def test_fix_candidates_brute_force(spark, odd):
    got = canon([tuple(r) for r in quality.venue_name_fix_candidates(spark, odd).collect()])
    con = duck(odd)
    names = {v for (v,) in con.execute("SELECT DISTINCT stadium_name FROM venues WHERE stadium_name IS NOT NULL").fetchall()}
    counts = con.execute("SELECT stadium, count(*) FROM game_lines WHERE stadium IS NOT NULL GROUP BY 1").fetchall()

    def norm(s):
        return unicodedata.normalize("NFC", s).strip().lower()

    want = [(s, c, n) for s, n in counts if s not in names for c in names if norm(c) == norm(s)]
    assert got == canon(want)
    assert got
