import datetime as dt

import pytest
from fieldhouse.operators.combine import union_by_name
from fieldhouse.operators.loading import load_if_absent, publish_view
from fieldhouse.sources.tables import GAME_LINES_DDL, VENUES_DDL


def venue(name):
    return (name,) + (None,) * 15


def game(stadium):
    return (dt.date(2000, 9, 10), 2000, "1", False, "Made-up Home", 1, 2, "Made-up Away") + (None,) * 3 + \
        (stadium,) + (None,) * 5


def made_up_games_and_venues(spark, venue_names):
    venues = spark.createDataFrame([venue(n) for n in venue_names], VENUES_DDL)
    games = spark.createDataFrame([game(s) for s in ["Alder Park", "alder park", "Alder Park ", None, "Birch Dome",
                                                     "Dune Field"]], GAME_LINES_DDL)
    return games, venues


def test_union_by_name_widens_and_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, 10), (1, 10)], "week bigint, pts bigint")
    b = spark.createDataFrame([(3.5, "Final", 200)], "pts double, week string, yds bigint")
    out = union_by_name([a, b])
    assert out.schema.simpleString() == "struct<week:string,pts:double,yds:bigint>"
    assert sorted(tuple(r) for r in out.collect()) == [("1", 10.0, None), ("1", 10.0, None), ("Final", 3.5, 200)]


def test_view_shows_current_rows(spark, tmp_path):
    folder = str(tmp_path / "rows")
    spark.range(3).write.parquet(folder)
    view = publish_view(spark, "current_rows_view", f"SELECT * FROM parquet.`{folder}`")
    assert view.count() == 3
    spark.range(5).write.mode("append").parquet(folder)
    assert spark.table("current_rows_view").count() == 8


def test_load_if_absent_leaves_existing_table(spark, tmp_path):
    base = str(tmp_path)
    assert load_if_absent(spark, spark.range(4), "t_load_once", "numbers", base) is True
    assert load_if_absent(spark, spark.range(100), "t_load_once", "numbers", base) is False
    assert load_if_absent(spark, lambda: 1 / 0, "t_load_once", "numbers", base) is False
    assert spark.table("t_load_once.numbers").count() == 4


def test_csv_export_round_trips_awkward_text(spark, tmp_path):
    from fieldhouse.operators.loading import export_csv, read_csv_export
    # Made-up values with the characters CSV must quote or keep.
    rows = [(1, 'comma, inside'), (2, 'say "hi"'), (3, "two\nlines"), (4, "  outer spaces  "), (5, "Ünïcødé"),
            (6, None), (7, "crlf\r\ninside")]
    df = spark.createDataFrame(rows, "id bigint, text string")
    folder = str(tmp_path / "out")
    export_csv(df.limit(2), folder)
    export_csv(df, folder)  # replaces the first export
    back = read_csv_export(spark, folder, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: r[0])
    header = next(p for p in sorted((tmp_path / "out").glob("run-*"))[-1].glob("part-*.csv") if p.stat().st_size > 0).read_text().split("\n")[0]
    assert header == "id,text"
