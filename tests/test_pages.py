import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldhouse.functions import inference
from fieldhouse.functions.inference import infer_named_types
from fieldhouse.functions.names import header_names, snake_name
from fieldhouse.plans import pages
from fieldhouse.sources import html_tables
from fieldhouse.sources.html_tables import parse_first_table
from tests.conftest import assert_same_rows, canon, duck


def test_first_table_skips_comments_and_scripts():
    page = ("<html><!-- <table><tr><td>old</td></tr></table> --><script>var t='<table><tr><td>1</td></tr></table>'"
            "</script><table><tr><th>A</th></tr><tr><td>real</td></tr></table>"
            "<table><tr><th>B</th></tr><tr><td>second</td></tr></table></html>")
    assert parse_first_table(page) == (["A"], [["real"]], None)


def test_no_table_and_no_body():
    assert parse_first_table("<html><p>404 not found</p><!-- <table></table> --></html>")[2] == "no_table"
    assert parse_first_table(None)[2] == "no_body"


def test_headers_spans_short_rows_entities_and_missing_end_tags():
    page = ("<table><thead><tr><th>Pts</th><th> </th><th>Pts</th><th>Pts</th></tr></thead><tbody>"
            "<tr><td rowspan=2>1<td colspan=2>x &amp; y<td>&nbsp;z&nbsp;"
            "<tr><td>2<td>3"
            "<tr class=divider><td colspan=4>Playoffs</td></tr>"
            "<tr><th>Pts</th><th></th><th>Pts</th><th>Pts</th></tr>"
            "<tr><td>a<span style='display:none'>hidden</span></td></tr>"
            "</tbody></table>")
    names, rows, error = parse_first_table(page)
    assert error is None
    assert names == ["Pts", "Unnamed: 1", "Pts.1", "Pts.2"]
    assert rows == [
        ["1", "x & y", "x & y", "z"],
        ["1", "2", "3", None],
        ["Playoffs"] * 4,
        ["Pts", None, "Pts", "Pts"],
        ["a", None, None, None],
    ]
    assert [snake_name(n) for n in names] == ["pts", "unnamed_1", "pts_1", "pts_2"]


def test_leading_th_rows_are_the_header_without_thead():
    names, rows, _ = parse_first_table("<table><tr><th>Week</th><th>Day</th><tr><td>1<td>Sun</table>")
    assert names == ["Week", "Day"] and rows == [["1", "Sun"]]


def test_plain_rows_need_no_call_for_each_tag(monkeypatch):
    plain = '<tr class="x"><th scope="row">1</th><td><a href="/t">A &amp; B</a> c<td>&nbsp;</td></tr>\n'
    calls, start = [], html_tables._FirstTableParser.handle_starttag
    monkeypatch.setattr(html_tables._FirstTableParser, "handle_starttag", lambda self, tag, attrs: calls.append(tag) or start(self, tag, attrs))
    names, rows, _ = parse_first_table(f"<table><tbody><tr><td colspan=3>top</td></tr>{plain * 50}<tr><td style='display:none'>x</td><td>y</table>")
    assert rows == [["top"] * 3, *[["1", "A & B c", None]] * 50, ["y", None, None]]
    assert len(calls) < 10


def test_rows_without_end_tags_before_a_hidden_row():
    page = "<table><tr><td>a<td>b<tr style='display:none'><td>c<tr><td>d</table>"
    assert parse_first_table(page)[1] == parse_first_table(page.replace("<td>", "<td >"))[1]  # the second has no plain row


cell_text = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc", "Zs", "Zl", "Zp")), min_size=1,
                    max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(cell_text, min_size=1, max_size=5, unique=True),
       st.lists(st.lists(st.one_of(st.none(), cell_text), min_size=5, max_size=5), max_size=6))
def test_render_then_extract_round_trips(header, body):
    width = len(header)
    body = [row[:width] for row in body]
    head = "".join(f"<th>{html.escape(h)}</th>" for h in header)
    rows = "".join("<tr>" + "".join(f"<td>{html.escape(v) if v else ''}</td>" for v in row) + "</tr>" for row in body)
    names, got, error = parse_first_table(f"<div><table><tr>{head}</tr>{rows}</table></div>")
    assert error is None and names == header_names(header)
    assert got == [[v for v in row] for row in body]


def brute_first_table(body):
    """A plain regular-expression reading of the first table, for comparison."""
    if body is None:
        return None
    text = re.sub(r"<!--.*?-->", "", body, flags=re.S)
    text = re.sub(r"<script.*?</script>", "", text, flags=re.S | re.I)
    m = re.search(r"<table.*?(</table>|$)", text, flags=re.S)
    if not m:
        return None
    rows = []
    for tr in re.split(r"<tr[^>]*>", m.group(0))[1:]:
        cells = []
        for cell in re.split(r"<t[dh][^>]*>", tr)[1:]:
            span = re.search(r"colspan=\"?(\d+)", tr) if "colspan" in tr else None
            value = html.unescape(re.sub(r"<[^>]+>", "", cell)).strip() or None
            cells.extend([value] * (int(span.group(1)) if span else 1))
        rows.append(cells)
    return rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rows_and_rejects_match_regular_expression_reading(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    con = duck(tables_dir)
    fetches = con.execute("SELECT page_url, fetched_at, http_status, body FROM season_pages").fetchall()
    got_rows = {}
    for r in pages.season_page_rows(spark, tables_dir).collect():
        got_rows.setdefault((r.page_url, r.fetched_at), []).append((r.row_number, list(r.cells)))
    rejects = {(r.page_url, r.fetched_at): r.error for r in pages.season_page_rejects(spark, tables_dir).collect()}
    for url, fetched, status, body in fetches:
        brute = brute_first_table(body)
        if brute is None:
            assert rejects[(url, fetched)] == ("no_body" if body is None else "no_table")
            continue
        assert (url, fetched) not in rejects
        width = len(brute[0])
        want = [(i, (row + [None] * width)[:width]) for i, row in enumerate(brute[1:], start=1)]
        assert sorted(got_rows.get((url, fetched), [])) == want


def test_ingest_has_the_season_game_layout(spark, odd):
    games, rejects = pages.season_games_frame(spark, odd)
    assert games.columns == ["week", "day", "date", "winning_team", "unnamed_4", "losing_team", "unnamed_6", "pts_w",
                             "pts_l", "yds_w", "to_w", "yds_l", "to_l", "year", "kickoff", "unnamed_5", "unnamed_7"]
    assert all(f.dataType.simpleString() == ("bigint" if f.name == "year" else "string") for f in games.schema)
    years = games.select("year").distinct().collect()
    assert all(1966 <= r.year <= 2017 for r in years)
    # Only the latest fetch of a URL counts: row counts per year equal the latest fetch's rows.
    latest = pages.latest_fetch(pages.in_range(spark.read.parquet(f"{odd}/season_pages.parquet")))
    from fieldhouse.sources.html_tables import table_rows
    assert games.count() == table_rows(latest).count()
    assert rejects.count() >= 1


def test_export_round_trip(spark, odd, tmp_path):
    folder = str(tmp_path / "export")
    pages.export_season_games_csv(spark, odd, folder)
    first = pages.export_season_games_csv(spark, odd, folder)  # one copy, however often it is written
    want, _ = pages.season_games_frame(spark, odd)
    assert first.schema == want.schema
    assert canon([tuple(r) for r in first.collect()]) == canon([tuple(r) for r in want.collect()])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_coverage_and_store_match_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(pages.page_archive_coverage(spark, tables_dir), pages.PAGE_ARCHIVE_COVERAGE_SQL, tables_dir)
    assert_same_rows(pages.page_store_upsert(spark, tables_dir), pages.PAGE_STORE_UPSERT_SQL, tables_dir)
    assert_same_rows(pages.missing_season_pages(spark, tables_dir), pages.MISSING_SEASON_PAGES_SQL, tables_dir)


def test_store_upsert_in_any_grouping(spark, odd):
    from fieldhouse.operators.latest import upsert_latest
    fetches = spark.read.parquet(f"{odd}/season_pages.parquet")
    parts = fetches.randomSplit([1.0, 1.0, 1.0], seed=11)
    store = None
    for part in reversed(parts):
        store = upsert_latest(store, part, ["page_url"], ["fetched_at"])
    store = upsert_latest(store, parts[0], ["page_url"], ["fetched_at"])  # applying a batch twice
    want = pages.page_store_upsert(spark, odd)
    assert store.exceptAll(want).count() == 0 and want.exceptAll(store).count() == 0


def test_headers_and_reconciliation(spark, odd):
    heads = pages.season_page_headers(spark, odd).collect()
    assert heads and all(r.columns[4].startswith("Unnamed") or r.columns[5].startswith("Unnamed") for r in heads)
    rec = pages.page_line_reconciliation(spark, odd).collect()
    assert {r.page_url for r in rec} == {r.page_url for r in heads}
    assert all(0 <= r.matched <= r.played for r in rec)
    assert sum(r.matched for r in rec) > 0.9 * sum(r.played for r in rec)


def test_row_spans_fill_following_rows():
    page = ("<table><tr><th>A</th><th>B</th><th>C</th></tr><tr><td>1</td><td rowspan=3>r</td><td>x</td></tr>"
            "<tr><td>2</td></tr><tr><td>3</td><td>z</td></tr><tr><td>4</td></tr></table>")
    assert parse_first_table(page)[1] == [["1", "r", "x"], ["2", "r", None], ["3", "r", "z"], ["4", None, None]]
    trailing = "<table><tr><th>A</th><th>B</th><th>C</th></tr><tr><td>1<td>2<td rowspan=2>r<tr><td>3</table>"
    assert parse_first_table(trailing)[1] == [["1", "2", "r"], ["3", None, "r"]]


def test_year_comes_from_the_url_and_layouts_align(spark, tmp_path):
    import datetime as dt
    # Made-up archive: an old layout, a newer one with an extra column and its own 'Year' column,
    # a later refetch of the old page, a page outside the archive range and a failed fetch.
    old = ("<table><tr><th>Week</th><th>Date</th><th></th><th>Pts W</th></tr>"
           "<tr><td>1</td><td>September 9</td><td>@</td><td>21</td></tr></table>")
    old_refetch = old.replace("21", "24")
    new = ("<table><thead><tr><th>Week</th><th>Kickoff</th><th>Date</th><th>Year</th><th>Pts W</th></tr></thead>"
           "<tbody><tr><td>Final</td><td>1:00PM</td><td>February 2</td><td>1999</td><td>30</td></tr></tbody></table>")
    base = "https://archive.example.test/circuit-a/years/{}/games.htm"
    rows = [(base.format(1990), dt.datetime(2025, 1, 1), 200, old),
            (base.format(1990), dt.datetime(2025, 2, 1), 200, old_refetch),
            (base.format(2000), dt.datetime(2025, 1, 1), 200, new),
            (base.format(1960), dt.datetime(2025, 1, 1), 200, old),
            (base.format(2001), dt.datetime(2025, 1, 1), 503, None)]
    spark.createDataFrame(rows, "page_url string, fetched_at timestamp, http_status int, body string").write.parquet(
        str(tmp_path / "season_pages.parquet"))
    games, rejects = pages.season_games_frame(spark, str(tmp_path))
    assert games.columns == ["week", "date", "unnamed_2", "pts_w", "year", "kickoff"]
    got = sorted(tuple(r) for r in games.collect())
    assert got == [("1", "September 9", "@", 24, 1990, None), ("Final", "February 2", None, 30, 2000, "1:00PM")]
    assert [(r.page_url, r.error) for r in rejects.collect()] == [(base.format(2001), "no_body")]


def test_hidden_rows_and_cells_are_skipped_even_without_end_tags():
    page = ('<table><tr><th>A<th>B<tr style="display:none"><td>x<td>y<tr><td>1<td>2'
            '<tr><td>3<td style="display: none">h<td>4</table>')
    assert parse_first_table(page) == (["A", "B"], [["1", "2"], ["3", "4"]], None)


def test_types_are_found_without_looking_up_columns(spark):
    """Made-up rows of two layouts: a column that one lacks, a null, a code with a leading zero."""
    rows = spark.createDataFrame([(["pts", "code"], ["24", "02035"]), (["code", "day", "pts"], ["17", "2021-11-08", None]),
                                  (["pts", "day"], ["3.5", "9/8/2018"])], "names array<string>, cells array<string>")
    assert infer_named_types(rows) == {"pts": "DOUBLE", "code": "STRING", "day": "DATE"}


def test_types_that_first_rows_rule_out_are_not_tested_on_the_others(spark, monkeypatch):
    tested, count = [], inference._entry_counts
    monkeypatch.setattr(inference, "FIRST_ROWS", 2)
    monkeypatch.setattr(inference, "_entry_counts", lambda entries, candidates, ruled_out=None: tested.append(ruled_out) or count(entries, candidates, ruled_out))
    rows = spark.createDataFrame([(["n", "text", "late"], [n, "x", late]) for n, late in (("1", None), ("2.5", "3"), ("7", "4"), ("8", "y"))],
                                 "names array<string>, cells array<string>").coalesce(1)
    assert infer_named_types(rows.unionByName(spark.createDataFrame([(["new"], ["true"])], rows.schema))) == {
        "n": "DOUBLE", "text": "STRING", "late": "STRING", "new": "BOOLEAN"}
    assert tested[0] is None and set(tested[1]["BIGINT"]) == {"n", "text"} and tested[1]["DOUBLE"] == ["text"]
