import datetime as dt
import re

from fieldhouse.plans.crosswalk import archive_game_ids
from fieldhouse.plans.quality import game_identity
from fieldhouse.sources.workbooks import first_sheet
from tests.conftest import duck
from tests.test_pages import brute_first_table
from tests.test_reconciliation import MONTHS


def test_ids_match_brute_force(spark, odd):
    ids = {(r.schedule_date, r.team_home, r.team_away): r.game_id for r in game_identity(spark, odd).collect()}
    con = duck(odd)
    want = {}
    for url, body in con.execute("SELECT page_url, body FROM season_pages "
                                 "QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY page_url)").fetchall():
        table = brute_first_table(body)
        if table is None:
            continue
        year = int(re.search(r"/years/(\d+)", url).group(1))
        head = table[0]
        di, wi, li = head.index("Date"), head.index("Winning team"), head.index("Losing team")
        for n, row in enumerate(table[1:], start=1):
            row = row + [None] * (len(head) - len(row))
            gid = None
            parts = (row[di] or "").split()
            if len(parts) == 2 and parts[0] in MONTHS and parts[1].isdigit():
                when = dt.date(year + (1 if MONTHS[parts[0]] <= 2 else 0), MONTHS[parts[0]], int(parts[1]))
                gid = ids.get((when, row[wi], row[li]), ids.get((when, row[li], row[wi])))
            want[("archive", url, n)] = gid
    for name, content in con.execute("SELECT file_name, content FROM odds_workbooks "
                                     "QUALIFY landed_at = max(landed_at) OVER (PARTITION BY file_name)").fetchall():
        try:
            header, body = first_sheet(content, dates_as_iso=True)
            rows = list(body)
        except Exception:
            continue
        idx = {h: i for i, h in enumerate(header)}
        for number, cells in rows:
            key = (dt.date.fromisoformat(cells[idx["Date"]]), cells[idx["Home Team"]], cells[idx["Away Team"]])
            want[("odds", name, number)] = ids.get(key)
    got = {(r.source, r.document, r.row_number): r.game_id for r in archive_game_ids(spark, odd).collect()}
    assert got == want
    assert sum(v is not None for v in got.values()) > 0.8 * len(got)
