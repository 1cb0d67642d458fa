import csv
import datetime as dt
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from fieldhouse.sources.csv_documents import _records, read_csv_documents

field = st.one_of(st.just(""), st.text(alphabet=st.sampled_from(list('ab ,"\n\r\tÜ1.-')), max_size=8))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(field, min_size=3, max_size=3), max_size=6), st.sampled_from(["\n", "\r\n"]))
def test_written_records_parse_back(rows, newline):
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator=newline)
    writer.writerow(["a", "b", "c"])
    for row in rows:
        writer.writerow(row)
    parsed = list(_records(buf.getvalue() + newline))
    # A trailing blank line carries no record; a line of empty fields is a record.
    assert parsed == [["a", "b", "c"]] + rows


def test_documents_align_by_name(spark):
    # Made-up landed files: reordered columns, an extra column, a header-only file and quoted text.
    files = [
        ("drops/x/one.csv", dt.datetime(2025, 1, 1), 'k,v\r\n1," a, ""b""\n c "\r\n2,\r\n'),
        ("drops/x/two.csv", dt.datetime(2025, 1, 2), "v,k,extra\nq,3,e\n"),
        ("drops/x/empty.csv", dt.datetime(2025, 1, 3), "k,v\n"),
    ]
    docs = spark.createDataFrame(files, "file_name string, landed_at timestamp, content string")
    records, columns = read_csv_documents(docs)
    assert columns == ["k", "v", "extra"]
    got = sorted((r["@file"], r.k, r.v, r.extra) for r in records.collect())
    assert got == [("drops/x/one.csv", "1", ' a, "b"\n c ', None), ("drops/x/one.csv", "2", None, None),
                   ("drops/x/two.csv", "3", "q", "e")]
