"""The first table of archived HTML pages, extracted inside Spark tasks.

A page's first table is the first <table> element that is not inside a comment or a script. Its
header is the table's <thead> rows, else its leading rows made only of <th> cells; a multi-row
header joins its levels with a space. A cell spanning several columns or rows repeats its value in
each (at most 1,000 columns, as the HTML standard has it); a row span of 0 reaches to the end. Short rows
are padded with nulls, columns beyond the header are named 'Unnamed: N', and repeated header rows or
full-width divider rows inside the body stay as data. A cell's value is its visible text with
entities decoded and outer white space removed; empty text is null. Omitted end tags of cells, rows
and sections are closed implicitly.

The parser is the standard library's tolerant HTMLParser, which calls Python for every tag. Table rows of plain
cells, which make up most of a page, are read with regular expressions instead, with the same result. One page is one unit
of work, and pages are spread over tasks by the scan, so the job scales with the number of pages.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from fieldhouse.functions.names import distinct_names, header_names
from fieldhouse.sources import INT, LONG, TEXT, TEXTS, TIME, document_values, row_batches, spread_documents

NO_BODY = "no_body"
NO_TABLE = "no_table"
MAX_COLUMN_SPAN = 1000
_CHUNK = 8192
_HIDDEN = re.compile(r"display\s*:\s*none", re.I)
# Rows lie in sections and cells in rows: a start or end tag of one level closes all that is open at or below it.
_LEVELS = {"thead": 0, "tbody": 0, "tfoot": 0, "tr": 1, "td": 2, "th": 2}
_INLINE = 3
# A row is plain if nothing in it spans, hides or breaks lines. End tags of cells and of the row may be missing.
_PLAIN_ATTRS = r'(?: (?:class|id|scope|href|title|align)="[^"<>]*+")*+'
_PLAIN_TAG = rf"<(?:a|b|i|em|strong|span){_PLAIN_ATTRS}>|</(?:a|b|i|em|strong|span)>"
_PLAIN_CELL = rf"<t([dh]){_PLAIN_ATTRS}>([^<]*+(?:(?:{_PLAIN_TAG})[^<]*+)*+)(?:</t[dh]>\s*+)?+"
_PLAIN_ROW = re.compile(rf"<tr{_PLAIN_ATTRS}>\s*+(?:{_PLAIN_CELL})++(?:</tr>\s*+|(?=<tr{_PLAIN_ATTRS}>))")
_PLAIN_CELL = re.compile(_PLAIN_CELL)
_PLAIN_TAG = re.compile(_PLAIN_TAG)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class _FirstTableParser(HTMLParser):
    """Collects the rows of the first <table> as (section, cells); each cell is (text parts, is a
    header cell, colspan, rowspan). Comments and script or style bodies never reach the tag
    callbacks, so tables inside them are not seen."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.state = "before"
        self.depth = 0
        self.section = "body"
        self.rows: list[tuple[str, list[tuple[list[str], bool, int, int]]]] = []
        self.row = None
        self.cell = None
        self.hidden: list[str] = []
        self.caption = 0

    # cells and rows -------------------------------------------------------------------------
    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row[1].append(self.cell)
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None

    def _close_hidden(self, tag):
        """Hidden elements that a row, cell or section tag closes, though their own end tags may be omitted."""
        open_ = [_LEVELS.get(h, _INLINE) < _LEVELS[tag] for h in self.hidden]
        self.hidden = self.hidden[:open_.index(False)] if False in open_ else self.hidden

    def _open_row(self):
        self._close_row()
        self.row = (self.section, [])

    # parser callbacks -----------------------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if self.state == "done":
            return
        if tag == "table":
            if self.state == "before":
                self.state, self.depth = "in", 1
            else:
                self.depth += 1
            return
        if self.state != "in":
            return
        if self.depth > 1:
            return
        style = dict(attrs).get("style") or ""
        if tag in _LEVELS:
            self._close_hidden(tag)
        if self.hidden or (_HIDDEN.search(style) and tag not in _VOID):
            if tag not in _VOID:
                self.hidden.append(tag)
            return
        if tag == "caption":
            self.caption += 1
        elif tag == "thead":
            self._close_row()
            self.section = "head"
        elif tag in ("tbody", "tfoot"):
            self._close_row()
            self.section = "body"
        elif tag == "tr":
            self._open_row()
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None:
                self._open_row()
            a = dict(attrs)
            self.cell = ([], tag == "th", _span(a.get("colspan"), MAX_COLUMN_SPAN), _row_span(a.get("rowspan")))
        elif tag == "br" and self.cell is not None:
            self.cell[0].append(" ")

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.state != "in":
            return
        if tag == "table":
            if self.depth > 1:
                self.depth -= 1
                return
            self._close_row()
            self.state = "done"
            return
        if self.depth > 1:
            return
        if self.hidden:
            if tag not in _LEVELS:
                if tag in self.hidden:
                    last = len(self.hidden) - 1 - self.hidden[::-1].index(tag)
                    del self.hidden[last:]
                return
            self._close_hidden(tag)
            if self.hidden:
                return
        if tag == "caption":
            self.caption = max(0, self.caption - 1)
        elif tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag == "thead":
            self._close_row()
            self.section = "body"

    def handle_data(self, data):
        shown = not self.hidden and not self.caption and self.cdata_elem not in ("script", "style")
        if self.state == "in" and self.cell is not None and shown:
            self.cell[0].append(data)

    def finished(self) -> bool:
        return self.state == "done"

    # plain rows -----------------------------------------------------------------------------
    def read(self, html: str):
        """Parse a page up to the end of its first table."""
        at = 0
        while at < len(html) and not self.finished():
            if self._between_rows():
                at = self._plain_rows(html, at)
            # the next piece ends where a row may start, unless a tag or comment is open, which would be scanned again each time
            end = html.find("<tr", at + max(1, len(self.rawdata)), at + len(self.rawdata) + _CHUNK)
            end = end if end >= 0 else at + len(self.rawdata) + _CHUNK
            self.feed(html[at:end])
            at = end
        if not self.finished():
            self.close()

    def _between_rows(self) -> bool:
        """Whether all text so far is dealt with, and a row that starts here belongs to the first table and is shown."""
        return self.state == "in" and self.depth == 1 and not (self.rawdata or self.cdata_elem or self.hidden or self.caption)

    def _plain_rows(self, html: str, at: int) -> int:
        """Take the plain rows from here on, and tell where they end."""
        while row := _PLAIN_ROW.match(html, at):
            self._close_row()
            found = _PLAIN_CELL.findall(html, at, row.end())
            cells = _PlainCells((text if "<" not in text and "&" not in text else _plain_text(text)).strip() or None for _, text in found)
            cells.header = all(kind == "h" for kind, _ in found)
            self.rows.append((self.section, cells))
            at = row.end()
        return at


class _PlainCells(list):
    """The values of a plain row. They need no expansion, so nothing else is kept for each cell."""

    header = False  # whether all are header cells


def _is_header(cells: list) -> bool:
    return bool(cells) and (cells.header if isinstance(cells, _PlainCells) else all(is_th for _, is_th, _, _ in cells))


def _plain_text(text: str) -> str:
    """The text of a plain cell. Entities are decoded between tags, as they can't reach across one."""
    if "&" not in text:
        return _PLAIN_TAG.sub("", text)
    if "<" in text:
        return "".join(map(unescape, _PLAIN_TAG.split(text)))
    return unescape(text)


def _span(value, most: int | None = None) -> int:
    if value is None:
        return 1
    try:
        n = int(str(value).strip())
    except (TypeError, ValueError):
        return 1
    return max(1, n if most is None else min(n, most))


def _row_span(value) -> int:
    """Rows that a cell covers; 0 means all that follow."""
    return sys.maxsize if (value or "").strip() == "0" else _span(value)


def _grid(rows):
    """Expand column and row spans into value lists, one per row."""
    grid = []
    carried: dict[int, tuple[str | None, int]] = {}  # column -> (value, rows it still covers)

    def take_carried(out, col):
        value, left = carried.pop(col)
        if left > 1:
            carried[col] = (value, left - 1)
        out.append(value)

    for _, cells in rows:
        if isinstance(cells, _PlainCells):
            if not carried:
                grid.append(cells)
                continue
            cells = [([value or ""], False, 1, 1) for value in cells]
        if not carried and all(colspan == rowspan == 1 for _, _, colspan, rowspan in cells):
            grid.append(["".join(parts).strip() or None for parts, _, _, _ in cells])
            continue
        out, col = [], 0
        for parts, _, colspan, rowspan in cells:
            while col in carried:
                take_carried(out, col)
                col += 1
            text = "".join(parts).strip()
            value = text if text else None
            for _ in range(colspan):
                out.append(value)
                if rowspan > 1:
                    carried[col] = (value, rowspan - 1)
                col += 1
        later = [c for c in carried if c >= col]
        while later and col <= max(later):
            if col in carried:
                take_carried(out, col)
            else:
                out.append(None)
            col += 1
        grid.append(out)
    return grid


def parse_first_table(html: str | None):
    """(header names, body rows, error) of a page's first table. header names follow the
    'Unnamed: N' and '.1' conventions; error is 'no_body' or 'no_table' when there is no table."""
    if html is None:
        return None, [], NO_BODY
    parser = _FirstTableParser()
    parser.read(html)
    if parser.state == "before":
        return None, [], NO_TABLE
    parser._close_row()
    rows = parser.rows
    head = [r for r in rows if r[0] == "head"]
    if head:
        body = [r for r in rows if r[0] != "head"]
    else:
        n = 0
        while n < len(rows) and _is_header(rows[n][1]):
            n += 1
        head, body = rows[:n], rows[n:]
    head_grid = _grid(head)
    body_grid = _grid(body)
    width = max((len(r) for r in [*head_grid, *body_grid]), default=0)
    if head_grid:
        levels = [[(r[i] if i < len(r) else None) for r in head_grid] for i in range(width)]
        texts = []
        for parts in levels:
            kept = []
            for p in parts:
                if p and (not kept or kept[-1] != p):
                    kept.append(p)
            texts.append(" ".join(kept) if kept else None)
        names = header_names(texts)
    else:
        names = [str(i) for i in range(width)]
    body_rows = [r if len(r) == width else r + [None] * (width - len(r)) for r in body_grid]
    return names, body_rows, None


HEADER_SCHEMA = "page_url string, fetched_at timestamp, http_status int, columns array<string>, error string"
ROW_SCHEMA = "page_url string, fetched_at timestamp, row_number bigint, cells array<string>"


def _headers(documents: Iterator[tuple]) -> Iterator[tuple]:
    for url, fetched, status, body in documents:
        names, _, error = parse_first_table(body)
        yield url, fetched, status, names, error


def table_headers(pages: DataFrame) -> DataFrame:
    """One row per fetch: its first table's column names, or the reason it has none."""
    inputs = spread_documents(pages.select("page_url", "fetched_at", "http_status", "body"))
    return inputs.mapInArrow(lambda batches: row_batches(
        _headers(document_values(batches)), page_url=TEXT, fetched_at=TIME, http_status=INT, columns=TEXTS, error=TEXT), HEADER_SCHEMA)


def _rows(documents: Iterator[tuple]) -> Iterator[tuple]:
    for url, fetched, body in documents:
        for number, cells in enumerate(parse_first_table(body)[1], start=1):
            yield url, fetched, number, cells


def table_rows(pages: DataFrame) -> DataFrame:
    """One row per body row of every fetch's first table: page_url, fetched_at, row_number, cells."""
    inputs = spread_documents(pages.select("page_url", "fetched_at", "body"))
    return inputs.mapInArrow(lambda batches: row_batches(
        _rows(document_values(batches)), page_url=TEXT, fetched_at=TIME, row_number=LONG, cells=TEXTS), ROW_SCHEMA)


NAMED_SCHEMA = ("page_url string, fetched_at timestamp, http_status int, row_number bigint, "
                "names array<string>, cells array<string>, error string")


def _named_rows(documents: Iterator[tuple], rename) -> Iterator[tuple]:
    for url, fetched, status, body in documents:
        names, rows, error = parse_first_table(body)
        if error:
            yield url, fetched, status, None, None, None, error
            continue
        renamed = distinct_names([rename(n) for n in names])
        yield url, fetched, status, 0, renamed, None, None
        for number, cells in enumerate(rows, start=1):
            yield url, fetched, status, number, renamed, cells, None


def named_table_rows(pages: DataFrame, rename=lambda n: n) -> DataFrame:
    """Every fetch's first table in one pass: a row_number 0 row carrying the (renamed) header names,
    one row per body row with its cells and the names, or one row with the error for a fetch
    without a table."""
    inputs = spread_documents(pages.select("page_url", "fetched_at", "http_status", "body"))
    return inputs.mapInArrow(lambda batches: row_batches(
        _named_rows(document_values(batches), rename), page_url=TEXT, fetched_at=TIME, http_status=INT, row_number=LONG, names=TEXTS,
        cells=TEXTS, error=TEXT), NAMED_SCHEMA)
