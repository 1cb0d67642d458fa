"""First-sheet rows of spreadsheet workbooks (.xlsx) stored as binary table cells.

A workbook is a zip archive of XML parts. Its first sheet is the first <sheet> of the workbook
part, found through the workbook's relationships whatever the sheet part is called. Cells hold
shared strings (looked up by index), inline strings, booleans, numbers as stored, or formulas with
their cached value; omitted cells are null. A number in a cell whose style has a date format is a
day count in the workbook's date system (1900 or 1904).

One workbook is one unit of work inside a Spark task; the sheet part is parsed as a stream, so
memory stays bounded by the rows emitted per batch. Files that cannot be opened are reported, not
raised.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from functools import lru_cache
from xml.etree import ElementTree as ET
from xml.parsers import expat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldhouse.functions.names import distinct_names, header_names
from fieldhouse.session import materialize
from fieldhouse.sources import LONG, TEXT, TEXTS, TIME, document_values, row_batches, spread_documents

UNREADABLE = "unreadable"
# Built-in number formats that show dates or times.
BUILTIN_DATE_FORMATS = set(range(14, 23)) | set(range(27, 37)) | set(range(45, 48)) | set(range(50, 59))
_DATE_TOKENS = re.compile(r"[dmyhs]", re.I)
_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')
_LETTERS = re.compile("[A-Z]+")
_CHUNK = 1 << 18
# Rows that hold nothing but numbers, indexes of shared strings and formulas, as most do
_PLAIN_CELL = (r'<c r="([A-Z]++)[0-9]*+"(?: s="([0-9]++)")?+(?: t="(s|n|b|e|str)")?+'
               r'(?:/>|>(?:<f>[ !-%\'-;=?-~]*+</f>)?+(?:<v>([ !-%\'-;=?-~]*+)</v>)?+</c>)')
_PLAIN_ROW_START = r'<row r="([0-9]++)"(?: spans="[0-9: ]*+")?+(?: x14ac:dyDescent="[0-9.]*+")?+>'
_PLAIN_ROWS = re.compile(f"(?:{_PLAIN_ROW_START}(?:{_PLAIN_CELL})*+</row>)++".encode())
_PLAIN_PARTS = re.compile(f"{_PLAIN_ROW_START}|{_PLAIN_CELL}")
_ROW_END = b"</row>"
_EPOCH_1900 = dt.date(1899, 12, 30)
_EPOCH_1904 = dt.date(1904, 1, 1)


@lru_cache(1024)
def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _attr(el, name: str):
    for key, value in el.attrib.items():
        if _local(key) == name:
            return value
    return None


def _column_index(ref: str | None) -> int | None:
    return _letters_index(ref.rstrip("0123456789")) if ref else None


@lru_cache(1024)
def _letters_index(letters: str) -> int | None:
    if not _LETTERS.fullmatch(letters):
        return None
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(el) -> str:
    """Concatenated <t> text of a string item, skipping phonetic runs."""
    parts = []

    def walk(node):
        for child in node:
            name = _local(child.tag)
            if name == "rPh":
                continue
            if name == "t":
                parts.append(child.text or "")
            else:
                walk(child)

    if _local(el.tag) == "t":
        return el.text or ""
    walk(el)
    return "".join(parts)


def serial_to_date(serial: float, date1904: bool) -> dt.date:
    """A spreadsheet day count as a calendar date (the 1900 system counts a 29 February 1900)."""
    days = int(serial // 1)
    if date1904:
        return _EPOCH_1904 + dt.timedelta(days=days)
    if days < 60:
        return _EPOCH_1900 + dt.timedelta(days=days + 1)
    return _EPOCH_1900 + dt.timedelta(days=days)


@lru_cache(4096)
def _date_text(serial: str, date1904: bool) -> str:
    """A day count as an ISO date, or as it is if it is none."""
    try:
        return serial_to_date(float(serial), date1904).isoformat()
    except (ValueError, OverflowError):
        return serial


class Workbook:
    """An opened workbook: where its first sheet is, its strings, date styles and date system."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        names = set(self.zip.namelist())
        wb_path = self._office_document(names)
        root = ET.fromstring(self.zip.read(wb_path))
        self.date1904 = False
        first_rid = None
        for el in root.iter():
            name = _local(el.tag)
            if name == "workbookPr":
                flag = (_attr(el, "date1904") or "").lower()
                self.date1904 = flag in ("1", "true")
            elif name == "sheet" and first_rid is None:
                first_rid = _attr(el, "id")
        if first_rid is None:
            raise ValueError("workbook has no sheet")
        rels = self._relationships(wb_path)
        if first_rid not in rels:
            raise ValueError("first sheet has no part")
        self.sheet_path = rels[first_rid]
        if self.sheet_path not in names:
            raise ValueError("first sheet part is missing")
        self.strings = self._shared_strings(rels, names)
        self.date_styles = self._date_styles(rels, names)

    def _office_document(self, names) -> str:
        if "_rels/.rels" in names:
            for el in ET.fromstring(self.zip.read("_rels/.rels")).iter():
                if _local(el.tag) == "Relationship" and (el.get("Type") or "").endswith("/officeDocument"):
                    return el.get("Target").lstrip("/")
        if "xl/workbook.xml" in names:
            return "xl/workbook.xml"
        raise ValueError("no workbook part")

    def _relationships(self, wb_path: str) -> dict[str, str]:
        folder, base = posixpath.split(wb_path)
        rels_path = posixpath.join(folder, "_rels", base + ".rels")
        out = {}
        for el in ET.fromstring(self.zip.read(rels_path)).iter():
            if _local(el.tag) == "Relationship":
                target = el.get("Target") or ""
                path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join(folder, target))
                out[el.get("Id")] = path
                out[(el.get("Type") or "").rsplit("/", 1)[-1]] = path
        return out

    def _shared_strings(self, rels, names) -> list[str]:
        path = rels.get("sharedStrings")
        if not path or path not in names:
            return []
        return [_text_of(el) for el in ET.fromstring(self.zip.read(path)) if _local(el.tag) == "si"]

    def _date_styles(self, rels, names) -> set[int]:
        path = rels.get("styles")
        if not path or path not in names:
            return set()
        root = ET.fromstring(self.zip.read(path))
        custom = {}
        for el in root.iter():
            if _local(el.tag) == "numFmt":
                code = _QUOTED.sub("", el.get("formatCode") or "")
                custom[int(el.get("numFmtId"))] = bool(_DATE_TOKENS.search(code))
        dates = set()
        for el in root.iter():
            if _local(el.tag) == "cellXfs":
                for i, xf in enumerate(c for c in el if _local(c.tag) == "xf"):
                    fmt = int(xf.get("numFmtId") or 0)
                    if fmt in BUILTIN_DATE_FORMATS or custom.get(fmt, False):
                        dates.add(i)
        return dates

    def rows(self, dates_as_iso: bool) -> Iterator[tuple[int, dict[int, str]]]:
        """(row number, {column index: value text}) for each row of the first sheet, in order."""
        sheet = _SheetRows(self, dates_as_iso)
        with self.zip.open(self.sheet_path) as stream:
            while chunk := stream.read(_CHUNK):
                yield from sheet.read(chunk)
            yield from sheet.read(b"", True)

    def value(self, kind: str, style: str | None, v: str | None, inline: str | None, dates_as_iso: bool) -> str | None:
        """A cell's value as text, from its type and style and the texts of its value and inline string."""
        if kind == "inlineStr":
            return inline
        if v is None:
            return None
        if kind == "s":
            idx = int(v)
            return self.strings[idx] if 0 <= idx < len(self.strings) else None
        if kind == "b":
            return "true" if v.strip() in ("1", "true") else "false"
        if kind in ("str", "e"):
            return v
        if dates_as_iso and style is not None and int(style) in self.date_styles:
            return _date_text(v, self.date1904)
        return v


class _SheetRows:
    """Reads a sheet's rows piece by piece.

    Plain rows are read with regular expressions, all else by an XML parser, which calls Python for every tag. The parser
    never sees a plain row that follows the end of another row, as leaving it out changes nothing for what comes after.
    """

    def __init__(self, workbook: Workbook, dates_as_iso: bool):
        self.workbook, self.dates_as_iso = workbook, dates_as_iso
        self.rows: list[tuple[int, dict[int, str]]] = []
        self.number = 0
        self.cells: dict[int, str] | None = None  # of the open row
        self.cell: dict[str, str] | None = None  # the open cell's attributes
        self.v = self.inline = None
        self.other = 0  # how many elements are open from one on that holds no values
        self.text: list[str] = []
        self.parsed, self.row_end = 0, -1  # bytes that the parser got, and how many of them the last row ended after
        self.parser = expat.ParserCreate(namespace_separator="}")
        self.parser.buffer_text = True
        self.parser.StartElementHandler, self.parser.EndElementHandler = self._start, self._end
        self.parser.CharacterDataHandler = self.text.append

    def read(self, data: bytes, last: bool = False) -> list[tuple[int, dict[int, str]]]:
        """The rows that end in the next piece of the sheet."""
        self.rows, at = [], 0
        while at < len(data):
            if self.parsed == self.row_end and (plain := _PLAIN_ROWS.match(data, at)):
                self._plain_rows(plain[0].decode("ascii"))
                at = plain.end()
            end = data.find(_ROW_END, at) + len(_ROW_END)
            piece = data[at:end if end >= len(_ROW_END) else len(data)]
            self.parsed += len(piece)
            self.parser.Parse(piece)
            at += len(piece)
        if last:
            self.parser.Parse(b"", True)
        return self.rows

    def _plain_rows(self, text: str):
        for number, letters, style, kind, v in _PLAIN_PARTS.findall(text):
            if number:
                self.number, cells = int(number), {}
                self.rows.append((self.number, cells))
            elif v:
                value = self.workbook.value(kind, style or None, v, None, self.dates_as_iso) if kind or style else v
                if value is not None:
                    cells[_letters_index(letters)] = value

    def _start(self, name: str, attributes: dict[str, str]):
        self.text.clear()
        if self.other:
            self.other += 1
            return
        tag = _local(name)
        if self.cells is None:
            if tag == "row":
                r = attributes.get("r")
                self.number = int(r) if r and r.isdigit() else self.number + 1
                self.cells = {}
        elif self.cell is None:
            if tag == "c":
                self.cell, self.v, self.inline = attributes, None, None
            else:
                self.other = 1
        elif self.inline is None:
            if tag == "is":
                self.inline = []
            elif tag != "v":
                self.other = 1
        elif tag == "rPh":  # how to pronounce the text
            self.other = 1

    def _end(self, name: str):
        if self.other:
            self.other -= 1
            return
        if self.cells is None:
            return
        tag = _local(name)
        if tag == "v":
            self.v = "".join(self.text) or None
        elif tag == "t":
            self.inline.append("".join(self.text))
        elif tag == "is":
            self.inline = "".join(self.inline)
        elif tag == "c":
            cell, cells = self.cell, self.cells
            col = _column_index(cell.get("r"))
            if col is None:
                col = (max(cells) + 1) if cells else 0
            value = self.workbook.value(cell.get("t") or "n", cell.get("s"), self.v, self.inline, self.dates_as_iso)
            if value is not None:
                cells[col] = value
            self.cell = None
        elif tag == "row":
            self.rows.append((self.number, self.cells))
            self.cells, self.row_end = None, self.parser.CurrentByteIndex + len(_ROW_END)


def first_sheet(content: bytes | None, dates_as_iso: bool = False):
    """(header cells, iterator of (row_number, cells)) of the first sheet, or raise when unreadable."""
    if content is None:
        raise ValueError("no content")
    wb = Workbook(bytes(content))
    rows = wb.rows(dates_as_iso)
    first = next(rows, None)
    if first is None:
        return [], iter(())
    _, head = first
    width = (max(head) + 1) if head else 0
    header = [head.get(i) for i in range(width)]

    def body():
        for number, cells in rows:
            yield number, [cells.get(i) for i in range(width)]

    return header, body()


HEADER_SCHEMA = "file_name string, landed_at timestamp, columns array<string>, error string"


def _headers(documents: Iterator[tuple]) -> Iterator[tuple]:
    for name, landed, content in documents:
        try:
            header, body = first_sheet(content)
            for _ in body:  # the whole sheet must read, not just its first row
                pass
            yield name, landed, header, None
        except Exception:
            yield name, landed, None, UNREADABLE


def workbook_headers(docs: DataFrame) -> DataFrame:
    """One row per workbook: its first sheet's header cells, or error 'unreadable' when the archive or
    any part of its first sheet cannot be read."""
    inputs = spread_documents(docs.select("file_name", "landed_at", "content"))
    return inputs.mapInArrow(lambda batches: row_batches(
        _headers(document_values(batches)), file_name=TEXT, landed_at=TIME, columns=TEXTS, error=TEXT), HEADER_SCHEMA)


NAMED_SCHEMA = ("file_name string, landed_at timestamp, row_number bigint, names array<string>, "
                "cells array<string>, error string")


def _named_rows(documents: Iterator[tuple], rename, dates_as_iso: bool) -> Iterator[tuple]:
    """Rows as they are read. What a damaged sheet gave before its end is followed by a row with the error."""
    for name, landed, content in documents:
        try:
            header, rows = first_sheet(content, dates_as_iso)
            names = distinct_names([rename(h) for h in header_names(header)])
            yield name, landed, 0, names, None, None
            for number, cells in rows:
                yield name, landed, number, names, cells, None
        except Exception:
            yield name, landed, None, None, None, UNREADABLE


def named_workbook_rows(docs: DataFrame, rename=lambda n: n, dates_as_iso: bool = True) -> DataFrame:
    """Every workbook's first sheet: a row_number 0 row carrying the (renamed) header names, one row per data
    row with its cells (raw text; with dates_as_iso, date-styled numbers as yyyy-MM-dd) and the names, or just one row
    with error 'unreadable'.

    Each workbook is read once. The rows are written to the shared folder, where those of workbooks that turned out
    to be damaged are left out by the name and landing time of the file.
    """
    inputs = spread_documents(docs.select("file_name", "landed_at", "content"))
    rows = materialize(inputs.mapInArrow(lambda batches: row_batches(
        _named_rows(document_values(batches), rename, dates_as_iso), file_name=TEXT, landed_at=TIME, row_number=LONG, names=TEXTS, cells=TEXTS,
        error=TEXT), NAMED_SCHEMA), "workbook-rows")
    damaged = rows.where("error IS NOT NULL").select(F.col("file_name").alias("name"), F.col("landed_at").alias("landed"))
    same = F.col("file_name").eqNullSafe(F.col("name")) & F.col("landed_at").eqNullSafe(F.col("landed"))
    return rows.where("error IS NULL").join(damaged, same, "left_anti").unionByName(rows.where("error IS NOT NULL"))


def workbook_rows(docs: DataFrame, dates_as_iso: bool = False) -> DataFrame:
    """One row per data row of each readable workbook's first sheet: cells in header column order."""
    return named_workbook_rows(docs, dates_as_iso=dates_as_iso).where("row_number > 0").select("file_name", "landed_at", "row_number", "cells")
