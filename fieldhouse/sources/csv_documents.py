"""CSV files landed as rows of a table (file name, landing time, file text).

Each file is parsed inside a Spark task with the standard library's CSV reader: comma separated,
double-quoted fields that may hold commas, doubled quotes and line breaks, LF or CRLF line ends.
Values are kept exactly as written, outer spaces included; an empty field is null. Parallelism is
per file, and a task emits its records in bounded batches.

Reading happens in two passes over the documents: a cheap header pass that stops at each file's
first record and yields the column names, then a record pass that already knows the final column
order and aligns every file's fields to it by name, so no per-file plan branch or join is needed.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import islice, zip_longest

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldhouse.functions.names import FILE, LANDED, PROVENANCE, RECORD, header_names
from fieldhouse.sources import LONG, TEXT, TIME, document_values, spread_documents

BATCH_ROWS = 4096
# Long free-text fields (weather notes, addresses) must not hit the reader's default field limit.
csv.field_size_limit(2**31 - 1)
HEADER_SCHEMA = "file_name string, landed_at timestamp, columns array<string>, names array<string>, records bigint"


def latest_landing(docs: DataFrame, key: str = "file_name", order: str = "landed_at") -> DataFrame:
    """Only the latest landing of each file. The max per key is a small aggregate of keys and times;
    the documents are then semi-joined to it, so file bodies never pass through an aggregation."""
    latest = docs.groupBy(key).agg(F.max(order).alias("__latest"))
    return docs.join(latest, (docs[key] == latest[key]) & (docs[order] == latest["__latest"]), "left_semi")


def column_names(header: list[str]) -> list[str]:
    """A file's column names. Spark ignores their case, so names that differ in nothing else count as repeated."""
    return header_names(header, PROVENANCE, ignore_case=True)


def _reader(text: str):
    return csv.reader(io.StringIO(text, newline=""))


def _records(text: str) -> Iterator[list[str]]:
    for record in _reader(text):
        if record:
            yield record


def _header_batches(batches: Iterator[pd.DataFrame], count_records: bool) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {"file_name": [], "landed_at": [], "columns": [], "names": [], "records": []}
        for name, landed, text in zip(pdf["file_name"], pdf["landed_at"], pdf["content"]):
            it = _records(text or "")
            header = next(it, None)
            out["file_name"].append(name)
            out["landed_at"].append(landed)
            out["columns"].append(list(header) if header is not None else [])
            out["names"].append(column_names(list(header)) if header is not None else [])
            out["records"].append(sum(1 for _ in it) if count_records else None)
        yield pd.DataFrame(out)


def csv_headers(docs: DataFrame, count_records: bool = False) -> DataFrame:
    """One row per document: its header fields exactly as written and, on request, its record count."""
    inputs = spread_documents(docs.select("file_name", "landed_at", "content"))
    return inputs.mapInPandas(lambda it: _header_batches(it, count_records), HEADER_SCHEMA)


def column_order(headers: DataFrame) -> list[str]:
    """All column names (blank and repeated header names made unique per file), in order of first
    appearance, files ordered by landing time and name. Of names that differ in case, the first stands for all.
    One row per distinct name reaches the driver."""
    firsts = headers.select(
        "landed_at", "file_name", F.posexplode(F.col("names")).alias("pos", "name")
    ).groupBy(F.lower("name")).agg(F.min(F.struct("landed_at", "file_name", "pos", "name")).alias("first"))
    rows = firsts.collect()
    return [r.first.name for r in sorted(rows, key=lambda r: (r.first.landed_at, r.first.file_name, r.first.pos))]


def _record_batches(documents: Iterator[tuple], columns: list[str]) -> Iterator[pa.RecordBatch]:
    index = {name.lower(): i for i, name in enumerate(columns)}
    names = [*PROVENANCE, *[f"c{i}" for i in range(len(columns))]]
    for name, landed, text in documents:
        it = _records(text or "")
        header = next(it, None)
        if header is None:
            continue
        slots = [index[h.lower()] for h in column_names(header)]
        place = {slot: i for i, slot in enumerate(slots)}
        width, number = len(slots), 1
        while part := list(islice(it, BATCH_ROWS)):
            for n, record in enumerate(part, start=number):
                if len(record) > width and any(record[width:]):
                    raise ValueError(f"{name}, record {n}: {len(record)} fields under {width} column names")
            fields = list(zip_longest(*part))
            cells = [pa.array([v or None for v in fields[place[i]]] if place.get(i, len(fields)) < len(fields) else [None] * len(part), TEXT)
                     for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(part), TEXT), pa.array([landed] * len(part), TIME),
                                              pa.array(range(number, number + len(part)), LONG), *cells], names=names)
            number += len(part)


def csv_records(docs: DataFrame, columns: list[str]) -> DataFrame:
    """One row per data record: its file, landing time and number (PROVENANCE), then every column as text.

    Columns a file lacks are null. A record with values beyond its file's header fails the job, naming the
    file and record, as nobody can say which column they belong to.
    """
    inputs = spread_documents(docs.select("file_name", "landed_at", "content"))
    schema = ", ".join([f"`{FILE}` string", f"`{LANDED}` timestamp", f"`{RECORD}` bigint",
                        *[f"c{i} string" for i in range(len(columns))]])
    parsed = inputs.mapInArrow(lambda batches: _record_batches(document_values(batches), columns), schema)
    return parsed.select(*PROVENANCE,
                         *[F.col(f"c{i}").alias(name) for i, name in enumerate(columns)])


def read_csv_documents(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Text records of all documents aligned by column name, and the column order used."""
    columns = column_order(csv_headers(docs))
    return csv_records(docs, columns), columns
