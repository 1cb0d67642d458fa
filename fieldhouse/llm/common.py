"""Helpers shared by the operators: per-text tasks over Arrow batches and a bounded memo."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldhouse.session import materialize, ship_package


def to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """An Arrow batch of row tuples."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def map_texts(docs: DataFrame, make: Callable[[], Callable[[str | None], tuple]], fields: str) -> DataFrame:
    """One row (doc_id, *fields) per document, computed from its whole text.

    make() runs once in each task and returns the function from a text (or None) to the values of
    `fields`, a DDL string. Only doc_id and text are read, so further columns may have any name.
    """
    ship_package(docs.sparkSession)
    source = docs.select("doc_id", "text")
    schema = StructType([source.schema["doc_id"], *StructType.fromDDL(fields).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure, arrow = make(), to_arrow_schema(schema)
        for batch in batches:
            texts = batch.column(1)
            yield to_batch([(i.as_py(), *measure(t.as_py())) for i, t in zip(batch.column(0), texts)], arrow)

    return source.mapInArrow(run, schema)


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """The documents with one row for each doc_id, as the operators that cut texts need.

    Of equal rows one stays. Of different texts under one id the longest stays, and of equally long ones the last in
    order. Ids are counted first, so that texts are only grouped where an id recurs. Rows without an id stay as they are.
    """
    repeated = materialize(docs.groupBy(F.col("doc_id").alias("id")).count().where("id IS NOT NULL AND count > 1").select("id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    same = docs["doc_id"] == repeated["id"]
    row = F.struct(F.length("text").alias("size"), F.struct(*docs.columns).alias("row"))
    best = docs.join(repeated, same, "left_semi").groupBy("doc_id").agg(F.max(row).alias("best"))
    return docs.join(repeated, same, "left_anti").unionByName(best.select("best.row.*"))


class Memo(dict):
    """A dict that computes missing values and holds at most two generations of `limit` entries.

    When the young generation is full it becomes the old one, so words in steady use survive.
    """

    def __init__(self, compute: Callable, limit: int = 300_000):
        super().__init__()
        self.compute, self.limit, self.old = compute, limit, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value
