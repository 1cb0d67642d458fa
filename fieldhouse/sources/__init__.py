"""Readers: parquet tables by name, and extractors for landed CSV, HTML and workbook documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame


#: Documents differ in size, so each core gets several tasks.
TASKS_PER_CORE = 2


def spread_documents(docs: DataFrame) -> DataFrame:
    """Spread documents evenly over the cluster's cores before parsing them.

    A table of large documents often has one row group, which one task reads whole, into however many
    partitions its file is cut. So documents are always dealt out anew, round-robin, which is even also when one page or
    file name accounts for a large share of them. Large tables get as many tasks for each partition of the plain
    scan of their files; asking the documents' own plan would run its joins.
    """
    spark = docs.sparkSession
    files = docs.inputFiles()
    scanned = spark.read.parquet(*files).rdd.getNumPartitions() if files and all(".parquet" in f for f in files) else len(files)
    return docs.repartition(TASKS_PER_CORE * max(spark.sparkContext.defaultParallelism, scanned))


#: Rows of each batch that a document parser hands back.
BATCH_ROWS = 4096


def document_values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The documents of Arrow batches one by one, so that only one at a time is copied to a Python value."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(column[i].as_py() for column in batch.columns)


def row_batches(rows: Iterator[tuple], **columns: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of BATCH_ROWS. What many rows of a document share, like its header, is converted once."""
    def array(values: tuple, kind: pa.DataType) -> pa.Array:
        places: dict[int, int] = {}
        indexes = [places.setdefault(id(v), len(places)) for v in values]
        if len(places) == len(values):
            return pa.array(values, kind)
        shared = {id(v): v for v in values}
        return pa.array([shared[i] for i in places], kind).take(pa.array(indexes, pa.int32()))

    while part := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([array(v, kind) for v, kind in zip(zip(*part), columns.values())], names=list(columns))


#: Arrow's types for the columns that parsers return. Times are in UTC, as Spark keeps them.
TEXT, TEXTS, TIME, INT, LONG = pa.string(), pa.list_(pa.string()), pa.timestamp("us", "UTC"), pa.int32(), pa.int64()
