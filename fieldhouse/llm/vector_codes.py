"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are trained on all vectors in rounds. Between rounds every part keeps its few closest entries
with ordered lower bounds on their distances, one more bound for all other entries, and an upper bound on
the distance of its own entry. After the entries have moved, the bounds show how many of the close entries can
have become the nearest; only those are measured, in whole numbers. How many close entries are kept adapts to
how many a round needed. Each round is one pass over a table in the shared checkpoint folder; only the codebooks
and the sums that renew them reach Spark's driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from fieldhouse.session import file_system, fresh_work_dir, materialize, ship_package
from fieldhouse.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
STATE = "v array<long>, near array<smallint>, bounds array<float>, sums array<long>, deepest int"


def squares(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Whole-number squared distances. x: (n, size); entries: (k, size), or (n, k, size) with some for each row."""
    return ((x[:, None, :] - entries) ** 2).sum(axis=2)


def outward(values: np.ndarray, way: float) -> np.ndarray:
    """Values in single precision, rounded past the true ones, so that bounds stay bounds."""
    return np.nextafter(values.astype(np.float32), np.float32(way))


class Bounds:
    """The close entries of one part of many vectors (its own first) and what is known of their distances.

    bounds: at most the own entry's distance; at least that of each further close entry; at least that of all others.
    """

    def __init__(self, near: np.ndarray, bounds: np.ndarray):
        self.near, self.bounds = near, bounds

    @classmethod
    def measured(cls, x: np.ndarray, entries: np.ndarray, close: int) -> Bounds:
        far = squares(x, entries)
        order = np.argsort(far, axis=1, kind="stable")
        roots = np.sqrt(np.take_along_axis(far, order, 1)[:, :close + 2])
        if close + 2 > len(entries):
            roots = np.hstack([roots, np.full((len(x), 1), np.inf)])
        bounds = np.hstack([outward(roots[:, :1], np.inf), outward(roots[:, 1:], -np.inf)])
        return cls(order[:, :close + 1].astype(np.int16), bounds)

    def narrowed(self, close: int) -> Bounds:
        """The same with fewer close entries."""
        if close + 1 == self.near.shape[1]:
            return self
        return Bounds(self.near[:, :close + 1], np.hstack([self.bounds[:, :close + 1], self.bounds[:, close + 1:].min(axis=1, keepdims=True)]))

    def follow(self, x: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> int:
        """Find the nearest entries after each has moved by at most `moved`; the number of close entries needed."""
        close = self.near.shape[1] - 1
        upper = self.bounds[:, 0] + moved[self.near[:, 0]]
        lower = np.hstack([self.bounds[:, 1:-1] - moved[self.near[:, 1:]], self.bounds[:, -1:] - moved.max()])
        lower = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]  # bounds hold for all entries further out too
        unsure = np.flatnonzero(upper >= lower[:, 0])
        own = squares(x[unsure], entries[self.near[unsure, :1]])[:, 0]
        upper[unsure] = np.sqrt(own)
        depth = np.zeros(len(x), np.int64)
        depth[unsure] = (upper[unsure, None] >= lower[unsure]).sum(axis=1)
        for z in range(1, close + 1):
            rows = np.flatnonzero(depth == z)
            some = self.near[rows, :z + 1]
            far = squares(x[rows], entries[some])
            order = np.lexsort((some, far), axis=1)
            roots = np.sqrt(np.take_along_axis(far, order, 1))
            self.near[rows, :z + 1] = np.take_along_axis(some, order, 1)
            upper[rows], lower[rows, :z] = roots[:, 0], roots[:, 1:]
        self.bounds = np.hstack([outward(upper[:, None], np.inf), outward(lower, -np.inf)])
        rows = np.flatnonzero(depth > close)
        if len(rows):
            fresh = Bounds.measured(x[rows], entries, close)
            self.near[rows], self.bounds[rows] = fresh.near, fresh.bounds
        return int(depth.max(initial=0))


def reach(size: int) -> int:
    """Components up to this size have exact distances and sums of them over a part."""
    return int((2 ** 61 / max(1, size)) ** 0.5 / 2)


def matrix(column: pa.Array, *shape: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), *shape)


def nested(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    flat = np.ascontiguousarray(values).reshape(len(values), -1)
    return pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], pa.array(flat.ravel(), kind.value_type)).cast(kind)


def part_positions(batch: pa.RecordBatch, books: np.ndarray, moved: np.ndarray | None, close: int, kept: int) -> Iterator[tuple]:
    """For each part position: its components, the bounds after assignment, and the close entries needed.

    kept: how many close entries the batch comes with; none (moved is None) in the first round.
    """
    parts, _, size = books.shape
    x = matrix(batch.column("v"), parts, size)
    if np.abs(x).max(initial=0) > reach(size):
        raise OverflowError(f"vector components over {reach(size)} have no exact distances")
    if moved is not None:
        near, bounds = matrix(batch.column("near"), parts, kept + 1), matrix(batch.column("bounds"), parts, kept + 2)
    for p in range(parts):
        if moved is None:
            yield x[:, p], Bounds.measured(x[:, p], books[p], close), 0
        else:
            known = Bounds(near[:, p].copy(), bounds[:, p]).narrowed(close)
            yield x[:, p], known, known.follow(x[:, p], books[p], moved[p])


def assign(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None, close: int, kept: int) -> DataFrame:
    """Rows with their close entries and bounds, and one more row for each task with the sums of its parts by entry."""
    schema = StructType([StructField("row", rows.schema["row"].dataType), *StructType.fromDDL(STATE).fields])
    parts, entries, size = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, deepest = to_arrow_schema(schema), 0
        sums = np.zeros((parts, entries, size + 1), np.int64)
        for batch in batches:
            near, bounds = [], []
            for p, (x, known, depth) in enumerate(part_positions(batch, books, moved, close, kept)):
                near.append(known.near)
                bounds.append(known.bounds)
                np.add.at(sums[p], known.near[:, 0], np.hstack([x, np.ones((len(x), 1), np.int64)]))
                deepest = max(deepest, depth)
            none = pa.nulls(len(batch))
            yield pa.RecordBatch.from_arrays([
                batch.column("row").cast(arrow.field(0).type), batch.column("v").cast(arrow.field(1).type),
                nested(np.stack(near, 1), arrow.field(2).type), nested(np.stack(bounds, 1), arrow.field(3).type),
                none.cast(arrow.field(4).type), none.cast(pa.int32())], schema=arrow)
        last = [None, None, None, None, sums.ravel().tolist(), deepest]
        yield pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(last, arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)


def renewed(books: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Each entry becomes the rounded-down mean of its parts; unused entries stay."""
    counts = totals[..., -1:]
    return np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), books)


def first_entries(vectors: DataFrame, parts: int, entries: int) -> np.ndarray | None:
    """Codebooks (part, entry, component) made of the vectors with the smallest ids."""
    ids = [r[0] for r in vectors.select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()]
    if not ids:
        return None
    found = vectors.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("v").alias("v")).orderBy("vec_id").collect()
    found = [r["v"] for r in found if len(r["v"]) == len(found[0]["v"])]
    if len(found[0]) % parts:
        raise ValueError(f"vectors of {len(found[0])} components have no {parts} equal parts")
    return np.array(found, np.int64).reshape(len(found), parts, -1).transpose(1, 0, 2)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes for all vectors, and the codebooks: whole numbers by part position, entry and component.

    vectors: vec_id, v (an array of whole numbers), and any further columns. The result has all columns but v
    in a struct `row`, `code` (an entry number for each part) and `error` (the squared distance between
    the vector and what its code stands for). Ties go to the lower entry. The codebooks start with the vectors of
    the smallest ids, or all if there are fewer than `entries`. Vectors that are null, hold a null, have no id,
    or are not as long as the first one take no part. Repeated rows count as often as they occur; where an id
    has several vectors, the smallest one starts an entry.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    others = [F.col(c) for c in vectors.columns if c != "v"]
    vectors = vectors.where("vec_id IS NOT NULL AND v IS NOT NULL AND NOT exists(v, x -> x IS NULL)")
    books = first_entries(vectors, parts, entries)
    rows = vectors.select(F.struct(*others).alias("row"), F.col("v").cast("array<long>").alias("v"))
    coded = StructType([StructField("row", rows.schema["row"].dataType), *StructType.fromDDL("code array<smallint>, error long").fields])
    if books is None:
        return spark.createDataFrame([], coded), np.zeros((parts, 0, 0), np.int64)

    rows = rows.where(F.size("v") == parts * books.shape[2])
    most = books.shape[1] - 1
    close = kept = min(max(2, entries // 4), most)
    moved, written = None, None
    for _ in range(rounds):
        path = fresh_work_dir(spark, "vector-bounds")
        assign(rows, books, moved, close, kept).write.parquet(path)
        if written:
            fs, old = file_system(spark, written)
            fs.delete(old, True)
        written, state = path, spark.read.parquet(path)
        rows, sums = state.where("v IS NOT NULL").select("row", "v", "near", "bounds"), state.where("sums IS NOT NULL")
        totals = sums.select(F.posexplode("sums").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).orderBy("at").toArrow()
        deepest = sums.agg(F.max("deepest")).first()[0] if moved is not None else most
        new = renewed(books, totals["n"].to_numpy().reshape(*books.shape[:2], -1))
        moved = np.sqrt(((new - books) ** 2).sum(axis=2)) * (1 + 1e-12)
        books, kept = new, close
        close = min(close, max(deepest, entries // 8, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(coded)
        for batch in batches:
            codes, error = [], np.zeros(len(batch), np.int64)
            for p, (x, known, _) in enumerate(part_positions(batch, books, moved, close, kept)):
                codes.append(known.near[:, 0])
                error += ((x - books[p][known.near[:, 0]]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("row").cast(arrow.field(0).type), nested(np.stack(codes, 1), arrow.field(1).type),
                                              pa.array(error)], schema=arrow)

    return rows.mapInArrow(run, coded), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding in hexadecimal, its error, that of all vectors with its label, and a digest of the codebooks.

    Components are scaled to whole numbers. Vectors that are null, or hold a null or non-finite component, are left out.
    """
    usable = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    scaled = read_table(spark, tables_dir, "embeddings").where(usable).selectExpr(
        "vec_id", "label", f"transform(embedding, x -> floor({SCALE} * CAST(x AS DOUBLE))) AS v")
    codes, books = compress_vectors(scaled)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = materialize(codes.selectExpr(
        "row.vec_id", "row.label", "array_join(transform(code, c -> lpad(lower(hex(c)), 2, '0')), '') AS code", "error"), "vector-codes")
    # Written first, so that a label held by many vectors can be split when its total is joined to them.
    totals = materialize(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
