"""Exact search for the vectors with the highest inner products.

Vectors are dealt into shards of bounded size. A task builds a ball tree over each of its shards and
sends the queries down it, the ball with the higher possible product first, skipping balls that cannot
reach a query's k-th best score. One shard is searched first, and the scores found there are shared
with all others as the mark to reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldhouse.session import materialize, ship_package
from fieldhouse.sources.tables import read_table

NEIGHBOURS = 10
SHARD_VECTORS = 8192
LEAF_VECTORS = 256
NO_MARK = -(1 << 62)
FOUND = "query_id long, vec_id long, score long"


class Ball(NamedTuple):
    """Vectors around a centre: those from start to end of the shard, in two smaller balls unless they are few."""

    start: int
    end: int
    centre: np.ndarray
    radius: float
    halves: tuple


class Shard:
    """A ball tree over integer vectors. Of equal vectors only the k + 1 with the smallest ids can be results."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        repeated = np.zeros(len(ids), bool)
        repeated[1:] = (ids[1:] == ids[:-1]) & (vectors[1:] == vectors[:-1]).all(axis=1)
        ids, vectors = ids[~repeated], vectors[~repeated]
        if len(ids) > k + 1:
            fresh = np.ones(len(ids), bool)
            fresh[k + 1:] = (vectors[k + 1:] != vectors[:-k - 1]).any(axis=1)
            ids, vectors = ids[fresh], vectors[fresh]
        self.ids, self.vectors, self.k = ids, vectors.astype(np.float64), k
        self.root = self._ball(0, len(ids))

    def _ball(self, start: int, end: int) -> Ball:
        own = self.vectors[start:end]
        centre = own.mean(axis=0)
        away = np.sqrt(((own - centre) ** 2).sum(axis=1))
        if end - start <= LEAF_VECTORS:
            return Ball(start, end, centre, away.max(), ())
        one = own[away.argmax()]
        other = own[((own - one) ** 2).sum(axis=1).argmax()]
        order = np.argsort(own @ (other - one), kind="stable")
        self.vectors[start:end], self.ids[start:end] = own[order], self.ids[start:end][order]
        middle = (start + end) // 2
        return Ball(start, end, centre, away.max(), (self._ball(start, middle), self._ball(middle, end)))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores (one row per query, best first, NO_MARK where there are fewer) that reach each query's mark."""
        self.best = np.full((len(queries), self.k), NO_MARK, np.int64)
        self.who = np.full((len(queries), self.k), np.iinfo(np.int64).max, np.int64)
        self.marks, self.query_ids, self.queries = marks, query_ids, queries.astype(np.float64)
        self.norms = np.sqrt((self.queries ** 2).sum(axis=1))
        self._visit(self.root, np.arange(len(queries)))
        return self.who, self.best

    def _most(self, ball: Ball, some: np.ndarray) -> np.ndarray:
        """The highest product with a vector of the ball; the last terms outweigh rounding."""
        size = np.sqrt((ball.centre ** 2).sum()) + ball.radius
        return self.queries[some] @ ball.centre + self.norms[some] * (ball.radius + 1e-9 * size) + 1

    def _visit(self, ball: Ball, some: np.ndarray) -> None:
        some = some[self._most(ball, some) >= np.maximum(self.marks[some], self.best[some, -1])]
        if not len(some):
            return
        if ball.halves:
            for half in sorted(ball.halves, key=lambda b: -self._most(b, some).mean()):
                self._visit(half, some)
            return
        ids = self.ids[ball.start:ball.end]
        scores = self._products(self.queries[some], self.vectors[ball.start:ball.end])
        scores[(ids == self.query_ids[some, None]) | (scores < self.marks[some, None])] = NO_MARK
        scores = np.hstack([self.best[some], scores])
        who = np.hstack([self.who[some], np.broadcast_to(ids, (len(some), len(ids)))])
        order = np.lexsort((who, -scores), axis=1)[:, :self.k]
        self.best[some], self.who[some] = np.take_along_axis(scores, order, 1), np.take_along_axis(who, order, 1)

    @staticmethod
    def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Inner products as integers; in floating point only while that is exact."""
        if np.abs(queries).max() * np.abs(vectors).max() * vectors.shape[1] < 2.0 ** 52:
            return (queries @ vectors.T).astype(np.int64)
        return queries.astype(np.int64) @ vectors.astype(np.int64).T


def search_shards(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The results of each query in each shard. vectors: shard, id, v; queries: shard, id, v, mark."""
    ship_package(vectors.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, rows, shard = None, [], [], None
        for batch in batches:
            columns = batch.to_pydict()
            numbers, marks = np.array(columns["shard"]), np.array([m is not None for m in columns["mark"]])
            kind = numbers * 2 + marks
            cuts = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(kind)] if len(kind) else [0]
            for a, b in zip(cuts, cuts[1:]):
                if numbers[a] != at:
                    at, ids, rows, shard = numbers[a], [], [], None
                if not marks[a]:
                    ids += columns["id"][a:b]
                    rows += columns["v"][a:b]
                    continue
                if shard is None and ids:
                    shard = Shard(np.array(ids, np.int64), np.array(rows, np.int64), k)
                    rows = []
                if shard is None:
                    continue
                query_ids = np.array(columns["id"][a:b], np.int64)
                who, best = shard.search(query_ids, np.array(columns["v"][a:b], np.int64), np.array(columns["mark"][a:b], np.int64))
                hit = best > NO_MARK
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, hit.sum(axis=1))), pa.array(who[hit]), pa.array(best[hit])],
                                                 names=["query_id", "vec_id", "score"])

    rows = vectors.select("shard", "id", "v", F.lit(None).cast("long").alias("mark")).unionByName(queries.select("shard", "id", "v", "mark"))
    return rows.repartition("shard").sortWithinPartitions("shard", F.col("mark").isNotNull()).mapInArrow(run, FOUND)


def top_products(vectors: DataFrame, is_query: str, k: int = NEIGHBOURS, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The k vectors with the highest inner products with each query vector, itself excepted: query_id, rank, vec_id, score.

    vectors: vec_id and v, integer components of one common number. is_query: a condition on vec_id. Ties go
    to the smaller vec_id; a query with fewer than k others gets them all. Null vectors must be filtered before.
    Repeated rows count once. An id with several vectors can be found by each of them, and asks with the smallest.
    """
    vectors = materialize(vectors.selectExpr("vec_id AS id", "v"), "vectors")
    shards = max(1, -(-vectors.count() // shard_vectors))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    asked = vectors.withColumnRenamed("id", "vec_id").where(is_query).groupBy("vec_id").agg(F.min("v").alias("v"))
    queries = materialize(asked.withColumnRenamed("vec_id", "id"), "queries")
    found = search_shards(dealt.where("shard = 0"), queries.select(F.lit(0).alias("shard"), "id", "v", F.lit(NO_MARK).alias("mark")), k)
    if shards > 1:
        found = materialize(found, "first-shard")
        marks = found.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("kth"))
        marked = queries.join(marks, queries["id"] == marks["query_id"], "left").select(
            "id", "v", F.coalesce("kth", F.lit(NO_MARK)).alias("mark"))
        others = marked.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards - 1))))
        found = found.unionByName(search_shards(dealt.where("shard > 0"), others, k))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(best_first).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding, components scaled to integers.

    Vectors that are null, or hold a null or non-finite component, take no part.
    """
    usable = ("vec_id IS NOT NULL AND size(embedding) > 0 AND "
              "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    scaled = read_table(spark, tables_dir, "embeddings").where(usable).selectExpr(
        "vec_id", "transform(embedding, x -> floor(1024 * CAST(x AS DOUBLE))) AS v")
    return top_products(scaled, "vec_id % 100 = 0")
