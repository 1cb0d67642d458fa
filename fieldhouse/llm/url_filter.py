"""Judge URLs by lists of allowed and blocked places without joining the lists to the pages.

A rule is a host and the start of a path, written together. A URL has one possible rule for each shape that
rules come in (labels of the host, characters of the path), so looking the possible rules up in the lists is
all it takes. The lists are held as cascades of Bloom filters: the first filter holds the listed keys, the
next one those keys of the corpus that the first takes for listed, the next one the listed keys that the
second takes for unlisted, and so on until no key is mistaken. For every key of the corpus the answer is exact.
A cascade's size grows with its list, and only with the logarithm of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldhouse.session import materialize, ship_package
from fieldhouse.sources.tables import read_table

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
OTHERWISE = "allow"
LATER_RATE = 1 / 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = "a long, b long"


class Level(NamedTuple):
    """One Bloom filter: 64-bit words and the number of bits set for each key."""

    words: np.ndarray
    hashes: int


def places(a: np.ndarray, b: np.ndarray, level: int, bits: int, hashes: int) -> np.ndarray:
    """The bits of each key in a filter of one level, one row per key. a and b are two hashes of the keys."""
    mixed = (a.view(np.uint64) ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(29)
    step = (b.view(np.uint64) + mixed) | np.uint64(1)
    return (mixed[:, None] + step[:, None] * np.arange(hashes, dtype=np.uint64)) % np.uint64(bits)


class Cascade:
    """Exact membership of the corpus's keys in a list."""

    def __init__(self):
        self.levels: list[Level] = []

    def passes(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        words, hashes = self.levels[level]
        at = places(a, b, level, 64 * len(words), hashes)
        return (words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).all(axis=1)

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each key is listed. The first filter that lacks a key decides."""
        listed, left = np.zeros(len(a), bool), np.arange(len(a))
        for level in range(len(self.levels)):
            known = self.passes(level, a[left], b[left])
            listed[left[~known]] = level % 2
            left = left[known]
        listed[left] = len(self.levels) % 2
        return listed


def add_level(cascade: Cascade, keys: DataFrame, count: int, rate: float) -> None:
    """Append a filter that holds `keys` (a, b) and takes other keys for its own at the given rate."""
    level, hashes = len(cascade.levels), max(1, round(-math.log2(rate)))
    size = -(-math.ceil(count * hashes / math.log(2)) // 64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            at = np.unique(places(a, b, level, 64 * size, hashes))
            word, first = np.unique(at >> np.uint64(6), return_index=True)
            bits = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), first) if len(at) else at
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(bits.view(np.int64))], names=["word", "bits"])

    filled = keys.mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(size, np.uint64)
    words[filled["word"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    cascade.levels.append(Level(words, hashes))


def passing(cascade: Cascade, keys: DataFrame) -> DataFrame:
    """The distinct keys that the newest filter holds or takes for its own. keys: arrays a and b."""
    newest = keys.sparkSession.sparkContext.broadcast(cascade)
    level = len(cascade.levels) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (c.flatten().to_numpy(zero_copy_only=False) for c in batch.columns)
            known = newest.value.passes(level, a, b)
            found = np.unique(np.stack([a[known], b[known]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])

    return keys.mapInArrow(run, KEY).distinct()


def build_cascade(listed: DataFrame, universe: DataFrame, universe_size: int) -> Cascade:
    """The cascade that tells `listed` keys (a, b) from all others in `universe` (arrays a and b of keys)."""
    cascade, listed = Cascade(), materialize(listed.distinct(), "listed-keys")
    count = listed.count()
    if not count:
        return cascade
    add_level(cascade, listed, count, min(LATER_RATE, count / max(1, universe_size)))
    mistaken = materialize(passing(cascade, universe).join(listed, ["a", "b"], "left_anti"), "mistaken-keys")
    inside, outside, count = listed, mistaken, mistaken.count()
    while count:
        add_level(cascade, outside, count, LATER_RATE)
        mistaken = materialize(passing(cascade, inside.select(F.array("a").alias("a"), F.array("b").alias("b"))), "mistaken-keys")
        inside, outside, count = outside, mistaken, mistaken.count()
    return cascade


def url_host(url: str) -> Column:
    """What follows the first :// up to a slash, question mark or hash sign, in lower case; else empty."""
    return F.expr(f"translate(regexp_extract(coalesce({url}, ''), '(?s)^.*?://([^/?#]*)', 1), '{UPPER}', '{LOWER}')")


def url_path(url: str) -> Column:
    """What follows the host up to a question mark or hash sign; else empty."""
    return F.expr(f"regexp_extract(coalesce({url}, ''), '(?s)^.*?://[^/?#]*([^?#]*)', 1)")


def hashed(key: str) -> tuple[str, str]:
    """SQL for two independent 64-bit hashes of a text."""
    return f"xxhash64({key})", f"xxhash64(1, {key})"


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = OTHERWISE) -> DataFrame:
    """Every page with its URL's host and path, the longest rule that fits (or null) and the verdict.

    pages: page_id, url; other columns are ignored. rules: verdict (allow or block) and rule, a host and the start
    of a path such as `example.org/news/`. A rule fits its host and all subdomains. The verdict is the rule's,
    or `otherwise` where none fits. Of rules of one length the one with more host labels wins, and block wins
    over allow for the same rule. A null URL or one without :// has an empty host and path. Repeated rows and
    null ids stay; rules with a null are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rules = rules.where("rule IS NOT NULL AND verdict IS NOT NULL").selectExpr(
        "verdict", f"concat(translate(substring_index(rule, '/', 1), '{UPPER}', '{LOWER}'), substr(rule, length(substring_index(rule, '/', 1)) + 1)) AS rule")
    shapes = rules.selectExpr("size(split(substring_index(rule, '/', 1), '[.]')) AS labels",
                              "length(rule) - length(substring_index(rule, '/', 1)) AS chars").distinct().collect()
    shapes = sorted(map(tuple, shapes), reverse=True)
    parts = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    if not shapes:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))

    possible = ", ".join(f"named_struct('labels', {labels}, 'chars', {chars})" for labels, chars in shapes)
    keyed = parts.withColumn("keys", F.expr(
        f"transform(array({possible}), s -> concat(substring_index(host, '.', -s.labels), substr(path, 1, s.chars)))"))
    a, b = hashed("k")
    universe = keyed.selectExpr(f"transform(keys, k -> {a}) AS a", f"transform(keys, k -> {b}) AS b")
    size = pages.count() * len(shapes)
    a, b = hashed("rule")
    blocked, allowed = (build_cascade(rules.where(F.col("verdict") == v).selectExpr(f"{a} AS a", f"{b} AS b"), universe, size)
                        for v in ("block", "allow"))
    lists = spark.sparkContext.broadcast((blocked, allowed))
    a, b = hashed("k")
    rows = keyed.selectExpr("struct(page_id, host, path, keys) AS page", f"transform(keys, k -> {a}) AS a", f"transform(keys, k -> {b}) AS b",
                            "transform(keys, k -> length(k)) AS size")
    schema = StructType([rows.schema["page"], *StructType.fromDDL("longest int, blocked boolean").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, (blocked, allowed) = to_arrow_schema(schema), lists.value
        for batch in batches:
            a, b, size = (c.flatten().to_numpy(zero_copy_only=False) for c in batch.columns[1:])
            block = blocked.holds(a, b)
            fits = (block | allowed.holds(a, b)).reshape(-1, len(shapes))
            longest = np.where(fits, size.reshape(fits.shape), -1).argmax(axis=1)
            block = block.reshape(fits.shape)[np.arange(len(longest)), longest]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow.field(0).type),
                                              pa.array(longest.astype(np.int32), mask=~fits.any(axis=1)), pa.array(block)], schema=arrow)

    return rows.mapInArrow(run, schema).select(
        "page.page_id", "page.host", "page.path", F.expr("get(page.keys, longest)").alias("rule"),
        F.when(F.col("longest").isNull(), otherwise).when(F.col("blocked"), "block").otherwise("allow").alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the built-in rules on every page's URL."""
    return judge_urls(read_table(spark, tables_dir, "pages"), spark.createDataFrame(RULES, "verdict string, rule string"))
