"""Near-duplicate documents by SimHash, found with anchor points.

Documents get 64-bit fingerprints that differ in few bits where the texts differ little. To find all
pairs within a number of bits, the fingerprint is cut into blocks, of which one at least must be nearly
equal. In each block a covering code supplies anchors: every block value has a home anchor within the
code's radius, and a fingerprint is sent to each anchor that a value within the block's threshold may
call home. Fingerprints are compared only where they meet at an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.llm.common import map_texts
from fieldhouse.session import materialize, ship_package
from fieldhouse.sources.tables import read_table

SHINGLE_WORDS = 4
SEED = 42
MAX_BITS = 4
#: Pairs compared at once in a task.
CHUNK_PAIRS = 1 << 21


class Block(NamedTuple):
    """Some bits of the fingerprint, and in how many of them two fingerprints may differ to meet here.

    If `coded`, the lowest 15 bits are covered by the Hamming code of radius 1 and the others stand for themselves.
    """

    shift: int
    bits: int
    threshold: int
    coded: bool


#: Two fingerprints that differ in at most 4 bits differ in at most 1, 1 or 0 bits of one of these.
BLOCKS = (Block(0, 23, 1, True), Block(23, 23, 1, True), Block(46, 18, 0, False))


def fingerprint(text: str | None) -> tuple[int]:
    """The SimHash of a text's word shingles as a signed integer; 0 if it has no word."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return (0,)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-SHINGLE_WORDS] + 1).tolist()]
    ends = ends[SHINGLE_WORDS - 1:].tolist() or [len(joined)]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)], np.uint64)
    counts = np.zeros(64, np.int64)
    lanes = np.uint64(0x0101010101010101)  # a byte holds the sum of one bit over 255 hashes
    edges = np.arange(0, len(hashes), 255)
    for bit in range(8):
        sums = np.add.reduceat(hashes >> np.uint64(bit) & lanes, edges)
        counts[bit::8] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    value = sum(1 << i for i in np.flatnonzero(2 * counts > len(hashes)).tolist())
    return (value - (value >> 63 << 64),)


@cache
def _hamming_home() -> np.ndarray:
    """The nearest codeword of each 15-bit value: the number of the bit to flip is the XOR of the numbers of the set bits."""
    values = np.arange(1 << 15)
    syndrome = np.zeros_like(values)
    for i in range(15):
        syndrome ^= (values >> i & 1) * (i + 1)
    return np.where(syndrome > 0, values ^ (1 << np.maximum(syndrome - 1, 0)), values)


def anchors(values: np.ndarray, block: Block) -> np.ndarray:
    """The anchors of block values, a row each: its home, then those that values within the threshold call home."""
    assert block.threshold <= 1
    near = np.concatenate([[0], 1 << np.arange(block.bits)]) if block.threshold else np.array([0])
    spread = values[:, None] ^ near
    return _hamming_home()[spread & 0x7FFF] | spread & ~0x7FFF if block.coded else spread


def spread_to_anchors(fingerprints: DataFrame) -> DataFrame:
    """A row for each fingerprint and anchor: anchor, fp, and whether the anchor is its home."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False)
            for n, block in enumerate(BLOCKS):
                found = anchors(fps >> block.shift & (1 << block.bits) - 1, block)
                home = found[:, :1].copy()
                found.sort(axis=1)
                first = np.ones(found.shape, bool)
                first[:, 1:] = found[:, 1:] != found[:, :-1]
                at = np.nonzero(first)
                yield pa.RecordBatch.from_arrays([pa.array(found[at] * len(BLOCKS) + n), pa.array(fps[at[0]]), pa.array((found == home)[at])],
                                                 names=["anchor", "fp", "home"])

    return fingerprints.select("fp").mapInArrow(run, "anchor long, fp long, home boolean")


def local_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node connected to each of `count` nodes by the links a[i] - b[i]."""
    roots = np.arange(count)
    while len(a):
        least = np.minimum(roots[a], roots[b])
        np.minimum.at(roots, roots[a], least)
        np.minimum.at(roots, roots[b], least)
        while (roots[roots] != roots).any():
            roots = roots[roots]
        apart = roots[a] != roots[b]
        a, b = a[apart], b[apart]
    return roots


def link_at_anchors(spread: DataFrame, max_bits: int) -> DataFrame:
    """Links (child, parent) that connect all fingerprints within max_bits of each other that meet at an anchor.

    Each task compares what is at home at an anchor with all that came there, and returns a link from each
    fingerprint to the smallest one it is connected with, not every pair.
    """
    def compare(anchor: np.ndarray, fps: np.ndarray, home: np.ndarray) -> pa.RecordBatch:
        nodes, node = np.unique(fps, return_inverse=True)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1]).astype(np.int64)
        sizes = np.diff([*starts, len(anchor)])
        group = np.repeat(np.arange(len(starts)), sizes)
        at_home = np.flatnonzero(home & (sizes[group] > 1))
        todo = np.concatenate([[0], np.cumsum(sizes[group[at_home]])])
        left, right, done = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        while done < todo[-1]:  # the pairs are numbered; a chunk of numbers is compared at a time
            number = np.arange(done, min(done + CHUNK_PAIRS, todo[-1]))
            own = np.searchsorted(todo, number, "right") - 1
            one = at_home[own]
            other = starts[group[one]] + number - todo[own]
            near = np.bitwise_count((fps[one] ^ fps[other]).view(np.uint64)) <= max_bits
            left, right = np.concatenate([left, node[one[near]]]), np.concatenate([right, node[other[near]]])
            roots = local_roots(len(nodes), left, right)
            left = np.flatnonzero(roots != np.arange(len(nodes)))
            right, done = roots[left], number[-1] + 1
        return pa.RecordBatch.from_arrays([pa.array(nodes[left]), pa.array(nodes[right])], names=["child", "parent"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)]
        for batch in batches:
            held = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
            last = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if last > CHUNK_PAIRS // 16:
                yield compare(*(h[:last] for h in held))
                held = [h[last:] for h in held]
        if len(held[0]):
            yield compare(*held)

    return spread.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "child long, parent long")


def components(links: DataFrame) -> DataFrame:
    """(node, root): every linked node with the smallest node it is connected to, from links child - parent.

    Alternates two steps until nothing changes: each node hands its smallest neighbour to its larger ones, then
    to its smaller ones. Each step is written to the shared folder, and only sums reach the driver.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first())

    links = materialize(links.where("child <> parent").select(F.greatest("child", "parent").alias("child"),
                                                              F.least("child", "parent").alias("parent")).distinct(), "links")
    before = None
    while before != (before := state(links)):
        both = links.unionByName(links.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
        least = both.groupBy("child").agg(F.least(F.min("parent"), F.first("child")).alias("root"))
        larger = both.where("parent > child").join(least, "child").select(F.col("parent").alias("child"), F.col("root").alias("parent")).distinct()
        larger = materialize(larger, "links")
        least = larger.groupBy("child").agg(F.min("parent").alias("root"))
        smaller = larger.join(least, "child").select(
            F.explode(F.array(F.struct("child", F.col("root").alias("parent")), F.struct(F.col("parent").alias("child"), F.col("root").alias("parent")))).alias("link"))
        links = materialize(smaller.select("link.*").where("child <> parent").distinct(), "links")
    return links.select(F.col("child").alias("node"), F.col("parent").alias("root"))


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document's fingerprint (fp, a signed integer) and component_id.

    Documents whose fingerprints differ in at most max_bits bits (4 at most) are linked; component_id is the smallest
    doc_id that links lead to. Null and wordless texts share fingerprint 0. Columns other than doc_id and text
    are ignored. Documents are grouped by fingerprint first, so copies cost one comparison in all.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the blocks are laid out for at most {MAX_BITS} bits")
    ship_package(docs.sparkSession)
    marked = materialize(map_texts(docs, lambda: fingerprint, "fp long"), "fingerprints")
    groups = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    linked = components(link_at_anchors(spread_to_anchors(groups), max_bits)).withColumnRenamed("node", "fp")
    # every linked group, roots included, with its root
    rooted = linked.unionByName(linked.select(F.col("root").alias("fp"), "root").distinct())
    firsts = rooted.join(groups, "fp").groupBy("root").agg(F.min("first_id").alias("component_id"))
    merged = materialize(rooted.join(firsts, "root").select("fp", "component_id"), "components")
    by_group = groups.join(merged, "fp", "left").select("fp", F.coalesce("component_id", "first_id").alias("component_id"))
    return marked.join(by_group, "fp").select("doc_id", "fp", "component_id")


def first_of_each(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without all but the one with the smallest doc_id of each group of near duplicates."""
    found = near_duplicates(docs, max_bits).where("component_id <> doc_id").select("doc_id")
    return docs.join(materialize(found, "later-copies"), "doc_id", "left_anti").select(docs.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
