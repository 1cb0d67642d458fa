"""Remove byte strings that occur more than once in a corpus, with a sparse, hash-compared suffix sort.

Two equal strings of REPEAT_BYTES bytes hold the same lowest-hashed k-gram (their anchor) at the same
place, so only strings around equal anchors can be equal. Anchors are a small share of all positions.
Where an anchor and all that surrounds it recur as a whole, nothing more needs to be compared. For the
others, at the edges of repeated passages, the suffixes around the anchor are sorted: a merge sort in
which the common extension of two suffixes is found by binary search over prefix hashes, and strings
found equal are compared byte by byte. Strings around an anchor that very many texts hold are dealt out by
their hashes instead, and compared byte by byte with another copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.llm.common import to_batch
from fieldhouse.session import materialize, ship_package
from fieldhouse.sources.tables import read_table

REPEAT_BYTES = 200
GRAM_BYTES = 64
#: Long texts are sampled in stretches of so many positions; a position takes STRETCH_BITS bits.
STRETCH_BITS = 20
STRETCH = 1 << STRETCH_BITS
#: Bytes around anchors that are sorted at once.
SORT_BYTES = 1 << 20
#: An anchor with more different surroundings than this is spread over many tasks.
HOT_ROWS = 1 << 12
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, 2 ... modulo 2 ** 64."""
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class PrefixHashes:
    """Hashes of any stretch of a byte array. `places` numbers its bytes; only stretches without a jump there may be asked for."""

    def __init__(self, data: np.ndarray, places: np.ndarray, base: int):
        most = int(places.max(initial=0))
        self.places, self.up = places, powers(base, most + 2)
        down = powers(pow(base, -1, 1 << 64), most + 2)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * down[places], dtype=np.uint64)])

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + size] - self.sums[start]) * self.up[self.places[start]]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def sample(data: np.ndarray) -> list[np.ndarray]:
    """The anchors of a text of at most STRETCH + REPEAT_BYTES bytes, and what surrounds them.

    Returns arrays: where the first string with the anchor starts, how many more strings share it, where it lies
    from there, the hash of the anchor, and the hash of all bytes of those strings with the anchor's place.
    """
    hashes = PrefixHashes(data, np.arange(len(data)), BASES[0])
    grams = mixed(hashes.of(np.arange(len(data) - GRAM_BYTES + 1), GRAM_BYTES))
    at = np.arange(len(grams), dtype=np.uint64)
    lowest, reach, window = grams >> np.uint64(STRETCH_BITS + 1) << np.uint64(STRETCH_BITS + 1) | at, 1, REPEAT_BYTES - GRAM_BYTES + 1
    while reach < window:
        step = min(reach, window - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    anchor = (lowest & np.uint64((1 << STRETCH_BITS + 1) - 1)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
    more = np.diff([*first, len(anchor)]) - 1
    inside = anchor[first] - first
    around = mixed(hashes.of(first, more + REPEAT_BYTES) + mixed((more * REPEAT_BYTES + inside + 1).astype(np.uint64)))
    return [first, more, inside, grams[anchor[first]].view(np.int64), around.view(np.int64)]


def sample_documents(docs: DataFrame) -> DataFrame:
    """The anchors of all texts: doc_id, start, more, inside, gram, around (see sample)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, parts = [], []
            for i, text in enumerate(batch.column(1)):
                data = np.frombuffer((text.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)
                for begin in range(0, len(data) - REPEAT_BYTES + 1, STRETCH):
                    found = sample(data[begin:begin + STRETCH + REPEAT_BYTES - 1])
                    found[0] = found[0] + begin
                    owners.append(np.full(len(found[0]), i))
                    parts.append(found)
            if parts:
                start, more, inside, gram, around = map(np.concatenate, zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(owners))), pa.array(start), pa.array(more, pa.int32()), pa.array(inside, pa.int32()),
                     pa.array(gram), pa.array(around)], names=["doc_id", "start", "more", "inside", "gram", "around"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, start long, more int, inside int, gram long, around long")


def recurring(samples: DataFrame) -> DataFrame:
    """The samples whose anchor recurs, with `whole`: all around it recurs too, `sort`: its strings must be compared,
    and `first`: no equal surroundings stand before it, by doc_id and start.

    Rows come sorted by anchor and surroundings, so a look at the row before and after is enough and no group
    is held. Of equal surroundings the first place, which comes last here, stands for all.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before, alone = None, (None, None), True  # the last row; gram and around before it; is its run the first of its gram
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([b for b in (held, batch) if b is not None]).combine_chunks()
            rows = table.to_batches()[0]
            held, ready = rows.slice(rows.num_rows - 1), rows.slice(0, rows.num_rows - 1)
            if ready.num_rows:
                out, before, alone = flag(ready, held.column("gram")[0].as_py(), held.column("around")[0].as_py(), before, alone)
                yield out
        if held is not None:
            yield flag(held, None, None, before, alone)[0]

    def flag(rows, next_gram, next_around, before, alone):
        gram, around = (rows.column(c).to_numpy() for c in ("gram", "around"))
        same_gram = np.concatenate([[before[0] == gram[0]], gram[1:] == gram[:-1], [next_gram == gram[-1]]])
        same = same_gram & np.concatenate([[before[1] == around[0]], around[1:] == around[:-1], [next_around == around[-1]]])
        # a run of equal surroundings is the first of its gram if its first row has another gram before it
        starts = np.flatnonzero(~same[:-1])
        run_of = np.cumsum(~same[:-1]) - 1
        first_run = np.where(run_of >= 0, ~same_gram[starts][np.maximum(run_of, 0)] if len(starts) else True, alone)
        last = ~same[1:]
        sort = last & (~first_run | same_gram[1:])
        whole = same[:-1] | same[1:]
        keep = pa.array(whole | sort)
        out = pa.RecordBatch.from_arrays([*rows.columns, pa.array(whole), pa.array(sort), pa.array(last)], names=[*rows.schema.names, "whole", "sort", "first"])
        return out.filter(keep), (gram[-1], around[-1]), bool(first_run[-1])

    schema = samples.schema.add("whole", "boolean").add("sort", "boolean").add("first", "boolean")
    return samples.repartition("gram").sortWithinPartitions("gram", "around", F.desc("doc_id"), F.desc("start")).mapInArrow(run, schema)


def merge_sorted(group: np.ndarray, suffix: np.ndarray, data: np.ndarray, hashes: PrefixHashes) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes (positions in data) within their groups by their first REPEAT_BYTES bytes.

    group must be in order. Returns the suffixes in order and the length of the extension each shares with the
    one before it in its group (0 for the first).
    """
    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        least, most = np.zeros(len(a), np.int64), np.full(len(a), REPEAT_BYTES)
        for _ in range(REPEAT_BYTES.bit_length()):
            middle = (least + most + 1) // 2
            equal = hashes.of(a, middle) == hashes.of(b, middle)
            least, most = np.where(equal, middle, least), np.where(equal, most, middle - 1)
        return least

    starts = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1]).astype(np.int64)
    sizes = np.diff([*starts, len(group)])
    start, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
    nth, run = np.arange(len(group)) - start, 1
    while run < sizes.max(initial=0):
        some = np.flatnonzero(size > run)  # in sorted runs of `run` suffixes; each finds its rank in the neighbouring run
        own, right = nth[some] // run, nth[some] // run % 2 == 1
        low = start[some] + (own + np.where(right, -1, 1)) * run
        high = np.minimum(low + run, start[some] + size[some])
        low = np.minimum(low, high)
        begin, mine = low.copy(), suffix[some]
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            other = suffix[middle]
            shared = common(mine[open_], other)
            inside = np.minimum(shared, REPEAT_BYTES - 1)
            a, b = data[mine[open_] + inside], data[other + inside]
            after = np.where(shared == REPEAT_BYTES, right[open_], b < a)  # does the other one come first
            low[open_], high[open_] = np.where(after, middle + 1, low[open_]), np.where(after, high[open_], middle)
            open_ = open_[low[open_] < high[open_]]
        place = start[some] + own // 2 * 2 * run + nth[some] % run + low - begin
        suffix = suffix.copy()
        suffix[place] = mine
        run *= 2
    shared = np.zeros(len(group), np.int64)
    pairs = np.flatnonzero(nth > 0)
    shared[pairs] = common(suffix[pairs], suffix[pairs - 1])
    return suffix, shared


def repeated_starts(around: list[bytes], inside: np.ndarray, gram: np.ndarray, later: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Of each anchor's surroundings, the first and last start of a string that another one holds too (-1: none).

    With `later`, only one before it counts. Equal strings keep their order when they are sorted.
    """
    data = np.frombuffer(b"".join(around), np.uint8)
    sizes = np.array([len(a) for a in around])
    base = np.cumsum(sizes) - sizes
    strings = sizes - REPEAT_BYTES + 1
    owner = np.repeat(np.arange(len(around)), strings)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    number = np.unique(gram, return_inverse=True)[1]
    group = number[owner] * (2 * REPEAT_BYTES) + inside[owner] - start  # equal strings have the anchor at one place
    order = np.argsort(group, kind="stable")
    group = group[order]
    shared_group = np.zeros(len(group) + 1, bool)
    shared_group[1:-1] = group[1:] == group[:-1]
    order = order[shared_group[1:] | shared_group[:-1]]
    group = (number[owner] * (2 * REPEAT_BYTES) + inside[owner] - start)[order]
    position = base[owner] + start
    places = np.arange(len(data)) - np.repeat(base, sizes)
    string_at = np.full(len(data), -1)
    string_at[position] = np.arange(len(owner))
    for multiplier in BASES:
        suffix, shared = merge_sorted(group, position[order], data, PrefixHashes(data, places, multiplier))
        equal = np.flatnonzero(shared == REPEAT_BYTES)
        steps = np.arange(REPEAT_BYTES)
        if all((data[suffix[some][:, None] + steps] == data[suffix[some - 1][:, None] + steps]).all()
               for some in np.array_split(equal, len(equal) // 4096 + 1)):
            break
    else:
        raise ArithmeticError("different strings had equal hashes for every multiplier")
    found = string_at[suffix[equal] if later else np.concatenate([suffix[equal], suffix[equal - 1]])]
    first, last = np.full(len(around), REPEAT_BYTES * 2), np.full(len(around), -1)
    np.minimum.at(first, owner[found], start[found])
    np.maximum.at(last, owner[found], start[found])
    return np.where(last < 0, -1, first), last


def edges_at_hot_anchors(around: DataFrame, later: bool) -> DataFrame:
    """The same as edges_of_repeats, from the surroundings of anchors; no task needs all those of one anchor.

    Equal strings have equal names, so a string whose name is unique is unique. Of the others, the first and the last
    of each row are compared with another string of that name.
    """
    def string(bytes_: str, at: str) -> Column:
        return F.expr(f"substring({bytes_}, CAST({at} + 1 AS INT), {REPEAT_BYTES})")

    strings = around.select("doc_id", "start", "gram", "inside", "around", F.explode(F.expr(f"sequence(0, octet_length(around) - {REPEAT_BYTES})")).alias("at"))
    parts = ["gram", F.col("inside") - F.col("at"), string("around", "at")]
    strings = strings.select(F.struct("doc_id", "start", "at").alias("place"), F.xxhash64(*parts).alias("name"), F.xxhash64(F.lit(1), *parts).alias("name2"))
    copies = strings.groupBy("name", "name2").agg(F.min("place").alias("one"), F.max("place").alias("other")).where("one != other")
    other = F.when(F.col("place") == F.col("one"), F.col("other")).otherwise(F.col("one"))
    end = F.struct(F.col("place.at").alias("at"), other.alias("copy"))
    ends = strings.join(copies, ["name", "name2"]).where("place != one" if later else "true").groupBy("place.doc_id", "place.start").agg(F.min(end).alias("first"), F.max(end).alias("last"))
    ends = ends.join(around.where("NOT whole").select("doc_id", "start", "around"), ["doc_id", "start"])
    ends = ends.select("doc_id", "start", F.col("first.at").alias("first"), F.col("last.at").alias("last"), F.explode(F.array(*[
        F.struct(F.col(f"{e}.copy").alias("copy"), string("around", f"{e}.at").alias("bytes")) for e in ("first", "last")])).alias("end"))
    ends = ends.select("*", F.col("end.copy.doc_id").alias("copy_doc"), F.col("end.copy.start").alias("copy_start"))
    held = around.select(F.col("doc_id").alias("copy_doc"), F.col("start").alias("copy_start"), "around")
    equal = F.col("end.bytes") == string("around", "end.copy.at")
    checked = ends.join(held, ["copy_doc", "copy_start"]).groupBy("doc_id", "start", "first", "last").agg(F.min(equal).alias("equal"))
    return checked.where(F.when(F.col("equal"), True).otherwise(F.raise_error(F.lit("different strings had equal hashes")).cast("boolean"))).select(
        "doc_id", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last") + REPEAT_BYTES).alias("past"))


def edges_of_repeats(docs: DataFrame, anchors: DataFrame, later: bool) -> DataFrame:
    """doc_id, first, past of the repeated bytes around the anchors that don't recur as a whole."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    wanted = anchors.where("sort").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "more", "inside", "gram", "whole")).alias("anchors"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {name: [] for name in ("doc_id", "start", "inside", "gram", "whole", "around")}
            for doc_id, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode("utf-8", "surrogatepass")
                for a in found:
                    for name in ("start", "inside", "gram", "whole"):
                        rows[name].append(a[name])
                    rows["doc_id"].append(doc_id)
                    rows["around"].append(data[a["start"]:a["start"] + a["more"] + REPEAT_BYTES])
            types = [batch.schema.field(0).type, pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), types)], names=list(rows))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ranges(rows: pa.RecordBatch) -> pa.RecordBatch:
            first, last = repeated_starts(rows.column("around").to_pylist(), rows.column("inside").to_numpy(), rows.column("gram").to_numpy(), later)
            start = rows.column("start").to_numpy()
            keep = pa.array((last >= 0) & ~rows.column("whole").to_numpy(zero_copy_only=False))
            return pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(start + first), pa.array(start + last + REPEAT_BYTES)],
                                              names=["doc_id", "first", "past"]).filter(keep)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            while batch.num_rows:  # in parts, so that what is sorted at once stays small unless one anchor has more
                part, batch = batch.slice(0, 2048), batch.slice(2048)
                held.append(part)
                if sum(b.column("around").nbytes for b in held) < SORT_BYTES:
                    continue
                rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                gram = rows.column("gram").to_numpy()
                cut_at = int(np.searchsorted(gram, gram[-1]))
                if cut_at:
                    yield ranges(rows.slice(0, cut_at))
                held = [rows.slice(cut_at)]
        if held:
            yield ranges(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    texts = docs.select("doc_id", "text").where(F.octet_length("text") >= REPEAT_BYTES).join(wanted.hint("merge"), "doc_id").mapInArrow(
        cut, f"doc_id {kind}, start long, inside int, gram long, whole boolean, around binary")
    hot = materialize(anchors.where("sort").groupBy("gram").count().where(F.col("count") > HOT_ROWS).select("gram"), "hot-anchors")
    spread = None
    if not hot.isEmpty():
        texts = materialize(texts, "surroundings")
        spread = edges_at_hot_anchors(materialize(texts.join(hot, "gram", "left_semi"), "hot-surroundings"), later)
        texts = texts.join(hot, "gram", "left_anti").select(*texts.columns)
    edges = texts.repartition("gram").sortWithinPartitions("gram", "doc_id", "start").mapInArrow(sort, f"doc_id {kind}, first long, past long")
    return edges.unionByName(spread) if spread else edges


def repeated_ranges(docs: DataFrame, later: bool = False) -> DataFrame:
    """doc_id and ranges (first, past) of the bytes in a string of REPEAT_BYTES bytes that also starts elsewhere.

    With `later`, only strings that also start earlier count, by doc_id and place in the text.
    They grow with the texts, so texts meet them in merge joins at every size.
    """
    ship_package(docs.sparkSession)
    anchors = materialize(recurring(sample_documents(docs)), "anchors")
    if later:  # the first of equal surroundings stays, except for strings that stand earlier in other surroundings
        anchors = anchors.withColumn("whole", F.expr("whole AND NOT first"))
    whole = anchors.where("whole").select("doc_id", F.col("start").alias("first"), (F.col("start") + F.col("more") + REPEAT_BYTES).alias("past"))
    edges = materialize(edges_of_repeats(docs, anchors, later), "edges")
    return whole.unionByName(edges).groupBy("doc_id").agg(F.collect_list(F.struct("first", "past")).alias("ranges"))


def split_text(data: bytes, ranges: list[dict]) -> tuple[bytes, int, int]:
    """What is left of a text without the ranges, how many bytes went, and in how many runs."""
    kept, at, runs, removed = [], 0, 0, 0
    past = -1
    for r in sorted(ranges, key=lambda r: r["first"]):
        if r["first"] > past:
            kept.append(data[at:r["first"]])
            runs += 1
            past = r["first"]
        removed += max(0, r["past"] - past)
        at = past = max(past, r["past"])
    return b"".join([*kept, data[at:]]), removed, runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document's remaining bytes (kept), and its n_bytes, n_removed and n_spans (maximal removed runs).

    A byte goes if a string of REPEAT_BYTES bytes that covers it starts anywhere else too, in this document
    or another; what goes is judged on the input, so all copies of a string go. A null text counts as empty. Cuts
    can fall within a character. Repeated doc_ids are not supported; columns other than doc_id and text are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.schema([batch.schema.field(0), ("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
            rows = []
            for doc_id, text, ranges in zip(*(c.to_pylist() for c in batch.columns)):
                data = (text or "").encode("utf-8", "surrogatepass")
                kept, removed, runs = split_text(data, ranges or [])
                rows.append((doc_id, kept, len(data), removed, runs))
            yield to_batch(rows, own)

    return docs.select("doc_id", "text").join(repeated_ranges(docs).hint("merge"), "doc_id", "left").mapInArrow(
        run, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")


def cut_repeats(docs: DataFrame, keep_first: bool = False) -> DataFrame:
    """The documents, all columns as they are, with the repeated bytes cut from text; characters that a cut breaks go too.

    With keep_first, a string stays where it stands first, by doc_id and place in the text, so every passage survives.
    """
    at, width = docs.columns.index("text"), len(docs.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and split_text(t.encode("utf-8", "surrogatepass"), r or [])[0].decode("utf-8", "ignore")
                     for t, r in zip(batch.column(at).to_pylist(), batch.column(width).to_pylist())]
            columns = batch.columns[:width]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=pa.schema([batch.schema.field(i) for i in range(width)]))

    ranges = repeated_ranges(docs, keep_first).withColumnRenamed("doc_id", "range_doc")
    joined = docs.join(ranges.hint("merge"), docs["doc_id"] == ranges["range_doc"], "left").select(*[docs[c] for c in docs.columns], ranges["ranges"])
    return joined.mapInArrow(run, docs.schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document repeat across the corpus, and a digest of what is left without them."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
