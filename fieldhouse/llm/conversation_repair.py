"""Repair conversations whose turns are blank, repeated or out of order with the cheapest edits.

The speakers of a repaired conversation are an optional system turn, then pairs of user and assistant, or
nobody at all. Rows of a conversation stream through one task in order. A Viterbi search keeps one survivor
for each place in that pattern (its cost and the edits that led there) as branches of one tree. As soon as
all survivors share an edit, it is final and leaves the tree, so only undecided turns are held.

Survivors of equal cost are told apart by all their edits, the first difference deciding. Their order is
carried from turn to turn, which compares whole histories without walking back through them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldhouse.llm.common import to_batch
from fieldhouse.session import ship_package

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
WHITE_SPACE = " \t\n\v\f\r"

# Places in the pattern, the role that leads to each, and where the initial of a next speaker leads.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
REPLY = (USER, USER, ASSISTANT, USER)

EDITS = "turn long, fault string, edit string, role_before string, role string, text string"
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
BATCH_ROWS, BATCH_CHARS = 4096, 1 << 24


@cache
def turn_edits(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """The cheapest edits at one turn between each two places: (from, to, cost, edits), new turns before it.

    More than two new turns at once only lead back to a place already reached. None stands before a
    deleted turn, as the same edits in the other order come first.
    """
    found = []
    for place in range(4):
        best = {place: (COSTS[DELETE], DELETE)}
        at, edits = place, ""
        for _ in range(0 if fault in ("blank", "duplicate") else 3):
            for edit, to in ((KEEP, FOLLOWS[at].get(initial)), (REROLE, REPLY[at])):
                if to is not None:
                    cost = len(edits) * COSTS[INSERT] + COSTS[edit] + TRUNCATED_COST * (fault == "truncated")
                    best[to] = min(best.get(to, (cost, edits + edit)), (cost, edits + edit))
            at, edits = REPLY[at], edits + INSERT
        found += [(place, to, *how) for to, how in best.items()]
    return found


class Node:
    """The edits at one turn, on a branch that some survivor still needs."""

    __slots__ = ("parent", "edits", "row", "branches")

    def __init__(self, parent: Node | None, edits: str, row: tuple):
        self.parent, self.edits, self.row, self.branches = parent, edits, row, []


class Repair:
    """The search over one conversation. add() and finish() yield rows of EDITS once they are certain."""

    def __init__(self):
        self.root, self.at, self.seen = Node(None, "", ()), START, set()
        self.survivors = {START: (0, 0, self.root)}  # place: cost, position in the order of edits, last node

    def fault(self, role: str, text: str) -> str | None:
        said = text.rstrip(WHITE_SPACE)
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        repeated = key in self.seen
        self.seen.add(key)
        return "blank" if not said else "duplicate" if repeated else None if said[-1] in ".!?" else "truncated"

    def add(self, turn: int | None, role: str | None, text: str | None) -> Iterator[tuple]:
        role, text = role or "", text or ""
        fault = self.fault(role, text)
        best = {}
        for place, to, cost, edits in turn_edits(role[:1], fault):
            if place in self.survivors:
                before, order, node = self.survivors[place]
                option = (before + cost, order, edits, node)
                if to not in best or option[:3] < best[to][:3]:
                    best[to] = option
        row = (turn, fault, role, text if fault in (None, "truncated") else "")
        old, self.survivors = self.survivors, {}
        in_order = sorted(best, key=lambda to: best[to][1:3])
        for order, to in enumerate(in_order):
            cost, _, edits, parent = best[to]
            node = Node(parent, edits, row)
            parent.branches.append(node)
            self.survivors[to] = (cost, order, node)
        for _, _, node in old.values():
            self._release(node)
        yield from self._certain()

    def finish(self) -> Iterator[tuple]:
        """The rest of the edits. A conversation may end before it starts or after an assistant."""
        missing = {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
        ends = {p: (cost + len(missing[p]) * COSTS[INSERT], order) for p, (cost, order, _) in self.survivors.items()}
        last = min(ends, key=ends.get)
        for place, (_, _, node) in self.survivors.items():
            if place != last:
                self._release(node)
        yield from self._certain()
        yield from self._rows(missing[last], None)

    def _release(self, node: Node) -> None:
        """Cut off a node that nothing refers to any more, and those before it that only it needed."""
        while not node.branches and node.parent is not None:
            node.parent.branches.remove(node)
            node = node.parent

    def _certain(self) -> Iterator[tuple]:
        while len(self.root.branches) == 1:
            self.root = self.root.branches[0]
            self.root.parent = None
            yield from self._rows(self.root.edits, self.root.row)

    def _rows(self, edits: str, row: tuple | None) -> Iterator[tuple]:
        for edit in edits:
            if edit == INSERT:
                self.at = REPLY[self.at]
                yield None, None, edit, None, ROLES[self.at], ""
                continue
            turn, fault, role, text = row
            if edit == DELETE:
                yield turn, fault, edit, role, None, None
                continue
            self.at = FOLLOWS[self.at][role[:1]] if edit == KEEP else REPLY[self.at]
            yield turn, fault, edit, role, role if edit == KEEP else ROLES[self.at], text


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair: conv_id, turn, fault, edit, role_before, role, text.

    turns: conv_id, turn, role, text; other columns are ignored. A conversation's turns are read by turn
    (nulls first), then role and text. A row's first fault counts: blank (nothing but white space),
    duplicate (role and text seen earlier), truncated (not ending in a sentence mark). Edits: K keeps the
    turn, R gives it another role, D deletes it (role and text are null then), I inserts a turn without
    text. Blank and duplicate turns are always deleted. Of equally cheap repairs, the one whose edits come
    first in ASCII order is taken. Null roles and texts count as empty. Repeated rows are duplicates.

    The rows of a conversation follow each other in order within one partition. Memory per conversation is
    a 16-byte digest for each turn, and the texts of turns whose edits are still undecided.
    """
    ship_package(turns.sparkSession)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(EDITS).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, out, chars, current, repair = to_arrow_schema(schema), [], 0, None, None
        for batch in batches:
            for conv, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if repair is None or conv != current:
                    if repair:
                        out += [(current, *edit) for edit in repair.finish()]
                    current, repair = conv, Repair()
                for edit in repair.add(*row):
                    out.append((conv, *edit))
                    chars += len(edit[-1] or "")
                if len(out) >= BATCH_ROWS or chars >= BATCH_CHARS:
                    yield to_batch(out, arrow)
                    out, chars = [], 0
        if repair:
            out += [(current, *edit) for edit in repair.finish()]
        yield to_batch(out, arrow)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, schema)


class Summary:
    """What was wrong with one conversation, what its repair cost, and a digest of the result."""

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.initial = None
        self.turns = self.illegal = self.cost = 0
        self.audit, self.digest, self.joint = [], hashlib.sha256(), b""

    def add(self, turn, fault, edit, role_before, role, text) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
        if fault:
            self.faults[fault] += 1
        if edit != INSERT:
            if self.initial is not None and self.initial + role_before[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.initial = role_before[:1]
            if turn is not None and turn != self.last:
                self.first, self.last = turn if self.first is None else self.first, turn
                self.turns += 1
        if edit != DELETE:
            self.digest.update(self.joint + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            self.joint = b"\n"

    def values(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conv_id of `conversations`: missing turn numbers, faults by kind, neighbours that may not
    follow each other, the cost and the initials of the edits, and the SHA-256 of the repaired `role:text` lines.

    A conversation without turns has zeros, no edits and the digest of an empty text.
    """
    edits = repair_conversations(turns)
    schema = StructType([edits.schema["conv_id"], *StructType.fromDDL(REPORT).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, out, current, summary = to_arrow_schema(schema), [], None, None
        for batch in batches:
            for conv, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if summary is None or conv != current:
                    if summary:
                        out.append((current, *summary.values()))
                    current, summary = conv, Summary()
                summary.add(*edit)
            yield to_batch(out, arrow)
            out = []
        if summary:
            yield to_batch([(current, *summary.values())], arrow)

    found = edits.mapInArrow(run, schema).withColumnRenamed("conv_id", "repaired_id")
    every = conversations.select("conv_id").distinct()
    nothing = dict(zip(found.columns[1:], Summary().values()))
    return every.join(found, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").select(
        "conv_id", *[F.coalesce(F.col(name), F.lit(value).cast(found.schema[name].dataType)).alias(name)
                     for name, value in nothing.items()])
