"""Pack tokenized documents into fixed-length sequences that keep the mixture of sources.

Each source is a queue of tokens. The packed stream is made of windows, and every window takes from
each queue its share of the window by deficit round-robin: fractions of a token that a queue is owed
are carried to the next window. What a queue has been granted after any number of windows follows
from the queues' totals alone, so every task places its own documents without waiting for another.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldhouse.llm.common import Memo
from fieldhouse.llm.wordpiece_counts import byte_of_char
from fieldhouse.session import fresh_work_dir, materialize, ship_package
from fieldhouse.sources.tables import read_table

SEQUENCE_TOKENS = 2048
WINDOW_SEQUENCES = 64
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "byte_bpe_50k.json"
#: How the vocabulary's tokenizer cuts a text before it merges bytes.
CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class TextEncoder:
    """Ids of whole texts by a byte-level BPE tokenizer file, remembering words that come again.

    A word with the one space before it is encoded the same wherever it stands. Texts with other white space
    than single spaces and line breaks, or with the start of a special token, go through the tokenizer whole.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.whole = Tokenizer.from_file(tokenizer_file)
        bytes_of = byte_of_char()
        special = {t.content for t in self.whole.get_added_tokens_decoder().values()}
        ranks = {bytes(map(bytes_of.__getitem__, piece)): i for piece, i in vocabulary.items() if piece not in special}
        self.encode_word = tiktoken.Encoding("words", pat_str=CUTS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.marks = {s[:2] for s in special}
        self.words = Memo(self._word, 400_000)
        self.line_break = len(self.words["\n."]) - len(self.words["."])

    def _word(self, word: str) -> bytes:
        rest = word[1:] if word[:1] == "\n" else word
        if rest.split() != [rest]:
            raise LookupError("the words of this text can't be encoded one by one")
        ids = self.encode_word(word if word[0] == "\n" else " " + word)
        return struct.pack(f"<{len(ids)}I", *ids)  # for so few numbers an array costs more

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if not any(m in text for m in self.marks):
            try:
                return b"".join(map(self.words.__getitem__, ("\n" + text).replace("\n", " \n")[1:].split(" ")))[self.line_break:]
            except LookupError:
                pass
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@cache
def load_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker, with the words that it remembers."""
    return TextEncoder(tokenizer_file)


#: Numbers of a mixture that a task keeps at most, over all windows and queues.
KEPT_NUMBERS = 1 << 20


class Mixture:
    """Where the tokens of each queue go in the packed stream.

    totals: the tokens of each queue. weights: the share of every window that each queue should fill; by
    default its share of all tokens, so that the mixture stays even to the end. Once a queue is empty, the
    others share its part in their own proportions.
    """

    def __init__(self, totals: list[int], weights: list[float] | None, window: int):
        self.totals = np.array(totals, np.int64)
        self.weights = np.array(weights or totals, np.float64)
        if len(self.weights) != len(totals) or (self.weights <= 0).any():
            raise ValueError("every queue needs a weight above zero")
        self.window, self.windows = window, -(-int(self.totals.sum()) // window)
        order = np.argsort(self.totals / self.weights, kind="stable")
        turns, totals, weights = (self.totals / self.weights)[order], self.totals[order], self.weights[order]
        # when a queue runs out, those before it have given all they had, and those after it go on by their weights
        after = np.cumsum(weights[::-1])[::-1] - weights
        self.turns = np.concatenate([[0.0], turns])
        self.filled = np.concatenate([[0.0], np.cumsum(totals) + after * turns])
        self.between = lru_cache(max(4, KEPT_NUMBERS // max(1, len(totals))))(self._between)

    def granted(self, n: int) -> np.ndarray:
        """What each queue has given after n windows."""
        if n >= self.windows:
            return self.totals
        return np.minimum(self.totals, np.floor(self.weights * np.interp(n * self.window, self.filled, self.turns)).astype(np.int64))

    def _between(self, n: int) -> tuple[list[int], list[int], list[int]]:
        """Of window n, by queue: its first and past its last token, and the place of the first in the stream."""
        first, last = self.granted(n), self.granted(n + 1)
        return first.tolist(), last.tolist(), (first.sum() + np.cumsum(last - first) - (last - first)).tolist()

    def _window_before(self, queue: int, token: int) -> int:
        """The window that a queue's token lies in, or one shortly before it."""
        given = np.interp((token + 1) / self.weights[queue], self.turns, self.filled)
        return max(0, min(self.windows - 1, int(given) // self.window - 1))

    def place(self, queue: int, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """(start, end, place in the stream) of the runs that a queue's tokens from start to end fall into."""
        n = self._window_before(queue, start)
        while self.between(n)[0][queue] > start:
            n -= 1
        while start < end:
            first, last, place = (x[queue] for x in self.between(n))
            if last > start:
                yield start, min(end, last), place + start - first
                start = min(end, last)
                n = max(n, self._window_before(queue, start) - 1)
            n += 1


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, weights: dict[str | None, float] | None = None,
                   sequence_tokens: int = SEQUENCE_TOKENS, window_sequences: int = WINDOW_SEQUENCES) -> DataFrame:
    """Pieces of documents in sequences of sequence_tokens tokens; only the last sequence can be shorter.

    Each document's ids end with END_OF_DOCUMENT, so one with a null or empty text is that id alone. A piece
    has its document's doc_id, start and doc_tokens, its ids (little-endian unsigned 32-bit integers) and
    length, and its sequence_id and offset. weights: by source, null included; see Mixture. Needs doc_id,
    text and source; other columns are ignored. The sources are listed on the driver, the documents are not.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        end, part, before = np.uint32(END_OF_DOCUMENT).tobytes(), TaskContext.get().partitionId(), {}
        for batch in batches:
            ids = [encoder.encode(t.as_py() or "") + end for t in batch.column("text")]
            starts = []
            for source, i in zip(batch.column("source").to_pylist(), ids):
                starts.append(before.get(source, 0))
                before[source] = starts[-1] + len(i) // 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array([part] * len(ids), pa.int32()),
                 pa.array(starts, pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "source", "part", "start", "tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    source_docs = docs.select("doc_id", F.col("source").cast("string").alias("source"), "text")
    folder = fresh_work_dir(spark, "token-ids")
    source_docs.mapInArrow(tokenize, f"doc_id {kind}, source string, part int, start long, tokens long, ids binary") \
        .write.option("compression", "zstd").parquet(folder)
    encoded = spark.read.parquet(folder)

    by_part = encoded.groupBy("source", "part").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = materialize(by_part.select(F.col("source").alias("queue"), F.col("part").alias("queue_part"), F.col("tokens").alias("queue_tokens"),
                                       F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("earlier")), "queue-parts")
    totals = {r["queue"]: r["total"] for r in parts.groupBy("queue").agg(F.sum("queue_tokens").alias("total")).collect()}
    queues = sorted(totals, key=lambda s: (s is None, s))
    mixture_of = [totals[q] for q in queues], weights and [weights[q] for q in queues], sequence_tokens * window_sequences

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixture, number = Mixture(*mixture_of), {q: n for n, q in enumerate(queues)}
        for batch in batches:
            rows = []
            for doc_id, source, start, tokens, ids in zip(*(c.to_pylist() for c in batch.columns)):
                for a, b, place in mixture.place(number[source], start, start + tokens):
                    while a < b:
                        size = min(b - a, sequence_tokens - place % sequence_tokens)
                        at = a - start
                        rows.append((doc_id, at, size, ids[4 * at:4 * (at + size)], tokens, place // sequence_tokens,
                                     place % sequence_tokens))
                        a, place = a + size, place + size
            columns = list(zip(*rows)) or [()] * 7
            types = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    placed = encoded.join(parts, F.col("source").eqNullSafe(F.col("queue")) & (F.col("part") == F.col("queue_part")))
    return placed.select("doc_id", "source", (F.col("start") + F.col("earlier")).alias("start"), "tokens", "ids").mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    return with_checksums(pack_documents(read_table(spark, tables_dir, "documents")))


def with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.selectExpr("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "sequence_id", "offset")
