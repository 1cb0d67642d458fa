"""SentencePiece encoding and decoding for merge-type (BPE) models, by backtracking.

A text has exactly one encoding in which every pair of neighbouring pieces, merged anew from
characters, comes out as that same pair. The encoder walks through a word taking the longest piece
that an Aho-Corasick automaton finds at each position, checks it against the piece before, and on
a dead end goes back and takes a shorter one, remembering dead positions in a bit field.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fieldhouse.llm.common import Memo, map_texts
from fieldhouse.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: A line break, a word with the spaces before it, or spaces alone: pieces never reach across these.
SEGMENTS = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")


def _mark_each_byte(error: UnicodeError):
    return "�" * (error.end - error.start), error.end


codecs.register_error("mark_each_byte", _mark_each_byte)


class PieceCodec:
    """Encodes to and decodes from the ids of a SentencePiece BPE model with byte fallback.

    The model must keep text as it is (no normalisation), put a space before the text, and have no
    piece that joins a line break or a later space to other characters; others are refused.
    """

    def __init__(self, model_file: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        self.bos, self.eos = model.bos_id(), model.eos_id()
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        chars = {c for piece in self.ids for c in piece}
        if (model.normalize("a  ﬁ") != f"{SPACE}a{SPACE}{SPACE}ﬁ" or len(self.byte_ids) != 256 or not chars <= self.ids.keys()
                or any("\n" in p or SPACE in p[1:] and p.strip(SPACE) for p in self.ids)):
            raise ValueError(f"{model_file}: only BPE models with byte fallback that keep text as it is are supported")
        self.surface = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            self.surface[i] = bytes([byte])
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.fits = Memo(lambda pair: self.merge(pair[0] + pair[1]) == [*pair], 200_000)
        self.words = Memo(self._word)
        self.segments = Memo(self._segment, 50_000)

    def merge(self, text: str) -> list[str]:
        """Pieces of a text by merging neighbours in order of score, leftmost first among equals."""
        parts: list[str | None] = list(text)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(i: int, j: int) -> None:
            joined = parts[i] + parts[j]
            if joined in self.scores:
                heapq.heappush(queue, (-self.scores[joined], i, j, joined))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, i, j, joined = heapq.heappop(queue)
            if parts[i] is None or parts[j] is None or after[i] != j or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j], after[i] = joined, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
                offer(i, after[i])
            if before[i] >= 0:
                offer(before[i], i)
        return [p for p in parts if p is not None]

    def backtrack(self, text: str) -> list[str]:
        """Pieces of a text whose every character is a piece, by longest matches and going back."""
        starts: list[list[int]] = [[] for _ in text]
        for end, size in self.automaton.iter(text):
            starts[end - size + 1].append(size)
        pieces: list[str] = []
        taken: list[int] = []
        at, choice, dead = 0, len(starts[0]) - 1, 0
        while at < len(text):
            while choice >= 0:
                piece = text[at:at + starts[at][choice]]
                if not dead >> (at + len(piece)) & 1 and (not pieces or self.fits[pieces[-1], piece]):
                    break
                choice -= 1
            if choice >= 0:
                pieces.append(piece)
                taken.append(choice)
                at += len(piece)
                choice = len(starts[at]) - 1 if at < len(text) else 0
            else:
                dead |= 1 << at
                at -= len(pieces.pop())
                choice = taken.pop() - 1
        return pieces

    def _segment(self, text: str) -> bytes:
        """Ids, as little-endian unsigned 32-bit integers, of a text that SEGMENTS doesn't cut."""
        out: list[int] = []
        run = ""
        for c in [*text, None]:
            if c in self.ids:
                run += c
                continue
            if run:  # pieces of spaces share one score, so that runs of them are merged directly
                pieces = self.merge(run) if run.startswith(SPACE * 2) else self.backtrack(run)
                out += [self.ids[p] for p in pieces]
                run = ""
            if c is not None:
                out += [self.byte_ids[b] for b in c.encode("utf-8", "surrogatepass")]
        return np.array(out, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of what stands between two spaces, with the first of them unless a line break replaces it."""
        if not word or SPACE in word:
            raise LookupError("the words of this text can't be encoded one by one")
        if word[0] == "\n":
            return self._segment("\n") + (self._segment(word[1:]) if len(word) > 1 else b"")
        return self._segment(SPACE + word)

    def encode(self, text: str) -> bytes:
        """All ids of a text, with begin and end, as little-endian unsigned 32-bit integers."""
        try:
            body = b"".join(map(self.words.__getitem__, (" " + text).replace("\n", " \n").split(" ")[1:])) if text else b""
        except LookupError:  # several spaces in a row
            body = b"".join(map(self.segments.__getitem__, SEGMENTS.findall(SPACE + text.replace(" ", SPACE))))
        return np.uint32(self.bos).tobytes() + body + np.uint32(self.eos).tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids: the space put before the text goes, broken byte sequences become U+FFFD."""
        found = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return found.removeprefix(b" ").decode("utf-8", "mark_each_byte")


@cache
def load_codec(model_file: str) -> PieceCodec:
    """One codec for all tasks of a Python worker, with the words that it remembers."""
    return PieceCodec(model_file)


def encode_texts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Each document's ids (little-endian unsigned 32-bit integers) and the text they decode to.

    A null text counts as empty: begin and end ids alone. model_file must be readable on every
    executor; by default it is MODEL_FILE in the folder that TOKENIZER_DIR names there. Columns other
    than doc_id and text are ignored; repeated documents keep a row each.
    """
    def make():
        codec = load_codec(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))

        def code(text: str | None) -> tuple[bytes, str]:
            ids = codec.encode(text or "")
            return ids, codec.decode(ids)

        return code

    return map_texts(docs, make, "ids binary, decoded string")


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text decoded from them."""
    return encode_texts(read_table(spark, tables_dir, "documents")).selectExpr(
        "doc_id", "CAST(octet_length(ids) / 4 AS BIGINT) AS n_tokens", "sha2(ids, 256) AS ids_sha256",
        "sha2(CAST(decoded AS BINARY), 256) AS decoded_sha256")
