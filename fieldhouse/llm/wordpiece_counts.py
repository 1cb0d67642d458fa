"""Token counts by greedy longest match over a vocabulary, in one pass per word.

The vocabulary is a trie whose nodes carry a failure link and the number of pieces that leaving
the node that way completes. A word's count is the sum of those numbers along its characters, so no
piece is ever built and no character is read twice.
"""

from __future__ import annotations

import json
import os
import re
from collections import deque
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from fieldhouse.llm.common import Memo, map_texts
from fieldhouse.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_WORD = "</w>"
END = 256  # stands for the end of a word beside the 256 byte values
#: Runs of letters, single digits and runs of other marks are words; white space only separates them.
WORDS = re.compile(r"[^\W\d_]+|\d|(?:[^\s\w]|_)+")


def byte_of_char() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones stand for themselves,
    the others are numbered from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class PieceCounter:
    """Counts the pieces of words by greedy longest match from left to right.

    pieces: byte strings, each with whether it may only end a word. A word that the vocabulary can't
    cover counts as one unknown piece.
    """

    def __init__(self, pieces: list[tuple[bytes, bool]]):
        self.children: list[dict[int, int]] = [{}]
        final = {self._add([END]): 0}
        for piece, ends in pieces:
            if piece:
                final[self._add([*piece, END] if ends else [*piece])] = 1
        n = len(self.children)
        self.link, self.popped = [-1] * n, [0] * n
        queue = deque([(0, c, v) for c, v in self.children[0].items()])
        while queue:
            parent, label, node = queue.popleft()
            queue += [(node, c, v) for c, v in self.children[node].items()]
            if node in final:
                self.link[node], self.popped[node] = 0, final[node]
                continue
            at, count = self.link[parent], self.popped[parent]
            while at >= 0 and label not in self.children[at]:
                count += self.popped[at]
                at = self.link[at]
            if at >= 0:
                self.link[node], self.popped[node] = self.children[at][label], count

    def _add(self, labels: list[int]) -> int:
        node = 0
        for label in labels:
            if label not in self.children[node]:
                self.children.append({})
                self.children[node][label] = len(self.children) - 1
            node = self.children[node][label]
        return node

    def count(self, word: str) -> int:
        node = total = 0
        for label in [*word.encode("utf-8", "surrogatepass"), END]:
            while label not in self.children[node]:
                total += self.popped[node]
                node = self.link[node]
                if node < 0:
                    return 1
            node = self.children[node][label]
        while node:
            total += self.popped[node]
            node = self.link[node]
            if node < 0:
                return 1
        return total


@cache
def load_counter(vocabulary_file: str) -> Memo:
    """Counts by word, shared by all tasks of a Python worker, from a counter over the vocabulary of a tokenizer file whose pieces mark word ends with END_OF_WORD."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    bytes_of = byte_of_char()
    plain = [(p.removesuffix(END_OF_WORD), p.endswith(END_OF_WORD)) for p in vocabulary]
    return Memo(PieceCounter([(bytes(map(bytes_of.get, p)), ends) for p, ends in plain if all(c in bytes_of for c in p)]).count)


def count_pieces(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Each document's number of words and of greedy word pieces, lower-cased.

    A null or empty text has none of either. vocabulary_file must be readable on every executor; by
    default it is VOCABULARY_FILE in the folder that TOKENIZER_DIR names there. Columns other than
    doc_id and text are ignored; repeated documents keep a row each.
    """
    def make():
        counts = load_counter(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))

        def measure(text: str | None) -> tuple[int, int]:
            words = WORDS.findall((text or "").lower())
            return len(words), sum(map(counts.__getitem__, words))

        return measure

    return map_texts(docs, make, "n_words long, n_pieces long")


def document_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words and word pieces every document holds, to budget training tokens before encoding."""
    return count_pieces(read_table(spark, tables_dir, "documents"))
