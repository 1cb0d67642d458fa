import random

from fieldhouse.llm.wordpiece_counts import PieceCounter, count_pieces
from tests.llm.texts import ODD_TEXTS, documents


def longest_match(word: bytes, pieces: set) -> int:
    """Greedy longest match written out, END being the end of the word."""
    at = count = 0
    while at < len(word):
        for end in range(len(word), at, -1):
            if end == len(word) and (word[at:end], True) in pieces or (word[at:end], False) in pieces:
                break
        else:
            return 1
        at, count = end, count + 1
    return count


def test_counts_equal_greedy_longest_match():
    draw = random.Random(5)
    for _ in range(60):
        pieces = {(bytes(draw.choices(b"abc", k=draw.randint(1, 5))), draw.random() < 0.4) for _ in range(draw.randint(1, 25))}
        counter = PieceCounter(sorted(pieces))
        for _ in range(200):
            word = "".join(draw.choices("abc", k=draw.randint(1, 12)))
            assert counter.count(word) == longest_match(word.encode(), pieces), (word, pieces)


def test_odd_texts_and_clashing_columns(spark):
    rows = {r["doc_id"]: r for r in count_pieces(documents(spark, ODD_TEXTS)).collect()}
    assert rows[0][1:] == rows[1][1:] == rows[3][1:] == (0, 0)
    assert rows[5][1:] == (1, 1)
    assert rows[8]["n_words"] == rows[8]["n_pieces"] == 5000
    assert count_pieces(documents(spark, [])).count() == 0
