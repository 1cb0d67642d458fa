"""Small document tables that the tests make up, with odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, component_id string"

ODD_TEXTS = [
    None, "", " ", "\n", "\n\n\n", "a", "  two  spaces ", "tab\tand\r\nreturn", "word " * 5000, "x" * 20000, "▁ literal ▁▁ marks",
    "ﬁ ½ é é ñ 你好世界 🙂🙂", "end <|endoftext|> mark", "<s> a </s>", "don't we'll 123 4567 __init__ ... !!! ²³", "\x00\x01 control",
    "one line\nanother line\none line\n", " lead", "trail ", "a b c", "a \n b\n \nc", "\nstart", "tail\n", "۱۲۳ ٤ ⅷ", "a\x1cb \x85 c",
]


def documents(spark, texts, sources=("s0",), langs=("en",)):
    """A documents table of the given texts with two extra columns that clash with result columns."""
    rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def random_texts(count: int, seed: int, words: int = 400, most: int = 120) -> list[str]:
    """Random sentences over a small vocabulary."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefghiklmnoprstuvwé", k=draw.randint(1, 9))) for _ in range(words)]
    texts = []
    for _ in range(count):
        text = ""
        for _ in range(draw.randint(1, most)):
            text += draw.choice(vocabulary) + draw.choice([" ", " ", " ", " ", ", ", ". ", ".\n", "  "])
        texts.append(text)
    return texts
