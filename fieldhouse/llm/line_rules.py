"""Line-first cleaning: judge every line by punctuation, navigation and boilerplate rules, then every document.

Lines that fail a rule are removed; a document that loses too many of its words with them is
rejected, because what remains is no longer the text somebody wrote.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from fieldhouse.llm.common import map_texts
from fieldhouse.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
#: Marks that end or join the clauses of prose.
SENTENCE_MARKS = re.compile(r"[.!?;:,…。！？，；：؟।]")
#: Marks between the entries of a menu or breadcrumb line.
MENU_MARKS = re.compile(r"[|›»•·]| > | / ")
#: Phrases of page furniture; a line that holds one and little else is boilerplate.
BOILERPLATE = re.compile(
    r"all rights reserved|privacy policy|cookie policy|uses cookies|terms of (?:use|service)|enable javascript"
    r"|click here|sign up for|subscribe to|follow us on|share this|back to top|skip to content|read more",
    re.IGNORECASE,
)
BOILERPLATE_WORDS = 20
MENU_ENTRY_WORDS = 4
MAX_LOST_PERCENT = 50
MIN_WORDS = 50


def failed_rule(line: str, n_words: int) -> str | None:
    """The rule that a line with words fails, or None.

    navigation: two or more menu marks between entries of at most MENU_ENTRY_WORDS words on average.
    punctuation: no sentence mark at all in a line of over MENU_ENTRY_WORDS words, or more symbols than words.
    boilerplate: a phrase of page furniture in a line of at most BOILERPLATE_WORDS words.
    """
    marks = len(MENU_MARKS.findall(line))
    if marks >= 2 and n_words <= MENU_ENTRY_WORDS * (marks + 1) + marks:
        return "navigation"
    if (n_words > MENU_ENTRY_WORDS and not SENTENCE_MARKS.search(line)) or sum(map(line.count, SYMBOLS)) > n_words:
        return "punctuation"
    if n_words <= BOILERPLATE_WORDS and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def repeated_window_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs twice or more in the list."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = reached = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, reached)
            reached = i + 3
    return covered


def judge_text(text: str | None) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, lines per rule, lost_words, clean_text)."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    seen: set[str] = set()
    failed, kept, repeats, lost = Counter(), [], 0, 0
    for line in text.split("\n"):
        n = len(line.encode("utf-8", "surrogatepass").split())
        if n:
            repeats += line in seen
            seen.add(line)
            if rule := failed_rule(line, n):
                failed[rule] += 1
                lost += n
                continue
        kept.append(line)
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)), repeats,
            repeated_window_words(words), failed["navigation"], failed["punctuation"], failed["boilerplate"], lost,
            "\n".join(kept))


def clean_lines(docs: DataFrame) -> DataFrame:
    """Each document's measurements, its text without the failed lines (clean_text) and what the rules removed.

    A null or empty text counts as no words; repeated documents are judged alike, each on its own row.
    Words are runs of anything but ASCII white space. Columns other than doc_id and text are ignored.
    """
    return map_texts(docs, lambda: judge_text,
                     "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                     "navigation_lines long, punctuation_lines long, boilerplate_lines long, lost_words long, "
                     "clean_text string")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word counts, its verdict by counts alone (base_failed) and by the line rules (kept)."""
    return clean_lines(read_table(spark, tables_dir, "documents")).selectExpr(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > 50 * n_words AS base_failed",
        f"NOT (n_words < {MIN_WORDS} OR 100 * n_repeat_words > 50 * n_words) "
        f"AND 100 * lost_words <= {MAX_LOST_PERCENT} * n_words AS kept",
        "navigation_lines", "punctuation_lines", "boilerplate_lines", "lost_words")
