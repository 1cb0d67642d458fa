import random

from fieldhouse.llm import line_runs
from fieldhouse.llm.line_runs import delete_copied_lines
from tests.llm.texts import ODD_TEXTS, documents, random_texts


def brute_force(texts, min_chars):
    """Texts without the lines of later copies, by looking up every run of lines."""
    numbered = [[(i, line) for i, line in enumerate((t or "").split("\n")) if line.strip(" \t\n\v\f\r")] for t in texts]
    gone = [set() for _ in texts]
    size = 1
    while size <= max(map(len, numbered)):
        seen = set()
        for d, lines in enumerate(numbered):
            for at in range(len(lines) - size + 1):
                run = tuple(line for _, line in lines[at:at + size])
                if run in seen and sum(map(len, run)) >= min_chars:
                    gone[d].update(i for i, _ in lines[at:at + size])
                seen.add(run)
        size += 1
    return [t if t is None else "\n".join(line for i, line in enumerate(t.split("\n")) if i not in g) for t, g in zip(texts, gone)]


def test_texts_equal_brute_force(spark):
    draw = random.Random(12)
    lines = [t.replace("\n", " ") for t in random_texts(40, 13, most=14)] + ["", "  ", "-", "a"]
    texts = ODD_TEXTS + ["\n".join(draw.choices(lines, k=draw.randint(1, 12))) for _ in range(60)]
    texts += draw.sample(texts, 10) + ["\n".join(["-", "a"] * 80), "\n".join(["-", "a"] * 80)]
    docs = documents(spark, texts)
    got = delete_copied_lines(docs, 40)
    assert got.columns == docs.columns
    rows = {r["doc_id"]: r["text"] for r in got.collect()}
    want = brute_force(texts, 40)
    for i in range(len(texts)):
        assert rows[i] == want[i], (i, texts[i], rows[i], want[i])


def test_runs_of_three_short_lines_go(spark):
    verse = "the first line of a verse\nits second line\nand the third one"
    got = delete_copied_lines(documents(spark, [f"one\n{verse}\ntwo", f"three\n{verse}\nfour", "its second line"]), 50).orderBy("doc_id")
    assert [r["text"] for r in got.collect()] == [f"one\n{verse}\ntwo", "three\nfour", "its second line"]


def test_empty_table(spark):
    assert delete_copied_lines(documents(spark, [])).count() == 0


def test_every_later_copy_goes_by_default(spark):
    texts = ODD_TEXTS + [t.replace(". ", ".\n") for t in random_texts(40, 17, words=30)] + ["A short line.\nnew", "A short line.\nA short line.\nmore\n\n"]
    rows = {r["doc_id"]: r["text"] for r in delete_copied_lines(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == brute_force(texts, 1)
    assert rows[len(texts) - 1] == "more\n\n"


def test_suffixes_are_sorted_by_ever_longer_prefixes(spark, monkeypatch):
    lengths, ranked = [], line_runs.ranked

    def seen(runs):
        out = ranked(runs)
        if "size" in runs.columns:
            lengths.extend(r["size"] for r in out.select("size").distinct().collect())
        return out

    monkeypatch.setattr(line_runs, "ranked", seen)
    verse = "\n".join(f"line {i} of a verse" for i in range(9))
    got = delete_copied_lines(documents(spark, [f"one\n{verse}", f"{verse}\ntwo"])).orderBy("doc_id")
    assert [r["text"] for r in got.collect()] == [f"one\n{verse}", "two"]
    assert lengths == [2, 4, 8]


def test_documents_delivered_twice(spark):
    verse = "a first line\na second one\na third"
    docs = documents(spark, [verse, f"{verse}\nnew"])
    got = delete_copied_lines(docs.union(docs), 30).orderBy("doc_id")
    assert [r["text"] for r in got.collect()] == [verse, verse, "new", "new"]
