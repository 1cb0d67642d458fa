import random
from collections import Counter

import numpy as np

from fieldhouse.llm import repeated_bytes
from fieldhouse.llm.repeated_bytes import BASES, PrefixHashes, cut_repeats, merge_sorted, remove_repeats
from tests.llm.texts import ODD_TEXTS, documents, random_texts

N = repeated_bytes.REPEAT_BYTES


def brute_force(texts, later=False):
    """(kept, bytes, removed, runs) by counting every string of N bytes, or with `later` only those before it."""
    data = [(t or "").encode() for t in texts]
    counts, seen = Counter(d[i:i + N] for d in data for i in range(len(d) - N + 1)), set()
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - N + 1):
            if d[i:i + N] in seen if later else counts[d[i:i + N]] > 1:
                gone[i:i + N] = True
            seen.add(d[i:i + N])
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((kept, len(d), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0])))
    return out


def mixed_texts(seed):
    """Made-up texts with copies, edited copies, shared passages, periodic stretches and overlaps."""
    draw = random.Random(seed)
    texts = random_texts(25, seed, most=250)
    shared = random_texts(3, seed + 1, most=200)
    for _ in range(25):
        text = draw.choice(texts)
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(text) + 1)
            text = text[:at] + draw.choice(["", "x", "é", " new words "]) + text[at + draw.randint(0, 2):]
        texts.append(text)
    for passage in shared:
        texts += [draw.choice(texts)[:300] + passage + draw.choice(texts)[-200:] for _ in range(6)]
    return texts + ["ab" * 150, "ab" * 99 + "a", "abc" * 300, "y" * N, "y" * (N + 1), "z" * N, "q" * (N - 1)]


def test_removed_bytes_equal_brute_force(spark):
    for seed in (1, 2):
        texts = ODD_TEXTS + mixed_texts(seed)
        got = {r["doc_id"]: r for r in remove_repeats(documents(spark, texts)).collect()}
        want = brute_force(texts)
        for i in range(len(texts)):
            assert (bytes(got[i]["kept"]), *tuple(got[i])[2:]) == want[i], (seed, i, got[i]["n_removed"], want[i][1:])


def test_long_texts_are_sampled_in_stretches(spark, monkeypatch):
    passage = random_texts(1, 21, most=3000)[0].ljust(900, "w")
    long_text = "".join(random_texts(900, 22, most=400)) + passage
    assert len(long_text) > repeated_bytes.STRETCH
    texts = [long_text, "before " + passage + " after"]
    got = remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert got[0]["n_removed"] == got[1]["n_removed"] >= len(passage.encode())


def test_suffixes_are_sorted():
    draw = np.random.default_rng(3)
    data = draw.integers(97, 99, 3000).astype(np.uint8)
    data[500:1500] = 97
    suffix = draw.permutation(len(data) - N)
    group = np.sort(draw.integers(0, 5, len(suffix)))
    got, shared = merge_sorted(group, suffix, data, PrefixHashes(data, np.arange(len(data)), BASES[0]))
    for g in range(5):
        own = [data[i:i + N].tobytes() for i in got[group == g]]
        assert own == sorted(data[i:i + N].tobytes() for i in suffix[group == g])
        assert [s == N for s in shared[group == g]][1:] == [a == b for a, b in zip(own, own[1:])]


def test_stage_keeps_columns(spark):
    texts = mixed_texts(5) + [None, ""]
    docs = documents(spark, texts)
    got = cut_repeats(docs)
    assert got.columns == docs.columns
    want = brute_force(texts)
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {
        i: t and w[0].decode("utf-8", "ignore") for i, (t, w) in enumerate(zip(texts, want))}
    assert remove_repeats(documents(spark, [])).count() == 0


def test_anchors_that_many_texts_hold_are_spread(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "HOT_ROWS", 3)
    sort_all = repeated_bytes.repeated_starts

    def sort_few(around, inside, gram, later):
        assert max(Counter(gram.tolist()).values()) <= 3
        return sort_all(around, inside, gram, later)

    monkeypatch.setattr(repeated_bytes, "repeated_starts", sort_few)
    line, passage = (random_texts(1, seed, most=200)[0].ljust(300, "w") for seed in (41, 42))
    own = random_texts(60, 43, words=5000, most=60)
    texts = [a + line[:150] + b for a, b in zip(own[:20], own[20:40])] + [a + passage[:260] + b for a, b in zip(own[40:], own)]
    around = remove_repeats(documents(spark, texts)).collect()
    want = brute_force(texts)
    assert {r["doc_id"]: (bytes(r["kept"]), *tuple(r)[2:]) for r in around} == dict(enumerate(want))
    assert sum(w[2] for w in want) >= 20 * 260


def test_spread_anchors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "HOT_ROWS", 2)
    texts = ODD_TEXTS + mixed_texts(7)
    got = {r["doc_id"]: (bytes(r["kept"]), *tuple(r)[2:]) for r in remove_repeats(documents(spark, texts)).collect()}
    assert got == dict(enumerate(brute_force(texts)))


def test_first_copies_can_stay(spark, monkeypatch):
    texts = mixed_texts(9) + ODD_TEXTS + mixed_texts(9)[:20]
    want = [t and w[0].decode("utf-8", "ignore") for t, w in zip(texts, brute_force(texts, later=True))]
    for hot in (repeated_bytes.HOT_ROWS, 2):
        monkeypatch.setattr(repeated_bytes, "HOT_ROWS", hot)
        got = cut_repeats(documents(spark, texts), keep_first=True).orderBy("doc_id")
        assert [r["text"] for r in got.collect()] == want
