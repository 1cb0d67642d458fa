import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from fieldhouse.llm.simhash import BLOCKS, anchors, components, fingerprint, first_of_each, link_at_anchors, near_duplicates, spread_to_anchors
from tests.llm.texts import ODD_TEXTS, documents, random_texts


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(fps, max_bits=4):
    """The smallest member of each one's group, by comparing all pairs."""
    root = {f: f for f in fps}

    def find(f):
        while root[f] != f:
            f = root[f]
        return f

    for a in fps:
        for b in fps:
            if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= max_bits:
                a_root, b_root = find(a), find(b)
                root[max(a_root, b_root)] = min(a_root, b_root)
    return {f: find(f) for f in fps}


def test_fingerprints_equal_their_definition():
    for text in ODD_TEXTS + random_texts(60, 7, most=900):
        assert fingerprint(text)[0] % (1 << 64) == plain_fingerprint(text), repr(text)[:60]


def test_neighbours_share_a_home_anchor():
    draw = np.random.default_rng(8)
    for block in BLOCKS:
        values = draw.integers(0, 1 << block.bits, 300)
        moved = values ^ (1 << draw.integers(0, block.bits, 300)) if block.threshold else values
        assert (anchors(moved, block) == anchors(values, block)[:, :1]).any(axis=1).all()


def test_links_connect_the_same_groups_as_all_pairs(spark):
    draw = random.Random(9)
    fps = set()
    for _ in range(60):
        fp = draw.getrandbits(64)
        for _ in range(draw.choice([1, 2, 30])):  # chains and clusters of near fingerprints
            fps.add(fp - (fp >> 63 << 64))
            for _ in range(draw.randint(1, 5)):
                fp ^= 1 << draw.randrange(64)
    df = spark.createDataFrame([(f,) for f in fps], "fp long")
    found = {r["node"]: r["root"] for r in components(link_at_anchors(spread_to_anchors(df), 4)).collect()}
    want = groups_of(sorted(fps))
    assert {f: found.get(f, f) for f in fps} == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001)], "child long, parent long")
    found = {r["node"]: r["root"] for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 301)}, 1001: 1000}


def test_documents(spark):
    texts = ODD_TEXTS + random_texts(40, 10, most=300)
    texts += [t + " end" for t in texts[-10:]] + texts[-10:]
    docs = documents(spark, texts)
    fps = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    root = groups_of(sorted(set(fps.values())))
    want = {i: min(j for j in fps if root[fps[j]] == root[f]) for i, f in fps.items()}
    rows = near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == want and len(rows) == len(texts)
    kept = first_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(want.values())


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
