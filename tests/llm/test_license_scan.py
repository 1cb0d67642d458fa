import random
import re

import pytest

from fieldhouse.llm.license_notices import NOTICES
from fieldhouse.llm.license_scan import find_notices, telling_words
from tests.llm.texts import ODD_TEXTS, documents, random_texts


def test_notices_are_found_where_they_stand(spark):
    draw = random.Random(14)
    texts, want = list(ODD_TEXTS), set()
    for n, (license_name, wording) in enumerate(NOTICES * 3):
        before, after = random_texts(2, 100 + n, most=draw.choice([1, 40, 700]))
        texts.append(f"{before}\n{wording.upper() if n % 3 == 0 else wording} {after}")
        want.add((len(texts) - 1, license_name))
    texts += random_texts(20, 15) + ["A license is needed to drive.", "We released the record under the old label."]
    found = {(r["doc_id"], r["license"]): r for r in find_notices(documents(spark, texts)).collect()}
    assert want <= found.keys()
    assert {d for d, _ in found} == {d for d, _ in want}
    assert all(0.8 <= r["containment"] <= 1 for r in found.values())


def test_small_changes_are_accepted_and_large_ones_not(spark):
    words = NOTICES[2][1].split()  # the longest wording
    changed = [*words[:30], "other", *words[31:]]
    half = words[:len(words) // 2]
    found = find_notices(documents(spark, [" ".join(changed), " ".join(half)])).collect()
    assert [(r["doc_id"], r["license"]) for r in found] == [(0, "MIT")]


def test_telling_words_are_in_every_match():
    chosen = set(telling_words(NOTICES))
    for _, wording in NOTICES:
        words = re.findall(r"[^\W_]+", wording.lower())
        shingles = {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
        assert sum(not chosen & set(s) for s in shingles) < 0.8 * len(shingles)


def test_empty_table(spark):
    assert find_notices(documents(spark, [])).count() == 0


def test_versions_and_variants_are_told_apart(spark):
    gnu = "is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; "
    later = "either version {} of the License, or (at your option) any later version."
    bsd = [text for license_name, text in NOTICES if license_name in ("BSD-2-Clause", "BSD-3-Clause") and len(text) > 200]
    cases = [
        ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        ("This work is licensed under the GNU General Public License, version 3.", {"GPL-3.0"}),
        ("This program " + gnu.format("General Public License") + later.format(2), {"GPL-2.0-or-later"}),
        ("This program " + gnu.format("General Public License") + "version 2 of the License.", {"GPL-2.0"}),
        ("This program " + gnu.format("Affero General Public License") + later.format(3), {"AGPL-3.0-or-later"}),
        ("This library " + gnu.format("Lesser General Public License") + later.format(2.1), {"LGPL-2.1-or-later"}),
        ("Use it under the GNU General Public License version 2 or the license of your choice.", {"GPL-2.0"}),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", {"CC-BY-SA-4.0"}),
        ("This book is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License.", {"CC-BY-NC-4.0"}),
        ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that "
         "the above copyright notice and this permission notice appear in all copies.", {"ISC"}),
        ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", {"CC0-1.0"}),
        (bsd[0], {"BSD-2-Clause"}), (bsd[2].replace("the copyright holder", "Some Company Inc."), {"BSD-3-Clause"}),
        ("Released under the MIT License. Data: GNU General Public License, version 2; older data: GNU General Public License, version 3.", {"MIT", "GPL-2.0", "GPL-3.0"}),
        (bsd[0] + " word" * 900 + " " + bsd[2], {"BSD-2-Clause", "BSD-3-Clause"}),
    ]
    found = find_notices(documents(spark, [text for text, _ in cases])).collect()
    for i, (text, want) in enumerate(cases):
        assert {r["license"] for r in found if r["doc_id"] == i} == want, text


def test_tags_links_and_short_mentions_are_found(spark):
    cases = [
        ("// SPDX-License-Identifier: GPL-2.0-only", {"GPL-2.0"}), ("# SPDX-License-Identifier: MIT", {"MIT"}),
        ("/* spdx-license-identifier: LGPL-2.1-or-later */ int x;", {"LGPL-2.1-or-later"}), ("SPDX-License-Identifier: BSD-3-Clause", {"BSD-3-Clause"}),
        ("SPDX-License-Identifier: Unheard-Of-7.0", set()),
        ("Text: https://creativecommons.org/licenses/by-sa/4.0/", {"CC-BY-SA-4.0"}), ("see http://creativecommons.org/licenses/by-nc-nd/3.0/deed.en", {"CC-BY-NC-ND-3.0"}),
        ("https://creativecommons.org/licenses/", set()), ("<a href='https://opensource.org/licenses/MIT'>", {"MIT"}),
        ("This project is MIT licensed.", {"MIT"}), ("The library is licensed under MIT", {"MIT"}), ("This project is not licensed.", set()),
    ]
    found = find_notices(documents(spark, [text for text, _ in cases])).collect()
    for i, (text, want) in enumerate(cases):
        assert {r["license"] for r in found if r["doc_id"] == i} == want, text


def test_matches_equal_those_of_all_windows(spark):
    """Without bands: every window is compared with every notice."""
    draw, vocabulary = random.Random(18), [f"term{i}" for i in range(400)]
    notices = [(f"L{n}", " ".join(draw.sample(vocabulary, n))) for n in (5, 8, 13, 30, 64)]
    texts = []
    for _ in range(120):
        words = draw.choices(vocabulary, k=draw.randint(0, 150))
        for _, wording in draw.sample(notices, 2):
            copy = [w if draw.random() > 0.03 else "changed" for w in wording.split()]
            at = draw.randint(0, len(words))
            words[at:at] = copy
        texts.append(" ".join(words))

    def shingles(words):
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    want = {}
    for doc, text in enumerate(texts):
        words = text.split()
        for name, wording in notices:
            wanted = shingles(wording.split())
            size = next(s for s in (8, 16, 32, 64) if s >= len(wording.split()))
            step = size // 8
            best = max(len(wanted & shingles(words[at:at + size + step])) for at in range(0, max(len(words) - size, 0) + step, step)) / len(wanted)
            if best >= 0.8:
                want[doc, name] = round(best, 9)
    found = find_notices(documents(spark, texts), notices).collect()
    assert {(r["doc_id"], r["license"]): round(r["containment"], 9) for r in found} == want and len(want) > 100


def test_notices_of_unfit_length_are_refused(spark):
    for wording in ("Use it freely.", "word " * 513):
        with pytest.raises(ValueError):
            find_notices(documents(spark, ["any"]), [("Own", wording)])


def test_repeated_rows_count_once(spark):
    docs = documents(spark, ["Released under the MIT License."])
    assert find_notices(docs.union(docs)).count() == 1
