"""The conversations are made up for the tests, faults included."""

import hashlib
import itertools
import random
import re

from fieldhouse.llm.conversation_repair import repair_conversations, repair_report

TURNS = "conv_id long, turn long, role string, text string, fault string, edit int"  # the last two clash with result columns


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        said = re.findall(r"[^\x20\x09-\x0D]", text or "")
        out.append("blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def brute_force(rows):
    """The cheapest edits of a short conversation, from all sequences with up to two new turns at one place."""
    kinds, best = faults(rows), None
    gaps = [["", "I", "II"]] * (len(rows) + 1)
    for edits in itertools.product(*[("D",) if k in ("blank", "duplicate") else "DKR" for k in kinds]):
        for new in itertools.product(*gaps):
            audit = "".join(n + e for n, e in zip(new, (*edits, "")))
            cost = sum({"K": 0, "R": 3, "D": 4, "I": 3}[e] for e in audit)
            cost += sum(3 for e, k in zip(edits, kinds) if k == "truncated" and e != "D")
            if best and (cost, audit) >= best[:2]:
                continue
            size = len(audit) - audit.count("D")
            odd = size % 2
            if size == 1:
                continue
            pattern, lines, at, left = "s" * odd + "ua" * (size // 2), [], 0, iter(rows)
            for edit in audit:
                _, role, text = (None, None, "") if edit == "I" else next(left)
                if edit == "D":
                    continue
                if pattern[at] == "s" and edit != "K" or edit == "K" and (role or "")[:1] != pattern[at]:
                    break
                lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[pattern[at]]}:{text}")
                at += 1
            else:
                best = (cost, audit, lines)
    return best


def expected(rows):
    cost, audit, lines = brute_force(rows)
    kinds, turns = faults(rows), {t for t, _, _ in rows if t is not None}
    initials = [(role or "")[:1] for _, role, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(kinds.count(k) for k in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_short_conversations_equal_brute_force(spark):
    draw = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "usher", "", "Tool", None]
    talks = {}
    for conv in range(300):
        rows = [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice([f"Line {n}.", f"Line {n}?", "Same!", f"cut {n}", " \t", "", None]))
                for n in range(draw.randint(0, 4))]
        talks[conv] = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
    rows = [(conv, *row, "clash", 1) for conv, talk in talks.items() for row in talk]
    draw.shuffle(rows)
    every = spark.createDataFrame([(conv,) for conv in [*talks, *talks]], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, TURNS), every).collect()}
    assert got == {conv: expected(talk) for conv, talk in talks.items()}


def test_long_conversations_stay_whole(spark):
    """Speakers that never change leave two repairs open to the end; alternating ones are settled at once."""
    same = [(1, n, "user", f"Line {n}.", "", 0) for n in range(6000)]
    fair = [(2, n, ("user", "assistant")[n % 2], f"Line {n}.", "", 0) for n in range(6000)]
    edits = repair_conversations(spark.createDataFrame(same + fair, TURNS)).collect()
    for conv, cost in ((1, 9000), (2, 0)):
        own = [e for e in edits if e["conv_id"] == conv]
        assert [e["text"] for e in own if e["edit"] in "KR"] == [f"Line {n}." for n in range(6000)]
        assert [e["role"] for e in own] == ["user", "assistant"] * (len(own) // 2)
        assert sum({"K": 0, "R": 3, "I": 3}[e["edit"]] for e in own) == cost


def test_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert repair_conversations(none).count() == 0
    got = repair_report(none, spark.createDataFrame([(7,), (None,)], "conv_id long")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(i, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest()) for i in (7, None)], key=str)
