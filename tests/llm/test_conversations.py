"""Conversation repair against plain Python. All turns here are made up for the tests."""

import collections
import hashlib
import random

import numpy as np
import pytest

from marquee.llm.conversations import find_repairs, repair_report, repair_tables, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string, place int"
SPACES = " \t\n\x0b\x0c\r"
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
FILL = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """(cost, edits, repaired turns) by trying every edit, kept apart by the last role so far."""
    def put_in(found):
        for _ in range(3):
            for last, (cost, edits, turns) in list(found.items()):
                role = FILL[last]
                more = (cost + 2, edits + "I", turns + [(("user", "assistant")[role == "a"], "")])
                if role not in found or more[:2] < found[role][:2]:
                    found[role] = more
        return found

    found = put_in({"": (0, "", [])})
    for role, text, fault in rows:
        new = {}
        for last, (cost, edits, turns) in found.items():
            ways = [("D", 3, last, turns)]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role[:1] in NEXT[last]:
                    ways.append(("K", extra, role[:1], turns + [(role, text)]))
                ways.append(("R", 2 + extra, FILL[last], turns + [(("user", "assistant")[FILL[last] == "a"], text)]))
            for edit, more, to, kept in ways:
                way = (cost + more, edits + edit, kept)
                if to not in new or way[:2] < new[to][:2]:
                    new[to] = way
        found = put_in(new)
    return min((found[last] for last in ("", "a") if last in found), key=lambda w: w[:2])


def expected(rows):
    """The report of one conversation's (turn, role, text), which come in order."""
    seen, judged, n = set(), [], collections.Counter()
    for _, role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        body = text.strip(SPACES)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""
        seen.add((role, text))
        n[fault] += 1
        judged.append((role, text, fault))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    cost, edits, repaired = cheapest(judged)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
    return (gaps, n["blank"], n["duplicate"], n["truncated"], illegal, cost, edits, digest), repaired


@pytest.fixture(scope="module")
def conversations():
    """Short and long conversations with missing, repeated, empty, cut and mislabelled turns."""
    r = random.Random(3)
    said = ["Yes.", "No!", "Why?", "well", "", " \t\n", None, "A. \n", "é字.", "long " * 3000 + "end."]
    roles = ["user", "assistant", "system", "tool", "", None, "USER"]
    out = {}
    for i in range(150):
        turns, size = [], r.choice([1, 2, 3, 5, 9, 30])
        for t in range(size):
            role = r.choice(roles) if r.random() < 0.2 else ("user", "assistant")[t % 2]
            text = r.choice(said) if r.random() < 0.4 else f"Line {r.randrange(10 * size)}."
            if r.random() < 0.9:
                turns += [(t + 5 * (t > 6), role, text)] * r.choice([1, 1, 1, 1, 2, 3])
        out[i] = turns
    out[150] = [(None, "user", "Hello."), (3, "assistant", "Hello.")]
    out[151] = [(t, "user", "ok") for t in range(25_000)]  # most rows, all alike
    return out


def test_edits_are_the_cheapest_and_least():
    tables, r = repair_tables(), random.Random(7)
    for size in range(14):
        for _ in range(60):
            rows = [(r.choice(["system", "user", "assistant", "tool"]), "x", r.choice(["", "", "truncated", "blank"])) for _ in range(size)]
            symbols = [8 if f == "blank" else "suat".index(role[0]) + 4 * (f == "truncated") for role, _, f in rows]
            assert tables.repair(np.array(symbols, dtype=int)) == cheapest(rows)[:2]


def test_report_and_turns(spark, conversations):
    rows = [(i, *turn, "x", 1) for i, turns in conversations.items() for turn in turns] + [(None, 1, "user", "Lost.", None, None)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7)
    ids = spark.createDataFrame([(i,) for i in [*conversations, 999, 999, None]], "conv_id bigint")
    got = {r[0]: tuple(r[1:]) for r in repair_report(turns, ids).collect()}
    want = {i: expected(c) for i, c in conversations.items()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert {i: g for i, g in got.items() if g != want[i][0]} == {} and got.keys() == want.keys()
    texts = collections.defaultdict(list)
    for r in sorted(repaired_turns(turns, find_repairs(turns)).collect()):
        texts[r.conv_id].append((r.role, r.text))
    assert all(texts[i] == want[i][1] for i in want)


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(none, none).collect() == []
    assert repaired_turns(none, find_repairs(none)).collect() == []
