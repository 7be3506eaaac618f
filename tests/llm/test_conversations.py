"""Conversation repair against a search through all edits. All conversations here are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from cvelens.llm import conversations
from cvelens.llm.edit_trails import Trail, precedes, repair_turns


def _all_edits(turns, longest):
    """Every (cost, letters, roles) that gives a right order, for turns as (role initial, must go, cut off)."""
    found, stack = [], [(0, 0, "", "", ())]
    while stack:
        at, cost, letters, roles, kept = stack.pop()
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, letters, kept))
        if len(letters) < longest:
            stack += [(at, cost + 3, letters + "I", roles + r, (*kept, (r, None))) for r in "ua"]
            if at < len(turns):
                role, gone, cut = turns[at]
                stack.append((at + 1, cost + 4, letters + "D", roles, kept))
                if not gone:
                    stack.append((at + 1, cost + 3 * cut, letters + "K", roles + role, (*kept, (None, at))))
                    stack += [(at + 1, cost + 3 + 3 * cut, letters + "R", roles + r, (*kept, (r, at))) for r in "ua"]
    return found


def _expected(rows):
    """The report and digest of one conversation's (turn, role, text) rows."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " "))
    rows = [(turn, role or " ", " " if text is None else text) for turn, role, text in rows]
    seen, turns, faults = set(), [], [0, 0, 0]
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        checks = [not bare, (role, text) in seen, bool(bare) and bare[-1] not in ".!?"]
        seen.add((role, text))
        if True in checks:
            faults[checks.index(True)] += 1
        turns.append((role[:1] or "x", checks[0] or checks[1], checks[2]))
    cost, letters, kept = min(_all_edits(turns, len(turns) + 2), key=lambda e: e[:2])
    names = {"u": "user", "a": "assistant"}
    lines = [f"{names[r] if r else rows[at][1]}:{'' if at is None else rows[at][2]}" for r, at in kept]
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    return gaps, *faults, illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("part_turns", [1 << 13, 2])
def test_repair_is_the_cheapest_of_all_edits(spark, part_turns):
    rng = random.Random(part_turns)
    words = ["One.", "Two!", "cut off", "", " \n", None, "Three? \t", "a.b", "Süß."]
    rows = []
    for conv_id in [None, *range(60)]:
        for turn in range(rng.randrange(1, 6)):
            for _ in range(1 + (rng.random() < 0.1)):
                role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", None, "assistant"])
                rows.append((conv_id, turn if rng.random() < 0.9 else rng.choice([None, 9]), role, rng.choice(words), "x"))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3)
    found = conversations.with_digests(conversations.repair(spark, table, part_turns), table).collect()
    assert len(found) == 61
    for r in found:
        assert tuple(r)[1:] == _expected([row[1:4] for row in rows if row[0] == r.conv_id]), r.conv_id


def test_long_conversations_are_solved_in_parts(spark):
    rng = random.Random(5)
    rows = [(1, k, rng.choice(["user", "assistant", "system"]), f"{k // 2}{rng.choice('.!  ')}") for k in range(700)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    results = {tuple(conversations.with_digests(conversations.repair(spark, table, n), table).first()) for n in (1 << 13, 64, 7)}
    assert len(results) == 1


def test_empty_tables_and_conversations_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    repaired = conversations.repair(spark, turns)
    assert conversations.with_digests(repaired, turns).count() == 0
    asked = spark.createDataFrame([("a",), ("a",)], "conv_id string")
    assert [tuple(r) for r in conversations.with_digests(repaired, asked).collect()] == [
        ("a", 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())]


def test_trails_compare_like_their_letters(monkeypatch):
    rng = random.Random(3)
    for prime in ((1 << 61) - 1, 7):  # nearly every hash collides in the second run
        monkeypatch.setattr("cvelens.llm.edit_trails._PRIME", prime)
        trails = [Trail("", None)]
        for _ in range(300):
            trails.append(Trail(rng.choice("DIK"), rng.choice(trails[-20:])))
        for a, b in itertools.product(trails[::7], trails[::11]):
            assert precedes(a, b) == (a.letters() < b.letters())
    assert repair_turns("") == (0, "") and repair_turns("s") == (4, "D") and repair_turns("uaUA") == (6, "KKKK")
