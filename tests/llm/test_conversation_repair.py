"""Conversation repair against a search over all edits; the conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

from strata.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, edits int, position string"  # the last two clash with names used inside


def brute_force(rows):
    """The report of one conversation by plain recursion over its turns and the roles given so far."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
    faults = []
    for i, (_, role, text) in enumerate(rows):
        ending = text.rstrip(" \t\n\x0b\f\r")
        copy = any((role, text) == r[1:] for r in rows[:i])
        faults.append("blank" if not ending else "duplicate" if copy else "truncated" if ending[-1] not in ".!?" else "")

    @lru_cache(maxsize=None)
    def best(i, given, inserted):
        """Cost, edits and roles from turn i on, after the initials `given` (all that matters of them)."""
        ways = [(0, "", ())] if i == len(rows) and given in ("", "a") else []
        step = lambda cost, letter, way, role: (cost + way[0], letter + way[1], ((role, i if letter != "I" else None), *way[2]))
        allowed = {"": "su", "s": "u", "u": "a", "a": "u"}[given]
        if inserted < 3:
            for role in ("user", "assistant"):
                if role[0] in allowed:
                    ways.append(step(2, "I", best(i, role[0], inserted + 1), role))
        if i < len(rows):
            cost, letters, turns = best(i + 1, given, 0)
            ways.append((cost + 3, "D" + letters, turns))
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                if rows[i][1][:1] and rows[i][1][0] in allowed:
                    ways.append(step(extra, "K", best(i + 1, rows[i][1][0], 0), rows[i][1]))
                for role in ("user", "assistant"):
                    if role[0] in allowed:
                        ways.append(step(2 + extra, "R", best(i + 1, role[0], 0), role))
        return min(ways, default=(10**9, "", ()))

    cost, audit, turns = best(0, "", 0)
    numbers = {r[0] for r in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [r[1][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    repaired = "\n".join(f"{role}:{'' if i is None else rows[i][2]}" for role, i in turns)
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256(repaired.encode()).hexdigest())


def made_up_conversations(seed, size):
    rng = random.Random(seed)
    rows = []
    for conv_id in range(size):
        for turn in range(rng.randint(1, 7)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Yes.", "No!", "Why", "é? \n", " \t", "", None, f"{turn}.", f"{turn}.", f"{turn}"])
            rows += [(conv_id, rng.choice([turn, turn, 2 * turn, None]), role, text, 1, "x")] * rng.choice([1, 1, 1, 2])
    return rows


def test_repairs_are_the_cheapest(spark):
    rows = made_up_conversations(1, 400)
    random.Random(2).shuffle(rows)
    got = {r[0]: tuple(r[1:]) for r in conversation_repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    own = {}
    for conv_id, turn, role, text, *_ in rows:
        own.setdefault(conv_id, []).append((turn, role or "", text or ""))
    assert len(got) == len(own) == 400
    for conv_id, turns in own.items():
        assert got[conv_id] == brute_force(turns), turns
    assert all(re.fullmatch("[DIKR]*", r[6]) for r in got.values())


def test_long_conversations_and_none(spark):
    turns = [(7, i, "user" if i % 2 == 0 else "assistant", f"{i}.", 1, "x") for i in range(30_001)] + [(8, 0, "user", "a" * 5_000_000, 1, "x")]
    frame = spark.createDataFrame(turns, SCHEMA)
    got = {r.conv_id: r for r in conversation_repair.repair_report(frame).collect()}
    assert (got[7].cost, got[7].audit) == (2, "K" * 30_001 + "I") and (got[8].cost, got[8].audit) == (3, "D")
    assert conversation_repair.repair_report(frame.limit(0)).count() == 0
