"""Conversation repair against a search through all repairs, on made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from discreet.llm import dialogues

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\v\f\r"


def best_repair(turns: list[tuple[str, str]], faults: list[str]) -> tuple[int, str, str]:
    """Cost, audit and repaired text; keeps the best way to every state, turn by turn."""
    best = {"": (0, "", ())}

    def better(into, state, way):
        if state not in into or way[:2] < into[state][:2]:
            into[state] = way

    def with_inserts(ways):
        for _ in range(3):
            for state, (cost, audit, text) in list(ways.items()):
                role = NEXT[state]
                better(ways, role, (cost + 5, audit + "I", (*text, f"{NAMES[role]}:")))
        return ways

    for (role, text), fault in zip(turns, faults, strict=True):
        after = {}
        for state, (cost, audit, done) in with_inserts(best).items():
            better(after, state, (cost + 2, audit + "D", done))
            if fault in ("blank", "duplicate"):
                continue
            more, due = 5 * (fault == "truncated"), NEXT[state]
            if role[:1] == due or (role[:1] == "s" and state == ""):
                better(after, role[:1], (cost + more, audit + "K", (*done, f"{role}:{text}")))
            better(after, due, (cost + 1 + more, audit + "R", (*done, f"{NAMES[due]}:{text}")))
        best = after
    ends = with_inserts(best)
    cost, audit, done = min(ends[s] for s in ("", "a") if s in ends)
    return cost, audit, "\n".join(done)


def expected(turns: list[tuple[int | None, str | None, str | None]]) -> tuple:
    blank = lambda x: " " if x is None else x
    ordered = sorted(((n is not None, n or 0, blank(r), blank(t)) for n, r, t in turns))
    said, faults, seen = [(r, t) for *_, r, t in ordered], [], set()
    for role, text in said:
        full = text.rstrip(SPACE)
        faults.append("blank" if not full else "duplicate" if (role, text) in seen else "" if full[-1] in ".!?" else "truncated")
        seen.add((role, text))
    numbers = {n for n, *_ in turns if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
    cost, audit, text = best_repair(said, faults)
    counts = tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
    return gaps, *counts, illegal, cost, audit, text


@pytest.fixture(scope="module")
def conversations() -> dict[int | None, list]:
    """Made-up conversations of all kinds, two of them longer than the pieces that are solved at a time."""
    rng = random.Random(4)
    roles = ["user", "assistant"] * 6 + ["system", None, "tool", ""]
    texts = ["Yes.", "No!", "cut off", "  ", "", None, "Why?\n", "é."] + [f"Line {i}." for i in range(30)]
    out: dict[int | None, list] = {None: [(0, "user", "Hi."), (1, "assistant", "Hi.")]}
    for i in range(300):
        n = rng.choice([1, 2, 3, 5, 8]) if i > 5 else 90
        sound = [(t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(n)]
        odd = lambda t: (rng.choice([t, t, t, None, t + 1]), rng.choice(roles), rng.choice(texts))
        out[i] = [odd(t[0]) if rng.random() < 0.4 else t for t in sound for _ in range(rng.choice([1, 1, 1, 1, 2]))]
    return out


def test_repairs_are_the_cheapest_and_first(spark, conversations):
    rows = [(c, *t, 7, "x") for c, turns in conversations.items() for t in turns]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, cost int, same string").repartition(5)
    plans = dialogues.plan_repairs(turns).cache()
    got = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    want = {c: expected(t) for c, t in conversations.items()}
    assert got == {c: w[:-1] for c, w in want.items()}
    digests = {r["conv_id"]: r["repaired_sha256"] for r in dialogues.apply_repairs(turns, plans, digests=True).collect()}
    assert digests == {c: hashlib.sha256(w[-1].encode()).hexdigest() for c, w in want.items()}
    said: dict = {c: [] for c in want}
    for r in dialogues.apply_repairs(turns, plans).orderBy("conv_id", "n").collect():
        said[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    assert {c: "\n".join(lines) for c, lines in said.items()} == {c: w[-1] for c, w in want.items()}


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plans = dialogues.plan_repairs(none)
    assert plans.count() == dialogues.apply_repairs(none, plans).count() == 0
