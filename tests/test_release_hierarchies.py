"""k-anonymization through multi-level hierarchies against the search done by hand in Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from discreet.operators import anonymize as an
from discreet.plans import release
from discreet.operators.anonymize import Constraint
from discreet.plans.assess import k_anonymize, l_diversify

LINES = [("AGE", str(a), level, label) for a in range(30) for level, label in enumerate((str(a), f"{a // 5}, of six", f"{a // 15}", "*"))]


def search(people, k, pct, l=1):
    """Levels, released and suppressed ids of the greedy search."""
    labels = {v: [] for v in range(30)}
    for _, v, _, label in LINES:
        labels[int(v)].append(label)
    text = lambda v: None if v is None else str(v)
    show = (
        lambda v, n: text(v) if n == 0 else labels[v][n] if v in labels else "*",
        lambda v, n: text(v) if n == 0 else "*",
    )
    levels, tops = [0, 0], [3, 1]
    while True:
        states = [tuple(show[j](p[1 + j], levels[j]) for j in range(2)) for p in people]
        sizes, kinds = Counter(states), Counter(s for s, _ in {(s, p[3]) for s, p in zip(states, people)})
        fails = {s for s in sizes if sizes[s] < k or kinds[s] < l}
        if 100 * sum(sizes[s] for s in fails) <= pct * len(people) and len(fails) < len(sizes):
            break
        distinct = [(len({s[j] for s in states}), -j) for j in range(2) if levels[j] < tops[j]]
        levels[-max(distinct)[1]] += 1
    return levels, {(p[0], *s, p[3]) for s, p in zip(states, people) if s not in fails}, {p for s, p in zip(states, people) if s in fails}


@pytest.mark.parametrize(("k", "pct", "l"), [(2, 50, 1), (5, 10, 1), (5, 0, 1), (4, 20, 2)])
def test_search_through_levels(spark, k, pct, l):
    rng = random.Random(k)
    people = [(i, rng.choice([None, 40, *range(30)]), rng.choice([0, 1, 1, 2, None]), rng.choice("xxxy")) for i in range(120)]
    df = spark.createDataFrame(people, "id int, age int, sex int, illness string")
    hierarchy = spark.createDataFrame(LINES, "attribute string, value string, level int, label string")
    names = {"hierarchy": hierarchy, "attributes": {"age": "AGE"}}
    if l > 1:
        got = l_diversify(df, [], ["age", "sex"], "illness", k, l, pct, **names)
    else:
        got = k_anonymize(df, [], ["age", "sex"], Constraint(k, pct), **names)
    levels, released, suppressed = search(people, k, pct, l)
    assert list(got.levels.values()) == levels
    assert {tuple(r) for r in got.release.collect()} == released
    assert {tuple(r) for r in got.suppressed.collect()} == suppressed


def test_utility_of_a_release(spark):
    table = lambda *sizes: spark.createDataFrame([(c, None) for c, n in enumerate(sizes) for _ in range(n)], "a int, b string")
    got = an.release_utility(table(4, 2, 1), table(4, 2), ["a", "b"], 2).first()
    assert tuple(got) == (16 + 4 + 1 * 7, 6 / (2 * 2))
    assert tuple(an.release_utility(table(3), table(), ["a", "b"], 2).first()) == (9, None)


def test_utility_report_keeps_its_laws(spark, sf001):
    rows = release.release_utility_report(spark, sf001).collect()
    assert len(rows) == len({(r["release"], r["qi"]) for r in rows}) and len(rows) % 6 == 0
    assert all(0 <= r["height"] <= r["top_level"] and r["avg_class_size"] >= 1 for r in rows)
    audit = release.release_information_loss(spark, sf001).collect()
    raised = {r["qi"] for r in rows if r["release"] == "screening_k_anonymize_release" and r["height"]}
    assert raised == {r["qi"] for r in audit if r["star_pct"] == 100}
