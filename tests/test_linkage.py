"""Nearest-value linkage and joint releases against brute force and hand-made cases."""

from __future__ import annotations

import random

import pytest

from discreet.operators import risk
from discreet.operators.linkage import linkage_risk


@pytest.mark.parametrize("parts", [1, 7])
def test_linkage_equals_comparing_all_values(spark, parts):
    rng = random.Random(parts)
    rows = []
    for group, top in (("fine", 400), ("coarse", 8), ("none", 0)):
        for _ in range(300):
            x = float(rng.randrange(top)) / 2 if top and rng.random() < 0.9 else None
            ways = {"as is": x, "shift": x and x + rng.choice([0.25, -0.75, 40.0, -500.0]), "round": x and 10.0 * round(x / 10)}
            rows += [(group, method, x, v) for method, v in ways.items()]
    expected = {}
    for group, method in {r[:2] for r in rows}:
        originals = [x for g, m, x, _ in rows if (g, m) == (group, "as is") and x is not None]
        if method != "as is" and len(set(originals)) <= 25:
            continue
        hits = 0.0
        for x, v in [(x, v) for g, m, x, v in rows if (g, m) == (group, method) and x is not None]:
            least = min(abs(o - v) for o in originals)
            hits += (abs(x - v) == least) / sum(abs(o - v) == least for o in originals)
        expected[group, method] = (len(originals), pytest.approx(hits), pytest.approx(hits / len(originals)) if originals else None)
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = spark.createDataFrame(rows, "rating string, method string, original double, value double")
        got = {tuple(r)[:2]: tuple(r)[2:] for r in linkage_risk(table, "rating", "method", "as is", 25).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == expected


def test_linkage_of_shared_and_missing_values_needs_no_join_of_rows(spark):
    xs = [float(x) for x in range(60)]
    rows = [("r", "as is", x, x) for x in xs] + [("r", "same", x, 30.0) for x in xs] + [("r", "hidden", x, None) for x in xs]
    rows += [("r", "between", x, 30.5) for x in xs] + [(None, "as is", 1.0, 1.0), ("empty", "as is", None, None)]
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        table = spark.createDataFrame(rows * 2, "rating string, method string, original double, value double")
        risks = linkage_risk(table, "rating", "method", "as is", 25)
        got = {tuple(r)[:2]: tuple(r)[2:4] for r in risks.collect()}
        plan = risks._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == {
        ("r", "as is"): (120, 60.0), ("r", "same"): (120, 1.0), ("r", "hidden"): (120, 0.0), ("r", "between"): (120, 1.0),
        (None, "as is"): (2, 0.0), ("empty", "as is"): (0, 0.0),
    }
    assert "SortMergeJoin" not in plan


def test_joint_classes_of_two_releases(spark):
    a = spark.createDataFrame([(i, "x" if i < 4 else None) for i in range(8)], "id int, u string")
    b = spark.createDataFrame([(i, "*" if i % 4 else "1") for i in range(1, 10)], "id int, v string")
    # Joint classes: ids 1-3, id 4, ids 5-7.
    assert tuple(risk.joint_risk(a, b, "id", ["u"], ["v"], 3).first()) == (7, 3, 1, 1, 1)
    assert tuple(risk.joint_risk(a, b.limit(0), "id", ["u"], ["v"], 3).first()) == (0, 0, None, 0, 0)


def test_row_risk_laws(spark):
    rng = random.Random(2)
    people = [(i, *(rng.choice([None, 0, 0, 1, 2]) for _ in range(3))) for i in range(60)]
    got = {r["id"]: r for r in risk.row_risk(spark.createDataFrame(people, "id int, a int, b int, c int"), "id", ["a", "b", "c"]).collect()}
    assert sum(r["risk"] for r in got.values()) == pytest.approx(len({p[1:] for p in people}))
    for i, *own in people:
        sizes = [sum(all(p[1 + j] == own[j] for j in range(3) if j != out) for p in people) for out in range(3)]
        most, r = max(sizes), got[i]
        assert (r["class_size"], r["size_without"]) == (sum(list(p[1:]) == own for p in people), most)
        assert r["revealing_qi"] == (None if most == r["class_size"] else "abc"[sizes.index(most)])
