"""Guesses about people left out of a release; all people are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from discreet.operators import profile
from discreet.operators.inference import guess_left_out

SCHEMA = "id int, ill int, a string, b int, c string"


def test_guesses_come_from_released_rows_only(spark):
    rng = random.Random(1)

    def person(i):
        ill = rng.choice([0, 1])
        return i, ill, rng.choice("xy" if ill else "yz"), rng.choice([ill, ill, 1 - ill, None]), "*"

    people = [person(i) for i in range(600)]
    released = spark.createDataFrame(people[:400], SCHEMA)
    left_out = spark.createDataFrame([*people[400:], (600, 1, None, None, "q"), (601, None, "x", 1, "q")], SCHEMA)
    got = {r["id"]: r for r in guess_left_out(released, left_out, "id", "ill").collect()}
    assert set(got) == set(range(400, 601)) and all(0 <= r["probability"] <= 1 for r in got.values())
    sides = [[r["probability"] for r in got.values() if r["actual"] == v] for v in (0, 1)]
    right = sum((p > q) + (p == q) / 2 for p in sides[1] for q in sides[0])
    assert right > 0.8 * len(sides[0]) * len(sides[1])
    # Other answers of those left out, and fewer of them, change no guess.
    turned = left_out.where("id % 2 = 0 and ill is not null").withColumn("ill", 1 - F.col("ill"))
    for r in guess_left_out(released, turned, "id", "ill").collect():
        assert (r["actual"], r["probability"]) == (1 - got[r["id"]]["actual"], got[r["id"]]["probability"])


def test_values_of_one_column_are_ranked_by_many_tasks(spark):
    rows = spark.range(5000).selectExpr("id k", "concat('v', (id * 7) % 3000) v", "if(id > 9, 'late', null) w")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mapping = profile.label_encode_mapping(rows, ["v", "w"], ["k"])
        got = {(r["column_name"], r["value"]): r["code"] for r in mapping.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want, nulls = {}, {("w", None): 0, ("w", "late"): 1}
    for k in range(5000):
        want.setdefault(("v", f"v{k * 7 % 3000}"), len(want))
    assert got == want | nulls
