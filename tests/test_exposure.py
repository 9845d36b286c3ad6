"""Incomplete answers, substudies and misspelt ids, on small tables made up for the tests."""

from __future__ import annotations

from discreet.operators import quality, risk
from discreet.operators.redact import redact_rare_words


def test_report_without_incomplete_rows(spark):
    rows = [("a", 1, "x", None, None)] * 2 + [("a", 1, "y", None, None), ("b", 1, None, "z", None), ("b", 1, None, "z", None), (None, 1, "x", "z", None)]
    df = spark.createDataFrame(rows, "q1 string, q2 int, s1 string, s2 string, s3 string")
    got = {r["sa"]: r for r in risk.complete_case_report(df, ["q1", "q2"], ["s1", "s2", "s3"]).collect()}
    assert {(r["rows_used"], r["k"]) for r in got.values()} == {(5, 2)}
    # Every column has a class without any value.
    assert [got[s]["l"] for s in ("s1", "s2", "s3")] == [0, 0, 0]
    assert got["s1"]["alpha"] == 2 / 3 and got["s1"]["t"] == 0 and got["s3"]["t"] is None
    empty = risk.complete_case_report(df.where("q1 is null"), ["q1", "q2"], ["s1"]).first()
    assert (empty["rows_used"], empty["k"], empty["l"]) == (0, None, None)


def test_members_of_a_study_hide_in_the_population(spark):
    population = spark.createDataFrame([("p1", 1), ("p2", 1), ("p3", None), ("p4", 2), ("p5", 2)], "id string, age int")
    members = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id string")
    studies = {"one": members("p1", "p1", "p3", "p9", None), "two": members("p4", "p5"), "none": members("p9")}
    got = {r["substudy"]: tuple(r)[1:] for r in risk.substudy_risk(population, "id", ["age"], studies).collect()}
    assert got == {"one": (2, 1, 2, 1, 1.0, 0.75), "two": (2, 0, 0, 0, 0.5, 0.5), "none": (0, 1, 0, 0, None, None)}


def test_ids_are_repaired_only_if_one_person_is_meant(spark):
    table = lambda *ids: spark.createDataFrame([(i,) for i in ids], "participant_id string")
    people = table("sub-A", "sub-B", "SUB-B", "sub-C")
    got = quality.repair_ids({"t": table("sub-A", " sub-a ", " sub-a ", "sub-b", "\tsub-C", "sub-D", None)}, people)
    assert {tuple(r) for r in got.collect()} == {
        ("t", " sub-a ", 2, "sub-A", "repaired"), ("t", "sub-b", 1, None, "ambiguous"),
        ("t", "\tsub-C", 1, "sub-C", "repaired"), ("t", "sub-D", 1, None, "unknown"),
    }


def test_rare_words_are_blanked(spark):
    rows = [
        ("a", "q", "Likes TEA, tea\tand Zoë"), ("b", "q", "likes tea"), ("b", "q", "zoë"), ("b", "r", "likes"),
        (None, "q", "and  likes x1!"), ("c", "q", ""), ("c", "q", " -- "), ("c", "q", " -- "),
    ]
    got = redact_rare_words(spark.createDataFrame(rows, "participant_id string, question string, text string"), 2)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("a", "q", "Likes TEA, tea\t* Zoë", 1), ("b", "q", "likes tea", 0), ("b", "q", "zoë", 0), ("b", "r", "*", 1),
        (None, "q", "*  likes *!", 2), ("c", "q", "", 0), ("c", "q", " -- ", 0), ("c", "q", " -- ", 0),
    ], key=str)
