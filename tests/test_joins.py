"""Full outer merge of instrument tables and the suppressed-records anti join."""

from __future__ import annotations

from discreet.operators.joins import merge_instruments, suppressed_records


def test_merge_instruments_suffixes_clashes_and_keeps_null_keys_apart(spark):
    a = spark.createDataFrame([("p1", 1, "x"), (None, 2, "y")], "participant_id string, score int, a string")
    b = spark.createDataFrame([("p1", 5), ("p2", 6), (None, 7)], "participant_id string, score int")
    out = merge_instruments({"audit": a, "whodas": b})
    assert out.columns == ["participant_id", "score_audit", "a", "score_whodas"]
    rows = sorted(map(tuple, out.collect()), key=str)
    assert rows == sorted(
        [("p1", 1, "x", 5), ("p2", None, None, 6), (None, 2, "y", None), (None, None, None, 7)], key=str
    )


def test_suppressed_records(spark):
    original = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "participant_id string, v int")
    released = spark.createDataFrame([("a", "*")], "participant_id string, v string")
    assert sorted(r["participant_id"] for r in suppressed_records(original, released).collect()) == ["b", "c"]
