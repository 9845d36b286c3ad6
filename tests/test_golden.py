"""Edge cases with known answers: bin edges, recodes, sentinels and a
hand-computed risk table."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from discreet.functions import round_half_even_ratio, uniform_from_text
from discreet.operators import clean, mask, profile, risk
from discreet.plans import instruments as ins

T0 = datetime.datetime(2020, 1, 1)


def _items(spark, prefix, n, rows, dtype="int"):
    cols = [f"{prefix}{i}" for i in range(1, n + 1)]
    schema = "participant_id string, " + ", ".join(f"{c} {dtype}" for c in cols) + ", submitted_at timestamp"
    data = [(f"p{i}", *r, T0) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schema)


def _by_id(df, col):
    return {r["participant_id"]: r[col] for r in df.collect()}


def test_sparse_columns_drop_strictly_over_70_percent(spark):
    df = spark.createDataFrame(
        [(i, None if i < 7 else 1, None if i < 8 else 1) for i in range(10)], "participant_id int, a int, b int"
    )
    assert clean.sparse_columns(df, 70.0, exclude=["participant_id"]) == ["b"]


def test_kind_threshold(spark):
    df = spark.createDataFrame([(i, i) for i in range(26)], "a int, b int").withColumn(
        "a", F.when(F.col("a") < 25, F.col("a")).otherwise(0)
    )
    kinds = {r["column_name"]: r["kind"] for r in profile.classify_columns(df).collect()}
    assert kinds == {"a": "Categorical", "b": "Continuous"}


def test_label_encoding_by_first_appearance(spark):
    df = spark.createDataFrame([(1, "b"), (2, None), (3, "a"), (4, "b")], "k int, v string")
    codes = {r["value"]: r["code"] for r in profile.label_encode_mapping(df, ["v"], ["k"]).collect()}
    assert codes == {"b": 0, None: 1, "a": 2}


def test_audit_categories(spark):
    totals = [0, 7, 8, 14, 15, -999]
    rows = [[t] + [0] * 9 for t in totals] + [[None] * 10]
    got = _by_id(ins.score_audit(_items(spark, "audit_q", 10, rows)), "Audit_Category")
    assert [got[f"p{i}"] for i in range(7)] == [0, 0, 1, 1, 3, 3, 0]


def test_family_history_recode(spark):
    df = spark.createDataFrame(
        [(f"p{i}", v, T0) for i, v in enumerate([0, 5, 6, 7, -999])],
        "participant_id string, nimh_rv_clinhx_07 int, submitted_at timestamp",
    )
    got = _by_id(ins.prepare_health_history(df, []), "nimh_rv_clinhx_07")
    assert [got[f"p{i}"] for i in range(5)] == [1, 1, 0, 7, None]


def test_symptom_flags(spark):
    cols = list(ins.DSM5_ITEMS.values()) + [ins.SMOKING_ITEM]
    base = dict.fromkeys(cols, 0)
    cases = [
        {**base, "dsm5_1_bl": 1, "dsm5_2_bl": 1},
        {**base, "dsm5_1_bl": None, "dsm5_2_bl": 2},
        {**base, "dsm5_1_bl": None, "dsm5_2_bl": None, "dsm5_12_bl": 0, "dsm5_13_bl": 1},
    ]
    schema = "participant_id string, " + ", ".join(f"{c} int" for c in cols) + ", submitted_at timestamp"
    df = spark.createDataFrame([(f"p{i}", *[c[k] for k in cols], T0) for i, c in enumerate(cases)], schema)
    out = {r["participant_id"]: r for r in ins.score_dsm5(df).collect()}
    assert [out[f"p{i}"]["depressive_indication"] for i in range(3)] == [0, 1, 0]
    assert out["p2"]["psychosis_indication"] == 1


def test_health_rating_bands(spark):
    values = [-1.0, 29.9, 30.0, 60.0, 100.0, 101.0, -999.0, float("nan")]
    rows = [[v, v, v] for v in values]
    df = spark.createDataFrame(
        [(f"p{i}", *r, T0) for i, r in enumerate(rows)],
        "participant_id string, MEDICAL_HEALTH double, MENTAL_HEALTH double, OVERALL_HEALTH double, submitted_at timestamp",
    )
    got = _by_id(ins.band_health_rating(df), "OVERALL_HEALTH")
    assert [got[f"p{i}"] for i in range(8)] == ["poor", "poor", "fair", "good", "good", None, None, None]


def test_whodas_bands(spark):
    totals = [5, 6, 17, 18, 30, 42, 47, 48]
    rows = []
    for t in totals:
        items = [min(4, max(0, t - 4 * i)) for i in range(12)]
        rows.append(items + [0, 0, 0])
    rows.append([None] * 12 + [0, 0, 0])
    schema_cols = [f"who_s{i}" for i in range(1, 13)] + ["who_h1", "who_h2", "who_h3"]
    df = spark.createDataFrame(
        [(f"p{i}", *r, T0) for i, r in enumerate(rows)],
        "participant_id string, " + ", ".join(f"{c} int" for c in schema_cols) + ", submitted_at timestamp",
    )
    got = _by_id(ins.score_whodas(df), "whodas_avg_score")
    expected = ["none", "mild", "mild", "moderate", "severe", "extreme", "extreme", None, "none"]
    assert [got[f"p{i}"] for i in range(9)] == expected


def _demo(spark, rows):
    return spark.createDataFrame(
        [(f"p{i}", *r, T0) for i, r in enumerate(rows)],
        "participant_id string, AGE int, GENDER int, RACE_1 int, EDUCATION int, MARITAL_STATUS int, "
        "EMPLOYMENT int, LANGUAGE string, OTHER_LANGUAGE string, HOUSEHOLD_SIZE int, submitted_at timestamp",
    )


def test_age_bins_and_recodes(spark):
    rows = [(a, 1, 7, 2, 3, 4, "english", None, 1) for a in (-1, 19, 20, 79, 80, -999)]
    out = {r["participant_id"]: r for r in ins.generalize_demographics(_demo(spark, rows)).collect()}
    assert [out[f"p{i}"]["AGE"] for i in range(6)] == [None, "< 20", "20-40", "60-80", "> 80", None]
    assert out["p0"]["RACE_1"] == 6
    assert out["p0"]["EDUCATION"] == "higher education"
    assert out["p0"]["MARITAL_STATUS"] == "single"
    assert out["p0"]["EMPLOYMENT"] == "unemployed"


def test_bilingual_flag(spark):
    pairs = [
        (" Englush ", None),
        ("english", "no other"),
        ("english", "-999"),
        ("\tEnglish\t", "n/a"),
        ("english and french", None),
        ("english", "norwegian"),
        ("spanish", None),
        (None, None),
        ("english,", None),
        ("the english as she is spoken", None),
        ("-999", None),
    ]
    rows = [(30, 1, 1, 1, 1, 1, lang, other, 1) for lang, other in pairs]
    got = _by_id(ins.derive_bilingual(_demo(spark, rows)), "BILINGUAL")
    assert [got[f"p{i}"] for i in range(len(pairs))] == [0, 0, 0, 1, 1, 1, 1, 1, 1, 0, 1]


def test_round_to_power_half_even(spark):
    df = spark.createDataFrame([(25.0,), (35.0,), (-25.0,), (None,), (29.9,)], "x double")
    got = [r["x"] for r in mask.round_to_power(df, "x", 1).collect()]
    assert got == [20.0, 40.0, -20.0, None, 30.0]


def test_merge_edges(spark):
    df = spark.createDataFrame([("a",), ("b",), ("d",), ("e",)], "c string")
    recipe = mask.MaskingRecipe(df, key="c")
    recipe.combine("c", ["a", "b"], "ab").combine("c", ["ab", "d"], "abd")
    edges = {tuple(r) for r in mask.hierarchy_edges(recipe.apply(), "c", recipe.history("c")).collect()}
    assert edges == {("c", "ab"), ("ab", "a"), ("ab", "b"), ("c", "abd"), ("abd", "ab"), ("abd", "d"), ("c", "e")}


def test_uniform_from_text_value(spark):
    got = spark.range(1).select(uniform_from_text(F.lit("42|7")).alias("u")).first()["u"]
    assert got == pytest.approx(0.464353264562286, abs=1e-15)


def test_half_even_ratio(spark):
    df = spark.createDataFrame([(3, 20), (1, 4), (897 * 2 + 1, 2), (5, 0), (-3, 20)], "d long, c long")
    got = [r[0] for r in df.select(round_half_even_ratio("d", "c", 1)).collect()]
    assert got == [0.2, 0.2, 897.5, None, -0.2]


GOLDEN = [
    ("20-40", "F", "a"), ("20-40", "F", "a"), ("20-40", "F", "b"), ("20-40", "F", "c"),
    ("20-40", "M", "a"), ("20-40", "M", "b"),
    ("40-60", "F", "a"), ("40-60", "F", "b"), ("40-60", "F", "b"),
    ("40-60", None, "c"),
]


def test_golden_risk_table_keep(spark):
    df = spark.createDataFrame(GOLDEN, "age string, sex string, dx string")
    shape = risk.distinct_combinations(df, ["age", "sex"]).first()
    assert (shape["rows"], shape["classes"]) == (10, 4)
    assert risk.sample_uniques(df, ["age", "sex"]).first()["uniques"] == 1
    r = risk.disclosure_report(df, ["age", "sex"], ["dx"]).first()
    assert (r["k"], r["l"]) == (1, 1)
    assert r["t"] == pytest.approx(0.8)
    assert r["alpha"] == pytest.approx(1.0)
    assert r["entropy_l"] == pytest.approx(1.0)
    assert r["recursive_c"] is None
    assert r["basic_beta"] == pytest.approx(4.0)
    assert r["enhanced_beta"] == pytest.approx(1.609438, abs=1e-6)
    assert r["beta_cap_ok"] is False
    assert r["delta"] == pytest.approx(1.609438, abs=1e-6)


def test_golden_risk_table_drop(spark):
    df = spark.createDataFrame(GOLDEN, "age string, sex string, dx string")
    shape = risk.distinct_combinations(df, ["age", "sex"], "drop").first()
    assert (shape["rows"], shape["classes"]) == (9, 3)
    s = risk.privacy_summary(df, ["age", "sex"], "dx", "drop").first()
    assert (s["uniques"], s["k"], s["l"]) == (0, 2, 2)
    r = risk.disclosure_report(df, ["age", "sex"], ["dx"], "drop").first()
    assert r["t"] == pytest.approx(0.222222, abs=1e-6)
    assert r["alpha"] == pytest.approx(0.666667, abs=1e-6)
    assert r["entropy_l"] == pytest.approx(1.889882, abs=1e-6)
    assert r["recursive_c"] == 3
    assert r["basic_beta"] == pytest.approx(1.25)
    assert r["enhanced_beta"] == pytest.approx(1.25)
    assert r["beta_cap_ok"] is True
    assert r["delta"] == pytest.approx(0.81093, abs=1e-5)


def test_named_measures_agree_with_the_report(spark):
    df = spark.createDataFrame(GOLDEN, "age string, sex string, dx string")
    assert risk.t_closeness(df, ["age", "sex"], "dx").first()["t"] == pytest.approx(0.8)
    assert risk.delta_disclosure(df, ["age", "sex"], "dx", "drop").first()["delta"] == pytest.approx(0.81093, abs=1e-5)
    assert risk.recursive_cl_diversity(df, ["age", "sex"], "dx", "drop").first()["recursive_c"] == 3
    merged = {r["v"] for r in mask.combine_values(spark.createDataFrame([("a",), ("b",), ("c",)], "v string"), "v", ["a", "b"], "ab").collect()}
    assert merged == {"ab", "c"}
