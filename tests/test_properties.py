"""Laws the jobs must obey, checked on the test tables and on small inputs."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from discreet.operators import anonymize as an
from discreet.operators import clean, dedup, mask, profile, quality, risk
from discreet.plans import release
from discreet.plans.assess import k_anonymize
from discreet.plans.schemas import INSTRUMENT_SCHEMAS, check_schema
from discreet.sources.hierarchy import load_hierarchy

T0 = datetime.datetime(2020, 1, 1)


def test_noise_is_independent_of_partitioning(spark):
    base = spark.range(2000).select(F.col("id").cast("string").alias("k"), F.lit(50.0).alias("x"))
    a = mask.add_laplace_noise(base, "x", "k", "s3cr3t").collect()
    b = mask.add_laplace_noise(base.repartition(7), "x", "k", "s3cr3t").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_noise_moments(spark):
    base = spark.range(40000).select(F.col("id").cast("string").alias("k"), F.lit(0.0).alias("x"))
    lap = np.array([r[0] for r in mask.add_laplace_noise(base, "x", "k", "s1").select("x").collect()])
    gau = np.array([r[0] for r in mask.add_gaussian_noise(base, "x", "k", "s1").select("x").collect()])
    assert abs(lap.mean()) < 0.05 and abs(lap.var() - 2.0) < 0.1
    assert abs(gau.mean()) < 0.05 and abs(gau.var() - 1.0) < 0.05


def test_missing_values_stay_missing_under_noise(spark):
    df = spark.createDataFrame([("a", None), ("b", 1.0)], "k string, x double")
    got = {r["k"]: r["x"] for r in mask.add_gaussian_noise(df, "x", "k", "s").collect()}
    assert got["a"] is None and got["b"] is not None


def test_revert_restores_the_column(spark):
    df = spark.createDataFrame([("a", 12.0, 3.0), ("b", 55.0, None)], "k string, x double, y double")
    recipe = mask.MaskingRecipe(df, key="k", seed="s")
    recipe.round("x", 1).laplace("y").round("x", 2).revert("x")
    out = {r["k"]: r for r in recipe.apply().collect()}
    assert out["a"]["x"] == 12.0 and out["b"]["x"] == 55.0
    assert out["a"]["y"] != 3.0 and out["b"]["y"] is None
    assert recipe.history("x") == []


def test_upsert_is_order_independent_and_idempotent(spark):
    rows = [
        ("a", 1, T0), ("a", 2, T0 + datetime.timedelta(days=1)), ("a", 3, None),
        ("b", 5, None), ("b", 6, None), (None, 9, T0), ("b ", 7, T0),
    ]
    df = spark.createDataFrame(rows, "participant_id string, v int, submitted_at timestamp")
    empty = df.limit(0)
    once = dedup.upsert_latest(empty, df)
    split = dedup.upsert_latest(dedup.upsert_latest(empty, df.filter("v % 2 = 0")), df.filter("v % 2 = 1"))
    again = dedup.upsert_latest(once, df)
    as_set = lambda d: sorted(map(tuple, d.collect()), key=str)
    assert as_set(once) == as_set(split) == as_set(again)
    got = {r["participant_id"]: r["v"] for r in once.collect()}
    assert got["a"] == 2 and got["b "] == 7 and None not in got


def test_merge_latest_equals_outer_join_of_latest_parts(spark):
    a = spark.createDataFrame([("x", 1, T0), ("x", 2, None), ("y", 3, T0)], "participant_id string, a int, submitted_at timestamp")
    b = spark.createDataFrame([("y", "u"), ("z", "w")], "participant_id string, b string")
    merged = dedup.merge_latest({"pa": a, "pb": b}).select("participant_id", "pa.a", "pb.b")
    assert sorted(map(tuple, merged.collect()), key=str) == [("x", 1, None), ("y", 3, "u"), ("z", None, "w")]


def test_screening_release_laws(spark, sf001):
    s = release.lower_screening(spark, sf001)
    r = k_anonymize(s, release.RELEASE_IDENT, release.RELEASE_QI, an.Constraint(15, 60.0))
    classes = r.release.groupBy(*release.RELEASE_QI).count()
    assert classes.agg(F.min("count")).first()[0] >= 15
    total, rel, sup = s.count(), r.release.count(), r.suppressed.count()
    assert rel + sup == total and 100 * sup <= 60 * total
    ids = r.release.select("participant_id").union(r.suppressed.select("participant_id"))
    assert ids.distinct().count() == total
    assert r.release.filter(F.col("dissociation") != "*").count() == 0


@pytest.mark.parametrize(
    "con",
    [an.Constraint(15, 60.0, l=2), an.Constraint(15, 60.0, t=0.5), an.Constraint(15, 60.0, delta=5.0)],
)
def test_sensitive_attribute_releases(spark, sf001, con):
    s = release.lower_screening(spark, sf001)
    r = k_anonymize(s, release.RELEASE_IDENT, release.RELEASE_QI, con, "race_1")
    rep = risk.disclosure_report(r.release, release.RELEASE_QI, ["race_1"]).first()
    assert rep["k"] >= 15
    if con.l:
        assert rep["l"] >= con.l
    if con.t:
        assert rep["t"] <= con.t + 1e-12
    if con.delta:
        assert rep["delta"] < con.delta


def test_lattice_generalizing_never_lowers_k(spark, sf001):
    rows = {tuple(r["generalized"]): r for r in release.generalization_lattice_scan(spark, sf001).collect()}
    assert len(rows) == 64
    for gen, r in rows.items():
        for extra in release.RELEASE_QI:
            if extra not in gen:
                bigger = tuple(c for c in release.RELEASE_QI if c in set(gen) | {extra})
                assert rows[bigger]["k"] >= r["k"]
                assert rows[bigger]["classes"] <= r["classes"]


def test_multilevel_lattice_laws(spark, sf001):
    rows = release.multilevel_lattice_scan(spark, sf001).collect()
    assert len(rows) == 972
    by = {tuple(r[c] for c in release.DEMOGRAPHIC_QI): r for r in rows}
    for levels, r in by.items():
        for i, c in enumerate(release.DEMOGRAPHIC_QI):
            if levels[i] < release.DEMOGRAPHIC_TOPS[c]:
                up = list(levels)
                up[i] += 1
                assert by[tuple(up)]["k"] >= r["k"] and by[tuple(up)]["classes"] <= r["classes"]


def test_demographics_release_is_k_anonymous(spark, sf001):
    out = release.demographics_k_anonymize_release(spark, sf001)
    assert out.groupBy(*release.DEMOGRAPHIC_QI).count().agg(F.min("count")).first()[0] >= 15


def test_suppression_curve_is_monotone(spark, sf001):
    rows = sorted(release.k_suppression_curve(spark, sf001).collect(), key=lambda r: r["k"])
    assert [r["k"] for r in rows] == list(range(2, 51))
    sup = [r["suppressed_rows"] for r in rows]
    assert sup == sorted(sup)
    assert len({r["suppressed_rows"] + r["released_rows"] for r in rows}) == 1


def test_subset_uniques_adding_a_qi_never_lowers_classes(spark):
    df = spark.createDataFrame(
        [(i % 3, i % 5, (i * 7) % 4 if i % 9 else None) for i in range(200)], "a int, b int, c int"
    )
    rows = {tuple(r["qis"]): r["classes"] for r in risk.subset_uniques(df, ["a", "b", "c"]).collect()}
    assert len(rows) == 7
    assert rows[("a", "b", "c")] >= rows[("a", "b")] >= rows[("a",)]
    brute = df.select("a", "c").distinct().count()
    assert rows[("a", "c")] == brute


def test_leave_one_out_against_brute_force(spark):
    df = spark.createDataFrame(
        [(i % 4, None if i % 11 == 0 else i % 6, i % 7) for i in range(300)], "a int, b int, c int"
    )
    got = {r["removed"]: r for r in risk.leave_one_out(df, ["a", "b", "c"]).collect()}
    pdf = df.toPandas()
    full_u = (pdf.groupby(["a", "b", "c"], dropna=False).size() == 1).sum()
    for r in ["a", "b", "c"]:
        others = [c for c in ["a", "b", "c"] if c != r]
        sizes = pdf.groupby(others, dropna=False).size()
        assert got[r]["distinct_tuples"] == len(sizes)
        assert got[r]["uniques"] == (sizes == 1).sum()
        assert got[r]["difference"] == full_u - (sizes == 1).sum()


def test_correlation_against_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 5, 500).astype(float)
    y = x * 2 + rng.integers(0, 3, 500)
    z = rng.integers(0, 9, 500).astype(float)
    z[::7] = np.nan
    rows = [(float(a), float(b), None if np.isnan(c) else float(c), 1.0) for a, b, c in zip(x, y, z)]
    df = spark.createDataFrame(rows, "x double, y double, z double, k double").repartition(5)
    got = {(r["col_a"], r["col_b"]): r["r"] for r in profile.correlation_matrix(df, ["x", "y", "z", "k"]).collect()}
    assert got[("x", "y")] == pytest.approx(np.corrcoef(x, y)[0, 1])
    keep = ~np.isnan(z)
    assert got[("x", "z")] == pytest.approx(np.corrcoef(x[keep], z[keep])[0, 1])
    assert got[("x", "x")] == pytest.approx(1.0)
    assert got[("x", "k")] is None


def test_quarantine_reasons(spark):
    schema = "participant_id string, ace_1 int, submitted_at timestamp"
    ace = spark.createDataFrame(
        [("p1", 1, T0), (None, 0, T0), ("zz", 0, None), ("p1", 5, T0), ("p1", -999, T0), ("p1", 5, T0)], schema
    )
    people = spark.createDataFrame([("p1",)], "participant_id string")
    bad, good = quality.quarantine({"ace": ace}, people)
    reasons = sorted(tuple(r["reasons"]) for r in bad.collect())
    assert reasons == sorted([("null_id",), ("null_time", "unknown_id"), ("out_of_range",), ("out_of_range",)])
    assert good["ace"].count() == 2


def test_hierarchy_conflict_fails(spark):
    lines = spark.createDataFrame(
        [("AGE", "5", ["a", "*"]), ("AGE", "5", ["a", "*"]), ("AGE", "6", ["a", "*"]), ("AGE", "6", ["b", "*"])],
        "attribute string, value string, levels array<string>",
    )
    with pytest.raises(ValueError, match="disagree"):
        load_hierarchy(lines)


def test_header_collision_fails(spark):
    df = spark.createDataFrame([(1, 2)], "`a, a_fu` int, `A` int")
    with pytest.raises(ValueError, match="both become"):
        clean.normalize_headers(df)


def test_declared_schema_mismatch_fails(spark, sf001):
    df = spark.read.parquet(f"{sf001}/mental_health.parquet")
    with pytest.raises(ValueError, match="declared"):
        check_schema(df.withColumn("dsm5_1_bl", F.col("dsm5_1_bl").cast("string")), INSTRUMENT_SCHEMAS["mental_health"])
    with pytest.raises(ValueError, match="missing"):
        check_schema(df.drop("dsm5_2_bl"), INSTRUMENT_SCHEMAS["mental_health"])


@pytest.mark.parametrize("values", [1, 2, 50, 100])
def test_estimates_of_small_domains_are_exact(spark, values):
    df = spark.range(5000).select((F.col("id") % values).alias("a"), (F.col("id") % values).cast("string").alias("b"), F.lit(None).cast("int").alias("c"))
    got = {r["column_name"]: r["approx_distinct"] for r in profile.approx_cardinality(df).collect()}
    assert got == {"a": values, "b": values, "c": 0}


def test_encoding_more_columns_scans_the_table_no_more_often(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(50).select("id", *[(F.col("id") % n).cast("string").alias(f"c{n}") for n in (2, 3, 4)]).write.parquet(path)
    encoded, _ = profile.label_encode(spark.read.parquet(path), ["c2", "c3", "c4"], ["id"])
    assert encoded._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    assert all(r["c3"] == r["id"] % 3 for r in encoded.collect())
