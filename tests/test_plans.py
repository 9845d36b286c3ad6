"""Plan shape: no Python in the row path, no unpartitioned window, one
exchange for the screening table, pruned scans."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from discreet.operators import anonymize as an
from discreet.operators import risk
from discreet.plans import screening as S
from discreet.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _check_native(plan: str) -> None:
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for m in re.finditer(r"Window \[.*?\], \[(.*?)\]", plan):
        assert m.group(1).strip(), "window without a partition key"


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return {n: read_table(spark, sf001, n) for n in S.SCREENING_SOURCES}


def test_screening_build_is_one_exchange_of_pruned_scans(tables):
    plan = _plan(S.build_screening_table(tables, ["nimh_rv_clinhx_23"]))
    _check_native(plan)
    assert plan.count("Exchange hashpartitioning") == 1
    hh_scan = [line for line in plan.splitlines() if "health_history.parquet" in line][0]
    assert "nimh_rv_clinhx_02" not in hh_scan and "PREGNANT" not in hh_scan


def test_risk_report_and_release_plans_are_native(spark, tables):
    screening = S.build_screening_table(tables, ["nimh_rv_clinhx_23"])
    _check_native(_plan(risk.disclosure_report(screening, S.SCREENING_QI, [S.SCREENING_SA, "smoking"])))
    _check_native(_plan(risk.leave_one_out(screening, S.SCREENING_QI)))
    lower = screening.toDF(*[c.lower() for c in screening.columns])
    _check_native(_plan(an.suppress_small_classes(lower, S.RELEASE_QI, 15)))


def test_disclosure_report_brings_classes_together_once(spark):
    df = spark.createDataFrame([("x", 1, "u", 5), ("x", 1, "v", 5), (None, 2, "u", None)], "a string, b int, s string, t int")
    report = risk.disclosure_report(df, ["a", "b"], ["s", "t"])
    assert report.count() == 2
    report.collect()
    final = _plan(report).partition("== Initial Plan ==")[0]
    keys = re.findall(r"(?<!, )Exchange hashpartitioning\((.*?), \d+\)", final)
    # The counts of the cells, then the cells of each class.
    assert len([k for k in keys if re.search(r"\ba#", k)]) == 2


def test_lattice_scan_merges_the_last_labels_in_place(spark):
    rows = [(a, b, c) for a in (None, "x", "y") for b in (1, 2) for c in (None, 5, 6, 7) if (a, b) != ("y", 2)] + [("x", 1, 5)] * 3
    qi = ["a", "b", "c"]
    scan = an.level_lattice_scan(an.star_level_table(spark.createDataFrame(rows, "a string, b int, c int"), qi), 3, 60)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in scan.collect()}
    expected = {}
    for levels in itertools.product((0, 1), repeat=3):
        sizes = Counter(tuple("*" if up else x for x, up in zip(r, levels)) for r in rows).values()
        failing = sum(n for n in sizes if n < 3)
        expected[levels] = (len(sizes), min(sizes), failing, 100 * failing <= 60 * len(rows) and max(sizes) >= 3)
    assert got == expected
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", _plan(scan))
    assert keys and not [k for k in keys if "_l2#" in k]


def test_filters_reach_the_scan(spark, sf001):
    df = read_table(spark, sf001, "mental_health").filter(F.col("participant_id").isNotNull()).select("participant_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(participant_id)]" in plan
    assert "ReadSchema: struct<participant_id:string>" in plan
