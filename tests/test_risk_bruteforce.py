"""Disclosure measures against a direct pandas computation on random tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from discreet.operators import risk

NULL = "<null>"
rows_strategy = st.lists(
    st.tuples(
        st.sampled_from([None, "x", "y"]),
        st.sampled_from([None, 1, 2]),
        st.sampled_from([None, "u", "v", "w"]),
    ),
    min_size=1,
    max_size=40,
)


def brute_force(rows):
    pdf = pd.DataFrame(rows, columns=["a", "b", "s"]).astype(object)
    pdf = pdf.where(pdf.notna(), NULL).astype(str)
    n_total = len(pdf)
    p = pdf["s"].value_counts() / n_total
    values = set(p.index)
    classes = [g["s"].value_counts() for _, g in pdf.groupby(["a", "b"])]
    l_min = min(len(c) for c in classes)
    out = {"k": min(int(c.sum()) for c in classes), "l": l_min}
    t = alpha = beta = enh = delta = -math.inf
    h_min = math.inf
    cap_ok, gap, rc = True, False, None
    for c in classes:
        n = c.sum()
        q = c / n
        t = max(t, 0.5 * sum(abs(q.get(v, 0.0) - p[v]) for v in values))
        alpha = max(alpha, q.max())
        h_min = min(h_min, float(-(q * q.map(math.log)).sum()))
        gains = (q - p[q.index]) / p[q.index]
        caps = -p[q.index].map(math.log)
        beta = max(beta, gains.max())
        enh = max(enh, pd.concat([gains, caps], axis=1).min(axis=1).max())
        cap_ok = cap_ok and bool((gains <= caps).all())
        delta = max(delta, (q / p[q.index]).map(math.log).abs().max())
        gap = gap or len(c) < len(values)
        if l_min >= 2:
            r = sorted(c.tolist(), reverse=True)
            rc = max(rc or 0, math.floor(r[0] / sum(r[l_min - 1 :])) + 1)
    out.update(t=t, alpha=alpha, entropy_l=math.exp(h_min), basic_beta=beta, enhanced_beta=enh,
               beta_cap_ok=cap_ok, delta=delta, delta_gap=gap, recursive_c=rc)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_disclosure_report_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "a string, b int, s string")
    _assert_measures(risk.disclosure_report(df, ["a", "b"], ["s"]).first().asDict(), brute_force(rows))


def _assert_measures(got, want):
    for key, value in want.items():
        if isinstance(value, float):
            assert got[key] == pytest.approx(value, rel=1e-9, abs=1e-12), key
        else:
            assert got[key] == value, key


def test_attributes_measured_together_match_brute_force(spark):
    people = [
        ("x", 1, "u", "p", None), ("x", 1, "u", "q", None), ("x", 1, "v", "q", None), ("x", 1, None, "r", None),
        (None, None, "u", "p", None), (None, None, "v", "p", None), (None, None, "v", "q", None),
        ("y", None, "w", "p", None), ("y", None, "v", "r", None), ("y", None, "v", "r", None),
    ] * 2
    df = spark.createDataFrame(people, "a string, b int, s string, t string, none string")
    got = {r["sa"]: r.asDict() for r in risk.disclosure_report(df, ["a", "b"], ["s", "t", "none"]).collect()}
    assert set(got) == {"s", "t", "none"}
    for i, sa in enumerate(("s", "t", "none"), 2):
        _assert_measures(got[sa], brute_force([(*p[:2], p[i]) for p in people]))
    assert risk.disclosure_report(df.limit(0), ["a", "b"], ["s", "t"]).collect() == []
