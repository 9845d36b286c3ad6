"""Table-agnostic risk assessment and anonymization.

These functions take any DataFrame and the names of its identifiers,
quasi-identifiers and sensitive attribute, so the same code serves the
screening table, a loaded delimited file or any other microdata table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from discreet.functions import text_of
from discreet.operators import anonymize as an
from discreet.operators import risk
from discreet.operators.clean import normalize_headers, q
from discreet.operators.profile import classify_columns, sort_results
from discreet.sources.delimited import scan_delimited
from discreet.sources.hierarchy import hierarchy_depth


def risk_overview(df: DataFrame, qi: Sequence[str], sa: str) -> DataFrame:
    """One row: ``rows, classes, uniques, k, l, t`` (NULL a value)."""
    cls = risk.class_table(df, qi)
    shape = cls.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count("*").cast("long").alias("classes"),
        F.count_if(F.col("n") == 1).cast("long").alias("uniques"),
    )
    rep = risk.disclosure_report(df, qi, [sa])
    return shape.select(
        "rows",
        "classes",
        "uniques",
        rep.select("k").scalar().alias("k"),
        rep.select("l").scalar().alias("l"),
        rep.select("t").scalar().alias("t"),
    )


def leave_one_out_report(df: DataFrame, qi: Sequence[str]) -> DataFrame:
    """Leave-one-out distinct tuples, uniques, difference and normalized difference."""
    return risk.leave_one_out(df, qi)


@dataclass
class StarRelease:
    """A release and what it left out, with the search that chose it."""

    release: DataFrame
    suppressed: DataFrame
    levels: dict[str, int]
    raised: list[str]


def k_anonymize(
    df: DataFrame,
    ident: Sequence[str],
    qi: Sequence[str],
    con: an.Constraint,
    sa: str | None = None,
    hierarchy: DataFrame | None = None,
    tops: Mapping[str, int] | None = None,
    attributes: Mapping[str, str] | None = None,
) -> StarRelease:
    """Generalize QIs and suppress small classes within budget.

    QIs go from their value to ``*``, or through the labels of ``hierarchy``
    (long form, see :func:`discreet.sources.hierarchy.load_hierarchy`).  Its
    attributes are named like the QIs unless ``attributes`` maps a QI to
    another name.  ``tops`` gives the level at which a QI is ``*``; by default
    that is the depth of its hierarchy, or 1 without one.

    The greedy search runs on the checkpointed level table (one aggregation
    per step).  Released rows have their QIs as text (``*`` where
    generalized) and identifiers masked; suppressed rows keep their original
    values.  ``sa`` is needed for the l, t and delta constraints.
    """
    if hierarchy is None:
        lt = an.star_level_table(df, qi, sa)
    else:
        names = {c: (attributes or {}).get(c, c) for c in qi}
        if tops is None:
            depth = hierarchy_depth(hierarchy)
            tops = {c: depth.get(names[c], 1) for c in qi}
        lt = an.hierarchy_level_table(df, qi, hierarchy, tops, names, sa)
    result = an.greedy_search(lt, con)
    keep = an.passing_classes(lt, result.levels, con)
    keys = [f"_g{i}" for i in range(len(qi))]
    at_top = {c: result.levels[c] == lt.top(c) for c in qi}
    keyed = df.select("*", *[(F.lit(an.STAR) if at_top[c] else text_of(F.col(q(c)))).alias(k) for c, k in zip(qi, keys)])
    between = {k: result.levels[c] for c, k in zip(qi, keys) if result.levels[c] and not at_top[c]}
    if between:
        keyed = an.apply_hierarchy(keyed, hierarchy, between, {k: names[c] for c, k in zip(qi, keys)})
    released, suppressed = an.split_release(keyed, keys, keep)
    gen = {c: F.col(k).alias(c) for c, k in zip(qi, keys)}
    release = an.mask_identifiers(released.select([gen.get(c, F.col(q(c))) for c in df.columns]), ident)
    return StarRelease(release, suppressed.select([q(c) for c in df.columns]), result.levels, result.raised)


def assess_file(
    spark: SparkSession,
    path: str,
    qi: Sequence[str],
    sa: str | None = None,
    nulls: str = "drop",
    multi_line: bool = False,
) -> dict[str, DataFrame]:
    """Load a CSV or TSV file and report what an analyst looks at.

    Returns ``profile`` (cardinality and kind per column), ``summary``
    (rows used, uniques, k, l) and ``ranking`` (leave-one-out uniques with
    the normalized difference, most telling column first).  Headers are
    stripped.  The default null policy drops rows with a missing QI and
    ignores missing sensitive values, as an interactive review does.
    ``multi_line`` allows line breaks in quoted values.
    """
    df = normalize_headers(scan_delimited(spark, path, multi_line=multi_line), first=False, strip=True)
    missing = [c for c in list(qi) + ([sa] if sa else []) if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in {path}: {missing}")
    return {
        "profile": classify_columns(df).orderBy(F.desc("cardinality"), "column_name"),
        "summary": risk.privacy_summary(df, qi, sa, nulls),
        "ranking": sort_results(risk.leave_one_out(df, qi, nulls), ["normalized"], True, ["removed"]),
    }


# The following take the hierarchy arguments of k_anonymize by name.


def l_diversify(df: DataFrame, ident: Sequence[str], qi: Sequence[str], sa: str, k: int, l: int, max_suppression_pct: float, **hierarchy) -> StarRelease:
    """k-anonymous release whose surviving classes hold at least ``l`` SA values."""
    return k_anonymize(df, ident, qi, an.Constraint(k, max_suppression_pct, l=l), sa, **hierarchy)


def enforce_t_closeness(df: DataFrame, ident: Sequence[str], qi: Sequence[str], sa: str, k: int, t: float, max_suppression_pct: float, **hierarchy) -> StarRelease:
    """k-anonymous release with t-closeness at most ``t`` over the surviving rows."""
    return k_anonymize(df, ident, qi, an.Constraint(k, max_suppression_pct, t=t), sa, **hierarchy)


def enforce_delta_disclosure(df: DataFrame, ident: Sequence[str], qi: Sequence[str], sa: str, k: int, delta: float, max_suppression_pct: float, **hierarchy) -> StarRelease:
    """k-anonymous release with delta-disclosure below ``delta`` over the surviving rows."""
    return k_anonymize(df, ident, qi, an.Constraint(k, max_suppression_pct, delta=delta), sa, **hierarchy)
