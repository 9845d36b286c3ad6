"""Disclosure-risk measures over quasi-identifier (QI) classes.

A *class* is the set of rows sharing one QI tuple.  Every measure here is
computed from aggregated tables, never from a window over raw rows:

* the **class table** ``groupBy(*qi).count()`` (one row per class), and
* the **cell table** ``groupBy(*qi, sa).count()`` (one row per class and
  sensitive value).

Both aggregations are partial on the map side, so a huge class (after
generalizing to ``*`` one class may hold most rows) is reduced inside each
map task before the shuffle.  Windows and joins then run over cells, whose
number per class is bounded by the sensitive attribute's distinct values.

Notation: ``n`` is a class size, ``c`` a cell count, ``q = c / n`` a value's
share of its class and ``p`` its share of the table.

Null policy ``nulls``: ``'keep'`` makes NULL an ordinary value equal to
itself, in QIs and SAs alike; ``'drop'`` removes rows with a NULL QI and
ignores NULL sensitive values (so a class whose SA is all NULL has l = 0).
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from discreet.functions import round_half_even_ratio
from discreet.operators.clean import q as qn

SA_NAME = "_sa"
SA_VALUE = "_sv"


def _check(qi: Sequence[str]) -> list[str]:
    if not qi:
        raise ValueError("at least one quasi-identifier is required")
    return list(qi)


def _drop_null_qi(df: DataFrame, qi: Sequence[str]) -> DataFrame:
    cond = None
    for c in qi:
        t = F.col(qn(c)).isNotNull()
        cond = t if cond is None else cond & t
    return df.filter(cond)


def class_table(df: DataFrame, qi: Sequence[str], nulls: str = "keep") -> DataFrame:
    """One row per QI tuple with its size ``n``."""
    qi = _check(qi)
    if nulls == "drop":
        df = _drop_null_qi(df, qi)
    return df.groupBy([qn(c) for c in qi]).agg(F.count("*").alias("n"))


def equivalence_classes(df: DataFrame, qi: Sequence[str], nulls: str = "keep") -> DataFrame:
    """The class table (alias kept for readers of the literature)."""
    return class_table(df, qi, nulls)


def distinct_combinations(df: DataFrame, qi: Sequence[str], nulls: str = "keep") -> DataFrame:
    """One row: ``rows`` and the number of distinct QI tuples ``classes``."""
    cls = class_table(df, qi, nulls)
    return cls.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count("*").cast("long").alias("classes"),
    )


def sample_uniques(df: DataFrame, qi: Sequence[str], nulls: str = "keep") -> DataFrame:
    """One row: ``uniques``, the classes held by exactly one row."""
    return class_table(df, qi, nulls).agg(F.count_if(F.col("n") == 1).cast("long").alias("uniques"))


def k_anonymity(df: DataFrame, qi: Sequence[str], nulls: str = "keep") -> DataFrame:
    """One row: ``k``, the smallest class size (NULL for an empty table)."""
    return class_table(df, qi, nulls).agg(F.min("n").cast("long").alias("k"))


def _class_sa_table(df: DataFrame, qi: Sequence[str], sa: str, nulls: str) -> DataFrame:
    """Per class: size ``n`` and distinct SA values ``m`` (NULL counted under keep)."""
    if nulls == "drop":
        df = _drop_null_qi(df, qi)
    cells = df.groupBy([qn(c) for c in qi] + [qn(sa)]).agg(F.count("*").alias("c"))
    present = F.count("*") if nulls == "keep" else F.count(qn(sa))
    return cells.groupBy([qn(c) for c in qi]).agg(F.sum("c").alias("n"), present.alias("m"))


def l_diversity(df: DataFrame, qi: Sequence[str], sa: str, nulls: str = "keep") -> DataFrame:
    """One row: ``l``, the fewest distinct SA values in any class."""
    return _class_sa_table(df, _check(qi), sa, nulls).agg(F.min("m").cast("long").alias("l"))


def privacy_summary(df: DataFrame, qi: Sequence[str], sa: str | None = None, nulls: str = "keep") -> DataFrame:
    """One row: ``rows_used``, ``uniques``, ``k`` and ``l`` (NULL without an SA).

    Two aggregations in one plan: the cell table, then the class table
    derived from it.
    """
    qi = _check(qi)
    if sa is None:
        cls = class_table(df, qi, nulls).withColumn("m", F.lit(None).cast("long"))
    else:
        cls = _class_sa_table(df, qi, sa, nulls)
    return cls.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_used"),
        F.count_if(F.col("n") == 1).cast("long").alias("uniques"),
        F.min("n").cast("long").alias("k"),
        F.min("m").cast("long").alias("l"),
    )


def _sa_rows(df: DataFrame, qi: Sequence[str], sas: Sequence[str], nulls: str) -> DataFrame:
    """One row per row and SA, ``(qi..., _sa, _sv)``, with values as text."""
    if nulls == "drop":
        df = _drop_null_qi(df, qi)
    if len(sas) == 1:
        long = df.select(
            *[F.col(qn(c)) for c in qi],
            F.lit(sas[0]).alias(SA_NAME),
            F.col(qn(sas[0])).cast("string").alias(SA_VALUE),
        )
    else:
        texts = [F.col(qn(s)).cast("string").alias(f"_s{i}") for i, s in enumerate(sas)]
        wide = df.select(*[F.col(qn(c)) for c in qi], *texts)
        stacked = F.explode(
            F.array(*[F.struct(F.lit(s).alias(SA_NAME), F.col(f"_s{i}").alias(SA_VALUE)) for i, s in enumerate(sas)])
        )
        long = wide.select(*[F.col(qn(c)) for c in qi], stacked.alias("_x")).select(
            *[F.col(qn(c)) for c in qi], F.col(f"_x.{SA_NAME}"), F.col(f"_x.{SA_VALUE}")
        )
    if nulls == "drop":
        long = long.filter(F.col(SA_VALUE).isNotNull())
    return long


def sa_cells(df: DataFrame, qi: Sequence[str], sas: Sequence[str], nulls: str = "keep") -> DataFrame:
    """The cell table for several SAs at once: ``(qi..., _sa, _sv, c)``.

    The SAs are unpivoted to ``(_sa, _sv)`` with values as text, and one
    aggregation counts every (class, SA, value).  The unpivot is expanded on
    the map side and reduced by the partial aggregation before the shuffle.
    """
    qi = _check(qi)
    return _sa_rows(df, qi, sas, nulls).groupBy([qn(c) for c in qi] + [SA_NAME, SA_VALUE]).agg(F.count("*").alias("c"))


REPORT_COLUMNS = (
    "sa string, k bigint, l bigint, t double, alpha double, entropy_l double, "
    "recursive_c bigint, basic_beta double, enhanced_beta double, beta_cap_ok boolean, "
    "delta double, delta_gap boolean"
)


def disclosure_report(df: DataFrame, qi: Sequence[str], sas: Sequence[str], nulls: str = "keep") -> DataFrame:
    """Re-identification and attribute-disclosure measures, one row per SA.

    * ``k``: smallest class; ``l``: fewest distinct SA values in a class.
    * ``t``: largest over classes of half the L1 distance between the class
      and table distributions (all values equidistant); computed as
      ``sum(max(q - p, 0))`` over the values present in the class, which is
      equal and needs no rows for absent values.
    * ``alpha``: largest ``q``; ``entropy_l``: ``exp`` of the smallest class
      entropy ``-sum q ln q``.
    * ``recursive_c``: least integer c with ``r1 < c (r_l + ... + r_m)`` in
      every class (counts sorted descending); NULL when ``l < 2``.
    * ``basic_beta``: largest ``(q - p) / p``; ``enhanced_beta``: largest
      ``min((q - p) / p, -ln p)``; ``beta_cap_ok``: every gain ``<= -ln p``.
    * ``delta``: largest ``|ln(q / p)|`` over observed cells; ``delta_gap``:
      some class lacks a value that occurs in the table.

    All SAs are measured in one job over the unpivoted cell table.
    """
    return _measures(df, _check(qi), sas, nulls).drop("classes")


def _measures(df: DataFrame, qi: Sequence[str], sas: Sequence[str], nulls: str) -> DataFrame:
    """The disclosure report with the number of ``classes`` that have a value of each SA.

    The cells of a class are brought together once, and every measure of the
    class is computed there.  Only maxima and minima per SA and rank leave it.
    """
    cells = sa_cells(df, qi, sas, nulls)
    by_count = Window.partitionBy(SA_NAME, *map(qn, qi)).orderBy(F.desc("c"), F.asc_nulls_first(SA_VALUE))
    cls_w = by_count.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = cells.select(
        "*",
        F.sum("c").over(cls_w).alias("_n"),
        F.count("*").over(cls_w).alias("_m"),
        F.max("c").over(cls_w).alias("_r1"),
        F.row_number().over(by_count).alias("_rank"),
        F.sum("c").over(by_count.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_top"),
    )
    # Counted from the rows, not the cells: so their size is known before the
    # classes are together, and Spark can broadcast them if they are small.
    values = _sa_rows(df, qi, sas, nulls).groupBy(SA_NAME, SA_VALUE).agg(F.count("*").alias("sv"))
    per_sa = values.groupBy(SA_NAME).agg(F.sum("sv").alias("_tot"), F.count("*").alias("_dv"))
    vals = values.select(F.col(SA_NAME).alias("_vsa"), F.col(SA_VALUE).alias("_vsv"), "sv")
    cond = (F.col(SA_NAME) == F.col("_vsa")) & F.col(SA_VALUE).eqNullSafe(F.col("_vsv"))
    # Per-SA scalars: one row per sensitive attribute, bounded by the column count.
    enriched = ranked.join(vals, cond, "inner").drop("_vsa", "_vsv").join(F.broadcast(per_sa), SA_NAME)
    qv = F.col("c") / F.col("_n")
    pv = F.col("sv") / F.col("_tot")
    gain = (qv - pv) / pv
    cap = -F.log(pv)
    # r1 against the count of this value and all rarer ones.
    rc = F.floor(F.col("_r1") / (F.col("_n") - F.col("_top") + F.col("c"))) + 1
    by_rank = enriched.select(
        "*",
        F.sum(-qv * F.log(qv)).over(cls_w).alias("h_c"),
        F.sum(F.greatest(qv - pv, F.lit(0.0))).over(cls_w).alias("t_c"),
    ).groupBy(SA_NAME, "_rank").agg(
        F.count("*").alias("classes"),
        F.min("_n").alias("k"),
        F.min("_m").alias("l"),
        F.max("t_c").alias("t"),
        F.max(qv).alias("alpha"),
        F.min("h_c").alias("h"),
        F.max(rc).alias("rc"),
        F.max(gain).alias("beta"),
        F.max(F.least(gain, cap)).alias("enh"),
        F.bool_and(gain <= cap).alias("cap_ok"),
        F.max(F.abs(F.log(qv / pv))).alias("delta"),
        F.bool_or(F.col("_m") < F.col("_dv")).alias("gap"),
    )
    # Every class has a value of rank l, and some class has none of rank l + 1.
    at_l = F.max_by("rc", F.struct("classes", "_rank"))
    out = by_rank.groupBy(SA_NAME).agg(
        F.min("k").cast("long").alias("k"),
        F.min("l").cast("long").alias("l"),
        F.max("t").alias("t"),
        F.max("alpha").alias("alpha"),
        F.exp(F.min("h")).alias("entropy_l"),
        F.when(F.min("l") >= 2, at_l).cast("long").alias("recursive_c"),
        F.max("beta").alias("basic_beta"),
        F.max("enh").alias("enhanced_beta"),
        F.bool_and("cap_ok").alias("beta_cap_ok"),
        F.max("delta").alias("delta"),
        F.bool_or("gap").alias("delta_gap"),
        F.max("classes").alias("classes"),
    )
    return out.withColumnRenamed(SA_NAME, "sa")


def complete_case_report(df: DataFrame, qi: Sequence[str], sas: Sequence[str]) -> DataFrame:
    """The disclosure report over the rows with every QI present, one row per SA.

    ``rows_used`` and ``k`` count all these rows.  ``l`` is the fewest distinct
    non-NULL values in a class, and 0 if some class has none.  The other
    measures also leave out rows without a value of the SA; they are NULL for
    an SA without any value, and ``k`` and ``l`` are NULL without any row.
    """
    qi = _check(qi)
    found = _measures(df, qi, sas, "drop").drop("k").withColumnsRenamed({"classes": "_with", "l": "_l", "recursive_c": "_rc"})
    whole = class_table(df, qi, "drop").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows_used"), F.min("n").alias("k"), F.count("*").alias("_all")
    )
    l = F.when(F.coalesce("_with", F.lit(0)) < F.col("_all"), 0).otherwise(F.col("_l")).cast("long")
    return (
        whole.select(F.explode(F.array(*map(F.lit, sas))).alias("sa"), "*")
        .join(found, "sa", "left")
        .withColumn("l", l)
        .select(
            "sa", "rows_used", "k", "l", "t", "alpha", "entropy_l", F.when(F.col("l") >= 2, F.col("_rc")).alias("recursive_c"),
            "basic_beta", "enhanced_beta", "beta_cap_ok", "delta", "delta_gap",
        )
    )


def substudy_risk(population: DataFrame, key: str, qi: Sequence[str], studies: Mapping[str, DataFrame]) -> DataFrame:
    """How exposed the members of each study are within the study and within the population.

    ``population`` has one row per ``key``; the distinct non-NULL keys of a
    study's table are its members.  A member shares their QI values (NULL is a
    value) with ``s`` members of the study and ``p`` people of the population.
    Returns per study its ``participants`` in the population, those
    ``unmatched`` there, how many have s = 1 (``sample_uniques``) and p = 1
    (``population_uniques``), and the means of 1/s and 1/p (``sample_risk``,
    ``population_risk``; NULL without participants).

    People meet the studies in one join by key; everything else is counted on
    the classes.
    """
    qi, names = _check(qi), list(studies)
    ids = [df.select(F.col(qn(key)).alias("_id"), *(F.lit(n == name).alias(f"_in{i}") for i, n in enumerate(names))) for name, df in studies.items()]
    members = functools.reduce(DataFrame.unionAll, ids).where("_id is not null")
    members = members.groupBy("_id").agg(*(F.bool_or(f"_in{i}").alias(f"_in{i}") for i in range(len(names))))
    people = population.select(F.col(qn(key)).alias("_id"), *map(qn, qi), F.lit(True).alias("_known"))
    classes = people.join(members, "_id", "full").groupBy("_known", *map(qn, qi)).agg(
        F.count("*").alias("p"), F.array(*(F.struct(F.lit(n).alias("substudy"), F.count_if(f"_in{i}").alias("s")) for i, n in enumerate(names))).alias("_x")
    )
    known, s, p = F.col("_known").isNotNull(), F.col("s"), F.col("p")
    sums = classes.select("_known", "p", F.inline("_x")).groupBy("substudy").agg(
        F.coalesce(F.sum(F.when(known, s)), F.lit(0)).alias("participants"),
        F.coalesce(F.sum(F.when(~known, s)), F.lit(0)).alias("unmatched"),
        F.count_if(known & (s == 1)).alias("sample_uniques"),
        F.count_if(known & (s == 1) & (p == 1)).alias("population_uniques"),
        F.count_if(known & (s > 0)).alias("_classes"),
        F.sum(F.when(known, s / p)).alias("_risk"),
    )
    return sums.withColumns(
        {"sample_risk": F.try_divide("_classes", "participants"), "population_risk": F.try_divide("_risk", "participants")}
    ).drop("_classes", "_risk")


def _grouping_stats(classes: DataFrame, qi: Sequence[str], sets: list[list[str]], nulls: str) -> DataFrame:
    """Per grouping set of the class table: ``gid``, ``classes`` and ``uniques``.

    Grouping sets over the class table (not the rows) expand classes, which
    are few, and ``grouping_id`` keeps real NULL values apart from rolled-up
    ones.  Under ``drop``, groups with a real NULL in one of the set's own
    columns are left out, as if those rows were dropped for that set.
    """
    if len(qi) > 63:
        raise ValueError("grouping sets take at most 63 quasi-identifiers")
    key = [qn(c) for c in qi]
    g = classes.groupingSets([[qn(c) for c in s] for s in sets], *key).agg(
        F.sum("n").alias("n"),
        F.grouping_id().alias("gid"),
        *[F.grouping(qn(c)).alias(f"_g{i}") for i, c in enumerate(qi)],
    )
    if nulls == "drop":
        bad = None
        for i, c in enumerate(qi):
            t = (F.col(f"_g{i}") == 0) & F.col(qn(c)).isNull()
            bad = t if bad is None else bad | t
        g = g.filter(~bad)
    return g.groupBy("gid").agg(
        F.count("*").cast("long").alias("classes"),
        F.count_if(F.col("n") == 1).cast("long").alias("uniques"),
    )


def _removed_name(qi: Sequence[str]) -> F.Column:
    k = len(qi)
    expr = None
    for j, c in enumerate(qi):
        cond = F.col("gid") == F.lit(1 << (k - 1 - j))
        expr = F.when(cond, F.lit(c)) if expr is None else expr.when(cond, F.lit(c))
    return expr


def cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, cardinality)``: exact distinct non-NULL values per column."""
    wide = df.agg(*[F.count_distinct(qn(c)).alias(f"c{i}") for i, c in enumerate(columns)])
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("long").alias("cardinality")) for i, c in enumerate(columns)]
    )
    return wide.select(F.explode(pairs).alias("x")).select("x.*")


def leave_one_out(df: DataFrame, qi: Sequence[str], nulls: str = "keep") -> DataFrame:
    """For each QI left out: distinct tuples and uniques over the others.

    ``difference`` is the uniques over all QIs minus the uniques without it;
    ``normalized`` is that difference over the removed column's distinct
    non-NULL values, rounded to one decimal with exact halves to even (NULL
    for a column without values).  One QI gives no rows.  One grouping-sets
    aggregation over the class table covers every set.
    """
    qi = _check(qi)
    if len(qi) == 1:
        schema = "removed string, distinct_tuples bigint, uniques bigint, difference bigint, normalized double"
        return df.sparkSession.createDataFrame([], schema)
    classes = class_table(df, qi, "keep")
    sets = [list(qi)] + [[c for c in qi if c != r] for r in qi]
    stats = _grouping_stats(classes, qi, sets, nulls)
    full = stats.filter(F.col("gid") == 0).select("uniques").scalar()
    cards = cardinalities(classes, qi)
    out = stats.filter(F.col("gid") != 0).select(
        _removed_name(qi).alias("removed"),
        F.col("classes").alias("distinct_tuples"),
        "uniques",
        (full - F.col("uniques")).cast("long").alias("difference"),
    )
    out = out.join(cards, out["removed"] == cards["column_name"], "left")
    return out.select(
        "removed",
        "distinct_tuples",
        "uniques",
        "difference",
        round_half_even_ratio(F.col("difference"), F.col("cardinality"), 1).alias("normalized"),
    )


def row_risk(df: DataFrame, key: str, qi: Sequence[str]) -> DataFrame:
    """How exposed each row is, and the quasi-identifier that gives it away.

    Returns ``key``, ``class_size``, ``risk`` (one over the class size),
    ``revealing_qi`` and ``size_without``: the quasi-identifier without which
    the row would be in the largest class, and that class's size.  Ties go to
    the earlier one; where no class would grow, ``revealing_qi`` is NULL.

    The counts are made on the class table, once for each quasi-identifier left
    out.  Classes that agree on the others differ only in that one, so no
    group is larger than its number of values.  Each row then takes the counts
    of its class.
    """
    qi = _check(qi)
    names = [f"_q{i}" for i in range(len(qi))]
    classes = class_table(df, qi).select(*(F.col(qn(c)).alias(name) for c, name in zip(qi, names)), "n")
    left_out = classes.select("*", F.explode(F.array(*map(F.lit, range(len(qi))))).alias("out"))
    others = [F.when(F.col("out") != i, F.col(name)) for i, name in enumerate(names)]
    without = left_out.withColumn("without", F.sum("n").over(Window.partitionBy("out", *others)))
    best = without.groupBy(*names, "n").agg(F.max(F.struct("without", (-F.col("out")).alias("out"))).alias("best"))
    same = F.lit(True)
    for c, name in zip(qi, names):
        same = same & F.col(qn(c)).eqNullSafe(F.col(name))
    grows = F.col("best.without") > F.col("n")
    return df.select(qn(key), *map(qn, qi)).join(best, same).select(
        qn(key),
        F.col("n").alias("class_size"),
        (1 / F.col("n")).alias("risk"),
        F.when(grows, F.element_at(F.array(*map(F.lit, qi)), 1 - F.col("best.out"))).alias("revealing_qi"),
        F.col("best.without").alias("size_without"),
    )


def joint_risk(a: DataFrame, b: DataFrame, key: str, qi_a: Sequence[str], qi_b: Sequence[str], k: int) -> DataFrame:
    """What two releases of the same people give away together, in one row.

    People in both releases are matched by ``key``.  They form joint classes by
    their released values in both.  Returns ``participants``, ``classes``,
    ``joint_k`` (the smallest class, NULL without classes), ``uniques`` and
    ``below_k``, the people in joint classes of fewer than ``k``.
    """
    left = a.select(F.col(qn(key)).alias("_key"), *(F.col(qn(c)).alias(f"_a{i}") for i, c in enumerate(qi_a)))
    right = b.select(F.col(qn(key)).alias("_key"), *(F.col(qn(c)).alias(f"_b{i}") for i, c in enumerate(qi_b)))
    both = left.join(right, "_key")
    classes = both.groupBy(*both.columns[1:]).agg(F.count("*").alias("n"))
    n = F.col("n")
    return classes.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("participants"),
        F.count("*").alias("classes"),
        F.min(n).alias("joint_k"),
        F.count_if(n == 1).alias("uniques"),
        F.coalesce(F.sum(F.when(n < k, n)), F.lit(0)).cast("long").alias("below_k"),
    )


def subset_uniques(df: DataFrame, qi: Sequence[str], min_size: int = 1) -> DataFrame:
    """Classes and uniques for every subset of the QIs with ``min_size`` or more.

    ``qis`` lists the subset in QI order.  One grouping-sets aggregation over
    the class table; the number of sets is ``2 ** len(qi)``, so this is meant
    for the handful of QIs a release uses.
    """
    qi = _check(qi)
    classes = class_table(df, qi, "keep")
    sets = [list(s) for r in range(min_size, len(qi) + 1) for s in itertools.combinations(qi, r)]
    stats = _grouping_stats(classes, qi, sets, "keep")
    k = len(qi)
    members = F.filter(
        F.array(
            *[F.when((F.col("gid").bitwiseAND(F.lit(1 << (k - 1 - j)))) == 0, F.lit(c)) for j, c in enumerate(qi)]
        ),
        lambda x: x.isNotNull(),
    )
    return stats.select(
        members.alias("qis"),
        F.size(members).alias("size"),
        "classes",
        "uniques",
    )


def _measure(df: DataFrame, qi: Sequence[str], sa: str, columns: Sequence[str], nulls: str) -> DataFrame:
    return disclosure_report(df, qi, [sa], nulls).select(*columns)


def t_closeness(df: DataFrame, qi: Sequence[str], sa: str, nulls: str = "keep") -> DataFrame:
    """One row: ``t`` (see :func:`disclosure_report`)."""
    return _measure(df, qi, sa, ["t"], nulls)


def alpha_k_anonymity(df: DataFrame, qi: Sequence[str], sa: str, nulls: str = "keep") -> DataFrame:
    """One row: ``alpha`` and ``k``."""
    return _measure(df, qi, sa, ["alpha", "k"], nulls)


def entropy_l_diversity(df: DataFrame, qi: Sequence[str], sa: str, nulls: str = "keep") -> DataFrame:
    """One row: ``entropy_l``, unrounded."""
    return _measure(df, qi, sa, ["entropy_l"], nulls)


def recursive_cl_diversity(df: DataFrame, qi: Sequence[str], sa: str, nulls: str = "keep") -> DataFrame:
    """One row: ``recursive_c`` (NULL when l < 2)."""
    return _measure(df, qi, sa, ["recursive_c"], nulls)


def basic_beta_likeness(df: DataFrame, qi: Sequence[str], sa: str, nulls: str = "keep") -> DataFrame:
    """One row: ``basic_beta``."""
    return _measure(df, qi, sa, ["basic_beta"], nulls)


def enhanced_beta_likeness(df: DataFrame, qi: Sequence[str], sa: str, nulls: str = "keep") -> DataFrame:
    """One row: ``enhanced_beta`` and ``beta_cap_ok``."""
    return _measure(df, qi, sa, ["enhanced_beta", "beta_cap_ok"], nulls)


def delta_disclosure(df: DataFrame, qi: Sequence[str], sa: str, nulls: str = "keep") -> DataFrame:
    """One row: ``delta`` over observed cells and ``delta_gap``."""
    return _measure(df, qi, sa, ["delta", "delta_gap"], nulls)


def qi_impact_distinct(df: DataFrame, qi: Sequence[str]) -> DataFrame:
    """Distinct tuples with each QI left out, fewest first."""
    return leave_one_out(df, qi).select("removed", "distinct_tuples").orderBy("distinct_tuples", "removed")


def qi_impact_uniques(df: DataFrame, qi: Sequence[str], nulls: str = "keep") -> DataFrame:
    """Uniques lost with each QI left out, by normalized difference, largest first."""
    return leave_one_out(df, qi, nulls).select("removed", "uniques", "difference", "normalized").orderBy(
        F.desc_nulls_last("normalized"), "removed"
    )
