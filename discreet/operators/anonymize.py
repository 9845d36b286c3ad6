"""Generalization, suppression and the anonymization search.

Full-domain generalization replaces every value of a quasi-identifier (QI)
by its label at one level of a hierarchy; a *state* picks one level per QI.
Classes smaller than ``k`` (or, for l-diversity, with too few sensitive
values) are suppressed, within a budget on the share of suppressed rows.

All search work runs on a **level table**: the class table over the raw QIs
(and the sensitive value, when one is constrained) with one label column per
QI and level.  Its size is bounded by the number of distinct raw tuples, not
by the row count, and every state is one aggregation over it.  The table is
checkpointed once, so each search step reads a small stored table instead of
re-scanning the input.  Only one summary row per step comes back to the
driver.  Rows are touched twice: once to build the level table and once to
generalize and filter them for the release.

Search (greedy, in the style of Datafly): start with every QI at level 0.
While the state fails, raise by one level the QI that has a level left and
the most distinct values at its current level (NULL counts as a value), ties
going to the earlier QI.  A state passes when the suppressed rows are at
most ``max_suppression_pct`` percent of all rows, some class survives, and
the optional l, t or delta condition holds.  No QI left is an error.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from discreet.functions import text_of
from discreet.operators.clean import q
from discreet.session import cut_lineage, job_dir
from discreet.sources.tables import write_table

STAR = "*"
# Growth of the level table allowed between two re-aggregations of a lattice scan.
LATTICE_FAN_OUT = 8


def _nullsafe_join_cond(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for a, b in pairs:
        t = left[q(a)].eqNullSafe(right[q(b)])
        cond = t if cond is None else cond & t
    return cond


# -- hierarchies on rows ---------------------------------------------------------


def mask_identifiers(df: DataFrame, ident: Sequence[str]) -> DataFrame:
    """Overwrite every value of the direct identifiers (NULL included) with ``*``."""
    missing = [c for c in ident if c not in df.columns]
    if missing:
        raise ValueError(f"identifier columns not found: {missing}")
    ident = set(ident)
    return df.select([F.lit(STAR).alias(c) if c in ident else F.col(q(c)) for c in df.columns])


def hierarchy_lookup(hierarchy: DataFrame, attribute: str, level: int) -> DataFrame:
    """``(value, label)`` of one attribute at one level (level >= 1)."""
    return hierarchy.filter((F.col("attribute") == F.lit(attribute)) & (F.col("level") == F.lit(level))).select(
        F.col("value").alias("_hv"), F.col("label").alias("_hl")
    )


def apply_hierarchy(
    df: DataFrame,
    hierarchy: DataFrame,
    levels: Mapping[str, int],
    attributes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace each QI by its label at the chosen level.

    Values are rendered as text first (integers without a decimal point).
    Level 0 keeps the value; above 0, a value without a hierarchy line (NULL
    included) becomes ``*``.  Each lookup is one attribute's lines at one
    level; Spark broadcasts it if its bytes allow.
    """
    attributes = attributes or {}
    out = df
    for c, level in levels.items():
        if level == 0:
            out = out.withColumn(c, text_of(F.col(q(c))))
            continue
        lookup = hierarchy_lookup(hierarchy, attributes.get(c, c), level)
        joined = out.join(lookup, text_of(out[q(c)]) == F.col("_hv"), "left")
        out = joined.select(
            [F.coalesce(F.col("_hl"), F.lit(STAR)).alias(x) if x == c else F.col(q(x)) for x in df.columns]
        )
    return out


# -- the level table -------------------------------------------------------------


@dataclass
class LevelTable:
    """Classes (or cells) over the raw QIs, with label columns per level.

    ``labels[qi][level]`` names the column holding that QI's label at that
    level; ``count`` names the row-count column; ``sa`` the sensitive value
    column, if any.
    """

    table: DataFrame
    qi: list[str]
    labels: dict[str, list[str]]
    sa: str | None = None
    count: str = "_c"
    _cardinality: dict[str, list[int]] | None = None

    def top(self, c: str) -> int:
        return len(self.labels[c]) - 1

    @property
    def cardinality(self) -> dict[str, list[int]]:
        """Distinct labels per QI and level (NULL counted), computed on first use."""
        if self._cardinality is None:
            self._cardinality = _cardinalities(self)
        return self._cardinality


def _label_name(i: int, level: int) -> str:
    return f"_q{i}_l{level}"


def _base_cells(df: DataFrame, qi: Sequence[str], sa: str | None) -> DataFrame:
    keys = [F.col(q(c)).alias(f"_q{i}") for i, c in enumerate(qi)]
    if sa is not None:
        keys.append(text_of(F.col(q(sa))).alias("_sv"))
    return df.select(keys).groupBy([k for k in ([f"_q{i}" for i in range(len(qi))] + (["_sv"] if sa else []))]).agg(
        F.count("*").alias("_c")
    )


def star_level_table(df: DataFrame, qi: Sequence[str], sa: str | None = None) -> LevelTable:
    """Level table for value-to-``*`` hierarchies (levels 0 and 1)."""
    cells = _base_cells(df, qi, sa)
    cols = [F.col("*")]
    labels = {}
    for i, c in enumerate(qi):
        cols.append(text_of(F.col(f"_q{i}")).alias(_label_name(i, 0)))
        cols.append(F.lit(STAR).alias(_label_name(i, 1)))
        labels[c] = [_label_name(i, 0), _label_name(i, 1)]
    table = cut_lineage(cells.select(cols))
    return LevelTable(table, list(qi), labels, "_sv" if sa else None)


def hierarchy_level_table(
    df: DataFrame,
    qi: Sequence[str],
    hierarchy: DataFrame,
    tops: Mapping[str, int],
    attributes: Mapping[str, str] | None = None,
    sa: str | None = None,
) -> LevelTable:
    """Level table for multi-level hierarchies (long form, see
    :func:`discreet.sources.hierarchy.load_hierarchy`).

    ``tops[qi]`` is the QI's top level; labels above the hierarchy's own
    depth and values without a line are ``*``.
    """
    attributes = attributes or {}
    cells = _base_cells(df, qi, sa)
    table = cells
    labels = {}
    # One lookup row per (attribute, value): its labels ordered by level.
    lookup_all = (
        hierarchy.filter(F.col("level") >= 1)
        .groupBy("attribute", "value")
        .agg(F.array_sort(F.collect_list(F.struct("level", "label"))).alias("_ls"))
        .select("attribute", "value", F.transform("_ls", lambda x: x["label"]).alias("_ls"))
    )
    for i, c in enumerate(qi):
        top = tops[c]
        lookup = lookup_all.filter(F.col("attribute") == F.lit(attributes.get(c, c))).select(
            F.col("value").alias("_hv"), "_ls"
        )
        joined = table.join(lookup, text_of(table[f"_q{i}"]) == F.col("_hv"), "left")
        new_cols = [F.col(q(x)) for x in table.columns]
        new_cols.append(text_of(F.col(f"_q{i}")).alias(_label_name(i, 0)))
        for lv in range(1, top + 1):
            label = F.lit(STAR) if lv == top else F.coalesce(F.get(F.col("_ls"), lv - 1), F.lit(STAR))
            new_cols.append(label.alias(_label_name(i, lv)))
        table = joined.select(new_cols)
        labels[c] = [_label_name(i, lv) for lv in range(top + 1)]
    return LevelTable(cut_lineage(table), list(qi), labels, "_sv" if sa else None)


def _cardinalities(lt: LevelTable) -> dict[str, list[int]]:
    """Distinct labels per QI and level, NULL counted as a value (one job)."""
    aggs = []
    for c in lt.qi:
        for col in lt.labels[c]:
            aggs.append((F.count_distinct(col) + F.max(F.col(col).isNull().cast("int"))).alias(col))
    row = lt.table.agg(*aggs).first()
    return {c: [int(row[col] or 0) for col in lt.labels[c]] for c in lt.qi}


# -- evaluating states -----------------------------------------------------------


@dataclass
class Constraint:
    """What a surviving class and a state must satisfy."""

    k: int
    max_suppression_pct: float
    l: int | None = None
    t: float | None = None
    delta: float | None = None


def _state_columns(lt: LevelTable, levels: Mapping[str, int]) -> list[str]:
    return [lt.labels[c][levels[c]] for c in lt.qi]


def state_cells(lt: LevelTable, levels: Mapping[str, int], con: Constraint) -> DataFrame:
    """Classes (or cells) at a state, each flagged ``_pass``."""
    cols = _state_columns(lt, levels)
    if lt.sa is None:
        g = lt.table.groupBy(cols).agg(F.sum(lt.count).alias("_c"))
        return g.withColumn("_n", F.col("_c")).withColumn("_pass", F.col("_c") >= con.k)
    g = lt.table.groupBy(cols + [lt.sa]).agg(F.sum(lt.count).alias("_c"))
    w = Window.partitionBy(*cols)
    g = g.withColumn("_n", F.sum("_c").over(w)).withColumn("_m", F.count("*").over(w))
    ok = F.col("_n") >= con.k
    if con.l is not None:
        ok = ok & (F.col("_m") >= con.l)
    return g.withColumn("_pass", ok)


def state_stats(lt: LevelTable, levels: Mapping[str, int], con: Constraint) -> dict:
    """One summary row of a state: rows, failing rows, passing classes, t, delta."""
    cells = state_cells(lt, levels, con)
    cols = _state_columns(lt, levels)
    agg = [
        F.sum("_c").alias("rows"),
        F.coalesce(F.sum(F.when(~F.col("_pass"), F.col("_c"))), F.lit(0)).alias("failing"),
    ]
    if lt.sa is None:
        agg.append(F.count_if("_pass").alias("passing_classes"))
        return cells.agg(*agg).first().asDict() | {"t": None, "delta": None}
    row = cells.agg(*agg).first().asDict()
    classes = cells.filter("_pass").groupBy(cols).agg(F.lit(1).alias("x")).count()
    row["passing_classes"] = classes
    row["t"] = row["delta"] = None
    if (con.t is not None or con.delta is not None) and classes > 0:
        surv = cells.filter("_pass")
        p = surv.groupBy(lt.sa).agg(F.sum("_c").alias("_sv_c"))
        total = surv.agg(F.sum("_c")).scalar()
        j = surv.join(p, surv[lt.sa].eqNullSafe(p[lt.sa])).drop(p[lt.sa])
        qv = F.col("_c") / F.col("_n")
        pv = F.col("_sv_c") / total
        per_class = j.groupBy(cols).agg(
            F.sum(F.greatest(qv - pv, F.lit(0.0))).alias("_t"), F.max(F.abs(F.log(qv / pv))).alias("_d")
        )
        m = per_class.agg(F.max("_t").alias("t"), F.max("_d").alias("delta")).first()
        row["t"], row["delta"] = m["t"], m["delta"]
    return row


def state_passes(stats: Mapping, con: Constraint) -> bool:
    rows, failing = stats["rows"] or 0, stats["failing"] or 0
    ok = 100 * failing <= con.max_suppression_pct * rows and (stats["passing_classes"] or 0) > 0
    if ok and con.t is not None:
        ok = stats["t"] is not None and stats["t"] <= con.t
    if ok and con.delta is not None:
        ok = stats["delta"] is not None and stats["delta"] < con.delta
    return ok


class NoGeneralization(RuntimeError):
    """No state of the hierarchies satisfies the constraint."""


@dataclass
class SearchResult:
    levels: dict[str, int]
    raised: list[str]
    stats: dict


def greedy_search(lt: LevelTable, con: Constraint) -> SearchResult:
    """Raise QIs one level at a time until the state passes (see module doc)."""
    levels = {c: 0 for c in lt.qi}
    raised: list[str] = []
    while True:
        stats = state_stats(lt, levels, con)
        if state_passes(stats, con):
            return SearchResult(levels, raised, stats)
        candidates = [c for c in lt.qi if levels[c] < lt.top(c)]
        if not candidates:
            raise NoGeneralization(
                f"no generalization of {lt.qi} reaches k={con.k} within "
                f"{con.max_suppression_pct}% suppression"
            )
        pick = max(candidates, key=lambda c: (lt.cardinality[c][levels[c]], -lt.qi.index(c)))
        levels[pick] += 1
        raised.append(pick)


def passing_classes(lt: LevelTable, levels: Mapping[str, int], con: Constraint) -> DataFrame:
    """The label tuples of the surviving classes at a state."""
    cols = _state_columns(lt, levels)
    cells = state_cells(lt, levels, con).filter("_pass")
    return cells.select([F.col(c).alias(f"_k{i}") for i, c in enumerate(cols)]).distinct()


# -- generalizing and suppressing rows -------------------------------------------


def star_generalize(df: DataFrame, qi: Sequence[str], levels: Mapping[str, int]) -> DataFrame:
    """QIs as text, or ``*`` where the level is 1 (value-to-``*`` hierarchies)."""
    qi = set(qi)
    return df.select(
        [
            (F.lit(STAR) if levels[c] >= 1 else text_of(F.col(q(c)))).alias(c) if c in qi else F.col(q(c))
            for c in df.columns
        ]
    )


def split_release(generalized: DataFrame, qi: Sequence[str], keep: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose generalized class is in ``keep`` and the rest.

    ``keep`` has columns ``_k0, _k1, ...`` in QI order; the join is null-safe.
    The classes are stored first: Spark then knows their size, and sends them
    to the rows instead of shuffling rows by class, where a few classes hold most.
    """
    pairs = [(c, f"_k{i}") for i, c in enumerate(qi)]
    if not pairs:
        return generalized, generalized.limit(0)
    keep = write_table(keep, job_dir(keep.sparkSession, "kept-classes"))
    cond = _nullsafe_join_cond(generalized, keep, pairs)
    return generalized.join(keep, cond, "left_semi"), generalized.join(keep, cond, "left_anti")


def suppress_small_classes(df: DataFrame, qi: Sequence[str], k: int) -> DataFrame:
    """Remove the rows of classes smaller than ``k`` (NULL is a value).

    The class sizes come from an aggregation (partial on the map side); see
    :func:`split_release` for how rows meet the classes of ``k`` or more.
    """
    classes = df.groupBy([q(c) for c in qi]).agg(F.count("*").alias("_n")).filter(F.col("_n") >= k)
    keep = classes.select([F.col(q(c)).alias(f"_k{i}") for i, c in enumerate(qi)])
    return split_release(df, qi, keep)[0]


# -- lattice scans -----------------------------------------------------------------


def star_lattice_scan(df: DataFrame, qi: Sequence[str], k: int, max_suppression_pct: float) -> DataFrame:
    """Every value-to-``*`` state of the QIs in one grouping-sets aggregation.

    A QI set to ``*`` is a rolled-up column, so the grouping set of a state
    is the QIs left raw.  ``generalized`` lists the QIs at ``*`` in QI order.
    """
    qi = list(qi)
    classes = df.groupBy([q(c) for c in qi]).agg(F.count("*").alias("_n"))
    sets = [[q(c) for c in qi if c not in gen] for r in range(len(qi) + 1) for gen in itertools.combinations(qi, r)]
    g = classes.groupingSets(sets, *[q(c) for c in qi]).agg(F.sum("_n").alias("_n"), F.grouping_id().alias("_gid"))
    total = classes.agg(F.sum("_n")).scalar()
    per = g.groupBy("_gid").agg(
        F.count("*").cast("long").alias("classes"),
        F.min("_n").cast("long").alias("k"),
        F.coalesce(F.sum(F.when(F.col("_n") < k, F.col("_n"))), F.lit(0)).cast("long").alias("failing_rows"),
        F.max("_n").alias("_max"),
    )
    n = len(qi)
    gen = F.filter(
        F.array(*[F.when(F.col("_gid").bitwiseAND(F.lit(1 << (n - 1 - j))) != 0, F.lit(c)) for j, c in enumerate(qi)]),
        lambda x: x.isNotNull(),
    )
    passes = (F.lit(100) * F.col("failing_rows") <= F.lit(max_suppression_pct) * total) & (F.col("_max") >= k)
    return per.select(gen.alias("generalized"), "classes", "k", "failing_rows", passes.alias("passes"))


def level_lattice_scan(lt: LevelTable, k: int, max_suppression_pct: float) -> DataFrame:
    """Every combination of levels against k and the suppression budget.

    The level table is expanded one QI at a time (each class once per level
    of that QI, labels taken from a per-QI label array) and re-aggregated
    after each step, with partial aggregation on the map side.  Half-way,
    classes are brought together by their labels so far; the other QIs are
    expanded and merged there without another shuffle.  The work is bounded
    by classes times states, never by rows, and the generated code stays
    small however many states there are.  The result has one ``INT``
    level column per QI (named as the QI), ``classes``, ``k``,
    ``failing_rows`` and ``passes``.
    """
    qi = lt.qi
    n = len(qi)
    # Expand one QI at a time and aggregate after each, so that coarse
    # levels merge classes before the next QI multiplies them.
    cur = lt.table.select(
        *[F.array(*[F.col(col) for col in lt.labels[c]]).alias(f"_a{i}") for i, c in enumerate(qi)],
        F.col(lt.count).alias("_c"),
    )
    keys: list[str] = []
    fan_out = 1
    for i in range(n):
        rest = [f"_a{j}" for j in range(i + 1, n)]
        if i == (n + 1) // 2:
            # From here on, only classes with equal labels so far can merge.
            # They still multiply in their tasks, so there are more of these.
            parts = int(cur.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            cur = cur.repartition(parts * (lt.top(qi[i]) + 1), *keys)
        cur = cur.select(*keys, F.posexplode(f"_a{i}").alias(f"_v{i}", f"_l{i}"), *rest, "_c")
        keys += [f"_v{i}", f"_l{i}"]
        fan_out *= lt.top(qi[i]) + 1
        # Consecutive expansions need no shuffle; re-aggregate once the rows
        # have multiplied enough for merging to pay for an exchange.
        if fan_out >= LATTICE_FAN_OUT or i == n - 1:
            cur = cur.groupBy(*keys, *rest).agg(F.sum("_c").alias("_c"))
            fan_out = 1
    total = lt.table.agg(F.sum(lt.count)).scalar()
    per = cur.groupBy(*[f"_v{i}" for i in range(n)]).agg(
        F.count("*").cast("long").alias("classes"),
        F.min("_c").cast("long").alias("k"),
        F.coalesce(F.sum(F.when(F.col("_c") < k, F.col("_c"))), F.lit(0)).cast("long").alias("failing_rows"),
        F.max("_c").alias("_max"),
    )
    passes = (F.lit(100) * F.col("failing_rows") <= F.lit(max_suppression_pct) * total) & (F.col("_max") >= k)
    levels = [F.col(f"_v{i}").cast("int").alias(c) for i, c in enumerate(qi)]
    return per.select(*levels, "classes", "k", "failing_rows", passes.alias("passes"))


def suppression_curve(df: DataFrame, qi: Sequence[str], k_min: int = 2, k_max: int = 50) -> DataFrame:
    """Rows suppressed, released and classes kept for each k in a range.

    Class sizes are histogrammed (one row per distinct size), and each size
    ``n`` contributes to every ``k > n`` in the range, so the work is bounded
    by the number of distinct sizes times the range, whatever the row count.
    """
    classes = df.groupBy([q(c) for c in qi]).agg(F.count("*").alias("_n"))
    hist = classes.groupBy("_n").agg(F.count("*").alias("_classes"))
    total_rows = hist.agg(F.sum(F.col("_n") * F.col("_classes"))).scalar()
    total_classes = hist.agg(F.sum("_classes")).scalar()
    small = hist.filter(F.col("_n") < k_max).select(
        F.explode(F.sequence(F.greatest(F.col("_n") + 1, F.lit(k_min)), F.lit(k_max))).alias("k"),
        (F.col("_n") * F.col("_classes")).alias("_rows"),
        "_classes",
    )
    contrib = small.groupBy("k").agg(F.sum("_rows").alias("_sup"), F.sum("_classes").alias("_gone"))
    ks = df.sparkSession.range(k_min, k_max + 1).select(F.col("id").cast("int").alias("k"))
    j = ks.join(contrib, "k", "left")
    sup = F.coalesce(F.col("_sup"), F.lit(0))
    return j.select(
        "k",
        sup.cast("long").alias("suppressed_rows"),
        (F.coalesce(total_rows, F.lit(0)) - sup).cast("long").alias("released_rows"),
        (F.coalesce(total_classes, F.lit(0)) - F.coalesce(F.col("_gone"), F.lit(0))).cast("long").alias("classes_kept"),
    )


# -- audits ------------------------------------------------------------------------


def release_audit(original: DataFrame, released: DataFrame, qi: Sequence[str], sa: str) -> DataFrame:
    """Achieved k, l and t of a release and the rows it suppressed.

    One row: ``k, l, t, suppressed, suppressed_pct``.  Each part is a scalar
    subquery, so no join is needed to put them side by side.
    """
    from discreet.operators.risk import disclosure_report

    rep = disclosure_report(released, qi, [sa])
    n_orig = original.agg(F.count("*")).scalar()
    n_rel = released.agg(F.count("*")).scalar()
    return rep.select(
        "k",
        "l",
        "t",
        (n_orig - n_rel).cast("long").alias("suppressed"),
        (F.lit(100.0) * (n_orig - n_rel) / n_orig).alias("suppressed_pct"),
    )


def release_utility(original: DataFrame, released: DataFrame, qi: Sequence[str], k: int) -> DataFrame:
    """One row: how hard a release's rows are to tell apart, and how far its classes exceed ``k``.

    ``discernibility`` charges every released row the size of its class, and
    every suppressed row the size of the original table.  ``avg_class_size``
    is the mean class size in multiples of ``k``.
    """
    n = original.agg(F.count("*")).scalar()
    classes = released.groupBy([q(c) for c in qi]).agg(F.count("*").alias("_n"))
    rows = F.coalesce(F.sum("_n"), F.lit(0))
    return classes.agg(
        (F.coalesce(F.sum(F.col("_n") * F.col("_n")), F.lit(0)) + (n - rows) * n).alias("discernibility"),
        F.try_divide(rows, k * F.count("*")).alias("avg_class_size"),
    )


def information_loss(original: DataFrame, released: DataFrame, qi: Sequence[str]) -> DataFrame:
    """Per QI: distinct values before and after (NULL counted) and the share
    of released cells set to ``*``."""

    def distincts(df: DataFrame, prefix: str) -> DataFrame:
        return df.agg(
            *[(F.count_distinct(q(c)) + F.max(F.col(q(c)).isNull().cast("int"))).alias(f"{prefix}{i}") for i, c in enumerate(qi)]
        )

    before = distincts(original, "b")
    after = released.agg(
        F.count("*").alias("_rows"),
        *[(F.count_distinct(q(c)) + F.max(F.col(q(c)).isNull().cast("int"))).alias(f"a{i}") for i, c in enumerate(qi)],
        *[F.count_if(F.col(q(c)).cast("string") == F.lit(STAR)).alias(f"s{i}") for i, c in enumerate(qi)],
    )
    rows = []
    for i, c in enumerate(qi):
        rows.append(
            F.struct(
                F.lit(c).alias("qi"),
                before.select(F.col(f"b{i}")).scalar().cast("long").alias("distinct_before"),
                F.coalesce(F.col(f"a{i}"), F.lit(0)).cast("long").alias("distinct_after"),
                F.when(F.col("_rows") > 0, F.lit(100.0) * F.col(f"s{i}") / F.col("_rows")).otherwise(F.lit(0.0)).alias("star_pct"),
            )
        )
    return after.select(F.explode(F.array(*rows)).alias("x")).select("x.*")
