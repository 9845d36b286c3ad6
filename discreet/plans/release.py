"""Release jobs: hierarchies, lattice scans, anonymized releases and audits.

The screening release uses the lower-cased screening table, six release
quasi-identifiers generalized from value to ``*``, ``dissociation`` as the
direct identifier that is masked, k = 15 and a 60% suppression budget.
Variants add 2-diversity, t-closeness (t = 0.5) or delta-disclosure
(delta = 5) on race.  Every release job writes the release, the suppressed
rows (with their original values) and the chosen levels under a fresh
folder of the checkpoint root, and returns the release as written.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from discreet.operators import anonymize as an
from discreet.operators import risk
from discreet.operators.clean import lower_names, null_sentinels, q
from discreet.operators.dedup import KEY, latest_per_key
from discreet.operators.inference import guess_left_out
from discreet.operators.profile import preview
from discreet.plans.assess import k_anonymize
from discreet.plans.disclosure import screening_table
from discreet.plans.screening import RELEASE_IDENT, RELEASE_QI, RELEASE_SA
from discreet.session import job_dir
from discreet.sources.hierarchy import (
    build_star_hierarchy,
    load_hierarchy,
    read_hierarchy,
    uncovered_values,
    write_hierarchy,
    write_hierarchy_lines,
)
from discreet.sources.tables import read_table, write_table

K = 15
MAX_SUPPRESSION_PCT = 60.0
L_DIVERSITY = 2
T_CLOSENESS = 0.5
DELTA = 5.0

# Demographic QIs generalized with the supplied multi-level hierarchy, and
# the level each one's top ('*') sits at.
DEMOGRAPHIC_QI = ("AGE", "GENDER", "RACE_1", "EDUCATION", "MARITAL_STATUS", "EMPLOYMENT")
DEMOGRAPHIC_TOPS = {"AGE": 3, "GENDER": 2, "RACE_1": 2, "EDUCATION": 2, "MARITAL_STATUS": 2, "EMPLOYMENT": 2}
# Screening QIs that can be generalized from the answers as given.
CODED_QI = ("AGE", "EDUCATION", "MARITAL_STATUS", "EMPLOYMENT")
# Levels used to show the hierarchy on raw codes.
DEMOGRAPHIC_SHOW_LEVELS = {"AGE": 2, "GENDER": 1, "RACE_1": 1, "EDUCATION": 1, "MARITAL_STATUS": 1, "EMPLOYMENT": 1}


def lower_screening(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The screening table, or some columns of it, with lower-case names."""
    return lower_names(screening_table(spark, data_dir, columns))


def screening_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the screening table and write it; returns the written table."""
    return screening_table(spark, data_dir)


def qi_hierarchy_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value-to-``*`` hierarchies of the release QIs, written one file set per QI."""
    h = build_star_hierarchy(lower_screening(spark, data_dir, RELEASE_QI), RELEASE_QI)
    return write_hierarchies(spark, h)


def write_hierarchies(spark: SparkSession, h: DataFrame, out: str | None = None) -> DataFrame:
    out = out or f"{job_dir(spark, 'qi_hierarchy')}/hierarchies"
    stored = write_table(h, f"{out}.parquet")
    write_hierarchy(stored, out)
    return stored


def qi_hierarchy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supplied hierarchy in long form: one row per attribute, value, level."""
    return load_hierarchy(read_table(spark, data_dir, "qi_hierarchy"))


def hierarchy_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that the supplied hierarchies don't cover, and how many people have them.

    The hierarchies are written as one headerless file set per attribute and
    read back from there, as a user's own files would be.
    """
    folder = f"{job_dir(spark, 'hierarchy_gaps')}/hierarchies"
    write_hierarchy_lines(read_table(spark, data_dir, "qi_hierarchy"), folder)
    hierarchy = read_hierarchy(spark, {c: f"{folder}/attribute={c}" for c in (*DEMOGRAPHIC_QI, "handedness")})
    gaps = uncovered_values(latest_demographics(spark, data_dir), hierarchy, DEMOGRAPHIC_QI).unionAll(
        uncovered_values(read_table(spark, data_dir, "participants"), hierarchy, ["handedness"])
    )
    return gaps.withColumnRenamed("rows", "participants")


def latest_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest raw demographics per participant, -999 as NULL in the QIs."""
    demo = latest_per_key(read_table(spark, data_dir, "demographics"))
    return null_sentinels(demo.select(KEY, *DEMOGRAPHIC_QI))


def hierarchy_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw demographic codes generalized to fixed levels of the hierarchy."""
    h = qi_hierarchy_load(spark, data_dir)
    return an.apply_hierarchy(latest_demographics(spark, data_dir), h, DEMOGRAPHIC_SHOW_LEVELS)


def identifier_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screening table with the direct identifiers overwritten by ``*``."""
    return an.mask_identifiers(lower_screening(spark, data_dir), RELEASE_IDENT)


def small_class_suppress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screening rows whose raw release-QI class has at least k rows."""
    return an.suppress_small_classes(lower_screening(spark, data_dir), RELEASE_QI, K)


def generalization_lattice_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 64 value-to-``*`` states of the release QIs against k and the budget."""
    return an.star_lattice_scan(lower_screening(spark, data_dir, RELEASE_QI), RELEASE_QI, K, MAX_SUPPRESSION_PCT)


def multilevel_lattice_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 972 level combinations of the demographic hierarchy against k and the budget."""
    lt = an.hierarchy_level_table(
        latest_demographics(spark, data_dir), DEMOGRAPHIC_QI, qi_hierarchy_load(spark, data_dir), DEMOGRAPHIC_TOPS
    )
    return an.level_lattice_scan(lt, K, MAX_SUPPRESSION_PCT)


def k_suppression_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows small-class suppression removes for each k from 2 to 50."""
    return an.suppression_curve(lower_screening(spark, data_dir, RELEASE_QI), RELEASE_QI, 2, 50)


@dataclass
class Release:
    release: DataFrame
    suppressed: DataFrame
    levels: dict[str, int]
    raised: list[str]
    folder: str
    screening: DataFrame


def _levels_table(spark: SparkSession, qi, levels, raised) -> DataFrame:
    order = {c: i + 1 for i, c in reversed(list(enumerate(raised)))}
    return spark.createDataFrame(
        [(c, levels[c], order.get(c)) for c in qi], "qi string, level int, first_raised_at_step int"
    )


def anonymize_screening(
    spark: SparkSession,
    data_dir: str,
    con: an.Constraint,
    sa: str | None = None,
    job: str = "screening_release",
    screening: DataFrame | None = None,
    ident: Sequence[str] = RELEASE_IDENT,
    **hierarchy,
) -> Release:
    """Search, generalize, suppress and mask the screening table; write all parts.

    Takes the table itself if it is at hand, and the hierarchy arguments of
    :func:`discreet.plans.assess.k_anonymize`.
    """
    s = lower_screening(spark, data_dir) if screening is None else screening
    out = job_dir(spark, job)
    r = k_anonymize(s, ident, RELEASE_QI, con, sa, **hierarchy)
    release = write_table(r.release, f"{out}/release")
    suppressed = write_table(r.suppressed, f"{out}/suppressed")
    _levels_table(spark, RELEASE_QI, r.levels, r.raised).write.mode("overwrite").json(f"{out}/levels")
    return Release(release, suppressed, r.levels, r.raised, out, s)


def screening_k_anonymize_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-anonymous screening release within a 60% suppression budget.

    Also writes the value-to-``*`` hierarchies it generalizes with and the
    release audit next to the release.
    """
    r = anonymize_screening(spark, data_dir, an.Constraint(K, MAX_SUPPRESSION_PCT), job="screening_k_anonymize")
    write_hierarchies(spark, build_star_hierarchy(r.screening, RELEASE_QI), f"{r.folder}/hierarchies")
    audit = an.release_audit(r.screening, r.release, RELEASE_QI, RELEASE_SA)
    audit.write.mode("overwrite").json(f"{r.folder}/audit")
    return r.release


def _multilevel_release(spark: SparkSession, data_dir: str, columns: Sequence[str] = ()) -> Release:
    """The screening release, or some columns of it, with the supplied hierarchies for four raw demographic codes."""
    codes = {c.lower(): f"{c.lower()}_code" for c in CODED_QI}
    s = lower_names(screening_table(spark, data_dir, columns and [*columns, *codes.values()], CODED_QI))
    s = s.select([F.col(codes.get(c, c)).alias(c) for c in s.columns if c not in codes.values()])
    return anonymize_screening(
        spark, data_dir, an.Constraint(K, MAX_SUPPRESSION_PCT), job="screening_multilevel", screening=s,
        ident=[] if columns else RELEASE_IDENT,
        hierarchy=qi_hierarchy_load(spark, data_dir),
        tops={c: DEMOGRAPHIC_TOPS[c.upper()] if c in codes else 1 for c in RELEASE_QI},
        attributes={c.lower(): c for c in CODED_QI},
    )


def screening_multilevel_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-anonymous screening release with the supplied hierarchies for age, education, marital status and employment.

    Also writes the release audit next to the release.
    """
    r = _multilevel_release(spark, data_dir)
    an.release_audit(r.screening, r.release, RELEASE_QI, RELEASE_SA).write.json(f"{r.folder}/audit")
    return r.release


def suppressed_inference_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guesses of the depression flag of participants that the k-anonymous release leaves out."""
    r = _k_release(spark, data_dir)
    return guess_left_out(r.release, r.suppressed, KEY, "depressive_indication")


def joint_release_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each pair of three releases gives away about people who are in both."""
    releases = {
        "screening_k_anonymize_release": (_k_release(spark, data_dir, [KEY, *RELEASE_QI]).release, RELEASE_QI),
        "screening_multilevel_release": (_multilevel_release(spark, data_dir, [KEY, *RELEASE_QI]).release, RELEASE_QI),
        "demographics_k_anonymize_release": (demographics_k_anonymize_release(spark, data_dir), DEMOGRAPHIC_QI),
    }
    pairs = [
        risk.joint_risk(a, b, KEY, qi_a, qi_b, K).select(
            F.lit(name_a).alias("release_a"), F.lit(name_b).alias("release_b"),
            "participants", "classes", "joint_k", "uniques", F.col("below_k").alias(f"below_{K}"),
        )
        for (name_a, (a, qi_a)), (name_b, (b, qi_b)) in itertools.combinations(releases.items(), 2)
    ]
    return reduce(DataFrame.unionAll, pairs)


def screening_l_diversify_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-anonymous, 2-diverse (in race) screening release."""
    con = an.Constraint(K, MAX_SUPPRESSION_PCT, l=L_DIVERSITY)
    return anonymize_screening(spark, data_dir, con, RELEASE_SA, "screening_l_diversify").release


def screening_t_closeness_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-anonymous screening release with race t-closeness at most 0.5."""
    con = an.Constraint(K, MAX_SUPPRESSION_PCT, t=T_CLOSENESS)
    return anonymize_screening(spark, data_dir, con, RELEASE_SA, "screening_t_closeness").release


def screening_delta_disclosure_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-anonymous screening release with race delta-disclosure below 5."""
    con = an.Constraint(K, MAX_SUPPRESSION_PCT, delta=DELTA)
    return anonymize_screening(spark, data_dir, con, RELEASE_SA, "screening_delta_disclosure").release


def _k_release(spark: SparkSession, data_dir: str, columns: Sequence[str] = ()) -> Release:
    """The k-anonymous release, or for a report only the ``columns`` it needs: the QIs and others but the identifier.

    The classes, and so the released rows, depend on the QIs alone.
    """
    return anonymize_screening(
        spark, data_dir, an.Constraint(K, MAX_SUPPRESSION_PCT), job="screening_k_anonymize",
        screening=lower_screening(spark, data_dir, columns), ident=[] if columns else RELEASE_IDENT,
    )


def suppressed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screening rows left out of the k-anonymous release, with original values."""
    return _k_release(spark, data_dir).suppressed


def release_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Achieved k, l and t (race) of the k-anonymous release and its suppression."""
    r = _k_release(spark, data_dir, [*RELEASE_QI, RELEASE_SA])
    return an.release_audit(r.screening, r.release, RELEASE_QI, RELEASE_SA)


def release_category_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marital-status counts in the screening table, the release and the suppressed rows."""
    r = _k_release(spark, data_dir, RELEASE_QI)
    s = r.screening
    before = s.groupBy(F.col("marital_status").alias("value")).agg(F.count("*").alias("screening"))
    gone = r.suppressed.groupBy(F.col("marital_status").alias("_v")).agg(F.count("*").alias("suppressed"))
    j = before.join(gone, before["value"].eqNullSafe(gone["_v"]), "left")
    sup = F.coalesce(F.col("suppressed"), F.lit(0)).cast("long")
    return j.select("value", F.col("screening").cast("long"), (F.col("screening") - sup).cast("long").alias("released"), sup.alias("suppressed"))


def release_information_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release QI: distinct values before and after, and the share set to ``*``."""
    r = _k_release(spark, data_dir, RELEASE_QI)
    return an.information_loss(r.screening, r.release, RELEASE_QI)


def release_utility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each release generalizes its QIs, and what detail its classes keep.

    One row per release and QI; a release that its constraint rules out has none.
    """
    s = lower_screening(spark, data_dir, [*RELEASE_QI, RELEASE_SA])
    budget = {"k": K, "max_suppression_pct": MAX_SUPPRESSION_PCT}

    def star(sa: str | None = None, **limits) -> Release:
        return anonymize_screening(spark, data_dir, an.Constraint(**budget, **limits), sa, screening=s, ident=[])

    single = dict.fromkeys(RELEASE_QI, 1)
    coded = {c.lower(): DEMOGRAPHIC_TOPS[c] for c in CODED_QI}
    releases = {
        "screening_k_anonymize_release": (star, single),
        "screening_l_diversify_release": (lambda: star(RELEASE_SA, l=L_DIVERSITY), single),
        "screening_t_closeness_release": (lambda: star(RELEASE_SA, t=T_CLOSENESS), single),
        "screening_delta_disclosure_release": (lambda: star(RELEASE_SA, delta=DELTA), single),
        "screening_multilevel_release": (lambda: _multilevel_release(spark, data_dir, RELEASE_QI), single | coded),
        "demographics_k_anonymize_release": (lambda: _demographics_release(spark, data_dir), DEMOGRAPHIC_TOPS),
    }
    reports = []
    for name, (make, tops) in releases.items():
        try:
            r = make()
        except an.NoGeneralization:
            continue
        heights = [F.struct(F.lit(c.lower()).alias("qi"), F.lit(r.levels[c]).alias("height"), F.lit(top).alias("top_level")) for c, top in tops.items()]
        utility = an.release_utility(r.screening, r.release, list(tops), K)
        reports.append(utility.select(F.lit(name).alias("release"), F.inline(F.array(*heights)), "discernibility", "avg_class_size"))
    if not reports:
        raise an.NoGeneralization("no release satisfies its constraint")
    return reduce(DataFrame.unionAll, reports)


def release_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten release rows in participant order."""
    return preview(_k_release(spark, data_dir).release, 10, ["participant_id"])


def demographics_k_anonymize_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-anonymous demographics generalized with the supplied multi-level hierarchy."""
    return _demographics_release(spark, data_dir).release


def _demographics_release(spark: SparkSession, data_dir: str) -> Release:
    out = job_dir(spark, "demographics_k_anonymize")
    demo = write_table(latest_demographics(spark, data_dir), f"{out}/latest")
    h = qi_hierarchy_load(spark, data_dir)
    r = k_anonymize(demo, [], DEMOGRAPHIC_QI, an.Constraint(K, MAX_SUPPRESSION_PCT), hierarchy=h, tops=DEMOGRAPHIC_TOPS)
    release = write_table(r.release, f"{out}/release")
    suppressed = write_table(r.suppressed, f"{out}/suppressed")
    _levels_table(spark, DEMOGRAPHIC_QI, r.levels, r.raised).write.mode("overwrite").json(f"{out}/levels")
    return Release(release, suppressed, r.levels, r.raised, out, demo)


def release_levels_json(r: Release) -> str:
    """The chosen levels as JSON text (for logs)."""
    return json.dumps({"levels": r.levels, "raised": r.raised})
