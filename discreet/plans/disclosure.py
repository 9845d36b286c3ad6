"""Risk jobs over the screening table.

The quasi-identifiers are the eight demographic and handedness columns and
the sensitive attribute is the alcohol-use category, unless stated.  NULL is
an ordinary value in classes (the ``keep`` policy) except in
:func:`privacy_summary_drop_nulls`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from discreet.operators import risk
from discreet.operators.dedup import KEY
from discreet.operators.profile import sort_results
from discreet.plans.instruments import generalize_demographics
from discreet.plans.screening import SCREENING_QI, SCREENING_SA, SCREENING_SOURCES, build_screening_table
from discreet.session import job_dir
from discreet.sources.tables import read_table, write_table


def screening_table(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None, codes: Sequence[str] = ()
) -> DataFrame:
    """The screening table, or only ``columns`` of it, built from the raw tables in ``data_dir``.

    With ``columns``, only the answers they come from are read, merged and
    written.  ``codes`` names demographic answers to add as given, as
    ``<name>_code``.

    The table is written once under a fresh folder of the checkpoint root
    and read back: every measure that follows scans only the columns it
    needs from stored Parquet instead of re-running the seven-table merge
    for each aggregation and scalar subquery of its plan.
    """
    tables = {n: read_table(spark, data_dir, n) for n in SCREENING_SOURCES}
    # Sparse columns are looked for only if a health-history answer is wanted.
    wanted = {c.lower() for c in columns or ()}
    history = {c.lower() for c in tables["health_history"].columns if c != KEY}
    built = build_screening_table(tables, None if not columns or wanted & history else [], codes)
    return write_table(built.select(*columns) if columns else built, f"{job_dir(spark, 'screening')}/screening")


def _risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quasi-identifiers and the sensitive attribute of the screening table."""
    return screening_table(spark, data_dir, [*SCREENING_QI, SCREENING_SA])


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.disclosure_report(_risk_table(spark, data_dir), SCREENING_QI, [SCREENING_SA])


def privacy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample uniques, k and l of the screening table in one line."""
    s = risk.privacy_summary(_risk_table(spark, data_dir), SCREENING_QI, SCREENING_SA, "keep")
    return s.select("uniques", "k", "l")


def privacy_summary_drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary over rows with every QI present, ignoring NULL sensitive values."""
    return risk.privacy_summary(_risk_table(spark, data_dir), SCREENING_QI, SCREENING_SA, "drop")


def equivalence_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every QI combination with the number of participants sharing it."""
    return risk.class_table(_risk_table(spark, data_dir), SCREENING_QI)


def distinct_qi_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct QI combinations."""
    return risk.distinct_combinations(_risk_table(spark, data_dir), SCREENING_QI)


def sample_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """QI combinations held by exactly one participant."""
    return risk.sample_uniques(_risk_table(spark, data_dir), SCREENING_QI)


def k_anonymity_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """k: the size of the smallest class."""
    return risk.k_anonymity(_risk_table(spark, data_dir), SCREENING_QI)


def l_diversity_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """l: the fewest distinct alcohol categories in a class."""
    return risk.l_diversity(_risk_table(spark, data_dir), SCREENING_QI, SCREENING_SA)


def t_closeness_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """t: the largest distance between a class's and the table's distribution."""
    return _report(spark, data_dir).select("t")


def alpha_k_anonymity(spark: SparkSession, data_dir: str) -> DataFrame:
    """alpha (largest category share in a class) with k."""
    return _report(spark, data_dir).select("alpha", "k")


def entropy_l_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """exp of the lowest class entropy of the alcohol category."""
    return _report(spark, data_dir).select("entropy_l")


def recursive_cl_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least c making the table recursive (c, l)-diverse."""
    return _report(spark, data_dir).select("recursive_c")


def basic_beta_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest relative gain in belief about a category."""
    return _report(spark, data_dir).select("basic_beta")


def enhanced_beta_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Belief gain capped at -ln p, and whether every gain respects the cap."""
    return _report(spark, data_dir).select("enhanced_beta", "beta_cap_ok")


def delta_disclosure_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest |ln(q / p)| over observed cells, and whether a class lacks a value."""
    return _report(spark, data_dir).select("delta", "delta_gap")


def screening_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All disclosure measures for the alcohol category in one row."""
    return _report(spark, data_dir)


def screening_all_sa_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All disclosure measures for every other column of the table, one row each."""
    s = screening_table(spark, data_dir)
    sas = [c for c in s.columns if c != "participant_id" and c not in SCREENING_QI]
    return risk.disclosure_report(s, SCREENING_QI, sas)


def sa_report_drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The disclosure measures of every sensitive column over rows with every QI present."""
    s = screening_table(spark, data_dir)
    return risk.complete_case_report(s, SCREENING_QI, [c for c in s.columns if c != KEY and c not in SCREENING_QI])


def substudy_release_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How exposed those who answered each clinic questionnaire are if their demographics are released."""
    population = generalize_demographics(read_table(spark, data_dir, "demographics"))
    studies = {name: read_table(spark, data_dir, name) for name in ("bai", "bdi", "ace")}
    qi = [c for c in SCREENING_QI if c in population.columns]
    return risk.substudy_risk(population, KEY, qi, studies)


def participant_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class size and risk of every participant, and the answer that most gives them away."""
    return risk.row_risk(screening_table(spark, data_dir, [KEY, *SCREENING_QI]), KEY, SCREENING_QI)


def leave_one_out_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tuples of the other seven QIs, per QI left out."""
    loo = risk.leave_one_out(_risk_table(spark, data_dir), SCREENING_QI)
    return loo.select("removed", "distinct_tuples")


def leave_one_out_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniques lost per QI left out, normalized by the QI's cardinality."""
    loo = risk.leave_one_out(_risk_table(spark, data_dir), SCREENING_QI)
    return sort_results(loo.select("removed", "uniques", "difference", "normalized"), ["normalized"], True, ["removed"])


def qi_subset_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes and uniques for each of the 255 non-empty QI subsets."""
    return risk.subset_uniques(_risk_table(spark, data_dir), SCREENING_QI)
